"""Streaming results match batch results regardless of arrival order or point of failure."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rollcall.days import DATE_COLUMN
from rollcall.sources.inputs import DELIVERY_DATE, Inputs
from rollcall.streaming import accounts, desktop, jobs, pings
from tests.helpers import assert_same_rows, reference_rows, fail_before_commit
from tests.made_up import DAYS, make_edge_case_tables, write_tables

# (job class, reference query name, last table written in each micro-batch)
CASES = [
    (pings.DistinctDocuments, "stream_ping_dedup", "documents"),
    (pings.ClientDays, "stream_mobile_daily", "summaries"),
    (pings.ClonedIdAlerts, "stream_cloned_id_alerts", "summaries"),
    (accounts.UserDays, "stream_account_daily", "summaries"),
    (accounts.MonthlyUsers, "stream_account_last_seen", "users"),
    (accounts.HourlyCounts, "stream_account_hourly", "summaries"),
    (accounts.Sessions, "stream_account_sessions", "sessions"),
    (desktop.UsersByChannel, "stream_desktop_mau", "counts"),
    (desktop.LandingIngest, "stream_landing_ingest", "quarantine"),
]


def write_source_batch(source, batch_index, num_batches):
    """Write every ``num_batches``-th row. Rows are shuffled, so duplicates and dates are mixed."""
    tables = {
        name: rows[batch_index::num_batches]
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(source, tables, f"part-{batch_index}")


@pytest.mark.parametrize(
    "job, name, last_table", CASES, ids=[case[1] for case in CASES]
)
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(
    spark, tmp_path, warehouse_dir, monkeypatch, job, name, last_table
):
    source = write_source_batch(tmp_path / "source", 0, 3)
    job(spark, source, warehouse_dir).catch_up()
    write_source_batch(source, 1, 3)
    fail_before_commit(monkeypatch, f"{job.name}/{last_table}")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, source, warehouse_dir).catch_up()
    write_source_batch(source, 2, 3)
    monkeypatch.setattr(jobs, "MAX_PIECES", 1)
    restarted_job = job(spark, source, warehouse_dir)
    expected = reference_rows(source, name)
    assert_same_rows(restarted_job.catch_up(), expected)

    # A failure just before the checkpoint commit makes Spark replay the micro-batch.
    for commit_file in (
        tmp_path / "warehouse" / job.name / "checkpoint" / "commits"
    ).glob("*2*"):
        commit_file.unlink()
    assert_same_rows(restarted_job.catch_up(), expected)


def test_counts_handle_late_data_and_date_gaps(spark, tmp_path, warehouse_dir):
    rows = make_edge_case_tables()["desktop_daily"]
    source = tmp_path / "source"
    for day in (DAYS[5], DAYS[7], DAYS[6], DAYS[0]):
        day_rows = [row for row in rows if row["submission_date_s3"] == day]
        write_tables(source, {"desktop_daily": day_rows}, str(day))
        counts_df = desktop.stream_desktop_mau(spark, str(source), warehouse_dir)
        assert_same_rows(counts_df, reference_rows(source, "stream_desktop_mau"))


def test_reads_date_partitioned_source_with_old_file_timestamps(
    spark, odd_dir, tmp_path, warehouse_dir
):
    df = Inputs(spark, odd_dir).read("desktop_daily")
    table_dir = tmp_path / "desktop_daily.parquet"
    on_time_df, late_df = (
        df.filter(f"month({DELIVERY_DATE}) {op} 2") for op in (">", "=")
    )
    on_time_df.write.parquet(str(table_dir), partitionBy=DELIVERY_DATE)
    desktop.stream_desktop_mau(spark, str(tmp_path), warehouse_dir)
    late_df.write.parquet(str(table_dir), mode="append", partitionBy=DELIVERY_DATE)
    for file in table_dir.glob("*=2019-02-*/*.parquet"):
        os.utime(file, (86_400, 86_400))
    counts_df = desktop.stream_desktop_mau(spark, str(tmp_path), warehouse_dir)
    assert_same_rows(counts_df, reference_rows(odd_dir, "stream_desktop_mau"))


def test_users_expire_when_newer_events_advance_the_window(
    spark, tmp_path, warehouse_dir
):
    source = tmp_path / "source"
    user_ids_by_batch = []
    for batch_index, days in enumerate([DAYS[3:9], DAYS[-1:]]):
        tables = make_edge_case_tables()
        for name in (
            "account_auth_events",
            "account_content_events",
            "account_bounce_events",
        ):
            tables[name] = [
                row for row in tables[name] if row["log_timestamp"].date() in days
            ]
        write_tables(source, tables, f"part-{batch_index}")
        last_seen_df = accounts.stream_account_last_seen(
            spark, str(source), warehouse_dir
        )
        assert_same_rows(
            last_seen_df, reference_rows(source, "stream_account_last_seen")
        )
        user_ids_by_batch.append({row.user_id for row in last_seen_df.collect()})
    assert user_ids_by_batch[0] - user_ids_by_batch[1]


def test_late_event_merges_sessions_without_rewriting_unrelated_partitions(
    spark, tmp_path, warehouse_dir
):
    def write_login_events(batch_name, half_hour_offsets):
        # Synthetic logins for one user, at 30-minute offsets from the start of March.
        timestamps = {
            n: datetime(2019, 3, 1) + timedelta(minutes=30 * n)
            for n in half_hour_offsets
        }
        payload = {"fields": {"user_id": "u", "event_type": "login"}}
        events = [
            {"entry_id": n, "log_timestamp": timestamps[n], "json_payload": payload}
            for n in timestamps
        ]
        tables = dict.fromkeys(make_edge_case_tables(), []) | {
            "account_auth_events": events
        }
        return write_tables(tmp_path / "source", tables, batch_name)

    source = write_login_events("first", [0, *range(2, 48 * 4), 48 * 9])
    job = accounts.Sessions(spark, source, warehouse_dir)
    job.catch_up()
    unrelated_files = job.table("sessions").read({date(2019, 3, 10)}).inputFiles()
    write_login_events("late", [1])
    assert_same_rows(job.catch_up().select("events"), [(48 * 4,), (1,)])
    assert (
        unrelated_files
        and job.table("sessions").read({date(2019, 3, 10)}).inputFiles()
        == unrelated_files
    )


def test_late_events_are_quarantined_exactly_once(spark, tmp_path, warehouse_dir):
    for batch_index in range(2):
        source = write_source_batch(tmp_path / "source", batch_index, 2)
    job = accounts.HourlyCounts(spark, source, warehouse_dir, files_per_batch=1)
    job.catch_up()
    late_filter = "WHERE receive_timestamp > log_timestamp + INTERVAL 1 HOUR"
    expected = reference_rows(
        source, "account_events", "DISTINCT log_name, entry_id", late_filter
    )
    assert_same_rows(
        job.table("late_events").read().select("log_name", "entry_id"), expected
    )


def test_ingests_from_initially_empty_landing_directory(spark, tmp_path, warehouse_dir):
    landing_dir = tmp_path / "files"
    landing_dir.mkdir()
    assert desktop.stream_landing_ingest(
        spark, "", str(landing_dir), warehouse_dir
    ).isEmpty()
    # A valid synthetic record, its duplicate and a truncated record.
    valid_line = (
        '{"submission_date_s3": "2019-04-24", "client_id": "a", "active_hours_sum": 1,'
        ' "attribution": {"source": ""}}'
    )
    (landing_dir / "a.ndjson").write_text(
        f"{valid_line}\n{valid_line}\n{valid_line[:30]}\n"
    )
    file_stats_df = desktop.stream_landing_ingest(
        spark, "", str(landing_dir), warehouse_dir
    )
    assert_same_rows(file_stats_df.drop("file_name"), [(2, 1, 1)])


@pytest.mark.parametrize(
    "job, name, last_table", CASES[:-1], ids=[case[1] for case in CASES[:-1]]
)
def test_incremental_batch_writes_only_changed_rows(
    spark, tmp_path, warehouse_dir, job, name, last_table
):
    def write_user_activity(user_ids, batch_name):
        # One day of synthetic users, each with a desktop row, a login and pings from three devices.
        noon = datetime(2019, 3, 1, 12)
        tables = {table_name: [] for table_name in make_edge_case_tables()}
        for n in user_ids:
            base_row = {DELIVERY_DATE: noon.date(), "client_id": str(n)}
            payload = {"fields": {"user_id": str(n), "event_type": "login"}}
            timestamps = {
                "log_timestamp": noon.replace(hour=n % 24),
                "receive_timestamp": noon,
            }
            tables["desktop_daily"].append(base_row | {"normalized_channel": str(n)})
            tables["account_auth_events"].append(
                timestamps | {"entry_id": n, "json_payload": payload}
            )
            tables["core_pings"] += [
                base_row
                | {
                    "ingest_id": 3 * n + k,
                    "device": str(k),
                    "metadata": {"document_id": "d"},
                }
                for k in range(3)
            ]
        return write_tables(tmp_path / "source", tables, batch_name)

    stream = job(spark, write_user_activity(range(200), "many"), warehouse_dir)
    stream.catch_up()
    source = write_user_activity([200], "one")
    assert_same_rows(stream.catch_up(), reference_rows(source, name))
    table = stream.table(
        last_table, None if job is accounts.MonthlyUsers else DATE_COLUMN
    )
    assert table.read(last_write_only=True).count() == (
        28 if job is desktop.UsersByChannel else 1
    )
