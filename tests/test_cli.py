import pytest

from rollcall.cli import JOBS, main
from tests.helpers import assert_same_rows, reference_rows
from tests.made_up import DAYS, make_edge_case_tables, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command and reads its output as a DataFrame."""

    def run_command(*args):
        main([*args, "--output", f"{tmp_path}/result"], spark)
        return spark.read.parquet(f"{tmp_path}/result")

    return run_command


def test_backfilled_tables_are_queryable(spark, odd_dir, warehouse_dir, run):
    path_args = ["--source", odd_dir, "--warehouse", warehouse_dir]
    main(
        [
            "backfill",
            "desktop",
            "2019-04-27",
            "2019-04-30",
            "--chunk-days",
            "2",
            *path_args,
        ],
        spark,
    )
    totals_df = run(
        "sql", "SELECT * FROM desktop_mau_total", "--warehouse", warehouse_dir
    )
    date_filter = "WHERE submission_date >= '2019-04-27'"
    assert_same_rows(
        totals_df, reference_rows(odd_dir, "desktop_mau_total", clauses=date_filter)
    )


def test_report_is_written_or_printed(spark, odd_dir, run, capsys):
    args = ["run", "unknown_app_names", "--source", odd_dir]
    assert_same_rows(run(*args), reference_rows(odd_dir, "unknown_app_names"))
    main(args, spark)
    assert "nearest_known" in capsys.readouterr().out


def test_rejects_unsupported_job_option(spark, odd_dir):
    with pytest.raises(SystemExit, match="takes no submission_date"):
        main(
            ["run", "device_id_decode", "--date", "2019-02-02", "--source", odd_dir],
            spark,
        )


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert lines[::2] == list(JOBS) and all(line.endswith(".") for line in lines[1::2])


def test_audit_fails_on_late_arriving_data_until_repaired(
    spark, tmp_path, warehouse_dir
):
    tables = make_edge_case_tables()
    events = tables["account_export_events"]
    late_events = [row for row in events if row["event_date"] == DAYS[0]]
    on_time_events = [row for row in events if row["event_date"] in DAYS[1:3]]
    source_dir = write_tables(
        tmp_path / "source", tables | {"account_export_events": on_time_events}
    )
    path_args = ["--source", source_dir, "--warehouse", warehouse_dir]
    start_date, end_date = str(DAYS[0]), str(DAYS[2])
    daily_args = [
        "run",
        "export_users_daily",
        "--since",
        start_date,
        "--date",
        end_date,
        *path_args,
    ]
    audit_args = ["audit", "export", start_date, end_date, *path_args]

    main(["backfill", "export", start_date, end_date, *path_args], spark)
    write_tables(source_dir, {"account_export_events": late_events}, "late")
    main(daily_args, spark)
    with pytest.raises(SystemExit, match="disagree"):
        main(audit_args, spark)
    main(["repair", "export", start_date, *path_args], spark)
    main(audit_args, spark)


def test_lifetimes_are_merged_incrementally(spark, odd_dir, warehouse_dir, run):
    path_args = ["--source", odd_dir, "--warehouse", warehouse_dir]
    main(["lifetimes", "2019-03-01", "2019-04-30", *path_args], spark)
    merged_df = run("lifetimes", "2019-02-01", "2019-03-01", *path_args)
    assert_same_rows(merged_df, reference_rows(odd_dir, "client_lifetimes"))


def test_load_reports_line_counts_by_status(tmp_path, warehouse_dir, run):
    # Synthetic input: one valid event and one line with too few fields.
    (tmp_path / "events.csv").write_text("u,login,France,2019-02-01,\nu,login\n")
    counts_df = run(
        "load", "export", "--source", str(tmp_path), "--warehouse", warehouse_dir
    )
    assert_same_rows(counts_df, [("ok", 1), ("malformed", 1)])


def test_rejects_invalid_date_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["run-day", "2019-02-30", "--source", "raw", "--warehouse", "derived"])
    assert "2019-02-30" in capsys.readouterr().err
