"""Generate small raw tables of edge cases. All IDs, events and malformed lines are synthetic."""

import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.sources.inputs import SCHEMAS
from rollcall.vocabulary import PAGES_VISITED, PLACEHOLDER_CLIENT

# A small set of dates, chosen to cover gaps of 1, 6, 7, 27, 28 and 29 days.
DAYS = [
    date(2019, 2, 1) + timedelta(n)
    for n in (0, 1, 7, 27, 28, 29, 35, 54, 55, 60, 61, 87, 88)
]

_EDGE_CASE_IDS = [
    None,
    "",
    " a",
    "a",
    "A",
    "ÄÖ",
    "äö",
    "￮",
    "😀",
    "f" * 32,
    "-" + "0" * 31 + "g",
]
_COUNTRY_CODES = [None, "", "US", "US", "us", "UK", "GB", "DE", "??"]
_COUNTRY_NAMES = [
    None,
    "",
    "France",
    "France",
    "france",
    "Canada",
    "US",
    "Türkiye",
    "￮",
    "😀",
]
_COUNTS = [None, -1, 0, 1, 4, 5, 77, 100_000, 100_001, 2**62 + 1, 2**63 - 1, -(2**63)]
_SIGNUP_STEPS = [
    "reg_view",
    "reg_submit",
    "reg_created",
    "reg_email_confirmed",
    "reg_complete",
]
_TIMES = [time.min, time(0, 30), time(1, 0, 0, 1), time(2, 30), time(23, 45), time.max]


def make_edge_case_tables(seed=0):
    """Return edge-case rows as dicts for every raw table, keyed by table name."""
    rng = random.Random(seed)
    ids = _EDGE_CASE_IDS + [f"{rng.getrandbits(128):032x}" for _ in range(60)]
    desktop_rows = _make_desktop_rows(rng, ids, DAYS)
    unchanged_rows = [
        row for row in desktop_rows if row["submission_date_s3"] == DAYS[4]
    ][::2]
    other_ids = [
        i for i in ids if i not in {row["client_id"] for row in unchanged_rows}
    ]
    restated_days = [DAYS[4], DAYS[4] + timedelta(2), DAYS[-1] + timedelta(2)]
    tables_with_duplicates = {
        "core_pings": [
            _make_ping(rng, ids, ingest_id)
            for ingest_id in rng.sample(range(-99, 900), 600)
        ],
        "desktop_daily": desktop_rows,
        "desktop_restated": unchanged_rows
        + _make_desktop_rows(rng, other_ids, restated_days),
        "account_auth_events": [
            _make_log_entry(rng, ids, entry_id) for entry_id in range(400)
        ],
        "account_content_events": [
            _make_log_entry(rng, ids, entry_id) for entry_id in range(300)
        ],
        "account_bounce_events": [
            _make_log_entry(rng, ids, entry_id) for entry_id in range(100)
        ],
        "account_export_events": [_make_export_event(rng, ids) for _ in range(300)],
    }
    for rows in tables_with_duplicates.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    return tables_with_duplicates | {
        "desktop_state": [
            _make_last_seen_row(rng, client_id) for client_id in ids[1::2]
        ],
        "landing_lines": [
            _make_landing_line(rng, ids, line_id) for line_id in range(200)
        ],
        "passive_event_types": [{"event_type": "email_sent"}],
        "deletion_requests": [
            _make_erasure_request(rng, ids, request_id) for request_id in range(60)
        ],
    }


def make_null_tables():
    """Return the edge-case tables with every nullable column set to null."""
    required_columns = {
        "core_pings": ["ingest_id", "submission_date_s3"],
        "desktop_state": ["client_id", "submission_date", "days_since_seen"],
        "account_export_events": ["event_date"],
        "landing_lines": ["line_id", "file_name"],
        "passive_event_types": ["event_type"],
        "deletion_requests": ["request_id", "requested_at"],
    }
    default_required = [
        "submission_date_s3",
        "entry_id",
        "log_timestamp",
        "receive_timestamp",
    ]
    return {
        table: [
            {
                name: row.get(name)
                for name in required_columns.get(table, default_required)
            }
            for row in rows
        ]
        for table, rows in make_edge_case_tables().items()
    }


def arrow_table(schema, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def write_tables(base_dir, tables, part_name="part-0"):
    """Write one Parquet part file to each table's directory."""
    for name, rows in tables.items():
        table_dir = Path(base_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(SCHEMAS[name], rows), table_dir / f"{part_name}.parquet"
        )
    return str(base_dir)


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _random_strings(rng, *names):
    return {name: rng.choice([None, "", "x", "x", "X", "y "]) for name in names}


def _skewed_id_and_day(rng, ids, days):
    """Sample an ID and a day, skewing about a third of the samples to two IDs and two days."""
    if rng.random() < 0.33:
        return rng.choice(["a", "A"]), rng.choice(days[:2])
    return rng.choice(ids), rng.choice(days)


def _make_attributes(rng):
    return {
        "active_hours_sum": rng.choice(
            [None, 0.0, -1.5, 0.1, float("nan"), float("inf")]
        ),
        "attribution": rng.choice(
            [
                None,
                {},
                _random_strings(rng, "source", "medium", "campaign")
                | {"content": "é😀"},
            ]
        ),
        PAGES_VISITED: rng.choice(_COUNTS),
        "country": rng.choice(_COUNTRY_CODES),
        "normalized_channel": rng.choice([None, "beta", "release", "release"]),
        "distribution_id": _maybe_null(rng, "partner"),
        "app_version": _maybe_null(rng, "1.0"),
    }


def _make_desktop_rows(rng, ids, days):
    return [
        {"submission_date_s3": day, "client_id": client_id, **_make_attributes(rng)}
        for client_id, activity_rate in (
            (client_id, rng.choice([0.1, 0.3, 0.9])) for client_id in ids
        )
        for day in days
        if rng.random() < activity_rate
    ]


def _make_last_seen_row(rng, client_id):
    return {
        "client_id": client_id,
        "submission_date": date(2019, 1, rng.choice([30, 31, 31, 31, 31])),
        "days_since_seen": rng.choice([-3, 0, 5, 26, 27, 2**63 - 1]),
        "days_since_visited_5_uri": rng.choice([None, -3, 0, 26, 27, 2**63 - 1]),
        **_make_attributes(rng),
    }


def _make_erasure_request(rng, ids, request_id):
    return {
        "request_id": request_id,
        "family": rng.choice(
            [None, "Desktop", "export", *["desktop", "mobile", "accounts"] * 2]
        ),
        "subject_id": rng.choice(ids[:30]),
        "requested_at": datetime.combine(
            DAYS[-1] + timedelta(rng.randint(-2, 1)), time.max
        ),
    }


def _make_ping(rng, ids, ingest_id):
    client_id, day = _skewed_id_and_day(
        rng, [*ids[:30], PLACEHOLDER_CLIENT.upper()], DAYS
    )
    sent_at = datetime.combine(
        day - timedelta(rng.choice([0, 0, 2])), rng.choice(_TIMES)
    )
    search_keys = [
        None,
        "",
        "findit.actionbar",
        "Findit.actionbar",
        "seekr.actionbar",
        "plain",
        ".x",
    ]
    searches = [
        {"key": rng.choice(search_keys), "value": rng.choice(_COUNTS)} for _ in range(4)
    ] + [None]
    profile_dates = [
        None,
        -719163,
        -719162,
        (day - date(1970, 1, 1)).days,
        2932896,
        2932897,
        2**62,
    ]
    branch = "ab"[sum((client_id or "").encode()) % 2]
    experiments = [
        None,
        "",
        "e",
        "E",
        f"e-{branch}",
        f"-{branch}",
        f"x-{'abA'[ingest_id % 3]}",
    ]
    return {
        "ingest_id": ingest_id,
        "submission_date_s3": day,
        "client_id": client_id,
        "metadata": _maybe_null(
            rng,
            {
                "document_id": rng.choice(
                    [None, "", "d", str(ingest_id), str(ingest_id)]
                ),
                "timestamp": _maybe_null(rng, sent_at),
                "geo_country": rng.choice(_COUNTRY_CODES),
                **_random_strings(
                    rng, "geo_city", "app_build_id", "normalized_channel"
                ),
            },
        ),
        "profile_date": rng.choice(profile_dates),
        **{
            name: rng.choice(_COUNTS)
            for name in ("sessions", "durations", "flash_usage")
        },
        "app_name": rng.choice(
            ["Heron", "Lumen", "Wren", "HeronTV"] * 3
            + [None, "", "HERONT", "Wr😀n", "ren" * 900]
        ),
        "os": rng.choice([None, "Android", "Android", "iOS", "ios"]),
        **_random_strings(
            rng, "locale", "osversion", "device", "arch", "default_search"
        ),
        **_random_strings(
            rng, "distribution_id", "campaign", "campaign_id", "metadata_app_version"
        ),
        "default_browser": rng.choice([None, True, False]),
        "experiments": _maybe_null(rng, rng.choices(experiments, k=rng.randrange(4))),
        "searches": _maybe_null(
            rng, {"key_value": _maybe_null(rng, rng.sample(searches, rng.randrange(5)))}
        ),
        "networks": _maybe_null(
            rng, rng.choices([None, "", "wifi", "4g"], k=rng.randrange(9))
        ),
    }


def _make_event(rng, ids, days):
    user_id, day = _skewed_id_and_day(rng, ids, days)
    fields = {
        "user_id": user_id,
        "event_type": rng.choice(
            [None, "email_sent", "Email_Sent", *_SIGNUP_STEPS, *_SIGNUP_STEPS[:2]]
        ),
        "country": rng.choice(_COUNTRY_NAMES),
    }
    return datetime.combine(day, rng.choice(_TIMES)), fields


def _make_log_entry(rng, ids, entry_id):
    event_time, fields = _make_event(rng, ids, DAYS[3:])
    device_id = ids[max(ids.index(fields["user_id"]) - (rng.random() < 0.15), 0)]
    delay = timedelta(hours=rng.choice([-1, 0, 1, 50]), microseconds=rng.randrange(2))
    context = {
        "device_id": device_id,
        "service": [None, "", "sync", "Sync"][entry_id % 4],
    }
    return {
        "entry_id": entry_id,
        "log_timestamp": event_time,
        "receive_timestamp": event_time + delay,
        "json_payload": _maybe_null(
            rng, {"fields": _maybe_null(rng, fields | context)}
        ),
    }


def _make_export_event(rng, ids):
    event_time, fields = _make_event(rng, ids, DAYS[:7])
    id_halves = [b"", b"\x00" * 8, b"\xff" * 8, b"\x80" + b"\x00" * 7, rng.randbytes(8)]
    return fields | {
        "event_date": event_time.date() + timedelta(rng.random() < 0.1),
        "event_time": _maybe_null(rng, event_time),
        "device_id": _maybe_null(
            rng, b"".join(rng.choices(id_halves, k=rng.choice([2, 2, 3])))
        ),
    }


def _make_landing_line(rng, ids, line_id):
    day = rng.choice(["2019-04-24"] * 4 + ["2019-04-25", "2019-02-30", "2019-4-5", ""])
    if line_id % 2:
        document = {
            "submission_date_s3": day,
            "client_id": rng.choice([*ids[:14], 7]),
            "active_hours_sum": rng.choice([0, 1.5, 1e-7, 2**70, "1.5", None]),
            "attribution": rng.choice(
                [{"source": 'a "b"\\', "more": {"deep": []}}] * 6 + [{}, 1]
            ),
            PAGES_VISITED: rng.choice([None, 3, 3, -(2**63), 2**63, 1.0, True]),
            "attribution.source": "same path, other field",
        }
        file_name = "a.ndjson"
        line = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    else:
        fields = rng.choices(
            ["", '""', "x", " x", '"a,""b"""', "a\\", "é"] * 3 + ['a"b'], k=3
        )
        timestamp = rng.choice(
            ["", "2019-03-10 02:30:00", "2019-03-10 24:00:00", "2019-03-10"]
        )
        file_name = "a.csv"
        line = ",".join([*fields, day, timestamp])
    line = rng.choice(
        [line] * 12 + [None, "", line[:-1], f" {line}\t", f"{line},{line}"]
    )
    return {"line_id": line_id, "file_name": f"{line_id % 3}/{file_name}", "line": line}
