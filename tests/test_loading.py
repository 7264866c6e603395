"""Tests for line validation, schema detection and file formats. Invalid lines are synthetic."""

from datetime import date, datetime

import pytest

from rollcall.plans.loading import (
    profile_desktop_load,
    load_desktop_ndjson,
    load_export_csv,
    load_files,
)
from rollcall.sources.detection import detect_json_schema
from rollcall.sources.files import FORMATS, read_files
from rollcall.sources.inputs import DELIVERY_DATE, SCHEMAS, Inputs
from rollcall.sources.parsing import parse_csv_lines, parse_json_lines
from rollcall.sources.tables import Table, Warehouse
from tests.helpers import assert_same_rows, make_dataframe

JSON_SCHEMA = "d DATE NOT NULL, n BIGINT, x DOUBLE, o STRUCT<s: STRING NOT NULL>"
VALID_DATE_FIELD = '"d": "2020-02-29"'
# Valid JSON values that exceed the nesting or length limits of common parsers.
OVERSIZED_JSON_VALUES = [
    '{"a":' * 1100 + "1" + "}" * 1100,
    '[ {"a": [], "b" :' * 20_000 + "{}" + "}, null]" * 20_000,
    "9" * 12_000,
    "0." + "1" * 1200,
]
DEEP_NESTING_PREFIX = "[" * 20_000
JSON_LINES = {
    "ok": [
        *(
            f'{{"other": {value}, {VALID_DATE_FIELD}, "o": {{"s": "é"}}}}'
            for value in OVERSIZED_JSON_VALUES
        ),
        f'{{{VALID_DATE_FIELD}, "x": {OVERSIZED_JSON_VALUES[2]}}}',
        f"{{{VALID_DATE_FIELD}}}",
        f' \t{{{VALID_DATE_FIELD}, "n": null, "o": null, "D": 1, "other": [{{"a": 1, "a": 2}}]}}\r',
        f'{{{VALID_DATE_FIELD}, "n": -0, "x": 1e999, "o": {{"s": ""}}}}',
        f"{{{VALID_DATE_FIELD}, {VALID_DATE_FIELD}}}",
    ],
    "malformed": [
        None,
        "",
        "null",
        f"[{{{VALID_DATE_FIELD}}}]",
        f"{{{VALID_DATE_FIELD}",
        f"{{{VALID_DATE_FIELD},}}",
        f"{{{VALID_DATE_FIELD}}} x",
        f"{{{VALID_DATE_FIELD}}}]",
        f"{{{VALID_DATE_FIELD}}},1",
        f"{{{VALID_DATE_FIELD}}}{{{VALID_DATE_FIELD}}}",
        f"﻿{{{VALID_DATE_FIELD}}}",
        f'{{{VALID_DATE_FIELD}, "x": NaN}}',
        f'{{{VALID_DATE_FIELD}, "n": 01}}',
        f'{{{VALID_DATE_FIELD}, "other": "\t"}}',
        "{'d': '2020-02-29'}",
        *(
            f'{{{VALID_DATE_FIELD}, "other": {DEEP_NESTING_PREFIX}{inner}{"]" * len(DEEP_NESTING_PREFIX)}}}'
            for inner in ["[", "]", "1,", "1 2", "{1: 2}", '{"a"}', '{"a": 1]', "NaN"]
        ),
    ],
    "missing": [
        "{}",
        '{"d": null, "n": "x"}',
        '{"D": "2020-02-29"}',
        f'{{{VALID_DATE_FIELD}, "o": {{}}}}',
    ],
    "bad_type": [
        *(
            f'{{"d": "{text}"}}'
            for text in ["2019-02-29", "2019-2-3", "0000-01-01", "2020-02-29 "]
        ),
        '{"d": "2020-02-29\\n"}',
        '{"d": 20200229}',
        *(
            f'{{{VALID_DATE_FIELD}, "n": {n}}}'
            for n in ["1.0", "1e2", '"1"', "true", "[]", 2**63]
        ),
        *(f'{{{VALID_DATE_FIELD}, "n": {value}}}' for value in OVERSIZED_JSON_VALUES),
        f'{{{VALID_DATE_FIELD}, "x": "1.5"}}',
        f'{{{VALID_DATE_FIELD}, "o": {{"s": 1}}}}',
    ],
}

CSV_SCHEMA = "s STRING, d DATE NOT NULL, t TIMESTAMP_NTZ"
CSV_LINES = {
    "ok": [
        ",2019-03-10,",
        '"","2019-03-10",""',
        '"' + 'a""' * 50_000 + '",2019-03-10,',
    ],
    "malformed": [
        None,
        "",
        "a,2019-03-10",
        "a,2019-03-10,,",
        'a"b,2019-03-10,',
        '"a"b,2019-03-10,',
        ' "a",2019-03-10,',
        '"a,2019-03-10,',
        '"a\\"b",2019-03-10,',
        'a,2019-03-10,,"',
    ],
    "missing": ["a,,nonsense", 'a,"",'],
    "bad_type": [
        "s,d,t",
        "a, 2019-03-10,",
        "a,2019-04-31,",
        "a,2019-03-10,2019-03-10",
        "a,2019-03-10,2019-03-10 24:00:00",
        "a,2019-03-10,2019-03-10T10:00:00",
        "a,2019-03-10,2019-02-30 10:00:00",
    ],
}


def lines(spark, raw_lines):
    return make_dataframe(spark, "line STRING", [(line,) for line in raw_lines])


@pytest.mark.parametrize(
    "parse, schema, cases",
    [
        (parse_json_lines, JSON_SCHEMA, JSON_LINES),
        (parse_csv_lines, CSV_SCHEMA, CSV_LINES),
    ],
    ids=["json", "csv"],
)
def test_each_line_gets_first_matching_status(spark, parse, schema, cases):
    expected = [
        (line, status, status == "ok") for status in cases for line in cases[status]
    ]
    parsed_df = parse(lines(spark, [row[0] for row in expected]), schema)
    assert_same_rows(
        parsed_df.selectExpr("line", "status", "record IS NOT NULL"), expected
    )


def test_json_values_are_unescaped_and_exact(spark):
    line = f'{{{VALID_DATE_FIELD}, "n": {-(2**63)}, "x": 0.1, "o": {{"s": " \\u00e9\\"\\ud83d\\ude00"}}}}'
    parsed_df = parse_json_lines(lines(spark, [line]), JSON_SCHEMA).select("record.*")
    assert_same_rows(parsed_df, [(date(2020, 2, 29), -(2**63), 0.1, {"s": ' é"😀'})])


def test_csv_values_are_unquoted_and_untrimmed(spark):
    line = '" a,""b""\\",2019-03-10,2019-03-10 02:30:00'
    parsed_df = parse_csv_lines(lines(spark, [line]), CSV_SCHEMA).select("record.*")
    assert_same_rows(
        parsed_df, [(' a,"b"\\', date(2019, 3, 10), datetime(2019, 3, 10, 2, 30))]
    )


def test_schema_detection_reports_type_conflicts(spark):
    raw_lines = [
        '{"a": 1, "b": {"c": null}, "b.c": null, "e": [{"f": 1}], "g": true}',
        f'{{"a": {2**63}, "b": {{"c": {{"": "x"}}}}, "g": "true"}}',
        '{"a": Infinity}',
        "[1]",
        None,
    ]
    expected = [
        ("a", "integer", 1, "float", False),
        ("a", "float", 1, "float", False),
        ("b", "object", 2, "object", False),
        ("b.c", "null", 1, "object", True),
        ("b.c", "object", 1, "object", True),
        ("b.c.", "string", 1, "string", True),
        ("e", "array", 1, "array", True),
        ("g", "boolean", 1, "string", False),
        ("g", "string", 1, "string", False),
    ]
    assert_same_rows(detect_json_schema(lines(spark, raw_lines)), expected)


@pytest.mark.parametrize(
    "load, name, file, good",
    [
        (load_desktop_ndjson, "desktop_loaded", "a.ndjson", '{{"d": "{}", "n": 1}}'),
        (load_export_csv, "export_loaded", "a.csv", "{},1"),
    ],
    ids=["json", "csv"],
)
def test_reload_overwrites_target_and_quarantine_tables(
    spark, tmp_path, warehouse_dir, load, name, file, good
):
    nested_dir = tmp_path / "files" / "nested"
    nested_dir.mkdir(parents=True)
    (nested_dir / "notes.txt").write_text("not data\n")
    options = {"schema": "d DATE NOT NULL, n BIGINT", "day_column": "d"}
    for day in ("2019-04-01", "2019-04-02"):
        (nested_dir / file).write_text(
            f"{good.format(day)}\n{good.format(day)}\nbroken {day}\n"
        )
        load(
            spark,
            "",
            files_dir=str(nested_dir.parent),
            warehouse_dir=warehouse_dir,
            **options,
        )

    warehouse = Warehouse(spark, warehouse_dir)
    assert_same_rows(warehouse.table(name, "d").read(), [(date(2019, 4, 2), 1)] * 2)
    [quarantined_row] = warehouse.table(f"{name}_quarantine", None).read().collect()
    assert (quarantined_row.line, quarantined_row.status) == (
        "broken 2019-04-02",
        "malformed",
    )
    assert quarantined_row.file_name.endswith(f"nested/{file}")


@pytest.mark.parametrize("extension", ["ndjson", "avro", "parquet", "orc"])
def test_nested_rows_round_trip_in_each_format(
    spark, odd_dir, tmp_path, warehouse_dir, extension
):
    source_df = Inputs(spark, odd_dir).read("desktop_daily")
    path = f"{tmp_path}/rows.{extension}"
    source_df.write.save(path, format=FORMATS[extension])
    table = Table(spark, warehouse_dir, DELIVERY_DATE)
    for _ in range(2):
        load_files(table, path, SCHEMAS["desktop_daily"])
    assert_same_rows(table.read(), source_df)
    assert_same_rows(
        profile_desktop_load(table.read()), profile_desktop_load(source_df)
    )


def test_csv_schema_is_inferred_when_omitted(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('name,n\n"a ""b""",1\n')
    assert_same_rows(
        read_files(spark, f"{tmp_path}/rows.csv").select("n", "name"), [(1, 'a "b"')]
    )


def test_rejects_unsupported_extension(spark):
    with pytest.raises(ValueError, match="extensions"):
        read_files(spark, "rows.xlsx")


def test_schema_detection_counts_deeply_nested_lines(spark):
    lines_df = make_dataframe(
        spark,
        "line STRING",
        [(f'{{{VALID_DATE_FIELD}, "x": {value}}}',) for value in OVERSIZED_JSON_VALUES],
    )
    detected_df = detect_json_schema(lines_df).filter("field_path = 'd'")
    assert_same_rows(
        detected_df, [("d", "string", len(OVERSIZED_JSON_VALUES), "string", False)]
    )


def test_parsing_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    parse_json_lines(
        make_dataframe(spark, "line STRING", [("{}",)]), JSON_SCHEMA
    ).collect()
    assert spark.conf.getAll == original_conf
