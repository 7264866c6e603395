"""Per-line parsing and schema validation for JSON and CSV.

Spark's file readers are lenient: they coerce numbers to strings, ignore trailing text after a JSON
object and do not enforce required fields. These checks are strict and still run as Spark
expressions. Parsing adds a ``record`` column, which is null for invalid lines, and a ``status``
column set to the first value that applies:

``malformed``  not exactly one JSON object, or not one CSV field per column;
``missing``    a field that the schema declares NOT NULL is absent or null;
``bad_type``   a value does not match its declared type;
``ok``         otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructField, StructType

from rollcall.functions.names import quote
from rollcall.sources.standard_json import ObjectDecoder, prune_to_schema

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"

# Regex that a string must match before it is cast to each type.
_TYPE_PATTERNS = {
    "bigint": r"-?\d+",
    "double": r"-?\d+(\.\d+)?([eE][+-]?\d+)?",
    "boolean": "true|false",
    "date": _DATE,
    "timestamp_ntz": _DATE + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}

# Variant types accepted for numeric and boolean fields. Other scalar types must be JSON strings.
_ALLOWED_JSON_TYPES = {
    "bigint": "'BIGINT'",
    "double": "'BIGINT', 'DECIMAL', 'DOUBLE'",
    "boolean": "'BOOLEAN'",
}

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


@dataclass
class _ValidationExpressions:
    """Collects the SQL expressions that extract, cast and validate each field of a schema."""

    raw: list[str] = field(default_factory=list)
    typed: list[str] = field(default_factory=list)
    missing: list[str] = field(default_factory=lambda: ["false"])
    bad_type: list[str] = field(default_factory=lambda: ["false"])

    def extract(self, expression: str) -> str:
        alias = f"_raw{len(self.raw)}"
        self.raw.append(f"{expression} AS {alias}")
        return alias

    def convert(self, expression: str, present: str) -> str:
        alias = f"_typed{len(self.typed)}"
        self.typed.append(f"{expression} AS {alias}")
        self.bad_type.append(f"{present} AND {alias} IS NULL")
        return alias

    def apply(
        self, lines: DataFrame, parsed: str, well_formed: str, record: str
    ) -> DataFrame:
        status_sql = f"""CASE
            WHEN ({well_formed}) IS NOT TRUE THEN 'malformed'
            WHEN {" OR ".join(self.missing)} THEN 'missing'
            WHEN {" OR ".join(self.bad_type)} THEN 'bad_type'
            ELSE 'ok' END"""
        # The generator blocks predicate pushdown. Without it, a filter on the status would be
        # rewritten in terms of the raw line and would reparse it for every check.
        result_sql = f"inline(array(struct(status, if(status = 'ok', {record}, NULL) AS record)))"
        return (
            lines.selectExpr("*", f"{parsed} AS _parsed")
            .selectExpr("*", *self.raw)
            .selectExpr("*", *self.typed)
            .selectExpr("*", f"{status_sql} AS status")
            .selectExpr(*map(quote, lines.columns), result_sql)
        )


def parse_json_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse and validate the JSON in column ``line`` against a DDL schema of scalars and structs.

    Field names are case-sensitive, unknown fields are ignored, and duplicate keys keep their last
    value. Spark's parser rejects duplicate keys, deep nesting and very long numbers, all of which
    are valid JSON. Only the lines it rejects fall back to a Python parser, which prunes the valid
    ones to their declared fields.
    """
    checks = _ValidationExpressions()
    struct_type = StructType.fromDDL(schema)

    def parse_and_prune(unparsed_lines: pa.Array) -> pa.Array:
        decoder = ObjectDecoder()
        objects = (
            decoder.object_in(line) if line else None
            for line in unparsed_lines.to_pylist()
        )
        pruned = (
            None if obj is None else prune_to_schema(obj, struct_type)
            for obj in objects
        )
        return pa.array(pruned, pa.string())

    def build_field_sql(
        column: StructField, parent_path: str, enforce_required: str
    ) -> str:
        path = f'{parent_path}["{column.name}"]'
        variant_schema = f"schema_of_variant(variant_get(_parsed, '{path}'))"
        variant_type = checks.extract(
            f"substring_index(substring_index({variant_schema}, '<', 1), '(', 1)"
        )
        present = f"coalesce({variant_type} != 'VOID', false)"
        if not column.nullable:
            checks.missing.append(f"{enforce_required} AND NOT {present}")
        if isinstance(column.dataType, StructType):
            checks.bad_type.append(f"{present} AND {variant_type} != 'OBJECT'")
            enforce_nested = present if column.nullable else enforce_required
            return f"if({present}, {build_record_sql(column.dataType, path, enforce_nested)}, NULL)"
        type_name = column.dataType.simpleString()
        if type_name in _ALLOWED_JSON_TYPES:
            value_sql = f"try_variant_get(_parsed, '{path}', '{type_name}')"
        else:
            text_column = checks.extract(
                f"try_variant_get(_parsed, '{path}', 'string')"
            )
            value_sql = _cast_text_sql(text_column, type_name)
        allowed_types = _ALLOWED_JSON_TYPES.get(type_name, "'STRING'")
        return checks.convert(
            f"if({variant_type} IN ({allowed_types}), {value_sql}, NULL)", present
        )

    def build_record_sql(columns: StructType, path: str, enforce_required: str) -> str:
        return _struct_sql(
            {
                column.name: build_field_sql(column, path, enforce_required)
                for column in columns
            }
        )

    # The parser stops after the first value. To detect trailing text, wrap the line in an array
    # followed by its own hash: the hash is the second element only if the line is a single value.
    build_parse_sql = "try_parse_json(concat('[', {}, ',', xxhash64(line), ']'))".format
    lines_with_fallback = lines.selectExpr(
        "*", f"{build_parse_sql('line')} AS _direct"
    ).withColumn(
        "_cut_down",
        arrow_udf(parse_and_prune, "string")(F.expr("if(_direct IS NULL, line, NULL)")),
    )
    return checks.apply(
        lines_with_fallback,
        parsed=f"coalesce(_direct, {build_parse_sql('_cut_down')})",
        well_formed=r"""try_variant_get(_parsed, '$[1]', 'bigint') = xxhash64(line)
            AND line RLIKE r'\A\s*+\{'""",
        record=build_record_sql(struct_type, "$[0]", "true"),
    ).drop("_direct", "_cut_down")


def parse_csv_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse and validate the CSV in column ``line`` against a flat DDL schema.

    Empty fields are treated as null.
    """
    checks, field_exprs = _ValidationExpressions(), {}
    for index, column in enumerate(StructType.fromDDL(schema)):
        raw_field = f"get(_parsed, {index})"
        unquoted = (
            f"""replace(substr({raw_field}, 2, length({raw_field}) - 2), '""', '"')"""
        )
        text_column = checks.extract(
            f"""nullif(if(startswith({raw_field}, '"'), {unquoted}, {raw_field}), '')"""
        )
        if not column.nullable:
            checks.missing.append(f"{text_column} IS NULL")
        value_sql = _cast_text_sql(text_column, column.dataType.simpleString())
        field_exprs[column.name] = checks.convert(
            value_sql, present=f"{text_column} IS NOT NULL"
        )

    # Matching stops at the first unescaped quote, so the rejoined fields will not equal the line.
    return checks.apply(
        lines,
        parsed=rf"regexp_extract_all(concat(line, ','), r'\G({_CSV_FIELD}),')",
        well_formed=f"size(_parsed) = {len(field_exprs)} AND array_join(_parsed, ',') = line",
        record=_struct_sql(field_exprs),
    )


def accepted(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the record fields of valid lines, plus any ``extra_columns``."""
    return parsed.filter("status = 'ok'").selectExpr("record.*", *extra_columns)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their status."""
    return parsed.filter("status != 'ok'").drop("record")


def _cast_text_sql(text_column: str, type_name: str) -> str:
    if type_name == "string":
        return text_column
    if type_name not in _TYPE_PATTERNS:
        raise ValueError(f"cannot check fields of type {type_name}")
    well_formed = rf"{text_column} RLIKE r'\A(?:{_TYPE_PATTERNS[type_name]})\z'"
    return f"if({well_formed}, try_cast({text_column} AS {type_name}), NULL)"


def _struct_sql(field_exprs: dict[str, str]) -> str:
    return f"struct({', '.join(f'{expr} AS {quote(name)}' for name, expr in field_exprs.items())})"
