"""Schema inference for JSON lines, with per-field type counts.

Spark's built-in inference returns only the merged type. Counting lines per value type at any
depth requires traversing every document, which no built-in function supports. The traversal
pre-aggregates within each Arrow batch, so only a few rows per batch are shuffled.
"""

import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcall.session import materialize
from rollcall.sources.standard_json import ObjectDecoder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "float",
    type(None): "null",
}


def detect_json_schema(lines: DataFrame) -> DataFrame:
    """Return one row per field path and value type, skipping lines that are not one JSON object.

    ``detected_kind`` is the type to load the field as: its only non-null type, float for mixed
    numeric types, and string otherwise. ``is_nullable`` is true if the field is missing or null
    in any line. Array elements are not inspected.
    """
    type_counts = materialize(
        lines.select("line")
        .mapInArrow(_count_fields, "field_path STRING, kind STRING, line_count BIGINT")
        .groupBy("field_path", "kind")
        .agg(expr("sum(line_count) AS line_count"))
    )
    total_lines = type_counts.filter("field_path IS NULL").select("line_count").scalar()
    path_window = "OVER (PARTITION BY field_path)"
    field_stats = type_counts.withColumn("all_lines", total_lines).selectExpr(
        "*",
        f"sort_array(collect_set(nullif(kind, 'null')) {path_window}) AS kinds",
        f"any(if(kind IS NULL, line_count < all_lines, kind = 'null')) {path_window} AS is_nullable",
    )
    return field_stats.filter("kind IS NOT NULL").selectExpr(
        "field_path",
        "kind",
        "line_count",
        """CASE
            WHEN size(kinds) = 1 THEN kinds[0]
            WHEN kinds = array('float', 'integer') THEN 'float'
            ELSE 'string' END AS detected_kind""",
        "is_nullable",
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the lines in each batch by field path and value type.

    A null ``kind`` marks the subtotal for a path; a null ``field_path`` marks the overall total.
    """
    decoder = ObjectDecoder()
    for batch in batches:
        counts = Counter()
        for line in batch.column(0).drop_null().to_pylist():
            if (document := decoder.object_in(line)) is not None:
                counts.update(_extract_field_types(document))
        # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
        paths = [path and path.encode(errors="replace").decode() for path, _ in counts]
        yield pa.record_batch(
            {
                "field_path": pa.array(paths, pa.string()),
                "kind": pa.array([json_type for _, json_type in counts], pa.string()),
                "line_count": pa.array(counts.values(), pa.int64()),
            }
        )


def _extract_field_types(document: dict) -> set[tuple[str | None, str | None]]:
    field_types = {(None, None)}
    stack = [("", document)]
    while stack:
        prefix, obj = stack.pop()
        for key, value in obj.items():
            path = prefix + key
            field_types.update([(path, None), (path, _JSON_TYPE_NAMES[type(value)])])
            if isinstance(value, dict):
                stack.append((f"{path}.", value))
    return field_types
