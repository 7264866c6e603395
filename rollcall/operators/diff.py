"""Row-level diff between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, expr, when

from rollcall.functions.names import format_column_list, quote


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per differing key, with a ``status`` of 'added', 'removed' or 'changed'.

    The ``old`` and ``new`` structs hold the non-key columns, and are null on the side missing the
    key. ``changed_columns`` lists the names of the differing columns, for changed rows only. Keys
    must be unique on each side. Both keys and values are compared with null-safe equality.
    """
    value_columns = sorted(set(old_df.columns) - set(keys))

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            *keys, f"struct({format_column_list(value_columns)}) AS {side}"
        ).alias(f"{side}_rows")

    join_condition = " AND ".join(f"old_rows.{key} <=> new_rows.{key}" for key in keys)
    joined_df = pack_values(old_df, "old").join(
        pack_values(new_df, "new"), expr(join_condition), "full"
    )
    diff_df = joined_df.filter("old IS DISTINCT FROM new").selectExpr(
        *(f"coalesce(old_rows.{key}, new_rows.{key}) AS {key}" for key in keys),
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        " AS status",
        "old",
        "new",
    )
    changed_name_exprs = [
        when(expr(f"old.{quote(name)} IS DISTINCT FROM new.{quote(name)}"), name)
        for name in value_columns
    ]
    changed_columns = when(
        expr("status = 'changed'"), array_compact(array(*changed_name_exprs))
    )
    return diff_df.withColumn("changed_columns", changed_columns)
