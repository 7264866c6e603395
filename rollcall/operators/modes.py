"""Per-group modes (most frequent values), with ties broken by row order.

Input rows must include the column from ``build_mode_vote``. Both operators return one row per
group: its ``keys``, its ``totals`` and, for each vote field independently, the most frequent
non-null value, or null if there is none. ``totals`` maps columns to 'sum', 'min' or 'max'.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from rollcall.functions.arrays import mode_last


def build_mode_vote(fields: Sequence[str], order: Column) -> Column:
    """Pack ``fields`` into the input struct for the mode operators. The lowest ``order`` wins ties.

    ``order`` must not be null. Using one struct lets downstream sorts and shuffles move the values
    as a single block of bytes, regardless of the number of fields.
    """
    return struct(order.alias("_order"), *fields).alias("_ballot")


def tallied_modes(
    rows: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, str],
    weight: str = "1",
    votes: Mapping[str, str] | None = None,
    ranges: Sequence[str] = (),
) -> DataFrame:
    """Compute modes for groups of any size by counting each value and keeping the most frequent.

    Both stages partially aggregate before the shuffle and hold constant state per key, so a skewed
    group is spread across the cluster. If values also tie on order, the smallest wins. Each row
    counts ``weight`` times. ``votes`` maps fields to output columns for the mode's frequency.

    ``ranges`` lists the keys to range-partition the output by. The second shuffle does this
    partitioning, in which case it moves one row per distinct value in each group.
    """
    field_types = _get_field_types(rows)
    string_casts = ", ".join(f"string(_ballot.{field})" for field in field_types)
    exploded_df = rows.selectExpr(
        *keys,
        *totals,
        "_ballot._order",
        f"{weight} AS _weight",
        f"posexplode(array({string_casts})) AS (_field, _value)",
    )
    # Each row is repeated per field, so total only the first field's rows to avoid double counting.
    value_counts_df = exploded_df.groupBy(*keys, "_field", "_value").agg(
        expr("sum(_weight) AS _votes"),
        expr("min(_order) AS _order"),
        *_build_total_exprs(totals, "FILTER (WHERE _field = 0)"),
    )
    if ranges:
        value_counts_df = value_counts_df.repartitionByRange(*ranges)
    modes_df = value_counts_df.groupBy(*keys).agg(
        *_build_total_exprs(totals),
        *(
            expr(
                "min(struct(-_votes AS _rank, _order, _value))"
                f" FILTER (WHERE _field = {index} AND _value IS NOT NULL) AS _winner_{field}"
            )
            for index, field in enumerate(field_types)
        ),
    )
    return modes_df.selectExpr(
        *keys,
        *totals,
        *(
            f"CAST(_winner_{field}._value AS {data_type}) AS {field}"
            for field, data_type in field_types.items()
        ),
        *(
            f"coalesce(-_winner_{field}._rank, 0) AS {name}"
            for field, name in (votes or {}).items()
        ),
    )


def gathered_modes(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Compute modes for groups known to be small by collecting each into a sorted array.

    With many fields this is several times cheaper than ``tallied_modes``, which explodes each row
    into one per field. The caller must first exclude the groups matched by ``hot_key_predicate``.
    """
    collected_df = rows.groupBy(*keys).agg(
        expr("sort_array(collect_list(_ballot), false) AS _newest_first"),
        *_build_total_exprs(totals),
    )
    mode_exprs = [
        mode_last(f"_newest_first.{field}").alias(field)
        for field in _get_field_types(rows)
    ]
    return collected_df.select(*keys, *totals, *mode_exprs)


def _get_field_types(rows: DataFrame) -> dict[str, str]:
    _, *fields = rows.schema["_ballot"].dataType
    return {field.name: field.dataType.simpleString() for field in fields}


def _build_total_exprs(
    totals: Mapping[str, str], filter_clause: str = ""
) -> list[Column]:
    return [
        expr(f"{agg_func}({name}) {filter_clause} AS {name}")
        for name, agg_func in totals.items()
    ]
