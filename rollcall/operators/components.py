"""Connected components by randomised contraction.

Each iteration rehashes the vertices and maps each one to the lowest-hash vertex among itself and
its neighbours. This shrinks any graph by a constant factor on average, so even a long chain
converges in a logarithmic number of iterations, each smaller than the last. The algorithm is from
Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from rollcall.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``vertex`` with a representative vertex of its ``component``.

    ``edges`` has the non-null columns ``a`` and ``b``; direction and duplicates are ignored.
    Each iteration is materialized to shared storage, which truncates the lineage and lets Spark
    split the skewed join partitions of high-degree vertices.
    """
    edges = materialize(_normalize_edges(edges))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = materialize(_find_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(
            _normalize_edges(
                _relabel_vertices(_relabel_vertices(edges, "a", mapping), "b", mapping)
            )
        )

    labels = edges.selectExpr("a AS vertex", "b AS component")
    for mapping in reversed(mappings):
        labels = _relabel_vertices(mapping, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the lowest-hash vertex among itself and its neighbours."""
    a, b = (
        f"struct(xxhash64({seed}, {column}) AS rank, {column} AS vertex)"
        for column in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS vertex", f"least({a}, {b}) AS offer"
    )
    return candidates.groupBy("vertex").agg(expr("min(offer).vertex AS component"))


def _relabel_vertices(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its label, leaving unlabelled vertices unchanged."""
    lookup = labels.selectExpr(f"vertex AS {column}", "component AS _label")
    labelled = df.join(lookup, column, "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(df.columns)
