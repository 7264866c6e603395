"""Group duplicate pairs into connected components and pick one representative per component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from rollcall.llm.arrays import label_components
from rollcall.llm.joins import hint_shuffle_join
from rollcall.llm.tasks import Batches, Columns, map_batches, written
from rollcall.operators.components import connected_components

MAX_EDGES_PER_TASK = 1_000_000


def compute_component_ids(
    edges: DataFrame, id_col: str, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each vertex of the edges ``(a, b)``, as ``id_col``, to the minimum id in its component.

    Vertices with only self-loops are omitted. A graph with at most ``max_task_edges`` edges
    (16 MB by default) is labelled in a single task. Larger graphs use distributed contraction,
    which gives the same result.
    """
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges = written(canonical_edges.distinct())
    if edges.count() <= max_task_edges:
        return written(
            map_batches(
                edges.coalesce(1), _label_partition, f"{id_col} LONG, component_id LONG"
            )
        )
    labels = written(connected_components(edges))
    min_ids = written(
        labels.groupBy("component").agg(F.min("vertex").alias("component_id"))
    )
    return written(
        labels.join(min_ids, "component").selectExpr(
            f"vertex AS {id_col}", "component_id"
        )
    )


def with_components(df: DataFrame, edges: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id``, the minimum id reachable from ``id_col``, and the ``kept`` flag."""
    labelled = df.join(
        hint_shuffle_join(compute_component_ids(edges, id_col)), id_col, "left"
    )
    labelled = labelled.withColumn("component_id", coalesce("component_id", id_col))
    return labelled.withColumn("kept", col(id_col).eqNullSafe(col("component_id")))


def _label_partition(batches: Batches) -> Iterator[Columns]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        ids, vertex_indices = np.unique(endpoints, return_inverse=True)
        yield ids, ids[label_components(len(ids), *np.split(vertex_indices, 2))]
