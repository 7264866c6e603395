import random
from collections import defaultdict

import pytest

from rollcall.llm import jobs
from rollcall.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def variable_length_texts(count):
    rng = random.Random(1)
    return [f"{n} " + "é" * int(rng.lognormvariate(3, 1)) for n in range(count)]


def collect_shards(sharded_df):
    """Return each shard's texts in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for shard, slot, text in sorted(
        collect_sorted(sharded_df.select("shard", "slot", "text"))
    ):
        assert slot == len(shards[shard])
        shards[shard].append(text)
    return shards


def shard_size_ratio(shards):
    sizes = [
        sum(len((text or "").encode()) + 1 for text in texts)
        for texts in shards.values()
    ]
    return max(sizes) / min(sizes)


def test_shards_are_balanced_and_colocate_small_duplicate_groups(spark):
    texts = variable_length_texts(12_000)
    shards = collect_shards(
        assign_shards(documents(spark, texts + texts[:3000] * 2), 8)
    )
    assert list(shards) == list(range(8)) and shard_size_ratio(shards) < 1.03
    assert sum(len(set(texts)) for texts in shards.values()) == 12_000


def test_skewed_duplicate_group_is_split_across_shards(spark):
    texts = variable_length_texts(8000) + ["same" * 30] * 4000
    shards = collect_shards(assign_shards(documents(spark, texts), 8))
    assert len(shards) == 8 and shard_size_ratio(shards) < 1.03


def test_assigns_all_edge_case_rows_regardless_of_partitioning(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(3, "twice")] * 2]
    docs_df = documents(spark, rows).selectExpr("*", "'old' AS shard")
    sharded_df = assign_shards(docs_df, 20)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df.drop("shard"))
    assert collect_shards(sharded_df) == collect_shards(
        assign_shards(docs_df.repartition(1), 20)
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(
        documents(spark, variable_length_texts(300)), str(tmp_path / "shards"), 3
    )
    shards = collect_shards(spark.read.parquet(str(tmp_path / "shards")))
    assert (
        sorted(sum(shards.values(), [])) == sorted(variable_length_texts(300))
        and len(shards) == 3
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, ["a"]), 0)


def test_job_plan_has_no_python_udfs_and_does_not_shuffle_text(spark, small_dir):
    sharded_df = jobs.document_shards(spark, small_dir)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert "text#" not in plan.partition("Exchange")[0]
    assert sharded_df.count() == sharded_df.select("shard", "slot").distinct().count()
