"""Utilities for Spark sessions, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 4

Result = TypeVar("Result")

_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``."""
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    builder = SparkSession.builder.appName("rollcall").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings and current database but isolated temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    new_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return new_session


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, without overriding explicitly configured values.

    Contexts may overlap across threads, so each setting is reference-counted and unset when the
    last context using it exits.
    """
    with _SETTINGS_LOCK:
        managed_keys = [
            key
            for key in settings
            if (spark, key) in _SETTING_REF_COUNTS or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _SETTING_REF_COUNTS[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in managed_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access and that survives their loss."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a downstream join broadcasts the data only if it is actually small and can
    otherwise split skewed partitions.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    df.write.parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs in a bounded thread pool to make use of otherwise idle cores."""
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inherit_context(job)) for job in jobs]
        return [future.result() for future in futures]
