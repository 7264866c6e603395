"""Readers that load source files as typed rows, based on their extension, or as raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Spark data source format for each file extension.
FORMATS = {
    "ndjson": "json",
    "csv": "csv",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "parquet": "parquet",
    "orc": "orc",
}

_LINE_COLUMNS = ("_metadata.file_path AS file_name", "value AS line")


def read_files(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a file, directory or glob pattern, choosing the format from its extension.

    The read fails if a record does not match the DDL ``schema``. For files that may contain
    malformed lines, use ``read_lines`` and quarantine those lines instead. If no schema is given,
    Spark infers one.
    """
    extension = path.rstrip("/").rpartition(".")[2]
    if extension not in FORMATS:
        raise ValueError(
            f"{path} does not end in one of the extensions {', '.join(FORMATS)}"
        )
    reader = spark.read.format(FORMATS[extension]).option("mode", "FAILFAST")
    if extension == "csv":
        reader = reader.options(
            escape='"', header=schema is None, inferSchema=schema is None
        )
    return reader.load(path, schema=schema)


def read_lines(spark: SparkSession, source_dir: str, extension: str) -> DataFrame:
    """Recursively read files with ``extension`` as one row per line: ID, file name and text."""
    lines = spark.read.text(
        source_dir, pathGlobFilter=f"*{extension}", recursiveFileLookup=True
    )
    return lines.selectExpr("monotonically_increasing_id() AS line_id", *_LINE_COLUMNS)


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that also picks up files moved in with an old modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_lines(
    spark: SparkSession, source_dir: str, extension: str, files_per_batch: int
) -> DataFrame:
    """Streaming version of ``read_lines``. ``line_id`` is null, as streams cannot generate it."""
    reader = file_stream_reader(spark, files_per_batch)
    lines = reader.text(
        source_dir, pathGlobFilter=f"*{extension}", recursiveFileLookup=True
    )
    return lines.selectExpr("bigint(NULL) AS line_id", *_LINE_COLUMNS)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` before expensive work if its file count is below the default parallelism.

    A non-splittable compressed file is read by a single task regardless of its size.
    """
    needs_rebalance = (
        len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism
    )
    return df.hint("rebalance") if needs_rebalance else df
