"""Schemas and readers for the raw tables delivered by upstream systems."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.days import ALL_DAYS, DayRange
from rollcall.functions.names import quote
from rollcall.session import empty_dataframe
from rollcall.sources.files import file_stream_reader
from rollcall.sources.folders import Folder
from rollcall.vocabulary import PAGES_VISITED

# Submission date column in the raw desktop and mobile tables.
DELIVERY_DATE = "submission_date_s3"

_DESKTOP_ATTRIBUTES = f"""
    active_hours_sum DOUBLE,
    attribution STRUCT<source: STRING, medium: STRING, campaign: STRING, content: STRING>,
    {PAGES_VISITED} BIGINT,
    country STRING, distribution_id STRING, normalized_channel STRING, app_version STRING"""
_DESKTOP_DAILY = f"{DELIVERY_DATE} DATE, client_id STRING, {_DESKTOP_ATTRIBUTES}"
_LOG_ENTRY = (
    "entry_id BIGINT, log_timestamp TIMESTAMP_NTZ, receive_timestamp TIMESTAMP_NTZ"
)
_SERVICE_LOG = f"""{_LOG_ENTRY}, json_payload STRUCT<fields: STRUCT<
    user_id: STRING, country: STRING, event_type: STRING, device_id: STRING, service: STRING>>"""

SCHEMAS = {
    "core_pings": f"""
        ingest_id BIGINT, {DELIVERY_DATE} DATE, client_id STRING,
        metadata STRUCT<
            document_id: STRING, timestamp: TIMESTAMP_NTZ, geo_country: STRING,
            geo_city: STRING, app_build_id: STRING, normalized_channel: STRING>,
        profile_date BIGINT, sessions BIGINT, durations BIGINT, flash_usage BIGINT,
        app_name STRING, os STRING, locale STRING, osversion STRING, device STRING, arch STRING,
        default_search STRING, distribution_id STRING, campaign STRING, campaign_id STRING,
        default_browser BOOLEAN, show_tracker_stats_share BOOLEAN, metadata_app_version STRING,
        bug_1501329_affected BOOLEAN,
        accessibility_services ARRAY<STRING>, experiments ARRAY<STRING>,
        searches STRUCT<key_value: ARRAY<STRUCT<key: STRING, value: BIGINT>>>,
        networks ARRAY<STRING>""",
    "desktop_daily": _DESKTOP_DAILY,
    "desktop_restated": _DESKTOP_DAILY,
    "desktop_state": f"""
        client_id STRING, submission_date DATE, {_DESKTOP_ATTRIBUTES},
        days_since_seen BIGINT, days_since_visited_5_uri BIGINT""",
    "account_auth_events": _SERVICE_LOG,
    "account_content_events": _SERVICE_LOG,
    "account_bounce_events": f"""{_LOG_ENTRY}, json_payload STRUCT<fields: STRUCT<
        user_id: STRING, event_type: STRING, bounce_type: STRING>>""",
    "account_export_events": """
        event_date DATE, event_time TIMESTAMP_NTZ, user_id STRING, event_type STRING,
        country STRING, device_id BINARY""",
    "landing_lines": "line_id BIGINT, file_name STRING, line STRING",
    "passive_event_types": "event_type STRING",
    "deletion_requests": """
        request_id BIGINT, family STRING, subject_id STRING, requested_at TIMESTAMP_NTZ""",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for raw tables, each a ``<table>.parquet`` file or directory under ``folder``."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def read_as_delivered(self, table: str, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read a table with schema merging, for jobs that pass through columns added upstream.

        If the table is partitioned by date, only the partitions in ``days`` are listed or read.
        """
        table_dir = Folder(self.spark, f"{self.folder}/{table}.parquet")
        prefix = f"{DELIVERY_DATE}="
        entries = [] if days == ALL_DAYS else table_dir.names("")
        partition_dates = [
            name.removeprefix(prefix) for name in entries if name.startswith(prefix)
        ]
        if not partition_dates:
            return self.spark.read.parquet(table_dir.path, mergeSchema=True)
        selected_dates = [
            day
            for day in partition_dates
            if days.first.isoformat() <= day <= days.last.isoformat()
        ]
        if not selected_dates:
            return empty_dataframe(self.spark, StructType.fromDDL(SCHEMAS[table]))
        partition_paths = [f"{table_dir.path}/{prefix}{day}" for day in selected_dates]
        return self.spark.read.option("basePath", table_dir.path).parquet(
            *partition_paths, mergeSchema=True
        )

    def relation(self, table: str) -> str:
        """Return a path-based SQL table reference whose files are resolved at query time."""
        return f"parquet.{quote(Folder(self.spark, f'{self.folder}/{table}.parquet').path)}"

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream, starting with its existing files."""
        name = f"{table}.parquet"
        # Streaming a single file requires a glob, but partition discovery requires a directory.
        path = (
            name if Folder(self.spark, self.folder).has_folder(name) else f"{{{name}}}"
        )
        reader = file_stream_reader(self.spark, files_per_batch).schema(SCHEMAS[table])
        return reader.parquet(f"{self.folder}/{path}")
