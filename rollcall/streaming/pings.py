"""Streaming jobs over mobile pings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollcall.days import DATE_COLUMN
from rollcall.plans.mobile import (
    CLIENT_DAY_KEY,
    COUNTERS,
    DOCUMENT_KEY,
    PING_ORDER,
    client_days,
    get_client_pings,
    flatten_pings,
)
from rollcall.sources.inputs import DELIVERY_DATE
from rollcall.streaming.jobs import (
    ChangeLog,
    KeyedRefresh,
    StreamJob,
    append_unseen,
    is_batch_committed,
)


class DistinctDocuments(StreamJob):
    """Maintain one row per document, with its first delivery and total delivery count.

    A document can be redelivered on any date. To avoid scanning the full history, each batch is
    partitioned by delivery date, and documents are aggregated across dates on read. Duplicate pings
    share a date and are dropped within that partition, so the job holds no in-memory state.
    """

    name = "distinct_documents"
    keys = ("document_id", "client_id")

    @property
    def documents(self) -> ChangeLog:
        return ChangeLog(self.table("documents"), self._per_day)

    def source(self) -> DataFrame:
        pings = flatten_pings(self.stream("core_pings")).dropna(subset=self.keys)
        return pings.selectExpr(*self.keys, "ingest_id", DATE_COLUMN, "durations")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.documents.table, batch_id):
            return
        pings = append_unseen(
            self.table("pings"), batch_df, ["ingest_id"], batch_id
        ).selectExpr(
            *self.keys,
            DATE_COLUMN,
            f"struct(ingest_id, {DATE_COLUMN}, durations) AS first",
            "1L AS deliveries",
        )
        self.documents.add(self._per_day(pings), batch_id)

    def result(self) -> DataFrame:
        by_document = self.documents.read().groupBy(*self.keys)
        return by_document.agg(
            *self._deliveries(), expr("count(*) AS delivery_days")
        ).selectExpr(
            "client_id",
            "document_id",
            "first.ingest_id",
            f"first.{DATE_COLUMN} AS {DELIVERY_DATE}",
            "first.durations",
            "deliveries",
            "delivery_days",
        )

    def _per_day(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys, DATE_COLUMN).agg(*self._deliveries())

    @staticmethod
    def _deliveries() -> list[Column]:
        return [expr("min(first) AS first"), expr("sum(deliveries) AS deliveries")]


class ClientDays(KeyedRefresh):
    """Maintain mobile client-days that match the batch job's output for the pings so far."""

    name = "mobile_client_days"
    keys = CLIENT_DAY_KEY
    fields = ("app_name", "os", "country")

    def source(self) -> DataFrame:
        return get_client_pings(self.stream("core_pings")).selectExpr(
            *CLIENT_DAY_KEY,
            *DOCUMENT_KEY,
            *PING_ORDER,
            "profile_date",
            *COUNTERS,
            *self.fields,
        )

    def summarise(self, facts: DataFrame) -> DataFrame:
        return client_days(facts, self.fields).drop("profile_date", "flash_usage")


class ClonedIdAlerts(KeyedRefresh):
    """Flag client IDs that report more device models in a day than a single installation could."""

    name = "cloned_id_alerts"
    keys = CLIENT_DAY_KEY
    min_devices = 3

    def source(self) -> DataFrame:
        pings = flatten_pings(self.stream("core_pings")).filter("client_id IS NOT NULL")
        return pings.selectExpr(*CLIENT_DAY_KEY, "ingest_id", "device")

    def summarise(self, facts: DataFrame) -> DataFrame:
        return (
            facts.groupBy(*self.keys)
            .agg(
                expr("count(DISTINCT device) AS devices"),
                expr("count(DISTINCT ingest_id) AS pings"),
            )
            .filter(f"devices >= {self.min_devices}")
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .selectExpr(
                f"{DATE_COLUMN} AS {DELIVERY_DATE}", f"* EXCEPT ({DATE_COLUMN})"
            )
        )


def stream_ping_dedup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate pings by normalized ID as they arrive, including across dates."""
    return DistinctDocuments(spark, source_dir, warehouse_dir).catch_up()


def stream_mobile_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update mobile client-days, with resent documents replacing earlier versions."""
    return ClientDays(spark, source_dir, warehouse_dir).catch_up()


def stream_cloned_id_alerts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag a client ID as soon as it has reported from three device models in a day."""
    return ClonedIdAlerts(spark, source_dir, warehouse_dir).catch_up()
