"""Named SQL views. Views defined over paths return the latest data at query time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.tables import GENERATED_TIME, Table


def define_view(
    spark: SparkSession, name: str, query: str, lasting: bool = False
) -> None:
    """Create or replace a temp view, or a permanent view in the current database if ``lasting``."""
    spark.sql(
        f"CREATE OR REPLACE {'' if lasting else 'TEMPORARY'} VIEW {name} AS {query}"
    )
    if lasting:
        spark.catalog.dropTempView(name)


@dataclass(frozen=True)
class View:
    """A named query over an aggregate, referenced in the SQL by the ``{source}`` placeholder."""

    name: str
    query: str

    def over(self, table: Table) -> str:
        """Return SQL that runs the query against the table's latest snapshot at query time."""
        source = f"(SELECT * EXCEPT ({GENERATED_TIME}) FROM ({table.live_query()}))"
        return self.query.format(source=source)

    def serve(self, df: DataFrame, source_table: Table | None = None) -> DataFrame:
        """Return the query result for ``df`` and register a view over ``source_table`` or ``df``."""
        result_df = df.sparkSession.sql(self.query, source=df)
        if source_table:
            define_view(df.sparkSession, self.name, self.over(source_table))
        else:
            result_df.createOrReplaceTempView(self.name)
        return result_df
