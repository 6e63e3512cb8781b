"""Reading the input tables with explicit schemas.

A table root is a folder holding one Parquet dataset per table, ``{root}/{name}.parquet``
(a single file or a folder of part files). Reads never infer a schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class MarketTables:
    """The five input tables of one landing root, read lazily."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def vendor_bars(self) -> DataFrame:
        return self.table("vendor_bars")

    @property
    def price_store(self) -> DataFrame:
        return self.table("price_store")

    @property
    def watchlist(self) -> DataFrame:
        return self.table("watchlist")

    @property
    def macro_catalog(self) -> DataFrame:
        return self.table("macro_catalog")

    @property
    def macro_payloads(self) -> DataFrame:
        return self.table("macro_payloads")

    def latest_run_date(self):
        """The largest ``ingest_date`` of the landed vendor files: the default as-of date."""
        return self.vendor_bars.agg(F.max("ingest_date")).first()[0]
