"""How stored values changed over time: restated closes and versions of macro observations.

The upserts keep only the latest value of a key; these read every delivery instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import bar_date, nan_to_null
from tidemark.operators.merge import PRICE_KEY


def price_revisions(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Keys of the raw price table whose close was restated after its first delivery.

    A key's sources are its stored row, then every landed file holding it, by ``batch_id``;
    the last row of a file counts, and a file landed twice is one source. A revision is a
    source whose unrounded close differs from the one before (null differs from a value).
    A file's rows collapse to one per key before they are shuffled, so an intraday ticker
    is no heavier than others.
    """
    landed = (
        bars.select(bar_date("bar_time").alias("date"), "ticker", "batch_id", "row_no", nan_to_null("close").alias("close"), "ingest_date")
        .where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
        .groupBy(*PRICE_KEY, "batch_id")
        .agg(F.max_by("close", "row_no").alias("close"), F.max("ingest_date").alias("ingest_date"))
    )
    first = stored.where(F.col("date").isNotNull() & F.col("ticker").isNotNull()).select(
        *PRICE_KEY, F.lit(-1).cast("long").alias("batch_id"), nan_to_null("close").alias("close"), F.lit(None).cast("date").alias("ingest_date")
    )
    by_arrival = Window.partitionBy(*PRICE_KEY).orderBy("batch_id")
    changed = (F.row_number().over(by_arrival) > 1) & ~F.col("close").eqNullSafe(F.lag("close").over(by_arrival))
    return (
        first.unionByName(landed)
        .withColumn("revised_by", F.when(changed, F.col("batch_id")))
        .groupBy(*PRICE_KEY)
        .agg(
            F.count(F.lit(1)).alias("sources"),
            F.count("revised_by").alias("revisions"),
            F.min_by("close", "batch_id").alias("first_close"),
            F.max_by("close", "batch_id").alias("last_close"),
            F.max_by("ingest_date", "revised_by").alias("last_revised_on"),
        )
        .where(F.col("revisions") > 0)
    )


def macro_vintages(observations: DataFrame) -> DataFrame:
    """Every version of every macro observation, with the time from and until it was known.

    ``observations`` are those of accepted fetches. A version is an unbroken run of fetches
    giving the same value; a fetch without the date does not break it, and a value that comes
    back is a new version. All steps share one shuffle and one sort on series and date.
    """
    one_date = Window.partitionBy("series_id", "date")
    by_arrival = one_date.orderBy("fetch_id", "position")
    by_fetch = one_date.orderBy("fetch_id")
    next_fetch = F.lead("fetch_id").over(by_arrival)
    per_fetch = (
        observations.where(F.col("date").isNotNull())
        .select("series_id", "date", "fetch_id", "position", "value", "extracted_at")
        .withColumn("_next", next_fetch)
        .where(F.col("_next").isNull() | (F.col("_next") != F.col("fetch_id")))
    )
    same = (F.row_number().over(by_fetch) > 1) & F.col("value").eqNullSafe(F.lag("value").over(by_fetch))
    return per_fetch.withColumn("_same", same).where(~F.col("_same")).select(
        "series_id",
        "date",
        F.row_number().over(by_fetch).alias("version"),
        "value",
        F.col("extracted_at").alias("known_from"),
        F.lead("extracted_at").over(by_fetch).alias("known_until"),
    )
