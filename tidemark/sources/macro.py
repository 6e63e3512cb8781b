"""Macro series from raw provider responses.

Each fetch is one JSON response holding a series' full history up to its run date.
A fetch is accepted or rejected whole, first failing reason wins:

* ``unknown_series``: its ``series_id`` is not exactly a catalog series (case matters);
* ``no_observations``: the body has no ``observations`` list (error responses);
* ``empty_observations``: the list is empty;
* ``invalid_value``: a value other than the missing marker ``"."`` is not a plain
  decimal number.

An accepted fetch yields one row per observation whose value is not ``"."`` (a fetch
of nothing but ``"."`` is accepted with no rows). The verdict is computed on the fetch
row itself with higher-order array functions, so gating needs no shuffle; only the
removal of repeated fetch rows shuffles, and it combines map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.workspace import stored
from tidemark.sources.landing import current_rows, replace_run_dates
from tidemark.functions.columns import DECIMAL_TEXT_PATTERN, MISSING_VALUE_MARKER
from tidemark.schemas import MACRO_RESPONSE

UNKNOWN_SERIES = "unknown_series"
NO_OBSERVATIONS = "no_observations"
EMPTY_OBSERVATIONS = "empty_observations"
INVALID_VALUE = "invalid_value"

DEFAULT_OBSERVATION_START = dt.date(2020, 1, 1)

LANDED_OBSERVATIONS = (
    "fetch_id long, position int, run_date date, date date, series_id string, metric_name string, value double, "
    "extracted_at timestamp_ntz"
)
FAILED_RUN_DATES = "run_date date, fetch_count long, reasons array<string>"
OBSERVATION_COLUMNS = ["fetch_id", "date", "series_id", "metric_name", "value", "extracted_at"]


class MacroFetchError(RuntimeError):
    """No usable fetch for a requested series or run date."""


def parse_fetches(payloads: DataFrame, catalog: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per fetch with its observations array, catalog name and verdict.

    Columns: fetch_id, series_id, run_date, fetched_at, metric_name, observations,
    reason (null when accepted), accepted. With ``distinct`` repeated fetch rows are
    dropped first (a shuffle of the payload text, combined map-side); consumers that
    merge on a key with the fetch's sequence can skip that, since copies carry the same
    sequence and values.
    """
    fetches = payloads.dropDuplicates(["fetch_id"]) if distinct else payloads
    names = catalog.select(F.col("series_id").alias("_catalog_id"), "metric_name")
    parsed = fetches.join(names, fetches["series_id"] == names["_catalog_id"], "left").select(
        "fetch_id",
        "series_id",
        "run_date",
        "fetched_at",
        "metric_name",
        F.col("_catalog_id").isNotNull().alias("_known"),
        # A generator is evaluated once; a plain column would be parsed again by each filter on it.
        F.explode(F.array(F.from_json("payload", MACRO_RESPONSE).getField("observations"))).alias("observations"),
    )
    bad_value = F.exists(
        "observations",
        lambda o: (o["value"].isNull() | (o["value"] != MISSING_VALUE_MARKER))
        & ~F.coalesce(o["value"].rlike(DECIMAL_TEXT_PATTERN), F.lit(False)),
    )
    reason = (
        F.when(~F.col("_known"), F.lit(UNKNOWN_SERIES))
        .when(F.col("observations").isNull(), F.lit(NO_OBSERVATIONS))
        .when(F.size("observations") == 0, F.lit(EMPTY_OBSERVATIONS))
        .when(bad_value, F.lit(INVALID_VALUE))
    )
    return parsed.withColumn("reason", reason).select(
        "fetch_id",
        "series_id",
        "run_date",
        "fetched_at",
        "metric_name",
        "observations",
        "reason",
        F.col("reason").isNull().alias("accepted"),
    )


def fetch_observations(fetches: DataFrame) -> DataFrame:
    """Observations of accepted fetches, with their position in the payload.

    Columns: fetch_id, position, run_date, date, series_id, metric_name, value,
    extracted_at (the fetch time).
    """
    exploded = fetches.where("accepted").select(
        "fetch_id",
        "run_date",
        "series_id",
        "metric_name",
        "fetched_at",
        F.posexplode("observations").alias("position", "obs"),
    )
    return exploded.where(F.col("obs.value") != MISSING_VALUE_MARKER).select(
        "fetch_id",
        "position",
        "run_date",
        F.col("obs.date").try_cast("date").alias("date"),
        "series_id",
        "metric_name",
        F.col("obs.value").try_cast("double").alias("value"),
        F.col("fetched_at").alias("extracted_at"),
    )


def macro_bundle(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """All accepted observations of all fetches, in the landing layout."""
    return fetch_observations(parse_fetches(payloads, catalog)).select(*OBSERVATION_COLUMNS)


def rejected_fetches(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rejected fetches with their reason: fetch_id, series_id, run_date, reason."""
    return (
        parse_fetches(payloads, catalog)
        .where(~F.col("accepted"))
        .select("fetch_id", "series_id", "run_date", "reason")
    )


def failed_run_dates(fetches: DataFrame) -> DataFrame:
    """Run dates on which every fetch was rejected: run_date, fetch_count, reasons."""
    return (
        fetches.groupBy("run_date")
        .agg(
            F.count_if("accepted").alias("accepted_fetches"),
            F.count(F.lit(1)).alias("fetch_count"),
            F.array_sort(F.collect_set("reason")).alias("reasons"),
        )
        .where(F.col("accepted_fetches") == 0)
        .select("run_date", "fetch_count", "reasons")
    )


def land_macro_payloads(
    payloads: DataFrame,
    catalog: DataFrame,
    landing_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Quarantine rejected fetches and land accepted observations by run date.

    Payloads are parsed once and kept with the other files of the job. All run dates in
    ``payloads`` are replaced, in the landing and in the quarantine. A run date whose fetches
    are all rejected fails: it lands nothing and is recorded under
    ``{quarantine_path}/failed_run_dates``; with ``strict`` the job raises ``MacroFetchError``
    naming those dates before landing anything. Returns the failed run dates.
    """
    fetches = stored(parse_fetches(payloads, catalog), "macro-fetches")
    failed = failed_run_dates(fetches)
    if strict:
        dates = sorted(r["run_date"] for r in failed.collect())
        if dates:
            raise MacroFetchError(
                "every macro fetch was rejected on run date(s): " + ", ".join(map(str, dates))
            )
    landed = fetch_observations(fetches)
    if landed.isEmpty():
        raise MacroFetchError("refusing to land an empty macro bundle")
    rejected = fetches.where(~F.col("accepted")).select("fetch_id", "series_id", "reason", "run_date")
    replace_run_dates(rejected, fetches, f"{quarantine_path}/fetches", "run_date")
    replace_run_dates(failed, fetches, f"{quarantine_path}/failed_run_dates", "run_date")
    replace_run_dates(landed.hint("rebalance", "run_date"), fetches, landing_path, "run_date")
    return failed


def read_landed_macro(spark, path: str) -> DataFrame:
    """Landed observations of each run date's latest load."""
    return current_rows(spark, path, LANDED_OBSERVATIONS, "run_date")


def read_failed_run_dates(spark, quarantine_path: str) -> DataFrame:
    """Run dates on record as failed: run_date, fetch_count, reasons."""
    found = current_rows(spark, f"{quarantine_path}/failed_run_dates", FAILED_RUN_DATES, "run_date")
    return found.select("run_date", "fetch_count", "reasons")


def latest_accepted_fetch(fetches: DataFrame, series_id: str) -> DataFrame:
    """The accepted fetch of ``series_id`` with the largest fetch_id (one row or none)."""
    accepted = fetches.where((F.col("series_id") == series_id) & F.col("accepted"))
    latest = accepted.agg(F.max("fetch_id").alias("fetch_id"))
    return accepted.join(latest, "fetch_id", "left_semi")


def macro_series(
    payloads: DataFrame,
    catalog: DataFrame,
    series_id: str,
    observation_start: dt.date | str | None = DEFAULT_OBSERVATION_START,
    observation_end: dt.date | str | None = None,
) -> DataFrame:
    """Observations of one series from its latest accepted fetch, within inclusive bounds.

    Raises ``MacroFetchError`` when the series has no accepted fetch.
    """
    fetches = parse_fetches(payloads.where(F.col("series_id") == series_id), catalog)
    latest = latest_accepted_fetch(fetches, series_id)
    if latest.isEmpty():
        raise MacroFetchError(f"no accepted fetch for series {series_id!r}")
    obs = fetch_observations(latest)
    if observation_start is not None:
        obs = obs.where(F.col("date") >= F.lit(observation_start).cast("date"))
    if observation_end is not None:
        obs = obs.where(F.col("date") <= F.lit(observation_end).cast("date"))
    return obs.select("date", "value", "series_id", "extracted_at")
