"""The upsert path: one-day API answers merged into the stored price table.

Each ``day`` answer of an upsert series is one run. A run fails as a whole
when its status is not 200, its body does not parse or has no values, any
value has an unreadable timestamp, or any value of the series' zone has no
usable price. Runs of a series are applied in order of their day, and later
runs win: the merge is written as one deduplication in which the greatest
(day, array position) of a key survives, which equals applying the runs one
after the other.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.functions.columns import wall_clock
from pricegrid.operators import normalize as N
from pricegrid.plans.common import as_date
from pricegrid.plans.load_jobs import PRICES, default_now, price_store, upsert_batch
from pricegrid.schemas import API_RESPONSES, KEY, PRICE_DECIMAL, PRICE_SERIES, PRICE_UNIT, UPSERT
from pricegrid.session import run_folder
from pricegrid.sources import payloads as P
from pricegrid.sources import store as S
from pricegrid.sources import tables as TB


class RunFailed(RuntimeError):
    """A one-day run that cannot be applied; nothing of it is written."""


@dataclass
class DayRuns:
    """Rows of the runs that can be applied and the verdict of every run."""

    rows: DataFrame
    verdicts: DataFrame


def day_runs(responses: DataFrame, catalog: DataFrame) -> DayRuns:
    """Normalise one-day answers and decide which runs can be applied.

    ``verdicts`` has one row per answer with ``ok`` and the first ``failure``.
    ``rows`` holds the own-zone values of the applicable runs with the price
    rounded half away from zero to five decimals.
    """
    meta = ["range_start", "range_end", "requested_at", "http_status"]
    parsed = P.parse_bodies(responses)
    obs = (P.explode_payloads(responses, keep=meta)
           .withColumn("wall_clock", wall_clock("datetime")))
    obs = N.resolve_price(N.with_zone(obs, catalog))
    own = (~F.col("has_geo")) | F.coalesce(F.col("geo_id") == F.col("zone_geo_id"), F.lit(False))
    obs = (obs.withColumn("own_zone", own)
           .withColumn("price_dec", F.col("resolved").try_cast(PRICE_DECIMAL)))
    per_run = (obs.groupBy("response_id")
               .agg(F.count_if(F.col("wall_clock").isNull()).alias("bad_times"),
                    F.count_if(F.col("own_zone") & F.col("price_dec").isNull()).alias("bad_prices")))
    failure = (F.when(F.col("http_status") != 200, F.lit("http_error"))
               .when(F.coalesce(F.size("values"), F.lit(-1)) <= 0, F.lit("no_values"))
               .when(F.col("bad_times") > 0, F.lit("bad_datetime"))
               .when(F.col("bad_prices") > 0, F.lit("null_price")))
    verdicts = (parsed.select("response_id", "series_id", "range_start", "http_status", "values")
                .join(per_run, "response_id", "left")
                .select("response_id", "series_id", "range_start",
                        failure.isNull().alias("ok"), failure.alias("failure")))
    good = verdicts.where("ok").select("response_id")
    rows = (obs.join(good, "response_id", "left_semi").where("own_zone")
            .select("response_id", "series_id", "range_start", "value_index",
                    F.to_date("wall_clock").alias("price_date"),
                    F.hour("wall_clock").alias("price_hour"),
                    F.col("price_dec").alias("price"), F.lit(PRICE_UNIT).alias("unit")))
    return DayRuns(rows, verdicts)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The value of the latest run per key; within a run the later array position."""
    win = F.max_by(F.struct("price", "unit"), F.struct("range_start", "value_index"))
    return (rows.groupBy(*KEY).agg(win.alias("_w"))
            .select(*KEY, F.col("_w.price").alias("price"), F.col("_w.unit").alias("unit")))


def load_day_upsert(spark: SparkSession, tables: str, now=None, out: str | None = None,
                    fail_fast: bool = False, day=None) -> DataFrame:
    """Apply every one-day answer of the upsert series; return the merged price table.

    Steps: write each run's rows as a processed CSV, stage the typed batch
    (replacing the previous stage), write the merged prices and the statistics of
    every touched series and date, and switch to both in one step.
    A failed run writes no prices; the verdict of every run is kept as
    ``run_report`` in the run folder. ``day`` limits the load to one day and
    ``fail_fast=True`` raises on a failed run before anything is written.
    """
    out = out or run_folder(spark, "day_upsert")
    responses = (TB.read_table(spark, tables, API_RESPONSES)
                 .where(F.col("request_kind") == "day"))
    catalog = TB.read_table(spark, tables, PRICE_SERIES)
    series = catalog.where(F.col("write_policy") == UPSERT).select("series_id")
    chosen = P.latest_responses(responses.join(series, "series_id", "left_semi"),
                                ["series_id", "range_start"])
    if day is not None:
        chosen = chosen.where(F.col("range_start") == F.lit(as_date(day)))
    runs = day_runs(chosen, catalog)
    if fail_fast:
        bad = runs.verdicts.where(~F.col("ok")).limit(1).collect()
        if bad:
            raise RunFailed(f"run {bad[0]['series_id']} {bad[0]['range_start']}: "
                            f"{bad[0]['failure']}")
    now = now if now is not None else default_now(spark, tables, API_RESPONSES, "requested_at")
    runs.verdicts.write.mode("overwrite").parquet(os.path.join(out, "run_report"))
    staged = os.path.join(out, "runs")
    runs.rows.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    S.write_prices_csv(rows, os.path.join(out, "processed"), ["series_id", "range_start"])
    batch = latest_per_key(rows)
    (batch.select("series_id", F.date_format("price_date", "yyyy-MM-dd").alias("fecha"),
                  F.col("price_hour").alias("hora"), F.col("price").alias("precio_kwh"),
                  F.col("unit").alias("unidad"))
     .write.mode("overwrite").parquet(os.path.join(out, "staging")))
    store = price_store(spark, os.path.join(out, "store"), tables)
    upsert_batch(store, batch, now)
    return store.read(PRICES).select(*KEY, "price", "unit", "created_at")


def load_one_day(spark: SparkSession, tables: str, day, now=None,
                 out: str | None = None) -> DataFrame:
    """Apply the answers of one day; any failed run raises and leaves the stores as they were."""
    return load_day_upsert(spark, tables, now, out, fail_fast=True, day=day)
