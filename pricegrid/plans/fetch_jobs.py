"""Fetching price ranges and days, answered from the recorded traffic with the API.

``api_request_log`` holds every request that was sent with its answer. The same
runs work against the API itself with
:func:`pricegrid.sources.fetch_runs.api_sender`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.plans.common import as_date
from pricegrid.plans.history_jobs import plan_ranges
from pricegrid.schemas import API_REQUEST_LOG, PRICE_SERIES
from pricegrid.session import run_folder
from pricegrid.sources import fetch as FT
from pricegrid.sources import tables as TB
from pricegrid.sources.fetch_runs import FetchRun, recorded_sender


def _last_day(log: DataFrame, column: str) -> date:
    return log.agg(F.max(F.to_date(F.substring(column, 1, 10))).alias("day")).first()["day"]


def fetch_ranges(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """The first good answer to each planned range of each insert-only series.

    The ranges are those of the backfill up to ``as_of``, by default the last day
    that was ever asked for. Returns series_id, range_start, range_end,
    requested_at, http_status, body and attempts (requests sent up to the
    answer). A range that never got a good answer has no row.
    """
    log = TB.read_table(spark, tables, API_REQUEST_LOG)
    as_of = as_date(as_of) or _last_day(log.where("end_date not like '%T00:00:00'"), "end_date")
    requests = FT.range_requests(plan_ranges(spark, tables, as_of),
                                 TB.read_table(spark, tables, PRICE_SERIES))
    run = FetchRun(spark, run_folder(spark, "fetched-ranges"))
    run.start(requests, recorded_sender(log), at_once=None)
    return run.good_answers()


def fetch_days(spark: SparkSession, tables: str, first=None, last=None, attempts: int = 4,
               starts: int = 2) -> DataFrame:
    """State of the daily fetch of each indicator, for all its zones at once.

    Every day from ``first`` to ``last`` (by default those that single days were
    asked for) is requested from midnight to the next midnight, at most
    ``attempts`` times in a start. A start fails if a day is left without a good
    answer; the next one, up to ``starts``, sends the failed days only. Returns indicator_id, day,
    state (``loaded`` or ``failed``), starts, attempts, and requested_at,
    http_status and body of the last answer. A day whose request was never
    recorded has failed without an attempt.
    """
    log = TB.read_table(spark, tables, API_REQUEST_LOG)
    single = log.where("geo_id is null")
    first = as_date(first) or single.agg(F.min(F.to_date(F.substring("start_date", 1, 10)))).first()[0]
    last = as_date(last) or _last_day(single, "start_date")
    indicators = (TB.read_table(spark, tables, PRICE_SERIES)
                  .select(F.col("indicator_id").cast("string").alias("series_id"), "indicator_id")
                  .distinct())
    days = indicators.select("series_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    requests = FT.day_requests(days, indicators)
    run = FetchRun(spark, run_folder(spark, "fetched-days"))
    for _ in range(starts):
        try:
            run.start_strict(requests, recorded_sender(log, attempts), at_once=None)
            break
        except FT.FetchFailed:
            continue
    answers = run.answers().groupBy("series_id", "range_start").agg(
        F.count("*").cast("int").alias("starts"), F.sum("attempts").cast("int").alias("attempts"),
        F.max(F.struct("requested_at", "http_status", "good", "body")).alias("last"))
    return (requests.join(answers, ["series_id", "range_start"], "left")
            .select("indicator_id", F.col("range_start").alias("day"),
                    F.when(F.col("last.good"), "loaded").otherwise("failed").alias("state"),
                    *(F.coalesce(c, F.lit(0)).alias(c) for c in ("starts", "attempts")),
                    "last.requested_at", "last.http_status", "last.body"))
