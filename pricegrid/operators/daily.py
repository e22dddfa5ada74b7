"""Daily statistics: mean, extremes and the hours of the extremes per day.

Every statistic is an algebraic aggregate grouped by (series, date), so
Spark combines partial results on the map side and a day never waits on
the rest of its series. The hour of an extreme is ``max_by``/``min_by`` over
a (price, hour) struct so ties go to the earliest hour and null prices
never win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.functions.columns import ntz_literal
from pricegrid.schemas import PRICE_DECIMAL

STATS_COLUMNS = ["avg_price", "max_price", "min_price", "peak_hour", "valley_hour"]


def _peak_hour(price, hour):
    return F.max_by(hour, F.when(price.isNotNull(), F.struct(price, -hour)))


def _valley_hour(price, hour):
    return F.min_by(hour, F.when(price.isNotNull(), F.struct(price, hour)))


def daily_stats(prices: DataFrame) -> DataFrame:
    """Per (series_id, price_date): mean, max, min at five decimals and peak/valley hours.

    ``prices`` has ``series_id, price_date, price_hour, price``.
    """
    p, h = F.col("price"), F.col("price_hour")
    return (prices.groupBy("series_id", "price_date")
            .agg(F.round(F.avg(p), 5).cast(PRICE_DECIMAL).alias("avg_price"),
                 F.round(F.max(p), 5).cast(PRICE_DECIMAL).alias("max_price"),
                 F.round(F.min(p), 5).cast(PRICE_DECIMAL).alias("min_price"),
                 _peak_hour(p, h).alias("peak_hour"),
                 _valley_hour(p, h).alias("valley_hour")))


def daily_peak_valley(prices: DataFrame) -> DataFrame:
    """Dearest and cheapest hour per series and day, with their prices.

    Days without any non-null price give no row; ties, including repeated
    rows of one hour, go to the earliest hour.
    """
    p, h = F.col("price"), F.col("price_hour")
    peak = F.max_by(F.struct(h.alias("hour"), p.alias("price")),
                    F.when(p.isNotNull(), F.struct(p, -h)))
    valley = F.min_by(F.struct(h.alias("hour"), p.alias("price")),
                      F.when(p.isNotNull(), F.struct(p, h)))
    return (prices.where(p.isNotNull())
            .groupBy("series_id", "price_date")
            .agg(peak.alias("_peak"), valley.alias("_valley"))
            .select("series_id", "price_date",
                    F.col("_peak.hour").alias("peak_hour"),
                    F.col("_peak.price").alias("peak_price"),
                    F.col("_valley.hour").alias("valley_hour"),
                    F.col("_valley.price").alias("valley_price")))


def refresh_daily_stats(stats: DataFrame, prices: DataFrame, dates: DataFrame,
                        now) -> DataFrame:
    """Recompute statistics of the listed (series, date) pairs and upsert them.

    ``stats``: the stored statistics with ``created_at``. ``dates``: the
    pairs to refresh (``series_id, price_date``), or only ``price_date`` to
    refresh every series on those dates. Pairs without prices, and all other
    pairs, keep their stored row. A refreshed row keeps its stored
    ``created_at``; an added row gets ``now``.
    """
    on = [c for c in ("series_id", "price_date") if c in dates.columns]
    touched = prices.join(dates.select(*on).distinct(), on, "left_semi")
    fresh = daily_stats(touched)
    return merge_stats(stats, fresh, now)


def merge_stats(stats: DataFrame, fresh: DataFrame, now) -> DataFrame:
    """Upsert fresh statistics rows into stored ones by (series_id, price_date)."""
    key = ["series_id", "price_date"]
    s = stats.select(*key, *[F.col(c).alias(f"_s_{c}") for c in STATS_COLUMNS],
                     F.col("created_at").alias("_s_created"), F.lit(True).alias("_in_store"))
    f = fresh.select(*key, *[F.col(c).alias(f"_f_{c}") for c in STATS_COLUMNS],
                     F.lit(True).alias("_in_fresh"))
    m = s.join(f, key, "full_outer")
    in_fresh = F.coalesce(F.col("_in_fresh"), F.lit(False))
    in_store = F.coalesce(F.col("_in_store"), F.lit(False))
    cols = [F.when(in_fresh, F.col(f"_f_{c}")).otherwise(F.col(f"_s_{c}")).alias(c)
            for c in STATS_COLUMNS]
    created = F.when(in_store, F.col("_s_created")).otherwise(
        ntz_literal(now))
    return m.select(*key, *cols, created.alias("created_at"))


def rebuild_daily_stats(stats: DataFrame, prices: DataFrame, now) -> DataFrame:
    """Statistics of every (series, date) with prices; stored created_at kept.

    Dates that have statistics but no prices are dropped. Equal to
    refreshing every date incrementally.
    """
    key = ["series_id", "price_date"]
    fresh = daily_stats(prices)
    created = stats.select(*key, F.col("created_at").alias("_s_created"),
                           F.lit(True).alias("_in_store"))
    m = fresh.join(created, key, "left")
    c = F.when(F.col("_in_store"), F.col("_s_created")).otherwise(
        ntz_literal(now))
    return m.select(*key, *STATS_COLUMNS, c.alias("created_at"))


def stale_daily_stats(stats: DataFrame, prices: DataFrame) -> DataFrame:
    """(series, date) pairs where stored statistics differ from a recomputation.

    status: 'changed' (both exist, a value differs), 'missing' (only fresh),
    'orphan' (only stored). Agreeing pairs are left out.
    """
    key = ["series_id", "price_date"]
    fresh = daily_stats(prices)
    s = stats.select(*key, *[F.col(c).alias(f"_s_{c}") for c in STATS_COLUMNS],
                     F.lit(True).alias("_in_store"))
    f = fresh.select(*key, *[F.col(c).alias(f"_f_{c}") for c in STATS_COLUMNS],
                     F.lit(True).alias("_in_fresh"))
    m = s.join(f, key, "full_outer")
    differs = None
    for c in STATS_COLUMNS:
        d = ~F.col(f"_s_{c}").eqNullSafe(F.col(f"_f_{c}"))
        differs = d if differs is None else (differs | d)
    status = (F.when(F.col("_in_store").isNull(), F.lit("missing"))
              .when(F.col("_in_fresh").isNull(), F.lit("orphan"))
              .when(differs, F.lit("changed")))
    return (m.select(*key, status.alias("status"),
                     F.col("_s_avg_price").alias("stored_avg"),
                     F.col("_f_avg_price").alias("fresh_avg"))
            .where(F.col("status").isNotNull()))
