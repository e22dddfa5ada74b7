"""Period analytics of the price-risk report, for every series at once.

Inputs are hourly rows ``series_id, price_date, price_hour, price`` with
NaN prices already read as null. Means, extremes and standard deviations
skip null prices; row counts include them. Every figure is grouped by
``series_id`` first. Fixed-size families (the three tariff bands, the seven
weekdays, the five percentiles) are computed as conditional aggregates in a
single grouped pass and unpacked with ``inline`` afterwards, so there is one
shuffle per figure and no join against a list of series.

Where a mean is ranked (dearest band, dearest hour) it is computed on an
exact decimal sum, so ties are recognised exactly and resolved by the
documented rule instead of by floating-point noise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.functions.columns import hour_timestamp, pct_change, weekday_number
from pricegrid.operators.positions import weighted_positions
from pricegrid.schemas import (
    Band,
    DEFAULT_BANDS,
    DEFAULT_HISTOGRAM_BINS,
    DEFAULT_THRESHOLD,
    DEFAULT_TIME_ZONE,
    PERCENTILES,
    WEEKDAYS_ES,
)

# Exact type used where means are compared; wide enough for any stored price.
EXACT = "decimal(30,10)"


@dataclass(frozen=True)
class Period:
    """An inclusive date period; ``start == end`` is a single day."""

    start: date
    end: date

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def previous(self, equal_length: bool = False) -> "Period":
        """The period before this one.

        By default it runs from ``start - (end - start)`` to ``start - 1 day``:
        one day shorter than the current period and empty for a single day.
        ``equal_length=True`` gives a period of the same length instead.
        """
        span = (self.end - self.start).days + (1 if equal_length else 0)
        return Period(self.start - timedelta(days=span), self.start - timedelta(days=1))

    def contains(self, col: Column) -> Column:
        return col.between(F.lit(self.start), F.lit(self.end))


def in_period(prices: DataFrame, period: Period) -> DataFrame:
    """Rows of the period, both ends included."""
    return prices.where(period.contains(F.col("price_date")))


def high_price_rows(prices: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows priced strictly above the threshold; null prices never qualify."""
    return prices.where(F.col("price") > F.lit(float(threshold)))


def daily_average(prices: DataFrame) -> DataFrame:
    """Unrounded mean price per series and day."""
    return (prices.groupBy("series_id", "price_date")
            .agg(F.avg("price").alias("avg_price")))


def price_evolution(prices: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Hourly rows with their daily mean, the threshold and the period's first and last time.

    The daily mean and the per-series time bounds are small aggregates
    joined back on their keys.
    """
    rows = prices.withColumn("ts", hour_timestamp("price_date", "price_hour"))
    daily = daily_average(prices).withColumnRenamed("avg_price", "daily_avg")
    bounds = (rows.groupBy("series_id")
              .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return (rows.join(daily, ["series_id", "price_date"], "left")
            .join(bounds, "series_id", "left")
            .select("series_id", "ts", "price", "daily_avg",
                    F.lit(float(threshold)).alias("threshold"), "first_ts", "last_ts"))


def period_kpis(prices: DataFrame) -> DataFrame:
    """Mean, max, min and sample standard deviation per series, with row counts."""
    p = F.col("price")
    return (prices.groupBy("series_id")
            .agg(F.avg(p).alias("avg_price"), F.max(p).alias("max_price"),
                 F.min(p).alias("min_price"), F.stddev_samp(p).alias("std_price"),
                 F.count(F.lit(1)).alias("row_count"), F.count(p).alias("priced_rows")))


def threshold_exceedance(prices: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Hours strictly above the threshold and their share of all rows."""
    high = F.count_if(F.col("price") > F.lit(float(threshold)))
    total = F.count(F.lit(1))
    return (prices.groupBy("series_id")
            .agg(high.alias("high_hours"), total.alias("total_rows"))
            .withColumn("high_pct",
                        F.lit(100.0) * F.col("high_hours") / F.col("total_rows")))


def volatility(prices: DataFrame) -> DataFrame:
    """Coefficient of variation in percent: sample std / mean * 100."""
    p = F.col("price")
    return (prices.groupBy("series_id")
            .agg(F.try_divide(F.stddev_samp(p), F.avg(p)).alias("_cv"))
            .select("series_id", (F.col("_cv") * F.lit(100.0)).alias("volatility_pct")))


# Tariff bands ---------------------------------------------------------------

def band_of(hour: Column, bands=DEFAULT_BANDS) -> tuple[Column, Column]:
    """Band label and order of an hour (a CASE expression; no join needed)."""
    label = order = None
    for b in bands:
        cond = hour.between(b.start_hour, b.end_hour)
        label = F.when(cond, F.lit(b.label)) if label is None else label.when(cond, F.lit(b.label))
        order = F.when(cond, F.lit(b.order)) if order is None else order.when(cond, F.lit(b.order))
    return label, order


def assign_bands(prices: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Label each row with its tariff band; hours outside every band get null."""
    label, order = band_of(F.col("price_hour"), bands)
    return prices.withColumn("band", label).withColumn("band_order", order.cast("int"))


def _band_struct(b: Band, threshold: float, mask: Column | None = None) -> Column:
    in_band = F.col("price_hour").between(b.start_hour, b.end_hour)
    if mask is not None:
        in_band = in_band & mask
    p = F.when(in_band, F.col("price"))
    return F.struct(
        F.lit(b.label).alias("band"),
        F.lit(b.order).alias("band_order"),
        F.avg(p).alias("avg_price"),
        F.max(p).alias("max_price"),
        F.min(p).alias("min_price"),
        F.stddev_samp(p).alias("std_price"),
        F.count_if(in_band & (F.col("price") > F.lit(float(threshold)))).alias("high_hours"),
        F.count_if(in_band).alias("total_hours"),
        F.avg(p.cast(EXACT)).alias("exact_avg"),
    )


def band_aggregates(prices: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    bands=DEFAULT_BANDS) -> DataFrame:
    """One row per series with an array of per-band statistics structs."""
    return (prices.groupBy("series_id")
            .agg(F.array(*[_band_struct(b, threshold) for b in bands]).alias("bands")))


def band_stats(prices: DataFrame, threshold: float = DEFAULT_THRESHOLD,
               bands=DEFAULT_BANDS) -> DataFrame:
    """Per series and band: statistics, high hours, total hours and high share.

    Every band gets a row, an empty one with zero counts and null statistics.
    """
    return (band_aggregates(prices, threshold, bands)
            .select("series_id", F.inline("bands"))
            .select("series_id", "band", "band_order", "avg_price", "max_price",
                    "min_price", "std_price", "high_hours", "total_hours",
                    F.try_divide(F.lit(100.0) * F.col("high_hours"),
                                 F.col("total_hours")).alias("high_pct")))


def _priced_bands(bands_col: Column) -> Column:
    return F.filter(bands_col, lambda b: b["exact_avg"].isNotNull())


def extreme_band_columns(bands_col: Column) -> dict[str, Column]:
    """Dearest and cheapest band of an array of band statistics structs.

    Means are compared exactly; a tie goes to the lower band order.
    """
    priced = _priced_bands(bands_col)
    dear_key = F.transform(priced, lambda b: F.struct(
        b["exact_avg"].alias("k"), (-b["band_order"]).alias("o"), b["band"].alias("band"),
        b["avg_price"].alias("avg")))
    cheap_key = F.transform(priced, lambda b: F.struct(
        b["exact_avg"].alias("k"), b["band_order"].alias("o"), b["band"].alias("band"),
        b["avg_price"].alias("avg")))
    dear, cheap = F.array_max(dear_key), F.array_min(cheap_key)
    return {"dearest_band": dear["band"], "dearest_avg": dear["avg"],
            "cheapest_band": cheap["band"], "cheapest_avg": cheap["avg"]}


def extremes_of_bands(agg: DataFrame) -> DataFrame:
    """Dearest and cheapest band from :func:`band_aggregates`."""
    cols = extreme_band_columns(F.col("bands"))
    return agg.select("series_id", *[c.alias(n) for n, c in cols.items()])


def extreme_bands(prices: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Dearest and cheapest tariff band per series with at least one price."""
    ext = extremes_of_bands(band_aggregates(prices, DEFAULT_THRESHOLD, bands))
    return (ext.where(F.col("dearest_band").isNotNull())
            .select("series_id", "dearest_band", "dearest_avg", "cheapest_band", "cheapest_avg"))


def spread_of_bands(agg: DataFrame) -> DataFrame:
    """Highest and lowest band mean and their percent gap, from band aggregates."""
    ext = extremes_of_bands(agg)
    return ext.select(
        "series_id",
        F.col("dearest_avg").alias("max_band_avg"),
        F.col("cheapest_avg").alias("min_band_avg"),
        pct_change("dearest_avg", "cheapest_avg").alias("spread_pct"),
        "dearest_band", "cheapest_band")


def band_spread(prices: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Percent gap between the dearest and cheapest band mean per series."""
    return (spread_of_bands(band_aggregates(prices, DEFAULT_THRESHOLD, bands))
            .select("series_id", "max_band_avg", "min_band_avg", "spread_pct"))


def band_hourly_profile(prices: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Mean price per hour of day within each band."""
    return (assign_bands(hourly_profile(prices), bands)
            .select("series_id", "band", "price_hour", "avg_price"))


# Hour-of-day and weekday profiles ------------------------------------------

def hourly_profile(prices: DataFrame) -> DataFrame:
    """Mean price per series and hour of day, over all days of the period."""
    return (prices.groupBy("series_id", "price_hour")
            .agg(F.avg("price").alias("avg_price")))


def extreme_hours(prices: DataFrame) -> DataFrame:
    """Hours with the highest and lowest mean price; the earliest hour wins a tie."""
    hourly = (prices.groupBy("series_id", "price_hour")
              .agg(F.avg("price").alias("avg_price"),
                   F.avg(F.col("price").cast(EXACT)).alias("_exact")))
    h = F.col("price_hour")
    item = F.struct(h.alias("hour"), F.col("avg_price").alias("avg"))
    priced = F.col("_exact").isNotNull()
    return (hourly.groupBy("series_id")
            .agg(F.max_by(item, F.when(priced, F.struct(F.col("_exact"), -h))).alias("_max"),
                 F.min_by(item, F.when(priced, F.struct(F.col("_exact"), h))).alias("_min"))
            .where(F.col("_max").isNotNull())
            .select("series_id", F.col("_max.hour").alias("max_hour"),
                    F.col("_max.avg").alias("max_avg"), F.col("_min.hour").alias("min_hour"),
                    F.col("_min.avg").alias("min_avg")))


def weekday_stats(prices: DataFrame) -> DataFrame:
    """Mean and sample std per weekday, Monday first, all seven days per series."""
    wd = weekday_number("price_date")
    days = []
    for i, name in enumerate(WEEKDAYS_ES):
        p = F.when(wd == i, F.col("price"))
        days.append(F.struct(F.lit(i).alias("weekday"), F.lit(name).alias("weekday_es"),
                             F.avg(p).alias("avg_price"), F.stddev_samp(p).alias("std_price")))
    return (prices.groupBy("series_id").agg(F.array(*days).alias("_days"))
            .select("series_id", F.inline("_days")))


# Distribution ---------------------------------------------------------------

def _percentile_rows(values: Column) -> Column:
    return F.array(*[
        F.struct(F.lit(p).alias("percentile"), F.lit(label).alias("label"),
                 F.element_at(values, i + 1).alias("value"))
        for i, (p, label) in enumerate(PERCENTILES)])


def price_counts(prices: DataFrame) -> DataFrame:
    """Hours per series and distinct price: all that percentiles and histogram need."""
    return (prices.where(F.col("price").isNotNull())
            .groupBy("series_id", "price").agg(F.count(F.lit(1)).alias("hours")))


def price_percentiles(prices: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Exact, linearly interpolated P10, P25, P50, P75 and P90 per series.

    For n prices sorted x0..x(n-1) and r = (n - 1) * p / 100 the value is
    x(floor r) + (r - floor r) * (x(ceil r) - x(floor r)). Each distinct price
    gets the number of prices below it, slice by slice, and the two ranks
    around each target are found by a join against ten target ranks per
    series, so no task holds a series. ``counts`` may pass on the result of
    :func:`price_counts`.
    """
    if counts is None:
        counts = price_counts(prices)
    ranked = weighted_positions(counts, ["series_id"], ["price"], "hours", "_below")
    totals = prices.groupBy("series_id").agg(F.count("price").alias("_n"))
    targets = totals.select("series_id", "_n", F.inline(F.array(*[
        F.struct(F.lit(p).alias("percentile"), F.lit(label).alias("label"),
                 ((F.col("_n") - 1) * F.lit(p / 100.0)).alias("_r"))
        for p, label in PERCENTILES])))
    ranks = targets.where(F.col("_n") > 0).select(
        "series_id", "percentile", F.inline(F.array(
            F.struct(F.lit(0).alias("_side"), F.floor("_r").alias("_k")),
            F.struct(F.lit(1).alias("_side"), F.ceil("_r").alias("_k")))))
    hits = (ranked.join(ranks, "series_id")
            .where((F.col("_k") >= F.col("_below"))
                   & (F.col("_k") < F.col("_below") + F.col("hours")))
            .groupBy("series_id", "percentile")
            .agg(F.max(F.when(F.col("_side") == 0, F.col("price"))).alias("_lo"),
                 F.max(F.when(F.col("_side") == 1, F.col("price"))).alias("_hi")))
    frac = F.col("_r") - F.floor("_r")
    return (targets.join(hits, ["series_id", "percentile"], "left")
            .select("series_id", "percentile", "label",
                    (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("value")))


def price_percentiles_approx(prices: DataFrame, eps: float = 0.01) -> DataFrame:
    """Approximate percentiles within ``eps`` rank error, in fixed memory per group."""
    accuracy = max(math.ceil(2.0 / eps), 1)
    fractions = F.array(*[F.lit(p / 100.0) for p, _ in PERCENTILES])
    return (prices.where(F.col("price").isNotNull())
            .groupBy("series_id")
            .agg(F.percentile_approx(F.col("price"), fractions, accuracy).alias("_v"))
            .select("series_id", F.inline(_percentile_rows(F.col("_v")))))


def price_histogram(prices: DataFrame, bins: int = DEFAULT_HISTOGRAM_BINS,
                    counts: DataFrame | None = None) -> DataFrame:
    """Hours per equal-width price bin from each series' lowest to highest price.

    Prices are first counted per distinct value, which collapses the rows
    before the bounds are joined back; the highest price goes to the last
    bin and a constant series has a single bin.
    """
    if counts is None:
        counts = price_counts(prices)
    bounds = counts.groupBy("series_id").agg(F.min("price").alias("lo"),
                                             F.max("price").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("price") - F.col("lo")) / w) + 1
    bin_no = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(raw_bin, F.lit(bins))).cast("int")
    return (counts.join(bounds, "series_id")
            .withColumn("bin", bin_no)
            .groupBy("series_id", "bin", "lo", "hi")
            .agg(F.sum("hours").alias("hours"))
            .select("series_id", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * w).alias("bin_high"),
                    F.col("hours").cast("bigint").alias("hours")))


# Risk -----------------------------------------------------------------------

def hourly_risk(prices: DataFrame, period: Period,
                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Exceedances per hour of day as a share of the period's calendar days."""
    days = period.days
    return (high_price_rows(prices, threshold)
            .groupBy("series_id", "price_hour").agg(F.count(F.lit(1)).alias("high_count"))
            .select("series_id", "price_hour", "high_count", F.lit(days).alias("days"),
                    (F.lit(100.0) * F.col("high_count") / F.lit(days)).alias("risk_pct")))


def worst_risk_hour(risk: DataFrame) -> DataFrame:
    """The hour with most exceedances per series; the earliest hour wins a tie."""
    h = F.col("price_hour")
    item = F.struct(h.alias("worst_hour"), "high_count", "risk_pct")
    return (risk.groupBy("series_id")
            .agg(F.max_by(item, F.struct(F.col("high_count"), -h)).alias("_w"))
            .select("series_id", "_w.worst_hour", "_w.high_count", "_w.risk_pct"))


# Period comparison ----------------------------------------------------------

def compare_periods(prices: DataFrame, period: Period, equal_length: bool = False) -> DataFrame:
    """Mean, max and min of the period beside the previous period's, with changes.

    One scan over both periods with conditional aggregates. Series without a
    row in the current period are left out. Changes are 0 when there is no
    previous row and null when the previous value is 0 or null.
    """
    prev = period.previous(equal_length)
    d, p = F.col("price_date"), F.col("price")
    cur_in, prev_in = period.contains(d), prev.contains(d)
    rows = prices.where(cur_in | prev_in)
    agg = (rows.groupBy("series_id")
           .agg(F.count_if(cur_in).alias("_cur_rows"),
                F.count_if(prev_in).alias("_prev_rows"),
                F.avg(F.when(cur_in, p)).alias("cur_avg"),
                F.max(F.when(cur_in, p)).alias("cur_max"),
                F.min(F.when(cur_in, p)).alias("cur_min"),
                F.avg(F.when(prev_in, p)).alias("prev_avg"),
                F.max(F.when(prev_in, p)).alias("prev_max"),
                F.min(F.when(prev_in, p)).alias("prev_min"))
           .where(F.col("_cur_rows") > 0))
    has_prev = F.col("_prev_rows") > 0

    def change(name: str) -> Column:
        return F.when(has_prev, pct_change(f"cur_{name}", f"prev_{name}")).otherwise(F.lit(0.0))

    return agg.select("series_id", "cur_avg", "cur_max", "cur_min", "prev_avg", "prev_max",
                      "prev_min", has_prev.alias("has_previous"),
                      change("avg").alias("avg_change_pct"),
                      change("max").alias("max_change_pct"),
                      change("min").alias("min_change_pct"))


def pct_change_between(prices: DataFrame, current: Period, previous: Period) -> DataFrame:
    """Percent change of the mean price between two given periods, per series."""
    d, p = F.col("price_date"), F.col("price")
    cur_in, prev_in = current.contains(d), previous.contains(d)
    return (prices.where(cur_in | prev_in)
            .groupBy("series_id")
            .agg(F.count_if(cur_in).alias("_cur_rows"),
                 F.avg(F.when(cur_in, p)).alias("cur_avg"),
                 F.avg(F.when(prev_in, p)).alias("prev_avg"))
            .where(F.col("_cur_rows") > 0)
            .select("series_id", "cur_avg", "prev_avg",
                    pct_change("cur_avg", "prev_avg").alias("change_pct")))


# Audits and monthly summary ------------------------------------------------

def hour_coverage(prices: DataFrame, time_zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Per series and date: expected and present hours, gaps, repeats and null prices.

    Every date from a series' first to its last appears, also one without any
    row. A date has as many hours as the time zone's clock gives it: 23 on the
    spring clock change, 25 on the autumn one, where hour 2 may come twice.
    ``missing_hours`` counts the hours that the date has but no row covers and
    ``repeated_rows`` the rows beyond those that the clock explains.
    """
    h, day = F.col("price_hour"), F.col("price_date")
    daily = (prices.where(day.isNotNull()).groupBy("series_id", "price_date")
             .agg(F.count(F.lit(1)).alias("row_count"),
                  F.count_distinct(F.when(h.between(0, 23), h)).alias("hours_present"),
                  F.count(F.when(F.col("price").isNull(), 1)).alias("null_prices")))
    dates = (daily.groupBy("series_id").agg(F.min(day).alias("first"), F.max(day).alias("last"))
             .select("series_id", F.explode(F.sequence("first", "last")).alias("price_date")))
    zero = F.lit(0)
    midnight = lambda d: F.unix_timestamp(F.make_timestamp_ltz(
        F.year(d), F.month(d), F.day(d), zero, zero, zero, F.lit(time_zone)))
    hours = F.round((midnight(F.date_add(day, 1)) - midnight(day)) / 3600).cast("int")
    count = lambda name: F.coalesce(F.col(name), F.lit(0))
    present = count("hours_present")
    return (dates.join(daily, ["series_id", "price_date"], "left")
            .select("series_id", "price_date", count("row_count").alias("row_count"),
                    hours.alias("expected_hours"), present.alias("hours_present"),
                    F.greatest(F.least(hours, F.lit(24)) - present, F.lit(0)).cast("int")
                    .alias("missing_hours"),
                    F.greatest(count("row_count") - present - F.greatest(hours - 24, F.lit(0)),
                               F.lit(0)).alias("repeated_rows"),
                    count("null_prices").alias("null_prices")))


def monthly_summary(prices: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per series and calendar month: mean, extremes and hours below zero or above a threshold."""
    p = F.col("price")
    return (prices.withColumn("month", F.trunc("price_date", "month"))
            .groupBy("series_id", "month")
            .agg(F.count(F.lit(1)).alias("row_count"), F.avg(p).alias("avg_price"),
                 F.min(p).alias("min_price"), F.max(p).alias("max_price"),
                 F.count_if(p < 0).alias("negative_hours"),
                 F.count_if(p > F.lit(float(threshold))).alias("high_hours")))
