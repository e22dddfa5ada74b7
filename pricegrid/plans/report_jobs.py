"""Report figures over a period of the insert-only history, for every series.

Each job takes ``(spark, tables)`` plus the period and limits; without a
period it covers every stored date. The history is read once, pruned to the
period at the Parquet scan.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.functions.columns import (
    hour_label,
    round_label,
    weekday_en,
    weekday_es,
    weekday_number,
)
from pricegrid.operators import analytics as A
from pricegrid.operators import insights as R
from pricegrid.operators.analytics import Period
from pricegrid.plans.common import as_date, history_for, resolve_period
from pricegrid.schemas import (
    DEFAULT_HIGH_PCT,
    DEFAULT_HISTOGRAM_BINS,
    DEFAULT_SPREAD_PCT,
    DEFAULT_THRESHOLD,
    DEFAULT_TREND_PCT,
    DEFAULT_VOLATILITY_PCT,
    PRICE_HISTORY,
)
from pricegrid.sources.tables import read_history, read_table


def _period_rows(spark: SparkSession, tables: str, start, end,
                 need_bounds: bool = False) -> tuple[Period | None, DataFrame]:
    """The period and its history rows.

    Without a period every stored row qualifies, so the scan needs no
    filter; the stored span is only looked up when the figure depends on
    the period's bounds (calendar days, the previous period).
    """
    if start is None and end is None and not need_bounds:
        return None, read_history(spark, tables)
    period = resolve_period(spark, tables, start, end)
    return period, history_for(spark, tables, period)


def filter_period(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """History rows in [start, end], repeats and null prices kept."""
    _, rows = _period_rows(spark, tables, start, end)
    return rows.select("series_id", "price_date", "price_hour", "price", "unit")


def high_price_rows(spark: SparkSession, tables: str, start=None, end=None,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """History rows of the period priced strictly above the threshold."""
    _, rows = _period_rows(spark, tables, start, end)
    return A.high_price_rows(rows, threshold).select("series_id", "price_date",
                                                     "price_hour", "price")


def daily_average(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.daily_average(rows)


def price_evolution(spark: SparkSession, tables: str, start=None, end=None,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.price_evolution(rows, threshold)


def period_kpis(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.period_kpis(rows)


def threshold_exceedance(spark: SparkSession, tables: str, start=None, end=None,
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.threshold_exceedance(rows, threshold)


def volatility(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.volatility(rows)


def assign_bands(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.assign_bands(rows).select("series_id", "price_date", "price_hour", "price",
                                       "band", "band_order")


def band_stats(spark: SparkSession, tables: str, start=None, end=None,
               threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.band_stats(rows, threshold)


def band_hourly_profile(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.band_hourly_profile(rows)


def band_spread(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.band_spread(rows)


def extreme_bands(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.extreme_bands(rows)


def hourly_profile(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.hourly_profile(rows)


def extreme_hours(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.extreme_hours(rows)


def weekday_stats(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.weekday_stats(rows)


def price_percentiles(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.price_percentiles(rows)


def price_percentiles_approx(spark: SparkSession, tables: str, start=None, end=None,
                             eps: float = 0.01) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.price_percentiles_approx(rows, eps)


def price_histogram(spark: SparkSession, tables: str, start=None, end=None,
                    bins: int = DEFAULT_HISTOGRAM_BINS) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return A.price_histogram(rows, bins)


def hourly_risk(spark: SparkSession, tables: str, start=None, end=None,
                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    period, rows = _period_rows(spark, tables, start, end, need_bounds=True)
    return A.hourly_risk(rows, period, threshold)


def worst_risk_hour(spark: SparkSession, tables: str, start=None, end=None,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    period, rows = _period_rows(spark, tables, start, end, need_bounds=True)
    return A.worst_risk_hour(A.hourly_risk(rows, period, threshold))


def value_labels(spark: SparkSession, tables: str, start=None, end=None,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Display labels of the hourly profile and hourly risk of a period."""
    period, rows = _period_rows(spark, tables, start, end, need_bounds=True)
    profile = A.hourly_profile(rows)
    risk = A.hourly_risk(rows, period, threshold).select("series_id", "price_hour", "risk_pct")
    return (profile.join(risk, ["series_id", "price_hour"], "left")
            .select("series_id", "price_hour",
                    hour_label("price_hour").alias("hour_label"),
                    round_label("avg_price", 2).alias("avg_label"),
                    round_label("risk_pct", 1).alias("risk_label")))


def _recent_period(spark: SparkSession, tables: str, start, end) -> Period:
    """The given period; by default the last stored date and the 30 days before it.

    The whole stored span would have no period before it to compare with.
    """
    if start is None and end is None:
        end = resolve_period(spark, tables).end
        start = end - timedelta(days=30)
    return resolve_period(spark, tables, start, end)


def _comparison_rows(spark: SparkSession, tables: str, start, end,
                     equal_length: bool = False) -> tuple[Period, DataFrame]:
    period = _recent_period(spark, tables, start, end)
    return period, history_for(spark, tables, period, period.previous(equal_length))


def compare_periods(spark: SparkSession, tables: str, start=None, end=None,
                    equal_length: bool = False) -> DataFrame:
    period, rows = _comparison_rows(spark, tables, start, end, equal_length)
    return A.compare_periods(rows, period, equal_length)


def pct_change(spark: SparkSession, tables: str, cur_start=None, cur_end=None,
               prev_start=None, prev_end=None) -> DataFrame:
    """Percent change of the mean between two periods.

    Without dates the current period is the last stored date with the 30 days
    before it and the previous one as in :meth:`Period.previous`.
    """
    current = _recent_period(spark, tables, cur_start, cur_end)
    if prev_start is None or prev_end is None:
        previous = current.previous()
    else:
        previous = Period(as_date(prev_start), as_date(prev_end))
    rows = history_for(spark, tables, current, previous)
    return A.pct_change_between(rows, current, previous)


def _metrics(spark, tables, start, end, threshold):
    """Figures of the rules over the period, by default the whole stored span."""
    period = resolve_period(spark, tables, start, end)
    rows = history_for(spark, tables, period, period.previous())
    return R.period_metrics(rows, period, threshold)


def trend_signal(spark: SparkSession, tables: str, start=None, end=None,
                 pct: float = DEFAULT_TREND_PCT) -> DataFrame:
    period, rows = _comparison_rows(spark, tables, start, end)
    return R.trend_signal(R.period_metrics(rows, period, DEFAULT_THRESHOLD), pct)


def volatility_signal(spark: SparkSession, tables: str, start=None, end=None,
                      pct: float = DEFAULT_VOLATILITY_PCT) -> DataFrame:
    return R.volatility_signal(_metrics(spark, tables, start, end, DEFAULT_THRESHOLD), pct)


def high_price_signal(spark: SparkSession, tables: str, start=None, end=None,
                      threshold: float = DEFAULT_THRESHOLD,
                      pct: float = DEFAULT_HIGH_PCT) -> DataFrame:
    return R.high_price_signal(_metrics(spark, tables, start, end, threshold), threshold, pct)


def band_spread_signal(spark: SparkSession, tables: str, start=None, end=None,
                       pct: float = DEFAULT_SPREAD_PCT, bands: bool = True) -> DataFrame:
    return R.band_spread_signal(_metrics(spark, tables, start, end, DEFAULT_THRESHOLD),
                                pct, bands)


def insights(spark: SparkSession, tables: str, start=None, end=None,
             threshold: float = DEFAULT_THRESHOLD, trend_pct: float = DEFAULT_TREND_PCT,
             volatility_pct: float = DEFAULT_VOLATILITY_PCT,
             high_pct: float = DEFAULT_HIGH_PCT, spread_pct: float = DEFAULT_SPREAD_PCT,
             bands: bool = True) -> DataFrame:
    """The rules that fire per series over the period, or one 'stable' row."""
    m = _metrics(spark, tables, start, end, threshold)
    return R.insights(m, threshold, trend_pct, volatility_pct, high_pct, spread_pct, bands)


def recommendations(spark: SparkSession, tables: str, start=None, end=None,
                    bands: bool = True) -> DataFrame:
    _, rows = _period_rows(spark, tables, start, end)
    return R.recommendations(rows, bands)


def weekday_label(spark: SparkSession, tables: str) -> DataFrame:
    """Weekday number and English and Spanish name of every stored date."""
    dates = (read_table(spark, tables, PRICE_HISTORY)
             .select(F.to_date("fecha").alias("price_date")).distinct())
    wd = weekday_number("price_date")
    return dates.select("price_date", wd.alias("weekday"),
                        weekday_en("price_date").alias("weekday_en"),
                        weekday_es(wd).alias("weekday_es"))


def hour_coverage(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Audit of hours per series and day: missing hours, repeats, null prices."""
    _, rows = _period_rows(spark, tables, start, end)
    return A.hour_coverage(rows)


def monthly_summary(spark: SparkSession, tables: str, start=None, end=None,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per series and month: mean, extremes, negative-price and high-price hours."""
    _, rows = _period_rows(spark, tables, start, end)
    return A.monthly_summary(rows, threshold)
