"""Rule-based insights and recommendations of the price-risk report.

All figures a rule needs are computed in one grouped pass over the current
and previous period (:func:`period_metrics`), one row per series. Each rule
is a ``when`` over that row, the fired rules are collected with
``array_compact`` and unpacked with ``inline``; a series where nothing fires
gets a single 'stable' row. All comparisons are strict and a null metric
fires nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.functions.columns import pct_change, round_label
from pricegrid.operators.analytics import (
    Period,
    _band_struct,
    band_aggregates,
    extreme_band_columns,
    extremes_of_bands,
)
from pricegrid.schemas import (
    DEFAULT_BANDS,
    DEFAULT_HIGH_PCT,
    DEFAULT_SPREAD_PCT,
    DEFAULT_THRESHOLD,
    DEFAULT_TREND_PCT,
    DEFAULT_VOLATILITY_PCT,
)


def period_metrics(prices: DataFrame, period: Period, threshold: float = DEFAULT_THRESHOLD,
                   bands=DEFAULT_BANDS, equal_length: bool = False) -> DataFrame:
    """One row per series with a row in the period: every figure the rules use.

    Columns: has_previous, avg_change_pct, volatility_pct, high_pct,
    spread_pct, dearest_band, cheapest_band.
    """
    prev = period.previous(equal_length)
    d, p = F.col("price_date"), F.col("price")
    cur_in, prev_in = period.contains(d), prev.contains(d)
    cur_p, prev_p = F.when(cur_in, p), F.when(prev_in, p)
    band_structs = [_band_struct(b, threshold, mask=cur_in) for b in bands]
    agg = (prices.where(cur_in | prev_in)
           .groupBy("series_id")
           .agg(F.count_if(cur_in).alias("cur_rows"),
                F.count_if(prev_in).alias("prev_rows"),
                F.avg(cur_p).alias("cur_avg"),
                F.avg(prev_p).alias("prev_avg"),
                F.stddev_samp(cur_p).alias("cur_std"),
                F.count_if(cur_in & (p > F.lit(float(threshold)))).alias("high_hours"),
                F.array(*band_structs).alias("bands"))
           .where(F.col("cur_rows") > 0))
    ext = extreme_band_columns(F.col("bands"))
    has_prev = F.col("prev_rows") > 0
    return (agg.select("*", *[c.alias(n) for n, c in ext.items()])
            .select("series_id", has_prev.alias("has_previous"),
                    F.when(has_prev, pct_change("cur_avg", "prev_avg"))
                    .otherwise(F.lit(0.0)).alias("avg_change_pct"),
                    (F.try_divide(F.col("cur_std"), F.col("cur_avg")) * F.lit(100.0))
                    .alias("volatility_pct"),
                    (F.lit(100.0) * F.col("high_hours") / F.col("cur_rows")).alias("high_pct"),
                    pct_change("dearest_avg", "cheapest_avg").alias("spread_pct"),
                    "dearest_band", "cheapest_band"))


def _fmt(template: str, *cols: Column) -> Column:
    """A message with numbers written to one decimal, rounded half away from zero."""
    return F.format_string(template, *[round_label(c, 1) for c in cols])


def trend_rule(pct: float = DEFAULT_TREND_PCT) -> Column:
    change = F.col("avg_change_pct")
    up = F.col("has_previous") & (change > F.lit(float(pct)))
    down = F.col("has_previous") & (change < F.lit(-float(pct)))
    return (F.when(up, F.struct(F.lit(1).alias("rule_order"), F.lit("trend_up").alias("code"),
                                change.alias("metric"),
                                _fmt("Mean price rose %s%% against the previous period",
                                     change).alias("message")))
            .when(down, F.struct(F.lit(1).alias("rule_order"), F.lit("trend_down").alias("code"),
                                 (-change).alias("metric"),
                                 _fmt("Mean price fell %s%% against the previous period",
                                      -change).alias("message"))))


def volatility_rule(pct: float = DEFAULT_VOLATILITY_PCT) -> Column:
    v = F.col("volatility_pct")
    return F.when(v > F.lit(float(pct)), F.struct(
        F.lit(2).alias("rule_order"), F.lit("high_volatility").alias("code"), v.alias("metric"),
        _fmt("High volatility: the standard deviation is %s%% of the mean price", v)
        .alias("message")))


def high_price_rule(threshold: float = DEFAULT_THRESHOLD, pct: float = DEFAULT_HIGH_PCT) -> Column:
    h = F.col("high_pct")
    return F.when(h > F.lit(float(pct)), F.struct(
        F.lit(3).alias("rule_order"), F.lit("high_price_risk").alias("code"), h.alias("metric"),
        F.format_string(f"High-price risk: %s%% of hours are above {threshold:g} EUR/MWh",
                        round_label(h, 1)).alias("message")))


def band_spread_rule(pct: float = DEFAULT_SPREAD_PCT) -> Column:
    s = F.col("spread_pct")
    return F.when(s > F.lit(float(pct)), F.struct(
        F.lit(4).alias("rule_order"), F.lit("band_dispersion").alias("code"), s.alias("metric"),
        F.format_string("Strong band dispersion: %s is %s%% dearer than %s",
                        F.col("dearest_band"), round_label(s, 1), F.col("cheapest_band"))
        .alias("message")))


SIGNAL_COLUMNS = ["series_id", "rule_order", "code", "metric", "message"]


def _signal(m: DataFrame, rule: Column, extra: list[str] | None = None) -> DataFrame:
    cols = SIGNAL_COLUMNS[1:]
    out = (m.select("series_id", *(extra or []), rule.alias("_r"))
           .where(F.col("_r").isNotNull())
           .select("series_id", *[F.col(f"_r.{c}").alias(c) for c in cols], *(extra or [])))
    return out


def trend_signal(m: DataFrame, pct: float = DEFAULT_TREND_PCT) -> DataFrame:
    return _signal(m, trend_rule(pct))


def volatility_signal(m: DataFrame, pct: float = DEFAULT_VOLATILITY_PCT) -> DataFrame:
    return _signal(m, volatility_rule(pct))


def high_price_signal(m: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                      pct: float = DEFAULT_HIGH_PCT) -> DataFrame:
    return _signal(m, high_price_rule(threshold, pct))


def band_spread_signal(m: DataFrame, pct: float = DEFAULT_SPREAD_PCT,
                       bands: bool = True) -> DataFrame:
    out = _signal(m, band_spread_rule(pct), extra=["dearest_band", "cheapest_band"])
    out = out.select(*SIGNAL_COLUMNS[:4], "dearest_band", "cheapest_band", "message")
    return out if bands else out.where(F.lit(False))


def insights(m: DataFrame, threshold: float = DEFAULT_THRESHOLD,
             trend_pct: float = DEFAULT_TREND_PCT,
             volatility_pct: float = DEFAULT_VOLATILITY_PCT,
             high_pct: float = DEFAULT_HIGH_PCT, spread_pct: float = DEFAULT_SPREAD_PCT,
             bands: bool = True) -> DataFrame:
    """Fired rules per series in order 1-4, or one 'stable' row (order 5)."""
    rules = [trend_rule(trend_pct), volatility_rule(volatility_pct),
             high_price_rule(threshold, high_pct)]
    if bands:
        rules.append(band_spread_rule(spread_pct))
    fired = F.array_compact(F.array(*rules))
    stable = F.array(F.struct(
        F.lit(5).alias("rule_order"), F.lit("stable").alias("code"),
        F.lit(None).cast("double").alias("metric"),
        F.lit("stable: every figure is within its limit").alias("message")))
    return (m.select("series_id", F.when(F.size(fired) > 0, fired).otherwise(stable).alias("_r"))
            .select("series_id", F.inline("_r")))


def recommendations(prices: DataFrame, bands: bool = True) -> DataFrame:
    """Three standing recommendations per series with at least one price.

    Buy in the cheapest band, review contracts in the dearest band, keep
    monitoring. With bands off only the monitoring advice is given.
    """
    ext = extremes_of_bands(band_aggregates(prices)).where(F.col("dearest_band").isNotNull())
    return recommendations_from(ext, bands)


def recommendations_from(ext: DataFrame, bands: bool = True) -> DataFrame:
    """The recommendations from rows carrying ``dearest_band`` and ``cheapest_band``."""
    monitor = F.struct(F.lit(3).alias("rule_order"), F.lit("keep_monitoring").alias("code"),
                       F.lit(None).cast("string").alias("band"),
                       F.lit("keep_monitoring: run this report again for the next period")
                       .alias("message"))
    if bands:
        buy = F.struct(F.lit(1).alias("rule_order"), F.lit("buy_in_band").alias("code"),
                       F.col("cheapest_band").alias("band"),
                       F.format_string("buy_in_band: %s has the lowest mean price",
                                       F.col("cheapest_band")).alias("message"))
        review = F.struct(F.lit(2).alias("rule_order"), F.lit("review_contracts").alias("code"),
                          F.col("dearest_band").alias("band"),
                          F.format_string("review_contracts: %s has the highest mean price",
                                          F.col("dearest_band")).alias("message"))
        rows = F.array(buy, review, monitor)
    else:
        rows = F.array(monitor)
    return ext.select("series_id", F.inline(rows))


__all__ = ["period_metrics", "trend_signal", "volatility_signal", "high_price_signal",
           "band_spread_signal", "insights", "recommendations", "recommendations_from"]
