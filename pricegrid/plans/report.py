"""The whole price-risk report for every series over one period.

The period (and the previous period) is read once with the date bounds
pushed into the Parquet scan and persisted. The figures come from four
grouped passes over that slice (per series, per series and hour, per
series and day, per series and price), not one pass per figure. :class:`MarketReport` holds the figures
as separate DataFrames; :meth:`MarketReport.long` stacks them into one
table ``series_id, section, item, position, value, label`` for storage or
display.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.functions.columns import pct_change, weekday_number
from pricegrid.operators import analytics as A
from pricegrid.operators import insights as R
from pricegrid.operators.analytics import Period
from pricegrid.plans.common import history_for, resolve_period
from pricegrid.schemas import (
    DEFAULT_BANDS,
    DEFAULT_HIGH_PCT,
    DEFAULT_HISTOGRAM_BINS,
    DEFAULT_SPREAD_PCT,
    DEFAULT_THRESHOLD,
    DEFAULT_TREND_PCT,
    DEFAULT_VOLATILITY_PCT,
    WEEKDAYS_ES,
)
from pricegrid.session import checkpoint_root


@dataclass
class MarketReport:
    """Every figure of the report, one DataFrame each.

    ``shared`` are the persisted frames that the figures are computed from;
    :meth:`release` frees them when the figures have been read.
    """

    kpis: DataFrame
    exceedance: DataFrame
    volatility: DataFrame
    comparison: DataFrame
    bands: DataFrame
    band_hourly: DataFrame
    band_spread: DataFrame
    extreme_bands: DataFrame
    hourly_profile: DataFrame
    extreme_hours: DataFrame
    weekday: DataFrame
    daily_average: DataFrame
    percentiles: DataFrame
    histogram: DataFrame
    hourly_risk: DataFrame
    worst_risk_hour: DataFrame
    insights: DataFrame
    recommendations: DataFrame
    shared: tuple[DataFrame, ...] = ()

    def figures(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if f.name != "shared"}

    def release(self) -> None:
        for frame in self.shared:
            frame.unpersist()

    def long(self) -> DataFrame:
        """All figures stacked: one row per series, section, item and position."""
        parts = [
            _melt(self.kpis, "kpis", ["avg_price", "max_price", "min_price", "std_price",
                                      "row_count", "priced_rows"]),
            _melt(self.exceedance, "exceedance", ["high_hours", "total_rows", "high_pct"]),
            _melt(self.volatility, "volatility", ["volatility_pct"]),
            _melt(self.comparison, "comparison",
                  ["cur_avg", "cur_max", "cur_min", "prev_avg", "prev_max", "prev_min",
                   "avg_change_pct", "max_change_pct", "min_change_pct"]),
            _melt(self.bands, "bands", ["avg_price", "max_price", "min_price", "std_price",
                                        "high_hours", "total_hours", "high_pct"],
                  position="band_order", label="band"),
            _melt(self.band_hourly, "band_hourly", ["avg_price"], position="price_hour",
                  label="band"),
            _melt(self.band_spread, "band_spread", ["max_band_avg", "min_band_avg",
                                                    "spread_pct"]),
            _melt(self.extreme_bands, "extreme_bands", ["dearest_avg", "cheapest_avg"],
                  label_expr=F.concat_ws(" / ", "dearest_band", "cheapest_band")),
            _melt(self.hourly_profile, "hourly_profile", ["avg_price"], position="price_hour"),
            _melt(self.extreme_hours, "extreme_hours", ["max_hour", "max_avg", "min_hour",
                                                        "min_avg"]),
            _melt(self.weekday, "weekday", ["avg_price", "std_price"], position="weekday",
                  label="weekday_es"),
            _melt(self.daily_average.withColumn("_day", F.date_format("price_date", "yyyy-MM-dd")),
                  "daily_average", ["avg_price"],
                  position_expr=F.datediff("price_date", F.lit("1970-01-01")), label="_day"),
            _melt(self.percentiles, "percentiles", ["value"], position="percentile",
                  label="label"),
            _melt(self.histogram, "histogram", ["bin_low", "bin_high", "hours"],
                  position="bin"),
            _melt(self.hourly_risk, "hourly_risk", ["high_count", "days", "risk_pct"],
                  position="price_hour"),
            _melt(self.worst_risk_hour, "worst_risk_hour", ["worst_hour", "high_count",
                                                            "risk_pct"]),
            _melt(self.insights, "insights", ["metric"], position="rule_order",
                  label_expr=F.concat_ws(": ", "code", "message")),
            _melt(self.recommendations.withColumn("_v", F.lit(None).cast("double")),
                  "recommendations", ["_v"], position="rule_order",
                  label_expr=F.concat_ws(": ", "code", "message")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _melt(df: DataFrame, section: str, value_cols: list[str], position: str | None = None,
          label: str | None = None, position_expr: Column | None = None,
          label_expr: Column | None = None) -> DataFrame:
    pos = position_expr if position_expr is not None else (
        F.col(position) if position else F.lit(0))
    lab = label_expr if label_expr is not None else (
        F.col(label) if label else F.lit(None).cast("string"))
    items = F.array(*[F.struct(F.lit(c if c != "_v" else "advice").alias("item"),
                               F.col(c).cast("double").alias("value")) for c in value_cols])
    return (df.select("series_id", pos.cast("int").alias("position"),
                      lab.alias("label"), F.inline(items))
            .select("series_id", F.lit(section).alias("section"), "item", "position",
                    "value", "label"))


def _weekday_structs(mask: Column) -> list[Column]:
    wd = weekday_number("price_date")
    out = []
    for i, name in enumerate(WEEKDAYS_ES):
        p = F.when(mask & (wd == i), F.col("price"))
        out.append(F.struct(F.lit(i).alias("weekday"), F.lit(name).alias("weekday_es"),
                            F.avg(p).alias("avg_price"), F.stddev_samp(p).alias("std_price")))
    return out


def series_figures(rows: DataFrame, period: Period, threshold: float = DEFAULT_THRESHOLD,
                   bands=DEFAULT_BANDS) -> DataFrame:
    """Every per-series figure of the report in one grouped pass.

    ``rows`` hold the current and the previous period; each aggregate is
    masked to the period it belongs to. One row per series with a row in
    the current period.
    """
    prev = period.previous()
    d, p = F.col("price_date"), F.col("price")
    cur, old = period.contains(d), prev.contains(d)
    cur_p, old_p = F.when(cur, p), F.when(old, p)
    agg = (rows.groupBy("series_id")
           .agg(F.count_if(cur).alias("row_count"),
                F.count(cur_p).alias("priced_rows"),
                F.avg(cur_p).alias("avg_price"), F.max(cur_p).alias("max_price"),
                F.min(cur_p).alias("min_price"), F.stddev_samp(cur_p).alias("std_price"),
                F.count_if(cur & (p > F.lit(float(threshold)))).alias("high_hours"),
                F.count_if(old).alias("prev_rows"),
                F.avg(old_p).alias("prev_avg"), F.max(old_p).alias("prev_max"),
                F.min(old_p).alias("prev_min"),
                F.array(*[A._band_struct(b, threshold, mask=cur) for b in bands]).alias("bands"),
                F.array(*_weekday_structs(cur)).alias("weekdays"))
           .where(F.col("row_count") > 0))
    ext = A.extreme_band_columns(F.col("bands"))
    return agg.select("*", *[c.alias(n) for n, c in ext.items()])


def build_report(rows: DataFrame, period: Period, threshold: float = DEFAULT_THRESHOLD,
                 bins: int = DEFAULT_HISTOGRAM_BINS, trend_pct: float = DEFAULT_TREND_PCT,
                 volatility_pct: float = DEFAULT_VOLATILITY_PCT,
                 high_pct: float = DEFAULT_HIGH_PCT, spread_pct: float = DEFAULT_SPREAD_PCT,
                 bands: bool = True) -> MarketReport:
    """All figures from the rows of the period and the previous period.

    Grouped passes over the rows: per series, per series and hour of day,
    per series and day, and per series and distinct price (histogram and
    exact percentiles). Their results are persisted, and every figure is a
    projection or a second-level aggregate of them.
    """
    cur = A.in_period(rows, period)
    s = series_figures(rows, period, threshold).persist(StorageLevel.MEMORY_AND_DISK)
    h = F.col("price_hour")
    hourly = (cur.groupBy("series_id", "price_hour")
              .agg(F.avg("price").alias("avg_price"),
                   F.avg(F.col("price").cast(A.EXACT)).alias("_exact"),
                   F.count_if(F.col("price") > F.lit(float(threshold))).alias("high_count"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    days = period.days
    risk = (hourly.where(F.col("high_count") > 0)
            .select("series_id", "price_hour", "high_count", F.lit(days).alias("days"),
                    (F.lit(100.0) * F.col("high_count") / F.lit(days)).alias("risk_pct")))
    label, _ = A.band_of(h)
    has_prev = F.col("prev_rows") > 0

    def change(name: str) -> Column:
        return (F.when(has_prev, pct_change(f"{name}_price", f"prev_{name}"))
                .otherwise(F.lit(0.0)).alias(f"{name}_change_pct"))

    comparison = s.select("series_id", F.col("avg_price").alias("cur_avg"),
                          F.col("max_price").alias("cur_max"), F.col("min_price").alias("cur_min"),
                          "prev_avg", "prev_max", "prev_min", has_prev.alias("has_previous"),
                          change("avg"), change("max"), change("min"))
    metrics = s.select(
        "series_id", has_prev.alias("has_previous"),
        F.when(has_prev, pct_change("avg_price", "prev_avg")).otherwise(F.lit(0.0))
        .alias("avg_change_pct"),
        (F.try_divide(F.col("std_price"), F.col("avg_price")) * F.lit(100.0)).alias("volatility_pct"),
        (F.lit(100.0) * F.col("high_hours") / F.col("row_count")).alias("high_pct"),
        pct_change("dearest_avg", "cheapest_avg").alias("spread_pct"),
        "dearest_band", "cheapest_band")
    priced = F.col("_exact").isNotNull()
    item = F.struct(h.alias("hour"), F.col("avg_price").alias("avg"))
    extreme_hours = (hourly.groupBy("series_id")
                     .agg(F.max_by(item, F.when(priced, F.struct(F.col("_exact"), -h))).alias("_max"),
                          F.min_by(item, F.when(priced, F.struct(F.col("_exact"), h))).alias("_min"))
                     .where(F.col("_max").isNotNull())
                     .select("series_id", F.col("_max.hour").alias("max_hour"),
                             F.col("_max.avg").alias("max_avg"), F.col("_min.hour").alias("min_hour"),
                             F.col("_min.avg").alias("min_avg")))
    counts = A.price_counts(cur).persist(StorageLevel.MEMORY_AND_DISK)
    return MarketReport(
        kpis=s.select("series_id", "avg_price", "max_price", "min_price", "std_price",
                      "row_count", "priced_rows"),
        exceedance=s.select("series_id", "high_hours", F.col("row_count").alias("total_rows"),
                            (F.lit(100.0) * F.col("high_hours") / F.col("row_count"))
                            .alias("high_pct")),
        volatility=s.select("series_id", (F.try_divide(F.col("std_price"), F.col("avg_price"))
                                          * F.lit(100.0)).alias("volatility_pct")),
        comparison=comparison,
        bands=(s.select("series_id", F.inline("bands"))
               .select("series_id", "band", "band_order", "avg_price", "max_price", "min_price",
                       "std_price", "high_hours", "total_hours",
                       F.try_divide(F.lit(100.0) * F.col("high_hours"), F.col("total_hours"))
                       .alias("high_pct"))),
        band_hourly=hourly.select("series_id", label.alias("band"), "price_hour", "avg_price"),
        band_spread=s.select("series_id", F.col("dearest_avg").alias("max_band_avg"),
                             F.col("cheapest_avg").alias("min_band_avg"),
                             pct_change("dearest_avg", "cheapest_avg").alias("spread_pct")),
        extreme_bands=s.where(F.col("dearest_band").isNotNull()).select(
            "series_id", "dearest_band", "dearest_avg", "cheapest_band", "cheapest_avg"),
        hourly_profile=hourly.select("series_id", "price_hour", "avg_price"),
        extreme_hours=extreme_hours,
        weekday=s.select("series_id", F.inline("weekdays")),
        daily_average=A.daily_average(cur),
        percentiles=A.price_percentiles(cur, counts),
        histogram=A.price_histogram(cur, bins, counts),
        hourly_risk=risk,
        worst_risk_hour=A.worst_risk_hour(risk),
        insights=R.insights(metrics, threshold, trend_pct, volatility_pct, high_pct,
                            spread_pct, bands),
        recommendations=R.recommendations_from(
            s.where(F.col("dearest_band").isNotNull()), bands),
        shared=(s, hourly, counts),
    )


def market_report(spark: SparkSession, tables: str, start=None, end=None,
                  threshold: float = DEFAULT_THRESHOLD, bands: bool = True) -> DataFrame:
    """Every figure of the price-risk report for all series, as one long table.

    The period slice and the grouped results are persisted while the figures are
    computed and released afterwards; the finished report, a few hundred rows for each series, lies
    in the checkpoint folder.
    """
    period = resolve_period(spark, tables, start, end)
    rows = history_for(spark, tables, period, period.previous()).persist(
        StorageLevel.MEMORY_AND_DISK)
    checkpoint_root(spark)
    report = build_report(rows, period, threshold, bands=bands)
    finished = report.long().checkpoint(eager=True)
    report.release()
    rows.unpersist()
    return finished
