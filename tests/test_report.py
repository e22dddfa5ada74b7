"""The report on a small hand-made history with known answers.

One series over 2024-01-08 (Monday) and 2024-01-09, threshold 150; the day
before is the previous period and 2024-01-06 lies outside both periods.
"""

import os
from datetime import date, datetime

import pytest

from pricegrid.operators import analytics as A
from pricegrid.operators.analytics import Period
from pricegrid.plans import report, report_jobs

SERIES = "1001:8741"
ROWS = [
    (date(2024, 1, 6), 3, 1000.0),
    (date(2024, 1, 7), 3, 40.0), (date(2024, 1, 7), 12, 100.0), (date(2024, 1, 7), 20, 160.0),
    (date(2024, 1, 8), 3, 50.0), (date(2024, 1, 8), 12, 150.0), (date(2024, 1, 8), 20, 200.0),
    (date(2024, 1, 9), 3, 30.0), (date(2024, 1, 9), 12, 110.0), (date(2024, 1, 9), 20, 180.0),
]
START, END = date(2024, 1, 8), date(2024, 1, 9)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("report_tables"))
    rows = [(SERIES, datetime(d.year, d.month, d.day), h, p, "EUR/MWh") for d, h, p in ROWS]
    spark.createDataFrame(rows, "series_id string, fecha timestamp_ntz, hora int, "
                                "precio_kwh double, unidad string") \
        .write.parquet(os.path.join(folder, "price_history.parquet"))
    return folder


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_kpis(spark, tables):
    k = one(report_jobs.period_kpis(spark, tables, START, END))
    assert (k.avg_price, k.max_price, k.min_price) == (120.0, 200.0, 30.0)
    assert k.std_price == pytest.approx(69.2820, abs=1e-4)
    v = one(report_jobs.volatility(spark, tables, START, END))
    assert v.volatility_pct == pytest.approx(57.7350, abs=1e-4)


def test_exceedance_is_strict(spark, tables):
    e = one(report_jobs.threshold_exceedance(spark, tables, START, END))
    assert (e.high_hours, e.total_rows) == (2, 6)
    assert e.high_pct == pytest.approx(33.3333, abs=1e-4)


def test_comparison_ignores_rows_before_previous_period(spark, tables):
    c = one(report_jobs.compare_periods(spark, tables, START, END))
    assert c.has_previous
    assert (c.prev_avg, c.prev_max, c.prev_min) == (100.0, 160.0, 40.0)
    assert c.avg_change_pct == pytest.approx(20.0)
    assert c.max_change_pct == pytest.approx(25.0)
    assert c.min_change_pct == pytest.approx(-25.0)


def test_bands_and_spread(spark, tables):
    bands = {r.band: r for r in report_jobs.band_stats(spark, tables, START, END).collect()}
    assert [bands[b].avg_price for b in ("Valle (0-7h)", "Llano (8-17h)", "Punta (18-23h)")] == \
        [40.0, 130.0, 190.0]
    assert bands["Punta (18-23h)"].high_hours == 2 and bands["Punta (18-23h)"].high_pct == 100.0
    s = one(report_jobs.band_spread(spark, tables, START, END))
    assert s.spread_pct == pytest.approx(375.0)
    e = one(report_jobs.extreme_bands(spark, tables, START, END))
    assert (e.dearest_band, e.cheapest_band) == ("Punta (18-23h)", "Valle (0-7h)")


def test_weekdays_all_present(spark, tables):
    w = {r.weekday: r for r in report_jobs.weekday_stats(spark, tables, START, END).collect()}
    assert len(w) == 7
    assert w[0].avg_price == pytest.approx(133.3333, abs=1e-4)
    assert w[0].std_price == pytest.approx(76.3763, abs=1e-4)
    assert w[1].avg_price == pytest.approx(106.6667, abs=1e-4)
    assert w[1].std_price == pytest.approx(75.0555, abs=1e-4)
    assert all(w[d].avg_price is None and w[d].std_price is None for d in range(2, 7))
    assert w[2].weekday_es == "Miércoles"


def test_percentiles_interpolate(spark, tables):
    p = {r.percentile: r for r in report_jobs.price_percentiles(spark, tables, START, END).collect()}
    assert [p[k].value for k in (10, 25, 50, 75, 90)] == pytest.approx([40, 65, 130, 172.5, 190])
    assert p[50].label == "Mediana (P50)"


def test_histogram_bins(spark, tables):
    h = report_jobs.price_histogram(spark, tables, START, END).collect()
    assert sorted(r.bin for r in h) == [1, 4, 15, 22, 27, 30]
    assert sum(r.hours for r in h) == 6


def test_hourly_risk_counts_calendar_days(spark, tables):
    r = one(report_jobs.hourly_risk(spark, tables, START, END))
    assert (r.price_hour, r.high_count, r.days, r.risk_pct) == (20, 2, 2, 100.0)
    w = one(report_jobs.worst_risk_hour(spark, tables, START, END))
    assert w.worst_hour == 20


def test_insights_fire_in_order(spark, tables):
    rows = report_jobs.insights(spark, tables, START, END).orderBy("rule_order").collect()
    assert [r.code for r in rows] == ["trend_up", "high_volatility", "high_price_risk",
                                      "band_dispersion"]
    assert rows[0].metric == pytest.approx(20.0)


def test_insights_stable_with_high_limits(spark, tables):
    rows = report_jobs.insights(spark, tables, START, END, trend_pct=50, volatility_pct=90,
                                high_pct=50, spread_pct=900).collect()
    assert [(r.rule_order, r.code, r.metric) for r in rows] == [(5, "stable", None)]


def test_bands_off_skips_dispersion_and_band_advice(spark, tables):
    codes = [r.code for r in report_jobs.insights(spark, tables, START, END, bands=False).collect()]
    assert "band_dispersion" not in codes
    recs = report_jobs.recommendations(spark, tables, START, END, bands=False).collect()
    assert [r.code for r in recs] == ["keep_monitoring"]


def test_recommendations(spark, tables):
    recs = {r.rule_order: r for r in report_jobs.recommendations(spark, tables, START, END).collect()}
    assert recs[1].band == "Valle (0-7h)" and recs[2].band == "Punta (18-23h)"
    assert recs[3].band is None


def test_one_day_period_has_no_previous(spark, tables):
    c = one(report_jobs.compare_periods(spark, tables, START, START))
    assert not c.has_previous and c.avg_change_pct == 0.0
    assert report_jobs.trend_signal(spark, tables, START, START).count() == 0


def test_value_labels(spark, tables):
    labels = {r.price_hour: r for r in report_jobs.value_labels(spark, tables, START, END).collect()}
    assert labels[3].hour_label == "03:00" and labels[3].avg_label == "40.00"
    assert labels[20].risk_label == "100.0" and labels[12].risk_label is None


def test_market_report_holds_every_section(spark, tables):
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    long = report.market_report(spark, tables, START, END)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= held
    sections = {r.section for r in long.select("section").distinct().collect()}
    assert {"kpis", "bands", "percentiles", "histogram", "insights",
            "recommendations", "hourly_risk", "weekday"} <= sections
    kpi = {r.item: r.value for r in long.where("section = 'kpis'").collect()}
    assert kpi["avg_price"] == 120.0


def test_previous_zero_mean_gives_null_change(spark):
    rows = spark.createDataFrame(
        [(SERIES, date(2024, 1, 7), 1, 0.0), (SERIES, date(2024, 1, 8), 1, 10.0),
         (SERIES, date(2024, 1, 9), 1, 12.0)],
        "series_id string, price_date date, price_hour int, price double")
    c = one(A.compare_periods(rows, Period(START, END)))
    assert c.avg_change_pct is None


def test_constant_series_single_bin_and_stable(spark):
    rows = spark.createDataFrame([(SERIES, date(2024, 1, 8), h, 42.0) for h in range(24)],
                                 "series_id string, price_date date, price_hour int, price double")
    h = A.price_histogram(rows).collect()
    assert [(r.bin, r.hours) for r in h] == [(1, 24)]


def test_single_row_has_null_std(spark):
    rows = spark.createDataFrame([(SERIES, date(2024, 1, 8), 1, 42.0)],
                                 "series_id string, price_date date, price_hour int, price double")
    assert one(A.period_kpis(rows)).std_price is None


def test_band_boundaries(spark):
    rows = spark.createDataFrame([(SERIES, date(2024, 1, 8), h, 1.0) for h in (7, 8, 17, 18, 24)],
                                 "series_id string, price_date date, price_hour int, price double")
    got = {r.price_hour: r.band for r in A.assign_bands(rows).collect()}
    assert got == {7: "Valle (0-7h)", 8: "Llano (8-17h)", 17: "Llano (8-17h)",
                   18: "Punta (18-23h)", 24: None}


@pytest.mark.parametrize("section,job,cols", [
    ("kpis", "period_kpis", ["avg_price", "max_price", "min_price", "std_price", "row_count"]),
    ("exceedance", "threshold_exceedance", ["high_hours", "total_rows", "high_pct"]),
    ("volatility", "volatility", ["volatility_pct"]),
    ("comparison", "compare_periods", ["cur_avg", "prev_avg", "avg_change_pct", "min_change_pct"]),
    ("band_spread", "band_spread", ["max_band_avg", "min_band_avg", "spread_pct"]),
    ("extreme_hours", "extreme_hours", ["max_hour", "max_avg", "min_hour", "min_avg"]),
    ("worst_risk_hour", "worst_risk_hour", ["worst_hour", "high_count", "risk_pct"]),
])
def test_report_sections_equal_standalone_jobs(spark, data_root, section, job, cols):
    folder = os.path.join(data_root, "sf0.01")
    start, end = date(2024, 11, 15), date(2024, 12, 10)
    long = report.market_report(spark, folder, start, end).where(f"section = '{section}'")
    got = {(r.series_id, r.item): r.value for r in long.collect()}
    want = getattr(report_jobs, job)(spark, folder, start, end).collect()
    assert want
    for row in want:
        for c in cols:
            v = row[c]
            g = got[(row.series_id, c)]
            assert (g is None and v is None) or g == pytest.approx(float(v), rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("section,job", [
    ("bands", "band_stats"), ("weekday", "weekday_stats"), ("percentiles", "price_percentiles"),
    ("histogram", "price_histogram"), ("hourly_risk", "hourly_risk"),
    ("hourly_profile", "hourly_profile"), ("insights", "insights"),
    ("recommendations", "recommendations"), ("daily_average", "daily_average"),
])
def test_report_section_row_counts(spark, data_root, section, job):
    folder = os.path.join(data_root, "sf0.01")
    start, end = date(2024, 11, 15), date(2024, 12, 10)
    fig = report.market_report(spark, folder, start, end).where(f"section = '{section}'")
    keys = fig.select("series_id", "position", "label").distinct().count()
    assert keys == getattr(report_jobs, job)(spark, folder, start, end).count()


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_hour_coverage_on_clock_change_days(spark, session_zone):
    spring = [(SERIES, date(2024, 3, 31), h, 10.0) for h in range(24) if h != 2]
    autumn = [(SERIES, date(2024, 10, 27), h, 10.0) for h in range(24)] + \
             [(SERIES, date(2024, 10, 27), 2, None)]
    rows = spark.createDataFrame(spring + autumn,
                                 "series_id string, price_date date, price_hour int, price double")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    got = {r.price_date: r for r in A.hour_coverage(rows).collect()}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(got) == 211
    assert {d for d, r in got.items() if r.expected_hours != 24} == {date(2024, 3, 31), date(2024, 10, 27)}
    s, a, gap = got[date(2024, 3, 31)], got[date(2024, 10, 27)], got[date(2024, 5, 1)]
    assert (s.row_count, s.expected_hours, s.missing_hours, s.repeated_rows) == (23, 23, 0, 0)
    assert (a.row_count, a.expected_hours, a.missing_hours, a.repeated_rows, a.null_prices) == \
        (25, 25, 0, 0, 1)
    assert (gap.row_count, gap.expected_hours, gap.missing_hours) == (0, 24, 24)


def test_monthly_summary_counts_negative_and_high_hours(spark):
    rows = spark.createDataFrame(
        [(SERIES, date(2024, 4, 1), 0, -5.0), (SERIES, date(2024, 4, 2), 0, 200.0),
         (SERIES, date(2024, 4, 3), 0, None), (SERIES, date(2024, 5, 1), 0, 150.0)],
        "series_id string, price_date date, price_hour int, price double")
    got = {r.month: r for r in A.monthly_summary(rows).collect()}
    april = got[date(2024, 4, 1)]
    assert (april.row_count, april.negative_hours, april.high_hours) == (3, 1, 1)
    assert april.avg_price == pytest.approx(97.5)
    assert got[date(2024, 5, 1)].high_hours == 0
