"""Brute-force and property checks: positions under skew, price text rounding."""

import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricegrid.functions.columns import parse_price_decimal
from pricegrid.plans import store_jobs
from pricegrid.operators.positions import positions_in_order


def test_positions_equal_row_number_with_a_dominant_group(spark):
    # One group holds 90% of the rows, so it spans many range slices.
    rows = [("hot", i) for i in range(9000)] + [(f"s{i % 50}", i) for i in range(1000)]
    df = spark.createDataFrame(rows, "g string, k int").repartition(7)
    got = positions_in_order(df, ["g"], ["k"], "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_positions_are_dense(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(5000)], "k int").repartition(5)
    got = positions_in_order(df, [], ["k"], "pos").orderBy("k").collect()
    assert [r.pos for r in got] == list(range(1, 5001))


def test_chronological_preview_keeps_first_rows_per_series(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    preview = store_jobs.chronological(spark, folder, limit=5).collect()
    full = store_jobs.chronological(spark, folder).where("row_no <= 5").collect()
    assert sorted(preview) == sorted(full)
    assert max(r.row_no for r in preview) == 5


def python_price(text: str):
    # The store's rule, written directly: trim, parse, round half away from zero.
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    rounded = value.quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    return rounded if abs(rounded) < 100000 else None


prices = st.one_of(
    st.decimals(min_value=-150000, max_value=150000, places=7, allow_nan=False,
                allow_infinity=False).map(str),
    st.sampled_from(["", "NaN", " 12.5 ", "-1.000005", "99999.999995", "abc", "1e3", "+7"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(prices, min_size=1, max_size=40))
def test_price_text_rounding_matches_decimal_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_price_decimal("t").alias("p")).collect()]
    assert got == [python_price(t) for t in texts]


def check_percentiles(rows):
    """Compare with numpy's linear interpolation over each series' prices."""
    import numpy as np

    from pricegrid.operators import analytics as A

    prices = {}
    for r in rows.select("series_id", "price").collect():
        prices.setdefault(r.series_id, []).extend([] if r.price is None else [r.price])
    got = {(r.series_id, r.percentile): r.value for r in A.price_percentiles(rows).collect()}
    assert len(got) == 5 * len(prices)
    for (series, percentile), value in got.items():
        if prices[series]:
            assert abs(value - np.percentile(prices[series], percentile)) < 1e-9
        else:
            assert value is None


def test_percentiles_equal_plain_interpolation(spark, data_root):
    from pricegrid.sources.tables import read_history

    for tables in ("sf0.01", "odd"):
        check_percentiles(read_history(spark, os.path.join(data_root, tables)))


def test_percentiles_of_a_dominant_series_with_repeats(spark):
    rows = ([("hot", float(i % 997) / 4) for i in range(20000)]
            + [("one", 5.0), ("none", None)])
    check_percentiles(spark.createDataFrame(rows, "series_id string, price double").repartition(6))


def test_approx_percentiles_within_rank_error(spark, data_root):
    from pricegrid.operators import analytics as A
    from pricegrid.sources.tables import read_history

    eps = 0.01
    rows = read_history(spark, os.path.join(data_root, "sf0.01"))
    approx = A.price_percentiles_approx(rows, eps).collect()
    prices = {}
    for r in rows.where("price IS NOT NULL").select("series_id", "price").collect():
        prices.setdefault(r.series_id, []).append(r.price)
    assert {r.series_id for r in approx} == set(prices)
    for r in approx:
        xs = prices[r.series_id]
        n, p = len(xs), r.percentile / 100.0
        below = sum(x < r.value for x in xs)
        at_most = sum(x <= r.value for x in xs)
        assert r.value in xs
        assert below <= (p + eps) * n and at_most >= (p - eps) * n


def test_payload_text_nan_is_no_number(spark):
    from pricegrid.sources.payloads import classify_payloads, explode_payloads

    # A made-up answer whose only price is the text NaN.
    body = '{"indicator": {"values": [{"value": "NaN", "datetime": "2024-01-01T00:00:00Z"}]}}'
    rows = spark.createDataFrame([(1, "s", 200, body), (2, "s", 200, '{"indicator": {"values": []}}')],
                                 "response_id long, series_id string, http_status int, body string")
    exploded = explode_payloads(rows)
    assert [(r.response_id, r.value, r.has_value) for r in exploded.collect()] == [(1, None, False)]
    assert {r.response_id: r.reason for r in classify_payloads(rows).collect()} == {
        1: "no_price", 2: "no_values"}
    plan = exploded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
