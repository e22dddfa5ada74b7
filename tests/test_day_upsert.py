"""One-day upsert runs on a small made-up tables folder: failures write nothing."""

import json
import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from pricegrid.plans import upsert_jobs

SERIES = "1001:8741"


def body(values):
    return json.dumps({"indicator": {"values": values}})


def v(hour, price, geo=8741, day="2024-01-05", key="value"):
    return {key: price, "datetime": f"{day}T{hour:02d}:00:00.000+01:00", "geo_id": geo}


@pytest.fixture
def tables(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(SERIES, 1001, 8741, "upsert"), ("1001:9999", 1001, 9999, "insert_only")],
                          "series_id string, indicator_id int, geo_id int, write_policy string") \
        .write.parquet(os.path.join(folder, "price_series.parquet"))
    stored = [(1, SERIES, date(2024, 1, 5), 0, Decimal("10"), "EUR/MWh", datetime(2024, 1, 6))]
    spark.createDataFrame(stored, "id bigint, series_id string, fecha date, hora int, "
                                  "precio_kwh decimal(10,5), unidad string, fecha_creacion timestamp_ntz") \
        .write.parquet(os.path.join(folder, "stored_prices.parquet"))
    spark.createDataFrame([], "id bigint, series_id string, fecha date, precio_medio decimal(10,5), "
                              "precio_maximo decimal(10,5), precio_minimo decimal(10,5), hora_pico int, "
                              "hora_valle int, fecha_creacion timestamp_ntz") \
        .write.parquet(os.path.join(folder, "stored_daily_stats.parquet"))
    return folder


def write_responses(spark, folder, rows):
    spark.createDataFrame(
        [(i + 1, SERIES, "day", d, d, datetime(2024, 1, 10, i), status, b)
         for i, (d, status, b) in enumerate(rows)],
        "response_id bigint, series_id string, request_kind string, range_start date, "
        "range_end date, requested_at timestamp_ntz, http_status int, body string") \
        .write.mode("overwrite").parquet(os.path.join(folder, "api_responses.parquet"))


def prices(df):
    return {(r.price_date, r.price_hour): float(r.price) for r in df.collect()}


def test_later_day_wins_and_next_midnight_is_kept(spark, tables):
    # Made-up answers: day 5 carries day 6 hour 0, which the day-6 run replaces.
    write_responses(spark, tables, [
        (date(2024, 1, 5), 200, body([v(0, 11.0), v(1, 12.5), v(2, 99.0, geo=1),
                                      v(0, 20.0, day="2024-01-06")])),
        (date(2024, 1, 6), 200, body([v(0, 21.0, day="2024-01-06"), v(1, 22.0, day="2024-01-06")])),
    ])
    got = prices(upsert_jobs.load_day_upsert(spark, tables))
    assert got == {(date(2024, 1, 5), 0): 11.0, (date(2024, 1, 5), 1): 12.5,
                   (date(2024, 1, 6), 0): 21.0, (date(2024, 1, 6), 1): 22.0}


@pytest.mark.parametrize("status,payload", [
    (500, body([v(1, 30.0)])),
    (200, "{\"indicator\": {\"values\": []}}"),
    (200, body([v(1, 30.0), {"value": 5.0, "datetime": "n/a", "geo_id": 8741}])),
    (200, body([v(1, None)])),
    (200, body([v(1, 100000.5)])),
])
def test_failed_run_writes_nothing(spark, tables, status, payload):
    write_responses(spark, tables, [(date(2024, 1, 5), status, payload)])
    got = prices(upsert_jobs.load_day_upsert(spark, tables))
    assert got == {(date(2024, 1, 5), 0): 10.0}
    with pytest.raises(upsert_jobs.RunFailed):
        upsert_jobs.load_day_upsert(spark, tables, fail_fast=True)


def test_other_zone_null_price_does_not_fail_the_run(spark, tables):
    write_responses(spark, tables, [(date(2024, 1, 5), 200, body([v(1, 30.0), v(1, None, geo=1)]))])
    assert prices(upsert_jobs.load_day_upsert(spark, tables))[(date(2024, 1, 5), 1)] == 30.0


def test_every_run_is_reported_and_a_single_day_raises(spark, tables, tmp_path):
    # Made-up answers: the first day is fine, the second failed.
    write_responses(spark, tables, [(date(2024, 1, 5), 200, body([v(1, 30.0)])),
                                    (date(2024, 1, 6), 503, None)])
    out = str(tmp_path / "load")
    upsert_jobs.load_day_upsert(spark, tables, out=out)
    report = spark.read.parquet(os.path.join(out, "run_report")).collect()
    assert {r.range_start: r.failure for r in report} == {date(2024, 1, 5): None,
                                                          date(2024, 1, 6): "http_error"}
    assert prices(upsert_jobs.load_one_day(spark, tables, "2024-01-05"))[date(2024, 1, 5), 1] == 30.0
    with pytest.raises(upsert_jobs.RunFailed):
        upsert_jobs.load_one_day(spark, tables, "2024-01-06")
