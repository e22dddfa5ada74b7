"""Physical plans: pruned scans, no Python outside the fetcher, month pruning."""

import json
import os
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from pricegrid.operators import merge
from pricegrid.plans import load_jobs, report_jobs, store_jobs
from pricegrid.plans.common import touched_spans
from pricegrid.sources import change_store
from pricegrid.streaming import append


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_bounds_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    plan = plan_of(report_jobs.hourly_profile(spark, folder, date(2024, 10, 1), date(2024, 10, 31)))
    assert "PushedFilters: [IsNotNull(fecha), GreaterThanOrEqual(fecha,2024-10-01T00:00)" in plan
    assert "LessThan(fecha,2024-11-01T00:00)" in plan
    assert "unidad" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_stored_hours_are_looked_up_on_the_dates_of_the_batch(spark, data_root):
    table = load_jobs.history_table(spark, os.path.join(data_root, "sf0.01"))
    # Made-up batch: one row lands two years late.
    batch = spark.createDataFrame([("a", date(2024, 2, 5)), ("b", date(2024, 3, 7)), ("b", None),
                                   ("a", date(2022, 3, 31))], "series_id string, price_date date")
    assert touched_spans(batch) == [(date(2022, 3, 1), date(2022, 3, 31)),
                                    (date(2024, 2, 1), date(2024, 3, 31))]
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    pushed = plan_of(load_jobs.stored_near(table, batch)).split("PushedFilters:")[1]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    for bound in ("2022-03-01", "2022-04-01", "2024-02-01", "2024-04-01"):
        assert f"(fecha,{bound}T00:00)" in pushed


def test_first_response_of_an_hour_keeps_its_repeats(spark):
    day = date(2024, 3, 5)
    rows = spark.createDataFrame(
        [("a", day, 1, 7, 2), ("a", day, 1, 7, 2), ("a", day, 1, 8, 3), ("a", day, 2, 8, 3),
         ("a", None, 2, 7, 2)],
        "series_id string, price_date date, price_hour int, response_id long, requested int")
    kept = merge.first_carrier_rows(rows, ["requested", "response_id"])
    assert sorted((r["price_hour"], r["response_id"]) for r in kept.collect()) == [
        (1, 7), (1, 7), (2, 8)]


def test_report_and_loads_run_no_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    jobs = [report_jobs.insights(spark, folder), report_jobs.band_stats(spark, folder),
            report_jobs.price_percentiles(spark, folder), store_jobs.daily_stats(spark, folder),
            load_jobs.new_rows(spark, folder), load_jobs.validate_prices(spark, folder)]
    for df in jobs:
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_insight_metrics_take_one_shuffle(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    plan = plan_of(report_jobs.insights(spark, folder, date(2024, 11, 1), date(2024, 11, 30)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_upsert_reads_only_touched_months(spark, tmp_path):
    from datetime import datetime
    from decimal import Decimal

    from pricegrid.plans.load_jobs import PRICES, price_store

    store = price_store(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame(
        [("s", date(2024, m, 1), 0, Decimal(m), "EUR/MWh", datetime(2024, m, 2)) for m in range(1, 7)],
        "series_id string, price_date date, price_hour int, price decimal(10,5), unit string, "
        "created_at timestamp_ntz")
    store.replace({PRICES: rows})
    march = store.read(PRICES, ["2024-03"])
    assert [r.price for r in march.collect()] == [3]
    assert all("price_month=2024-03" in f for f in march.inputFiles())


def test_checkpoint_root_is_the_session_setting(spark):
    from pricegrid.session import checkpoint_root, run_folder

    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert run_folder(spark, "x").startswith(root) and run_folder(spark, "x") != run_folder(spark, "x")


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    from pricegrid.plans import load_jobs, payload_jobs, report_jobs

    folder = os.path.join(data_root, "sf0.001")
    jobs = [lambda: load_jobs.load_landed_upsert(spark, folder),
            lambda: payload_jobs.local_date_hour(spark, folder),
            lambda: report_jobs.price_evolution(spark, folder),
            lambda: load_jobs.stamp_created_at(spark, folder)]
    before = [sorted(j().collect()) for j in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        after = [sorted(j().collect()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_read_table_prunes_and_filters(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    df = store_jobs.read_table_by_date(spark, folder, ["series_id", "price"],
                                       "price_date >= DATE'2024-11-01'")
    plan = plan_of(df)
    assert "GreaterThanOrEqual(fecha,2024-11-01)" in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "unidad" not in read_schema and "fecha_creacion" not in read_schema
    assert df.columns == ["series_id", "price"] and df.count() > 0


def days_of_prices(days):
    return [("1", date(2024, 1, 1) + timedelta(days=d), h) for d in range(days) for h in range(24)]


def test_upsert_tasks_follow_the_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_store, "ROWS_PER_TASK", 24)
    batch = spark.createDataFrame(days_of_prices(28), "series_id string, price_date date, price_hour int")
    batch = batch.selectExpr("*", "double(price_hour) as price", "'EUR/MWh' as unit")
    store = load_jobs.price_store(spark, str(tmp_path / "store"))
    load_jobs.upsert_batch(store, batch, datetime(2024, 3, 1))
    [changes] = store.content(load_jobs.PRICES).changes
    files = spark.read.parquet(changes).groupBy("_metadata.file_path").count().collect()
    assert len(files) > 20 and max(r["count"] for r in files) < 72
    prices = store.read(load_jobs.PRICES)
    assert "BroadcastHashJoin" not in plan_of(prices)
    assert prices.count() == 28 * 24


def test_streaming_append_tasks_follow_the_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_store, "ROWS_PER_TASK", 24)
    spark.createDataFrame([("1", datetime(2024, 1, 1), 0, 1.0, "EUR/MWh")],
                          "series_id string, fecha timestamp_ntz, hora int, precio_kwh double, unidad string"
                          ).write.parquet(str(tmp_path / "history"))
    # The answer is made up for the test.
    values = [{"value": h, "datetime": f"{d}T{h:02}:00:00"} for _, d, h in days_of_prices(100)]
    responses = spark.createDataFrame(
        [(1, "1", "daily", None, None, datetime(2024, 6, 1), 200, json.dumps({"indicator": {"values": values}}))],
        append.RESPONSE_SCHEMA)
    catalog = spark.createDataFrame([("1", 8741, "insert_only")], "series_id string, geo_id int, write_policy string")
    sink = append.AppendSink(spark, str(tmp_path / "history"), str(tmp_path / "stream"))
    rows = append.new_rows_of_batch(responses, catalog, sink, 0)
    assert "BroadcastHashJoin" not in plan_of(rows)
    assert rows.select(F.spark_partition_id()).distinct().count() > 40
    assert rows.count() == 100 * 24 - 1
