"""Insert-only and upsert loads on one series and one date, and their properties."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from pricegrid.operators import daily as D
from pricegrid.operators import merge as M
from pricegrid.plans import load_jobs
from pricegrid.plans.load_jobs import PRICES, STATS, price_store, upsert_batch
from pricegrid.sources.store import HistoryTable, TableExists

SERIES = "1001:8741"
DAY = date(2024, 1, 5)
BATCH_SCHEMA = "seq bigint, series_id string, price_date date, price_hour int, price double, unit string"


def stored_history(spark):
    return spark.createDataFrame([(SERIES, DAY, 0, 10.0, "EUR/MWh"), (SERIES, DAY, 1, 20.0, "EUR/MWh")],
                                 "series_id string, price_date date, price_hour int, price double, unit string")


def batch(spark):
    return spark.createDataFrame([(1, SERIES, DAY, 1, 25.0, "EUR/MWh"), (2, SERIES, DAY, 2, 30.0, "EUR/MWh"),
                                  (3, SERIES, DAY, 2, 35.0, "EUR/MWh")], BATCH_SCHEMA)


def test_insert_only_keeps_batch_repeats_and_stored_rows(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path / "history"))
    table.create(stored_history(spark))
    from pricegrid.sources.tables import history_prices

    fresh = M.new_rows(batch(spark), history_prices(table.read()))
    assert sorted((r.price_hour, r.price) for r in fresh.collect()) == [(2, 30.0), (2, 35.0)]
    table.append(fresh)
    again = M.new_rows(batch(spark), history_prices(table.read()))
    assert again.count() == 0
    hour1 = [r.precio_kwh for r in table.read().collect() if r.hora == 1]
    assert hour1 == [20.0]


def test_scoped_new_rows_equal_full_new_rows(spark):
    full = M.new_rows(batch(spark), stored_history(spark)).collect()
    scoped = M.new_rows_scoped(batch(spark), stored_history(spark)).collect()
    assert sorted(full) == sorted(scoped)


def test_create_never_replaces_unless_asked(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path / "history"))
    table.create(stored_history(spark))
    with pytest.raises(TableExists):
        table.create(stored_history(spark))
    assert table.read().count() == 2
    table.create(stored_history(spark).limit(1), replace=True)
    assert table.read().count() == 1


STORED = ("series_id string, price_date date, price_hour int, price decimal(10,5), unit string, "
          "created_at timestamp_ntz")


def store_with(spark, path, rows):
    store = price_store(spark, str(path))
    store.replace({PRICES: spark.createDataFrame(rows, STORED)})
    return store


def one_price(spark, day, hour, price):
    return spark.createDataFrame([(SERIES, day, hour, price, "EUR/MWh")], "series_id string, "
                                 "price_date date, price_hour int, price double, unit string")


def test_upsert_and_statistics(spark, tmp_path):
    created = datetime(2024, 1, 6, 3)
    now = datetime(2024, 1, 7, 3)
    store = store_with(spark, tmp_path / "store", [
        (SERIES, DAY, 0, Decimal("10"), "EUR/MWh", created), (SERIES, DAY, 1, Decimal("20"), "EUR/MWh", created)])
    b = M.dedup_hours(batch(spark)).select("series_id", "price_date", "price_hour", "price", "unit")
    upsert_batch(store, b, now)
    got = {r.price_hour: r for r in store.read(PRICES).collect()}
    assert {h: float(r.price) for h, r in got.items()} == {0: 10.0, 1: 25.0, 2: 35.0}
    assert got[0].created_at == created and got[1].created_at == created
    assert got[2].created_at == now
    stats = store.read(STATS).collect()[0]
    assert stats.avg_price == Decimal("23.33333")
    assert (stats.max_price, stats.min_price) == (Decimal("35.00000"), Decimal("10.00000"))
    assert (stats.peak_hour, stats.valley_hour) == (2, 0)
    upsert_batch(store, b, datetime(2030, 1, 1))
    assert sorted(store.read(PRICES).collect()) == sorted(got.values())


def test_a_change_rewrites_no_month(spark, tmp_path):
    store = store_with(spark, tmp_path / "store", [
        (SERIES, date(2024, m, 5), 0, Decimal(m), "EUR/MWh", None) for m in (1, 2, 3)])
    before = store.content(PRICES)
    upsert_batch(store, one_price(spark, date(2024, 1, 5), 0, 9.0), datetime(2024, 3, 1))
    after = store.content(PRICES)
    assert after.months == before.months and len(after.changes) == 1
    assert spark.read.parquet(*after.changes).count() == 1
    assert {float(r.price) for r in store.read(PRICES).collect()} == {9.0, 2.0, 3.0}
    store.fold()
    folded = store.content(PRICES)
    assert not folded.changes
    assert {m for m in folded.months if folded.months[m] != before.months[m]} == {"2024-01"}
    assert {float(r.price) for r in store.read(PRICES).collect()} == {9.0, 2.0, 3.0}


def test_many_small_changes_keep_the_store_small(spark, tmp_path):
    path = tmp_path / "store"
    store = store_with(spark, path, [(SERIES, date(2024, 1, d), h, Decimal(h), "EUR/MWh", None)
                                     for d in range(1, 29) for h in range(24)])
    store.fold_after = 20
    sizes = []
    for n in range(100):
        with store.change() as change:
            change.write(PRICES, spark.createDataFrame(
                [(SERIES, date(2024, 1, 1 + n % 28), n % 24, Decimal(1000 + n), "EUR/MWh", None)], STORED)
                .coalesce(1))
        sizes.append(sum(f.stat().st_size for f in path.rglob("*.parquet")))
    prices = {(r.price_date.day, r.price_hour): int(r.price) for r in store.read(PRICES).collect()}
    want = {(d, h): h for d in range(1, 29) for h in range(24)}
    want |= {(1 + n % 28, n % 24): 1000 + n for n in range(100)}
    assert prices == want
    assert max(sizes[60:]) <= 1.2 * max(sizes[:60])


def test_a_load_that_stops_half_way_leaves_both_tables_as_they_were(spark, tmp_path, monkeypatch):
    store = store_with(spark, tmp_path / "store", [(SERIES, DAY, h, Decimal(h), "EUR/MWh", None) for h in range(3)])
    upsert_batch(store, one_price(spark, DAY, 0, 5.0), datetime(2024, 3, 1))
    before = [sorted(store.read(t).collect()) for t in (PRICES, STATS)]
    with monkeypatch.context() as stopped:
        # The prices are written; then the statistics fail.
        stopped.setattr(D, "merge_stats", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upsert_batch(store, one_price(spark, DAY, 1, 50.0), datetime(2024, 3, 1))
    restarted = price_store(spark, str(tmp_path / "store"))
    assert [sorted(restarted.read(t).collect()) for t in (PRICES, STATS)] == before
    upsert_batch(restarted, one_price(spark, DAY, 1, 50.0), datetime(2024, 3, 1))
    assert restarted.read(STATS).collect()[0].max_price == 50


def test_highest_price_twice_peak_is_earliest_hour(spark):
    rows = spark.createDataFrame([(SERIES, DAY, h, p) for h, p in ((0, 5.0), (1, 9.0), (3, 9.0))],
                                 "series_id string, price_date date, price_hour int, price double")
    s = D.daily_stats(rows).collect()[0]
    assert s.peak_hour == 1 and s.valley_hour == 0


def test_incremental_refresh_equals_rebuild(spark):
    prices = spark.createDataFrame(
        [(SERIES, date(2024, 1, d), h, Decimal(d * 10 + h)) for d in (1, 2, 3) for h in range(3)],
        "series_id string, price_date date, price_hour int, price decimal(10,5)")
    empty = spark.createDataFrame([], "series_id string, price_date date, avg_price decimal(10,5), "
                                      "max_price decimal(10,5), min_price decimal(10,5), peak_hour int, "
                                      "valley_hour int, created_at timestamp_ntz")
    now = datetime(2024, 2, 1)
    full = D.rebuild_daily_stats(empty, prices, now)
    step = empty
    for d in (1, 2, 3):
        dates = spark.createDataFrame([(date(2024, 1, d),)], "price_date date")
        step = D.refresh_daily_stats(step, prices, dates, now)
    assert sorted(full.collect()) == sorted(step.collect())


def test_append_job_is_idempotent(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    target = str(tmp_path / "appends")
    first = load_jobs.append_new(spark, folder, target).first().rows_appended
    second = load_jobs.append_new(spark, folder, target).first().rows_appended
    assert first > 0 and second == 0


def test_stream_survives_a_batch_with_nothing_new(spark, data_root, tmp_path):
    from pricegrid.streaming.append import AppendSink

    sink = AppendSink(spark, os.path.join(data_root, "sf0.001", "price_history.parquet"),
                      str(tmp_path / "stream"))
    empty = spark.createDataFrame([], "series_id string, price_date date, price_hour int, "
                                      "price double, unit string")
    sink.write_batch(0, empty)
    base = sink.history().count()
    sink.write_batch(1, spark.createDataFrame([(SERIES, DAY, 3, 1.0, "EUR/MWh")],
                                              "series_id string, price_date date, price_hour int, "
                                              "price double, unit string"))
    assert sink.history().count() == base + 1
    assert sink.appended().count() == 1


def test_stored_hours_give_the_rows_that_the_history_gives(spark, data_root, tmp_path):
    from pricegrid.sources import tables as TB
    from pricegrid.streaming.append import AppendSink

    path = os.path.join(data_root, "odd", "price_history.parquet")
    sink = AppendSink(spark, path, str(tmp_path / "stream"))
    batch = load_jobs.insert_only_batch(spark, os.path.join(data_root, "odd"))
    want = M.new_rows(batch, TB.history_prices(spark.read.parquet(path)))
    found = M.new_rows_by_hours(batch, sink.stored_hours(batch))
    assert sorted(r.seq for r in found.collect()) == sorted(r.seq for r in want.collect())
    sink.write_batch(4, found.drop("seq"))
    assert M.new_rows_by_hours(batch, sink.stored_hours(batch)).count() == 0
    again = M.new_rows_by_hours(batch, sink.stored_hours(batch, excluding_batch=4))
    assert again.count() == found.count()
