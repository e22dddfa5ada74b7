"""Loads of landed CSV rows: staging, validation, insert-only appends and upserts.

Landed rows of ``insert_only`` series go to the append-only history: a row
is appended when its hourly key is not stored yet. Landed rows of
``upsert`` series are deduplicated (latest arrival wins) and merged into the
price store, writing only the rows they set, and the daily statistics of every
touched series and date are refreshed from the merged prices. Invalid rows are quarantined with their reasons.

Jobs that need a clock take ``now``; by default it is the latest arrival
time in the input, so a rerun over the same tables gives the same tables.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricegrid.functions.columns import ntz_literal
from pricegrid.operators import daily as D
from pricegrid.operators import merge as M
from pricegrid.operators import quality as Q
from pricegrid.plans.common import as_date, on_dates, raw_history_between, touched_spans
from pricegrid.schemas import (
    DAILY_STATS_SCHEMA,
    INSERT_ONLY,
    KEY,
    LANDED_PRICES,
    PRICE_HISTORY,
    PRICE_SERIES,
    STORED_DAILY_STATS,
    STORED_PRICE_SCHEMA,
    UPSERT,
)
from pricegrid.session import run_folder
from pricegrid.sources import tables as TB
from pricegrid.sources.change_store import ChangeStore, tasks_for
from pricegrid.sources.store import HistoryTable


def default_now(spark: SparkSession, tables: str, table: str = LANDED_PRICES,
                column: str = "landed_at") -> datetime:
    """The latest time stamp of a table: the clock of a reproducible rerun."""
    row = TB.read_table(spark, tables, table).agg(F.max(column).alias("t")).first()
    return row["t"] if row and row["t"] is not None else datetime(1970, 1, 1)


def landed(spark: SparkSession, tables: str, policy: str | None = None) -> DataFrame:
    """Landed rows, optionally only those of series with one write policy."""
    rows = TB.read_table(spark, tables, LANDED_PRICES)
    if policy is not None:
        series = (TB.read_table(spark, tables, PRICE_SERIES)
                  .where(F.col("write_policy") == policy).select("series_id"))
        rows = rows.join(series, "series_id", "left_semi")
    return rows


def cast_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Landed text cast to typed date, hour and five-decimal price."""
    return Q.cast_prices(landed(spark, tables))


def validate_prices(spark: SparkSession, tables: str, on_reject: str = "return") -> DataFrame:
    """Landed rows that break a store rule, with every rule they break."""
    return Q.check_prices(landed(spark, tables), on_reject)


def stage_batch(spark: SparkSession, tables: str, staging: str | None = None) -> DataFrame:
    """Replace the typed staging table with all landed rows; return its content."""
    staging = staging or run_folder(spark, "staging")
    Q.stage_rows(landed(spark, tables)).write.mode("overwrite").parquet(staging)
    return spark.read.parquet(staging)


def dedup_hours(spark: SparkSession, tables: str) -> DataFrame:
    """One cast landed row per series, date and hour: the latest arrival."""
    return (M.dedup_hours(Q.cast_prices(landed(spark, tables)))
            .select("series_id", "price_date", "price_hour", "seq", "price", "unit"))


def batch_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct series and dates of the landed rows, with their row counts."""
    rows = landed(spark, tables).select(
        "series_id", Q.parse_iso_date_text("fecha").alias("price_date"))
    return M.batch_dates(rows)


def existing_for_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Stored history rows on the series and dates the landed rows touch."""
    dates = landed(spark, tables).select(
        "series_id", Q.parse_iso_date_text("fecha").alias("price_date")).where(
        F.col("price_date").isNotNull())
    history = raw_history_between(spark, tables, *touched_spans(dates)).withColumn(
        "price_date", F.to_date("fecha"))
    return (M.existing_for_dates(history, dates)
            .select("series_id", "fecha", "hora", "precio_kwh", "unidad"))


def insert_only_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Valid landed rows of insert-only series in canonical columns.

    ``price`` is the parsed number as an unrounded double.
    """
    valid = Q.valid_landed(landed(spark, tables, INSERT_ONLY))
    return valid.select("seq", "series_id", "price_date", "price_hour",
                        F.col("price_value").alias("price"), "unit")


NEW_ROW_COLUMNS = ["seq", "series_id", "price_date", "price_hour", "price", "unit"]


def new_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Valid insert-only landed rows whose hour is not in the history."""
    batch = insert_only_batch(spark, tables)
    return (M.new_rows(batch, stored_near(history_table(spark, tables), batch))
            .select(*NEW_ROW_COLUMNS))


def new_rows_scoped(spark: SparkSession, tables: str) -> DataFrame:
    """The rows of :func:`new_rows`, checked only against stored rows on the batch's dates."""
    batch = insert_only_batch(spark, tables)
    stored = raw_history_between(spark, tables, *touched_spans(batch))
    return (M.new_rows_scoped(batch, TB.history_prices(stored))
            .select(*NEW_ROW_COLUMNS))


def history_table(spark: SparkSession, tables: str, append_dir: str | None = None) -> HistoryTable:
    """The insert-only history: the stored table plus this run's appends."""
    return HistoryTable(spark, append_dir or run_folder(spark, "history"),
                        [TB.table_path(tables, PRICE_HISTORY)])


def stored_near(table: HistoryTable, batch: DataFrame) -> DataFrame:
    """Stored history of the months the batch touches; the scan skips the rest."""
    return TB.history_prices(on_dates(table.read(), *touched_spans(batch)))


def append_counted(table: HistoryTable, rows: DataFrame) -> int:
    """Append rows and return how many were written (counted during the write)."""
    obs = Observation("appended")
    table.append(rows.observe(obs, F.count(F.lit(1)).alias("n")))
    return int(obs.get.get("n", 0) or 0)


def append_new(spark: SparkSession, tables: str, append_dir: str | None = None) -> DataFrame:
    """Append the new valid insert-only landed rows to the history; return their number."""
    table = history_table(spark, tables, append_dir)
    batch = insert_only_batch(spark, tables)
    fresh = M.new_rows(batch, stored_near(table, batch))
    n = append_counted(table, fresh.drop("seq"))
    return spark.createDataFrame([(n,)], "rows_appended bigint")


def create_or_replace(spark: SparkSession, tables: str, replace: bool = False,
                      target: str | None = None) -> DataFrame:
    """Create the history table from the valid insert-only batch; replace only on request."""
    table = HistoryTable(spark, target or run_folder(spark, "history"))
    table.create(insert_only_batch(spark, tables).drop("seq"), replace=replace)
    return table.read()


def load_landed_insert_only(spark: SparkSession, tables: str,
                            out: str | None = None) -> DataFrame:
    """Batch insert-only load: quarantine bad rows, append new hours, return them.

    ``run_report`` in the run folder has the number of appended rows per series.
    """
    out = out or run_folder(spark, "insert_only_load")
    rows = landed(spark, tables, INSERT_ONLY)
    valid, quarantine = Q.split_landed(rows)
    quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    table = history_table(spark, tables, os.path.join(out, "history"))
    batch = valid.select("seq", "series_id", "price_date", "price_hour",
                         F.col("price_value").alias("price"), "unit")
    fresh = M.new_rows(batch, stored_near(table, batch)).select(*NEW_ROW_COLUMNS)
    staged = os.path.join(out, "appended")
    fresh.write.mode("overwrite").parquet(staged)
    appended = spark.read.parquet(staged)
    table.append(appended.drop("seq"))
    (appended.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows_appended"))
     .write.mode("overwrite").parquet(os.path.join(out, "run_report")))
    return appended


# Upsert path -----------------------------------------------------------------

# The two tables of an upsert store, which change together.
PRICES, STATS = "prices", "stats"


def price_store(spark: SparkSession, path: str, tables: str | None = None) -> ChangeStore:
    """The upsert store at a path: prices and their daily statistics.

    With ``tables`` it starts from the stored tables there, else it starts empty.
    """
    if tables is None:
        initial = {PRICES: spark.createDataFrame([], STORED_PRICE_SCHEMA),
                   STATS: spark.createDataFrame([], DAILY_STATS_SCHEMA)}
    else:
        initial = {PRICES: TB.read_stored_prices(spark, tables),
                   STATS: TB.read_stored_stats(spark, tables)}
    return ChangeStore(spark, path, {PRICES: KEY, STATS: ["series_id", "price_date"]}, initial)


def upsert_batch(store: ChangeStore, batch: DataFrame, now, refresh_stats: bool = True,
                 merge=M.merge_upsert) -> None:
    """Merge a deduplicated batch (key, price, unit) into a store.

    Only the months the batch touches are read, and only the rows it sets are
    written. Statistics of every touched series and date are recomputed from the
    merged prices, and both tables switch in one step.
    """
    months = store.touched_months(batch)
    if not months:
        return
    # The number of tasks follows the rows, and no join broadcasts the keys of a batch.
    tasks = tasks_for(store.row_count(PRICES, months) + batch.count())
    dealt = batch.repartition(tasks, *KEY)
    with store.change() as change:
        stored = (store.read(PRICES, months).repartition(tasks, *KEY)
                  .join(dealt.select(*KEY).hint("merge"), KEY, "left_semi"))
        change.write(PRICES, merge(stored, dealt, now))
        if refresh_stats:
            day = ["series_id", "price_date"]
            touched = batch.select(*day).repartition(tasks, *day).distinct().hint("merge")
            prices = (change.read(PRICES, months).repartition(tasks, *day)
                      .join(touched, day, "left_semi"))
            stats = (store.read(STATS, months).repartition(tasks, *day)
                     .join(touched, day, "left_semi"))
            change.write(STATS, D.merge_stats(stats, D.daily_stats(prices), now))


def upsert_landed_batch(valid: DataFrame) -> DataFrame:
    """Valid landed upsert rows reduced to one row per key, the greatest seq."""
    return (M.dedup_hours(valid.select(*KEY, "seq", "price", "unit"))
            .select(*KEY, "price", "unit"))


def stage_landed(spark: SparkSession, rows: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse and check landed rows once; write the quarantine and the deduplicated batch.

    Returns (batch, quarantine) read back from the run folder, so later steps
    read the small typed batch instead of parsing the landed text again.
    """
    typed = Q.typed_landed(rows)
    typed_path = os.path.join(out, "typed")
    typed.write.mode("overwrite").parquet(typed_path)
    typed = spark.read.parquet(typed_path)
    quarantine_path = os.path.join(out, "quarantine")
    Q.quarantined(typed).write.mode("overwrite").parquet(quarantine_path)
    batch_path = os.path.join(out, "batch")
    upsert_landed_batch(Q.accepted(typed)).write.mode("overwrite").parquet(batch_path)
    return spark.read.parquet(batch_path), spark.read.parquet(quarantine_path)


def load_landed_upsert(spark: SparkSession, tables: str, now=None,
                       out: str | None = None) -> DataFrame:
    """Batch upsert of all landed rows of upsert series; returns the merged price table."""
    out = out or run_folder(spark, "upsert_load")
    now = now if now is not None else default_now(spark, tables)
    batch, _ = stage_landed(spark, landed(spark, tables, UPSERT), out)
    store = price_store(spark, os.path.join(out, "store"), tables)
    upsert_batch(store, batch, now)
    return store.read(PRICES).select(*KEY, "price", "unit", "created_at")


def upsert_prices(spark: SparkSession, tables: str, since=None, now=None,
                  out: str | None = None) -> DataFrame:
    """Merge the landed upsert rows that arrived since a time into the price store."""
    out = out or run_folder(spark, "upsert")
    rows = landed(spark, tables, UPSERT)
    if since is not None:
        rows = rows.where(F.col("landed_at") >= ntz_literal(since))
    now = now if now is not None else default_now(spark, tables)
    batch, _ = stage_landed(spark, rows, out)
    store = price_store(spark, os.path.join(out, "store"), tables)
    upsert_batch(store, batch, now, refresh_stats=False)
    return store.read(PRICES).select(*KEY, "price", "unit", "created_at")


def stamp_created_at(spark: SparkSession, tables: str, now=None) -> DataFrame:
    """Creation time per stored or landed key: stored keys keep theirs, new ones get now."""
    now = now if now is not None else default_now(spark, tables)
    valid = Q.valid_landed(landed(spark, tables, UPSERT))
    return M.created_at_for_keys(TB.read_stored_prices(spark, tables), valid.select(*KEY), now)


def refresh_daily_stats(spark: SparkSession, tables: str, dates=None, now=None,
                        out: str | None = None) -> DataFrame:
    """Recompute statistics of the listed dates from the stored prices and upsert them.

    Without a date list every date with stored prices is refreshed. Returns
    the whole statistics table after the refresh.
    """
    now = now if now is not None else default_now(spark, tables, STORED_DAILY_STATS,
                                                  "fecha_creacion")
    prices = TB.read_stored_prices(spark, tables)
    stats = TB.read_stored_stats(spark, tables)
    if dates is None:
        listed = prices.select("price_date").distinct()
    else:
        values = [as_date(d) for d in dates]
        listed = spark.createDataFrame([(d,) for d in values], "price_date date")
    refreshed = D.refresh_daily_stats(stats, prices, listed, now)
    return write_stats_table(spark, refreshed, "daily_stats", out)


def write_stats_table(spark: SparkSession, stats: DataFrame, name: str,
                      out: str | None = None) -> DataFrame:
    """Overwrite a statistics table (month-partitioned) and return it read back."""
    store = price_store(spark, out or run_folder(spark, name))
    store.replace({STATS: stats})
    return store.read(STATS).select(
        "series_id", "price_date", *D.STATS_COLUMNS, "created_at")
