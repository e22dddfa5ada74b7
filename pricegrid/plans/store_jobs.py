"""Jobs over the upsert store and its daily statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegrid.functions.columns import (
    date_labels as date_label_columns,
    hour_key as hour_key_column,
    hour_timestamp as hour_timestamp_column,
)
from pricegrid.operators import daily as D
from pricegrid.plans.load_jobs import default_now, write_stats_table
from pricegrid.operators.positions import positions_in_order
from pricegrid.schemas import PRICE_HISTORY, STORED_DAILY_STATS, STORED_PRICES
from pricegrid.sources import tables as TB


def daily_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Daily mean, extremes and extreme hours per series, from the stored prices."""
    return D.daily_stats(TB.read_stored_prices(spark, tables))


def daily_peak_valley(spark: SparkSession, tables: str) -> DataFrame:
    """Dearest and cheapest hour per day and series of the insert-only history."""
    return D.daily_peak_valley(TB.read_history(spark, tables))


def rebuild_daily_stats(spark: SparkSession, tables: str, now=None) -> DataFrame:
    """Recompute the statistics table from the stored prices and write it.

    ``now`` stamps rows that had no stored statistics; by default it is the
    latest stored creation time, so a rebuild of the same tables is
    reproducible.
    """
    stats = TB.read_stored_stats(spark, tables)
    now = now if now is not None else default_now(spark, tables, STORED_DAILY_STATS,
                                                  "fecha_creacion")
    rebuilt = D.rebuild_daily_stats(stats, TB.read_stored_prices(spark, tables), now)
    return write_stats_table(spark, rebuilt, "rebuild_daily_stats")


def stale_daily_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Series and dates whose stored statistics differ from a recomputation."""
    return D.stale_daily_stats(TB.read_stored_stats(spark, tables),
                               TB.read_stored_prices(spark, tables))


def chronological(spark: SparkSession, tables: str, limit: int | None = None) -> DataFrame:
    """Stored prices per series in date and hour order, with a 1-based position.

    With a limit only the first ``limit`` rows of each series are kept; the
    ``row_number() <= n`` filter lets Spark keep only n rows per series on
    each map task before the shuffle. Without a limit the positions are
    counted by :func:`positions_in_order`, which never sorts a whole series
    in one task.
    """
    rows = TB.read_stored_prices(spark, tables).drop("created_at")
    order = ["price_date", "price_hour"]
    if limit is not None:
        w = Window.partitionBy("series_id").orderBy(*order)
        out = rows.withColumn("row_no", F.row_number().over(w)).where(F.col("row_no") <= limit)
    else:
        out = positions_in_order(rows, ["series_id"], order, "row_no")
    return out.select("series_id", F.col("row_no").cast("bigint").alias("row_no"),
                      "price_date", "price_hour", "price", "unit")


def scan_prices(spark: SparkSession, tables: str) -> DataFrame:
    return TB.scan_prices(TB.read_table(spark, tables, STORED_PRICES))


def scan_daily_stats(spark: SparkSession, tables: str) -> DataFrame:
    return TB.scan_daily_stats(TB.read_table(spark, tables, STORED_DAILY_STATS))


def hour_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    rows = TB.read_stored_prices(spark, tables)
    return rows.select("series_id", "price_date", "price_hour",
                       hour_timestamp_column("price_date", "price_hour").alias("ts"))


def hour_key(spark: SparkSession, tables: str) -> DataFrame:
    rows = TB.read_stored_prices(spark, tables)
    return rows.select("series_id", "price_date", "price_hour",
                       hour_key_column("price_date", "price_hour").alias("hour_key"))


def date_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Text forms of every stored date (file names, displays, request bounds)."""
    dates = TB.read_table(spark, tables, STORED_PRICES).select(
        F.col("fecha").alias("price_date")).distinct()
    labels = date_label_columns("price_date")
    return dates.select("price_date", *[c.alias(n) for n, c in labels.items()])


def date_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """First and last stored date, distinct dates and rows per series of the history."""
    raw = TB.read_table(spark, tables, PRICE_HISTORY)
    d = F.to_date("fecha")
    return (raw.groupBy("series_id")
            .agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"),
                 F.count_distinct(d).alias("days_covered"),
                 F.count(F.lit(1)).alias("row_count")))


def read_table_by_date(spark: SparkSession, tables: str, columns: list[str] | None = None,
                       where: str | None = None) -> DataFrame:
    """The stored prices as a database would serve a query: typed columns, optional filter.

    ``columns`` selects canonical columns and ``where`` is a SQL condition on
    them; both reach the Parquet scan (column pruning, pushed filters). A
    JDBC source uses :func:`pricegrid.sources.tables.read_jdbc_table`, split
    on the date column, with the same projection.
    """
    rows = TB.read_stored_prices(spark, tables)
    if where:
        rows = rows.where(where)
    cols = columns or ["series_id", "price_date", "price_hour", "price", "unit", "created_at"]
    return rows.select(*cols)
