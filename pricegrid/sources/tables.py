"""Readers of the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.functions.columns import clean_price
from pricegrid.schemas import (
    INSERT_ONLY,
    PRICE_HISTORY,
    PRICE_SERIES,
    STORED_DAILY_STATS,
    STORED_PRICES,
    UPSERT,
)


def table_path(tables: str, name: str) -> str:
    """Location of a table in a tables folder: ``<tables>/<name>.parquet``."""
    return os.path.join(tables, f"{name}.parquet")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, date_column: str,
                    lower: str, upper: str, partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in parallel, split into ranges of a date column.

    Each of ``partitions`` tasks reads one date range, so no single
    connection streams the whole table.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", date_column)
              .option("lowerBound", lower)
              .option("upperBound", upper)
              .option("numPartitions", str(partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def series_catalog(spark: SparkSession, tables: str,
                   policy: str | None = None) -> DataFrame:
    """The series catalog, optionally only the series of one write policy."""
    cat = read_table(spark, tables, PRICE_SERIES)
    if policy is not None:
        cat = cat.where(F.col("write_policy") == policy)
    return cat


def insert_only_series(spark: SparkSession, tables: str) -> DataFrame:
    return series_catalog(spark, tables, INSERT_ONLY)


def upsert_series(spark: SparkSession, tables: str) -> DataFrame:
    return series_catalog(spark, tables, UPSERT)


def history_prices(history: DataFrame) -> DataFrame:
    """The insert-only history in the canonical column names.

    ``price_date`` is the date of the midnight timestamp ``fecha`` and NaN
    prices are read as null; repeated rows stay.
    """
    return history.select(
        "series_id",
        F.to_date("fecha").alias("price_date"),
        F.col("hora").alias("price_hour"),
        clean_price("precio_kwh").alias("price"),
        F.col("unidad").alias("unit"),
    )


def stored_prices(stored: DataFrame) -> DataFrame:
    """The upsert store in the canonical column names."""
    return stored.select(
        "series_id",
        F.col("fecha").alias("price_date"),
        F.col("hora").alias("price_hour"),
        F.col("precio_kwh").alias("price"),
        F.col("unidad").alias("unit"),
        F.col("fecha_creacion").alias("created_at"),
    )


def stored_daily_stats(stats: DataFrame) -> DataFrame:
    """The stored daily statistics in the canonical column names."""
    return stats.select(
        "series_id",
        F.col("fecha").alias("price_date"),
        F.col("precio_medio").alias("avg_price"),
        F.col("precio_maximo").alias("max_price"),
        F.col("precio_minimo").alias("min_price"),
        F.col("hora_pico").alias("peak_hour"),
        F.col("hora_valle").alias("valley_hour"),
        F.col("fecha_creacion").alias("created_at"),
    )


def read_history(spark: SparkSession, tables: str) -> DataFrame:
    return history_prices(read_table(spark, tables, PRICE_HISTORY))


def read_stored_prices(spark: SparkSession, tables: str) -> DataFrame:
    return stored_prices(read_table(spark, tables, STORED_PRICES))


def read_stored_stats(spark: SparkSession, tables: str) -> DataFrame:
    return stored_daily_stats(read_table(spark, tables, STORED_DAILY_STATS))


def scan_prices(stored: DataFrame) -> DataFrame:
    """All stored hourly prices in chronological order per series."""
    return (stored_prices(stored).drop("created_at")
            .orderBy("series_id", "price_date", "price_hour"))


def scan_daily_stats(stats: DataFrame) -> DataFrame:
    """All stored daily statistics in date order per series."""
    return (stored_daily_stats(stats).drop("created_at")
            .orderBy("series_id", "price_date"))
