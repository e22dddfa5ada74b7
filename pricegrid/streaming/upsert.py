"""Streaming upsert of landed CSV rows into the stored price table.

Landed rows arrive as Parquet files in a landing folder, in arrival
(``seq``) order. Each micro-batch keeps the rows of upsert series, sets the
invalid ones aside with their reasons, keeps the latest valid row per hourly
key and merges it into the price store; the statistics of
every touched series and date are then recomputed from the merged prices.

The store remembers the ``seq`` that set each price, and a row only
replaces a stored price when its ``seq`` is greater. Merging is therefore
idempotent and order-independent: replaying a batch, or splitting the
stream into other batches, gives the same prices and units.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricegrid.operators import merge as M
from pricegrid.operators import quality as Q
from pricegrid.plans.load_jobs import PRICES, price_store, upsert_batch
from pricegrid.schemas import KEY, PRICE_DECIMAL, PRICE_SERIES, UPSERT
from pricegrid.session import run_folder
from pricegrid.sources import tables as TB
from pricegrid.sources.change_store import tasks_for

LANDED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("fecha", T.StringType()),
    T.StructField("hora", T.StringType()),
    T.StructField("precio_kwh", T.StringType()),
    T.StructField("unidad", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])


def merge_latest(stored: DataFrame, batch: DataFrame, now) -> DataFrame:
    """Merge one row per key; a row wins only with a greater ``seq`` than the stored one.

    ``stored`` carries ``source_seq`` (null for rows imported without one).
    New keys get ``now`` as creation time; stored keys keep theirs.
    """
    s = stored.select(*KEY, F.col("price").alias("_s_price"), F.col("unit").alias("_s_unit"),
                      F.col("created_at").alias("_s_created"),
                      F.col("source_seq").alias("_s_seq"), F.lit(True).alias("_in_store"))
    b = batch.select(*KEY, F.col("price").cast(PRICE_DECIMAL).alias("_b_price"),
                     F.col("unit").alias("_b_unit"), F.col("seq").alias("_b_seq"))
    m = s.join(b, KEY, "full_outer")
    in_store = F.coalesce(F.col("_in_store"), F.lit(False))
    wins = F.col("_b_seq").isNotNull() & (
        F.col("_s_seq").isNull() | (F.col("_b_seq") > F.col("_s_seq")))
    return m.select(
        *KEY,
        F.when(wins, F.col("_b_price")).otherwise(F.col("_s_price")).alias("price"),
        F.when(wins, F.col("_b_unit")).otherwise(F.col("_s_unit")).alias("unit"),
        M.stamp_created_at(in_store, F.col("_s_created"), now).alias("created_at"),
        F.when(wins, F.col("_b_seq")).otherwise(F.col("_s_seq")).alias("source_seq"),
    )


class UpsertSink:
    """The price and statistics store that a streaming upsert changes."""

    def __init__(self, spark: SparkSession, tables: str, folder: str):
        self.store = price_store(spark, os.path.join(folder, "store"), tables)
        self.store.initial[PRICES] = self.store.initial[PRICES].withColumn(
            "source_seq", F.lit(None).cast("bigint"))

    def apply(self, valid: DataFrame, now) -> None:
        # Each task gets a limited number of rows, which a file may exceed, and they are
        # deduplicated once for all that the merge does with them.
        rows = valid.select(*KEY, "seq", "price", "unit").repartition(tasks_for(valid.count()), *KEY)
        latest = run_folder(self.store.spark, "latest_prices")
        M.dedup_hours(rows).write.parquet(latest)
        upsert_batch(self.store, self.store.spark.read.parquet(latest), now, merge=merge_latest)

    def prices(self) -> DataFrame:
        return self.store.read(PRICES).select(*KEY, "price", "unit", "created_at")


def stream_upsert_stats(spark: SparkSession, landing: str, tables: str,
                        folder: str | None = None, max_files_per_trigger: int = 1,
                        available_now: bool = True):
    """Start the streaming upsert; returns (query, sink)."""
    folder = folder or run_folder(spark, "stream_upsert")
    sink = UpsertSink(spark, tables, folder)
    series = (TB.read_table(spark, tables, PRICE_SERIES)
              .where(F.col("write_policy") == UPSERT).select("series_id"))
    quarantine = os.path.join(folder, "quarantine")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(series, "series_id", "left_semi")
        valid, bad = Q.split_landed(rows)
        bad.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))
        staged = os.path.join(folder, "valid", f"batch={batch_id}")
        valid.write.mode("overwrite").parquet(staged)
        valid = spark.read.parquet(staged)
        batch_clock = valid.agg(F.max("landed_at")).first()[0]
        sink.apply(valid, batch_clock)

    stream = (spark.readStream.schema(LANDED_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing))
    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), sink


def run_upsert_stream(spark: SparkSession, landing: str, tables: str,
                      folder: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Run the streaming upsert over everything landed; return the final price table."""
    query, sink = stream_upsert_stats(spark, landing, tables, folder, max_files_per_trigger)
    query.awaitTermination()
    return sink.prices()
