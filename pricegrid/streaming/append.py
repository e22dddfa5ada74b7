"""Streaming insert-only load of landed API responses.

Responses land as Parquet files in a landing folder, in the order they were
requested. Each micro-batch keeps the responses of insert-only series,
normalises them, and appends the rows whose hourly key is neither in the
history nor in an earlier batch; within a batch a new key takes only the
rows of its first response (by request time, then response id), all its
repeats included.

Exactly-once: each batch writes its rows into its own folder
``appends/batch=<id>`` with overwrite, and computes "already stored" from
the history *without* that folder. A batch replayed after a failure
therefore rewrites the same rows instead of adding or losing any, and the
checkpoint lets a restarted query resume after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricegrid.operators import merge as M
from pricegrid.operators import normalize as N
from pricegrid.plans.common import touched_spans
from pricegrid.schemas import HISTORY_SCHEMA, INSERT_ONLY, KEY, PRICE_HISTORY, PRICE_SERIES
from pricegrid.session import run_folder
from pricegrid.sources import tables as TB
from pricegrid.sources.change_store import tasks_for
from pricegrid.sources.store import path_exists, to_history_rows

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("request_kind", T.StringType()),
    T.StructField("range_start", T.DateType()),
    T.StructField("range_end", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


# Appended rows carry the batch that wrote them as a folder label.
APPENDS_SCHEMA = T.StructType(HISTORY_SCHEMA.fields + [T.StructField("batch", T.LongType())])


HOURS_SCHEMA = "series_id string, price_date date, hours int, batch bigint"
# The batch number under which the hours of the table before the stream are kept.
_BEFORE = -1


class AppendSink:
    """History = the stored table plus one folder of appended rows per batch.

    Beside the rows, an index keeps which hours of each series and date are
    stored, as one number. Micro-batches look up hours there and never read the
    history; the stored table is read once, when the stream first starts.
    """

    def __init__(self, spark: SparkSession, base_path: str, folder: str):
        self.spark = spark
        self.base_path = base_path
        self.appends = os.path.join(folder, "appends")
        self.index = os.path.join(folder, "stored_hours")
        if not path_exists(spark, os.path.join(self.index, f"batch={_BEFORE}", "_SUCCESS")):
            self._write_hours(_BEFORE, TB.history_prices(spark.read.parquet(base_path)))

    def _write_hours(self, batch_id: int, rows: DataFrame) -> None:
        (M.stored_hours(rows.select(*KEY)).write.mode("overwrite")
         .parquet(os.path.join(self.index, f"batch={batch_id}")))

    def stored_hours(self, rows: DataFrame, excluding_batch: int | None = None) -> DataFrame:
        """The stored hours of each series and date, for the months that some rows touch."""
        near = F.lit(False)
        for first, last in touched_spans(rows):
            near |= F.col("price_date").between(F.lit(first), F.lit(last))
        hours = self.spark.read.schema(HOURS_SCHEMA).parquet(self.index).where(near)
        if excluding_batch is not None:
            hours = hours.where(F.col("batch") != excluding_batch)
        return hours.groupBy("series_id", "price_date").agg(F.bit_or("hours").alias("hours"))

    def history(self) -> DataFrame:
        """All rows of the stored table and the stream."""
        base = self.spark.read.parquet(self.base_path).select(
            "series_id", "fecha", "hora", "precio_kwh", "unidad")
        return base.unionByName(self.appended())

    def write_batch(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch's rows, then their hours; writing it again replaces both."""
        target = os.path.join(self.appends, f"batch={batch_id}")
        to_history_rows(rows).write.mode("overwrite").parquet(target)
        written = self.spark.read.schema(HISTORY_SCHEMA).parquet(target)
        self._write_hours(batch_id, TB.history_prices(written))

    def appended(self) -> DataFrame:
        """Every row appended by the stream, in the stored layout."""
        if not path_exists(self.spark, self.appends):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(APPENDS_SCHEMA).parquet(self.appends).drop("batch")


def new_rows_of_batch(responses: DataFrame, catalog: DataFrame, sink: AppendSink,
                      batch_id: int) -> DataFrame:
    """Rows of one micro-batch to append: new keys, from their first response."""
    series = catalog.where(F.col("write_policy") == INSERT_ONLY).select("series_id")
    kept = responses.join(series, "series_id", "left_semi")
    staged = os.path.join(sink.appends + "_staged", f"batch={batch_id}")
    N.normalize_responses(kept, catalog, keep=["requested_at"]).write.mode("overwrite").parquet(staged)
    rows = sink.spark.read.parquet(staged)
    # The number of tasks follows the rows. Dealt by day, they need no other shuffle below,
    # and the hint keeps Spark from broadcasting the stored hours, whose files are small.
    tasks, day = tasks_for(rows.count()), ["series_id", "price_date"]
    stored = sink.stored_hours(rows, excluding_batch=batch_id).repartition(tasks, *day)
    fresh = M.new_rows_by_hours(rows.repartition(tasks, *day), stored.hint("merge"))
    return M.first_carrier_rows(fresh, ["requested_at", "response_id"])


def stream_append_new(spark: SparkSession, landing: str, tables: str,
                      folder: str | None = None, max_files_per_trigger: int = 1,
                      available_now: bool = True):
    """Start the streaming insert-only load; returns (query, sink).

    With ``available_now`` the query processes everything landed so far and
    stops; otherwise it keeps running and picks up new files.
    """
    folder = folder or run_folder(spark, "stream_append")
    sink = AppendSink(spark, TB.table_path(tables, PRICE_HISTORY), folder)
    catalog = TB.read_table(spark, tables, PRICE_SERIES)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = new_rows_of_batch(batch, catalog, sink, batch_id)
        sink.write_batch(batch_id, rows)

    stream = (spark.readStream.schema(RESPONSE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing))
    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), sink


def run_append_stream(spark: SparkSession, landing: str, tables: str,
                      folder: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Run the load over everything landed and return the appended rows."""
    query, sink = stream_append_new(spark, landing, tables, folder, max_files_per_trigger)
    query.awaitTermination()
    return TB.history_prices(sink.appended()).select(
        "series_id", "price_date", "price_hour", "price", "unit")
