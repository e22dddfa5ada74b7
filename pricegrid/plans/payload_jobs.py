"""Jobs over the raw API responses: parse, classify, normalise, archive, write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricegrid.functions.columns import (
    offset_minutes,
    positional_date,
    positional_hour,
    wall_clock,
)
from pricegrid.operators import normalize as N
from pricegrid.operators.positions import positions_in_order
from pricegrid.schemas import API_RESPONSES, INSERT_ONLY, PRICE_SERIES
from pricegrid.session import run_folder
from pricegrid.sources import payloads as P
from pricegrid.sources import store as S
from pricegrid.sources.tables import read_table

OBSERVATION_COLUMNS = ["response_id", "series_id", "value_index", "datetime", "value",
                       "price", "geo_id"]


def _responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, API_RESPONSES)


def _catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, PRICE_SERIES)


def _observations(spark: SparkSession, tables: str) -> DataFrame:
    return P.explode_payloads(_responses(spark, tables))


def explode_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """One row per element of indicator.values of each status-200 response."""
    return _observations(spark, tables).select(*OBSERVATION_COLUMNS)


def classify_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Acceptance verdict and first rejection reason of every response."""
    return P.classify_payloads(_responses(spark, tables))


def filter_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Observations of each series' own zone (whole payloads without zones)."""
    return (N.filter_zone(_observations(spark, tables), _catalog(spark, tables))
            .select(*OBSERVATION_COLUMNS))


def drop_bad_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Observations whose timestamp reads as a wall-clock time, with that time."""
    return (N.drop_bad_timestamps(_observations(spark, tables))
            .select("response_id", "value_index", "datetime", "wall_clock"))


def resolve_price(spark: SparkSession, tables: str) -> DataFrame:
    """The price field each payload uses and its value in every observation."""
    return (N.resolve_price(_observations(spark, tables))
            .select("response_id", "value_index", "source", "resolved"))


def parse_wall_clock(spark: SparkSession, tables: str) -> DataFrame:
    """Every observation's timestamp text read as local wall-clock time (or null)."""
    return _observations(spark, tables).select(
        "response_id", "value_index", "datetime", wall_clock("datetime").alias("wall_clock"))


def local_date_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Local date, hour and written UTC offset of every readable timestamp."""
    obs = _observations(spark, tables).withColumn("_wc", wall_clock("datetime"))
    return (obs.where(F.col("_wc").isNotNull())
            .select("response_id", "value_index",
                    F.to_date("_wc").alias("local_date"),
                    F.hour("_wc").alias("local_hour"),
                    offset_minutes("datetime").alias("offset_minutes")))


def positional_date_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Date and hour read by character position, the fallback reading."""
    return (_observations(spark, tables).where(F.col("datetime").isNotNull())
            .select("response_id", "value_index",
                    positional_date("datetime").alias("pos_date"),
                    positional_hour("datetime").alias("pos_hour")))


def normalize_prices(spark: SparkSession, tables: str) -> DataFrame:
    """The normalised hourly batch of every usable response, numbered in arrival order.

    ``seq`` is dense and 1-based over responses by ``requested_at`` then
    ``response_id`` and elements by array position.
    """
    rows = N.normalize_responses(_responses(spark, tables), _catalog(spark, tables),
                                 keep=["requested_at"])
    numbered = positions_in_order(rows, [], ["requested_at", "response_id", "value_index"],
                                  "seq")
    return numbered.select("seq", "response_id", "series_id", "price_date", "price_hour",
                           "price", "unit")


def union_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised rows of the latest answer of every backfill range, all kept."""
    rows = latest_range_batch(spark, tables, ["backfill"], policy=None)
    return rows.select("series_id", "range_start", "range_end", "price_date", "price_hour",
                       "price", "unit")


def latest_range_batch(spark: SparkSession, tables: str, kinds: list[str] | None,
                       policy: str | None = INSERT_ONLY) -> DataFrame:
    """Normalised rows of the latest response per series and range.

    ``policy`` limits the series to one write policy (None keeps all).
    """
    responses = _responses(spark, tables)
    catalog = _catalog(spark, tables)
    if kinds is not None:
        responses = responses.where(F.col("request_kind").isin(*kinds))
    if policy is not None:
        series = catalog.where(F.col("write_policy") == policy).select("series_id")
        responses = responses.join(series, "series_id", "left_semi")
    chosen = P.latest_responses(responses)
    return N.normalize_responses(chosen, catalog,
                                 keep=["range_start", "range_end", "requested_at"])


ARCHIVE_LABELS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("range_start", T.DateType()),
    T.StructField("range_end", T.DateType()),
])


def archive_raw(spark: SparkSession, tables: str, archive: str | None = None) -> DataFrame:
    """Archive every successful raw response under its series and range.

    The latest answer per range wins, as a re-fetch overwrites the archive;
    dynamic partition overwrite replaces only the ranges written again.
    Returns the archive read back.
    """
    archive = archive or run_folder(spark, "archive")
    ok = _responses(spark, tables).where(F.col("http_status") == 200)
    latest = P.latest_responses(ok)
    write_archive(latest, archive)
    return read_archive(spark, archive)


def write_archive(responses: DataFrame, archive: str) -> None:
    """Save raw bodies byte for byte, one folder per series and requested range."""
    S.write_partitioned(
        responses.select("series_id", "range_start", "range_end", "response_id",
                         "requested_at", "body"),
        archive, ["series_id", "range_start", "range_end"], "parquet")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    schema = T.StructType([T.StructField("response_id", T.LongType()),
                           T.StructField("requested_at", T.TimestampNTZType()),
                           T.StructField("body", T.StringType())] + ARCHIVE_LABELS.fields)
    return (spark.read.schema(schema).parquet(archive)
            .select("series_id", "range_start", "range_end", "response_id", "body"))


RANGE_LABELS = ARCHIVE_LABELS


def write_prices_csv(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Processed CSV per series and requested range of backfill and daily answers.

    Returns the files read back with their series and range labels.
    """
    out = out or run_folder(spark, "processed")
    rows = latest_range_batch(spark, tables, ["backfill", "daily"], policy=None)
    S.write_prices_csv(rows, out, ["series_id", "range_start", "range_end"])
    back = S.read_prices_csv(spark, out, RANGE_LABELS)
    return back.select("series_id", "range_start", "range_end", "fecha", "hora",
                       "precio_kwh", "unidad")


BACKUP_LABELS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("first_label", T.StringType()),
    T.StructField("last_label", T.StringType()),
])


def backup_rows(batch: DataFrame) -> DataFrame:
    """A batch with the labels of its per-series backup file and a text date."""
    bounds = (batch.groupBy("series_id")
              .agg(F.date_format(F.min("price_date"), "yyyyMMdd").alias("first_label"),
                   F.date_format(F.max("price_date"), "yyyyMMdd").alias("last_label")))
    return (batch.join(bounds, "series_id")
            .withColumn("fecha_str", F.date_format("price_date", "yyyy-MM-dd")))


def write_history_backup(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One backup CSV per series of its whole backfill batch, named by first and last date."""
    out = out or run_folder(spark, "backup")
    batch = latest_range_batch(spark, tables, ["backfill"], policy=None)
    write_backup(backup_rows(batch), out)
    return read_backup(spark, out)


def write_backup(rows: DataFrame, out: str) -> None:
    files = rows.select("series_id", "first_label", "last_label",
                        F.col("price_date").alias("fecha"), F.col("price_hour").alias("hora"),
                        F.col("price").alias("precio_kwh"), F.col("unit").alias("unidad"),
                        "fecha_str")
    S.write_partitioned(files, out, ["series_id", "first_label", "last_label"], "csv",
                        header=True)


def read_backup(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("fecha", T.DateType()),
                           T.StructField("hora", T.IntegerType()),
                           T.StructField("precio_kwh", T.DoubleType()),
                           T.StructField("unidad", T.StringType()),
                           T.StructField("fecha_str", T.StringType())] + BACKUP_LABELS.fields)
    back = spark.read.schema(schema).option("header", True).csv(out)
    return back.select("series_id", "first_label", "last_label", "fecha", "hora",
                       "precio_kwh", "unidad", "fecha_str")
