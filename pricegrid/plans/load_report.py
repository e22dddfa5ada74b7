"""Run log of the API loads: what each response brought, or why it did not load.

The runs of a series apply one after the other, so an hour is inserted by the
first run that brings it, unless it was stored before all of them. Every body
is parsed once into the hours it holds; the rest works on these small rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegrid.functions.columns import wall_clock
from pricegrid.schemas import (
    API_RESPONSES,
    INSERT_ONLY,
    KEY,
    PRICE_DECIMAL,
    PRICE_SERIES,
    UPSERT,
)
from pricegrid.session import run_folder
from pricegrid.sources import payloads as P
from pricegrid.sources import tables as TB


def parsed_runs(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per response of a known series: why it fails, and the own-zone hours it brings.

    For upsert series an unreadable timestamp, or an own-zone price that the
    store can't hold, fails the whole run, and a repeated hour counts once.
    """
    series = catalog.select("series_id", "write_policy", F.col("geo_id").alias("zone"))
    upsert = F.col("write_policy") == UPSERT

    def own(value: Column) -> Column:
        return ~F.col("has_geo") | F.coalesce(value["geo_id"] == F.col("zone"), F.lit(False))

    def bad(value: Column) -> Column:
        price = F.when(F.col("has_value"), value["value"]).otherwise(value["price"])
        return wall_clock(value["datetime"]).isNull() | (
            own(value) & price.try_cast(PRICE_DECIMAL).isNull())

    hours = F.filter(F.transform(F.filter("values", own), lambda v: F.date_trunc(
        "HOUR", wall_clock(v["datetime"])).cast("timestamp_ntz")), lambda t: t.isNotNull())
    reason = F.coalesce(P.reject_reason(),
                        F.when(upsert & F.exists("values", bad), F.lit("bad_value")))
    return (P.parse_bodies(responses.join(series, "series_id"))
            .select("response_id", "series_id", "write_policy", "requested_at",
                    reason.alias("reason"),
                    F.when(upsert, F.array_distinct(hours)).otherwise(hours).alias("hours")))


def report_runs(runs: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows read, inserted and found stored for each run of :func:`parsed_runs`.

    ``stored`` has the hourly keys held before the first run.
    """
    brought = (runs.where("reason is null")
               .select("response_id", "requested_at", "series_id", F.explode("hours").alias("at"))
               .groupBy("series_id", F.to_date("at").alias("price_date"),
                        F.hour("at").alias("price_hour"), "requested_at", "response_id")
               .agg(F.count("*").alias("rows")))
    turn = F.row_number().over(Window.partitionBy(*KEY).orderBy("requested_at", "response_id"))
    held = stored.select(*KEY).distinct().withColumn("held", F.lit(True))
    counts = (brought.withColumn("turn", turn).join(held, KEY, "left")
              .groupBy("response_id")
              .agg(F.sum("rows").alias("rows_read"),
                   F.sum(F.when((F.col("turn") == 1) & F.col("held").isNull(), F.col("rows"))
                         .otherwise(0)).alias("rows_inserted")))
    read, inserted = (F.coalesce(c, F.lit(0)) for c in ("rows_read", "rows_inserted"))
    return (runs.select("response_id", "series_id", "reason").join(counts, "response_id", "left")
            .select("response_id", "series_id", "reason", read.alias("rows_read"),
                    inserted.alias("rows_inserted"), (read - inserted).alias("rows_existing")))


def load_report(spark: SparkSession, tables: str, log: str | None = None) -> DataFrame:
    """Report every API response as one load run and append the report to the run log.

    ``log`` is the folder of the run log table; by default a new one. The
    result is this report only.
    """
    out = run_folder(spark, "load_report")
    catalog = TB.read_table(spark, tables, PRICE_SERIES)
    parsed = os.path.join(out, "runs")
    parsed_runs(TB.read_table(spark, tables, API_RESPONSES), catalog).write.parquet(parsed)
    policies = catalog.select("series_id", "write_policy")
    stored = (TB.read_history(spark, tables).select(*KEY).withColumn("store", F.lit(INSERT_ONLY))
              .unionByName(TB.read_stored_prices(spark, tables).select(*KEY)
                           .withColumn("store", F.lit(UPSERT)))
              .join(policies, "series_id").where("store = write_policy"))
    report = os.path.join(out, "report")
    report_runs(spark.read.parquet(parsed), stored).write.parquet(report)
    result = spark.read.parquet(report)
    result.write.mode("append").parquet(log or os.path.join(out, "log"))
    return result
