"""Dense positions in a total order without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.session import checkpoint_root


def positions_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str],
                       out_col: str) -> DataFrame:
    """1-based position of each row within its group (or overall) in a total order.

    Rows are range-partitioned and sorted on (group, order), so each task
    holds a contiguous slice of the order. Positions inside a slice come from
    the sorted scan; a small table of per-slice counts (one row per task and
    group) gives each slice its offset. No group has to fit in one task,
    which matters when one series holds a large share of all rows.

    The order must be total (a unique key) so that positions are
    deterministic; the sorted slices are checkpointed to the shared
    checkpoint folder so that the counts and the rows read the same slices
    even if a task is re-run.
    """
    checkpoint_root(df.sparkSession)
    keys = group_cols + order_cols
    sliced = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = (sliced.groupBy("_slice", *group_cols)
              .agg(F.min("_mid").alias("_first_mid"), F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    w = w.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (sliced.join(offsets.select("_slice", *group_cols, "_first_mid", "_offset"),
                        ["_slice", *group_cols])
            .withColumn(out_col, F.col("_offset") + (F.col("_mid") - F.col("_first_mid")) + 1)
            .drop("_slice", "_mid", "_first_mid", "_offset"))


def weighted_positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                       weight_col: str, out_col: str) -> DataFrame:
    """Sum of ``weight_col`` over the rows before each row in its group's order.

    The same slice technique as :func:`positions_in_order`: range slices in
    (group, order), a running sum inside each slice (a window bounded by the
    slice), and per-slice group totals turned into offsets by a small
    window. The order must be total within a group.
    """
    checkpoint_root(df.sparkSession)
    keys = group_cols + order_cols
    sliced = (df.repartitionByRange(*keys)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    inside = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum(weight_col).over(inside), F.lit(0)))
    totals = sliced.groupBy("_slice", *group_cols).agg(F.sum(weight_col).alias("_total"))
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    w = w.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(w), F.lit(0)))
    return (local.join(offsets.select("_slice", *group_cols, "_offset"), ["_slice", *group_cols])
            .withColumn(out_col, F.col("_offset") + F.col("_local"))
            .drop("_slice", "_local", "_offset"))
