"""Write policies as joins: insert-only new rows and upserts.

Insert-only: a batch row is new when its key (series, date, hour) is not
stored; repeats within the batch all survive (anti join). Upsert: one row
per key survives in the batch (latest arrival), a batch key replaces the
stored price and unit, and a new key is inserted with a creation time
(full outer join). All joins are on the whole hourly key, so a hot series
spreads over as many partitions as it has hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.functions.columns import ntz_literal
from pricegrid.schemas import KEY, PRICE_DECIMAL


def batch_dates(batch: DataFrame) -> DataFrame:
    """Distinct (series_id, price_date) pairs of a batch with their row count."""
    return (batch.where(F.col("price_date").isNotNull())
            .groupBy("series_id", "price_date")
            .agg(F.count(F.lit(1)).alias("row_count")))


def existing_for_dates(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows on the (series, date) pairs a batch touches (semi join).

    ``history`` must carry ``series_id`` and ``price_date``. Each stored row
    is returned at most once however many batch rows share its date.
    """
    dates = batch.select("series_id", "price_date").distinct()
    return history.join(dates, ["series_id", "price_date"], "left_semi")


def new_rows(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Batch rows whose hourly key is not stored (anti join on the key)."""
    return batch.join(history.select(*KEY), KEY, "left_anti")


def new_rows_scoped(batch: DataFrame, history: DataFrame) -> DataFrame:
    """The same rows as :func:`new_rows`, joined only to stored rows on the batch's dates.

    Callers that know the batch's first and last date filter ``history`` by
    them first, so that the scan skips the rest.
    """
    scoped = existing_for_dates(history.select(*KEY), batch)
    return batch.join(scoped, KEY, "left_anti")


def stored_hours(rows: DataFrame) -> DataFrame:
    """The stored hours of each series and date as one number: bit h stands for hour h."""
    return rows.groupBy("series_id", "price_date").agg(
        F.bit_or(F.expr("shiftleft(1, price_hour)")).alias("hours"))


def new_rows_by_hours(batch: DataFrame, hours: DataFrame) -> DataFrame:
    """The rows of :func:`new_rows` with a date and hour, looked up in :func:`stored_hours`.

    ``hours`` has one row per series and date.
    """
    is_free = F.expr("getbit(coalesce(hours, 0), price_hour) = 0")
    return batch.join(hours, ["series_id", "price_date"], "left").where(is_free).drop("hours")


def dedup_hours(rows: DataFrame, order_col: str = "seq") -> DataFrame:
    """One row per hourly key: the one with the greatest ``order_col``.

    Written as a grouped ``max_by`` so that partial aggregation collapses the
    revisions of a key before the shuffle.
    """
    others = [c for c in rows.columns if c not in KEY]
    winner = F.max_by(F.struct(*others), F.col(order_col)).alias("_w")
    return (rows.where(F.col("price_date").isNotNull() & F.col("price_hour").isNotNull())
            .groupBy(*KEY).agg(winner)
            .select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in others]))


def merge_upsert(stored: DataFrame, batch: DataFrame, now) -> DataFrame:
    """Merge a deduplicated batch into a stored table.

    ``stored``: key, price, unit, created_at. ``batch``: key, price, unit
    with one row per key. Batch keys take the incoming price and unit and
    keep the stored created_at; new keys get ``now``; stored keys the batch
    does not touch stay as they are.
    """
    s = stored.select(*KEY, F.col("price").alias("_s_price"), F.col("unit").alias("_s_unit"),
                      F.col("created_at").alias("_s_created"), F.lit(True).alias("_in_store"))
    b = batch.select(*KEY, F.col("price").cast(PRICE_DECIMAL).alias("_b_price"),
                     F.col("unit").alias("_b_unit"), F.lit(True).alias("_in_batch"))
    m = s.join(b, KEY, "full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    in_store = F.coalesce(F.col("_in_store"), F.lit(False))
    return m.select(
        *KEY,
        F.when(in_batch, F.col("_b_price")).otherwise(F.col("_s_price")).alias("price"),
        F.when(in_batch, F.col("_b_unit")).otherwise(F.col("_s_unit")).alias("unit"),
        stamp_created_at(in_store, F.col("_s_created"), now).alias("created_at"),
    )


def stamp_created_at(in_store, stored_created, now):
    """Creation time of a merged row: kept when stored, ``now`` when new."""
    return F.when(in_store, stored_created).otherwise(ntz_literal(now))


def created_at_for_keys(stored: DataFrame, batch_keys: DataFrame, now) -> DataFrame:
    """Per key of store or batch: whether it is new and its creation time."""
    s = stored.select(*KEY, F.col("created_at").alias("_s_created"),
                      F.lit(True).alias("_in_store"))
    b = batch_keys.select(*KEY).distinct()
    m = s.join(b, KEY, "full_outer")
    in_store = F.coalesce(F.col("_in_store"), F.lit(False))
    return m.select(*KEY, (~in_store).alias("is_new"),
                    stamp_created_at(in_store, F.col("_s_created"), now).alias("created_at"))


def first_carrier_rows(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """Rows of each key that come from the first response carrying the key.

    ``rows`` has a ``response_id``; ``order_cols`` order responses (the last
    should be ``response_id``). All repeats from the first response stay; rows
    with an incomplete key go. One window over the hourly key decides, so the
    rows are made and shuffled once.
    """
    first = F.min_by("response_id", F.struct(*order_cols)).over(Window.partitionBy(*KEY))
    return (rows.dropna(subset=list(KEY)).withColumn("_first_response", first)
            .where(F.col("response_id") == F.col("_first_response"))
            .drop("_first_response"))
