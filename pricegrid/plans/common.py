"""Shared plumbing of the jobs: reading a period of history, default periods."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.functions.columns import ntz_literal
from pricegrid.operators.analytics import Period
from pricegrid.schemas import PRICE_HISTORY
from pricegrid.sources.tables import history_prices, read_table


def as_date(value) -> date | None:
    """A date from a date, a datetime or ISO text (None stays None)."""
    if value is None or (isinstance(value, date) and not isinstance(value, datetime)):
        return value
    if isinstance(value, datetime):
        return value.date()
    return date.fromisoformat(str(value))


Span = tuple[date, date]


def raw_history_between(spark: SparkSession, tables: str, *spans: Span) -> DataFrame:
    """Raw history rows whose date lies in one of some spans (first and last date).

    The bounds are written on the stored timestamp column itself, so the
    Parquet scan receives them as pushed filters and skips row groups.
    """
    return on_dates(read_table(spark, tables, PRICE_HISTORY), *spans)


def touched_spans(batch: DataFrame) -> list[Span]:
    """The calendar months a batch touches, neighbours joined, as first and last date.

    A row that lands years late adds its own month only. There is at most one
    span for every other month, however large the batch is.
    """
    months = (batch.select(F.trunc("price_date", "month").alias("m")).where("m is not null")
              .distinct().collect())
    spans: list[Span] = []
    for first in sorted(r["m"] for r in months):
        last = (first + timedelta(days=31)).replace(day=1) - timedelta(days=1)
        if spans and spans[-1][1] + timedelta(days=1) == first:
            spans[-1] = spans[-1][0], last
        else:
            spans.append((first, last))
    return spans


def on_dates(history: DataFrame, *spans: Span) -> DataFrame:
    """Stored history rows within some spans, as a filter that reaches the scan."""
    within = F.lit(False)
    for first, last in spans:
        lo = datetime.combine(first, time())
        hi = datetime.combine(last + timedelta(days=1), time())
        within |= (F.col("fecha") >= ntz_literal(lo)) & (F.col("fecha") < ntz_literal(hi))
    return history.where(within)


def stored_span(spark: SparkSession, tables: str) -> Period | None:
    """First and last stored date of the history, over all series."""
    row = (read_table(spark, tables, PRICE_HISTORY)
           .agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi")).first())
    if row is None or row["lo"] is None:
        return None
    return Period(as_date(row["lo"]), as_date(row["hi"]))


def resolve_period(spark: SparkSession, tables: str, start=None, end=None) -> Period:
    """The report period; an open end defaults to the stored span's end.

    Without arguments the period is every stored date, so a report covers
    the whole history.
    """
    start, end = as_date(start), as_date(end)
    if start is None or end is None:
        span = stored_span(spark, tables)
        if span is None:
            today = date.today()
            span = Period(today, today)
        start = start or span.start
        end = end or span.end
    return Period(start, end)


def history_for(spark: SparkSession, tables: str, *periods: Period) -> DataFrame:
    """Canonical history rows of the union of some periods (one pruned scan)."""
    first = min(p.start for p in periods)
    last = max(p.end for p in periods)
    rows = history_prices(raw_history_between(spark, tables, (first, last)))
    cond = None
    for p in periods:
        c = p.contains(F.col("price_date"))
        cond = c if cond is None else (cond | c)
    return rows.where(cond)
