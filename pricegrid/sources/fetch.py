"""Fetching the price API: a request table, fetched in parallel tasks.

A request is one row: the series, its indicator and zone, and the local
date bounds. :func:`fetch` spreads the requests over a bounded number of
tasks (``parallelism``, so the API never sees more concurrent calls than
that) and calls a *transport* for each row with ``mapInPandas``. The
transport is injected; :class:`HttpTransport` calls the API. Answers saved by
the raw archive are a table: read them with ``spark.read.parquet``.

The API token lives only in the transport object; it is never written to a
column, a file or the archive.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricegrid.session import ship_package

FETCH_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("range_start", T.DateType()),
    T.StructField("range_end", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])


class FetchFailed(RuntimeError):
    """A strict fetch got an answer other than 200."""


class HttpTransport:
    """Calls ``<base_url>/<indicator_id>`` with the request's query parameters."""

    def __init__(self, base_url: str, token: str, timeout: float = 60.0):
        self.base_url = base_url.rstrip("/")
        self.token = token
        self.timeout = timeout

    def __call__(self, request: dict) -> tuple[int, str | None]:
        params = {"start_date": request["start_text"], "end_date": request["end_text"]}
        if request.get("geo_id") is not None:
            params["geo_ids[]"] = int(request["geo_id"])
        url = f"{self.base_url}/{int(request['indicator_id'])}?{urllib.parse.urlencode(params)}"
        headers = {"Accept": "application/json", "Content-Type": "application/json",
                   "x-api-key": self.token}
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def range_requests(plan: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests for planned ranges of one zone: whole local days, start to end.

    ``plan`` has ``series_id, range_start, range_end``; the catalog supplies
    the indicator and zone of each series.
    """
    cat = catalog.select("series_id", "indicator_id", "geo_id")
    return (plan.join(cat, "series_id")
            .withColumn("start_text", F.concat(F.date_format("range_start", "yyyy-MM-dd"),
                                               F.lit("T00:00:00")))
            .withColumn("end_text", F.concat(F.date_format("range_end", "yyyy-MM-dd"),
                                             F.lit("T23:59:59"))))


def day_requests(days: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests for single days of every zone: midnight to the next midnight.

    ``days`` has ``series_id`` and ``day``; the answer may hold the next
    day's hour 0.
    """
    cat = catalog.select("series_id", "indicator_id")
    return (days.join(cat, "series_id")
            .select("series_id", "indicator_id", F.lit(None).cast("int").alias("geo_id"),
                    F.col("day").alias("range_start"), F.col("day").alias("range_end"),
                    F.concat(F.date_format("day", "yyyy-MM-dd"), F.lit("T00:00:00"))
                    .alias("start_text"),
                    F.concat(F.date_format(F.date_add("day", 1), "yyyy-MM-dd"),
                             F.lit("T00:00:00")).alias("end_text")))


def _complete(status: int | None, body: str | None) -> bool:
    """Whether an answer needs no further attempt."""
    try:
        return status == 200 and "indicator" in json.loads(body or "")
    except (ValueError, TypeError):
        return False


def fetch(requests: DataFrame, transport, parallelism: int = 8, strict: bool = False,
          attempts: int = 1, wait_seconds: float = 300) -> DataFrame:
    """Call the transport for each request row in at most ``parallelism`` tasks.

    A request without a complete answer is sent again after ``wait_seconds``, at
    most ``attempts`` times in all. Returns one row per request with the last
    status and body; a transport error is kept as status null and its message.
    With ``strict`` any answer other than 200 fails the task, and so the job.
    """
    cols = ["series_id", "indicator_id", "geo_id", "range_start", "range_end",
            "start_text", "end_text"]
    ship_package(requests.sparkSession)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for req in pdf.to_dict("records"):
                for sent in range(1, attempts + 1):
                    if sent > 1:
                        time.sleep(wait_seconds)
                    status, body, error = None, None, None
                    try:
                        status, body = transport(req)
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                    if _complete(status, body):
                        break
                if strict and status != 200:
                    raise FetchFailed(f"{req['series_id']} {req['range_start']}: "
                                      f"status {status} {error or ''}")
                # One answer at a time: bodies are large and must not pile up.
                yield pd.DataFrame([{
                    "series_id": req["series_id"], "range_start": req["range_start"],
                    "range_end": req["range_end"],
                    "requested_at": datetime.now(timezone.utc).replace(tzinfo=None),
                    "http_status": status, "body": body, "error": error, "attempts": sent}],
                    columns=[f.name for f in FETCH_SCHEMA.fields])

    return requests.select(*cols).repartition(parallelism).mapInPandas(call, FETCH_SCHEMA)


def fetch_ranges(requests: DataFrame, transport, parallelism: int = 8) -> DataFrame:
    """Fetch planned ranges; failed requests yield no rows (see :func:`fetch` for all)."""
    return fetch(requests, transport, parallelism).where(F.col("http_status") == 200)


def fetch_days(requests: DataFrame, transport, parallelism: int = 8) -> DataFrame:
    """Fetch one-day requests; any answer other than 200 fails the run."""
    return fetch(requests, transport, parallelism, strict=True)

