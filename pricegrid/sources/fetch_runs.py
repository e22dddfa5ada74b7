"""Fetch runs that can be repeated: every request until its first good answer.

A run keeps all answers in a folder. Starting it again with the same folder
sends only the requests that have no good answer yet, so a run that failed on
one day goes on with that day. A good answer has status 200 and a complete JSON
body about an indicator.

Who answers is up to a *sender*, a function from open requests to answers:
:func:`api_sender` calls the price API, and :func:`recorded_sender` takes the
answers from recorded traffic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegrid.sources.fetch import FetchFailed, fetch
from pricegrid.sources.store import path_exists

REQUEST = ["series_id", "range_start", "range_end"]
# What the API sees of a request.
PARAMETERS = ["indicator_id", "geo_id", "start_text", "end_text"]
ANSWER_COLUMNS = "series_id string, range_start date, range_end date, requested_at timestamp_ntz, " \
                 "http_status int, body string, attempts int"
# Requests that a run sends before it stores their answers.
SENT_AT_ONCE = 1000

Sender = Callable[[DataFrame], DataFrame]


def is_good() -> Column:
    """Whether an answer has status 200 and a complete body about an indicator."""
    indicator = F.try_variant_get(F.try_parse_json("body"), "$.indicator", "variant")
    return F.coalesce((F.col("http_status") == 200) & indicator.isNotNull(), F.lit(False))


def api_sender(transport, parallelism: int = 8, attempts: int = 4,
               wait_seconds: float = 300) -> Sender:
    """Answers from the price API; a request that fails is sent again after a pause."""
    def send(requests: DataFrame) -> DataFrame:
        return fetch(requests, transport, parallelism, attempts=attempts, wait_seconds=wait_seconds)
    return send


def recorded_sender(log: DataFrame, attempts: int | None = None) -> Sender:
    """Answers from recorded traffic: log_id, the parameters as sent, sent_at, status and body.

    A request gets what was recorded for exactly its parameters, in the order in
    which it was sent: the first good answer among the next ``attempts`` (all,
    if None), else the last failure. A request that was not sent so often gets no
    answer. The bodies are joined only to the chosen answers.
    """
    recorded = log.select("log_id", F.struct(
        F.col("indicator_id"), F.col("geo_id"), F.col("start_date").alias("start_text"),
        F.col("end_date").alias("end_text")).alias("parameters"),
        F.col("sent_at").alias("requested_at"), "http_status", "body")
    order = Window.partitionBy("parameters").orderBy("requested_at", "log_id")
    numbered = (recorded.withColumn("good", is_good())
                .select("log_id", "parameters", "good", F.row_number().over(order).alias("number")))

    def send(requests: DataFrame) -> DataFrame:
        asked = requests.select(*REQUEST, F.struct(*PARAMETERS).alias("parameters"), "sent")
        within = F.col("number") > F.col("sent")
        if attempts is not None:
            within &= F.col("number") <= F.col("sent") + attempts
        answer = F.struct("number", "log_id")
        chosen = (asked.join(numbered, "parameters").where(within).groupBy(*REQUEST, "sent")
                  .agg(F.coalesce(F.min(F.when(F.col("good"), answer)), F.max(answer)).alias("answer")))
        return (chosen.select(*REQUEST, "answer.log_id",
                              (F.col("answer.number") - F.col("sent")).alias("attempts"))
                .join(recorded, "log_id")
                .select(*REQUEST, "requested_at", "http_status", "body", "attempts"))
    return send


class FetchRun:
    """The answers to a set of requests so far, kept in a folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def answers(self) -> DataFrame:
        """All stored answers, good ones and the last failure of each start."""
        reader = self.spark.read.schema(f"{ANSWER_COLUMNS}, good boolean")
        if path_exists(self.spark, self.folder):
            return reader.parquet(self.folder)
        return self.spark.createDataFrame([], f"{ANSWER_COLUMNS}, good boolean")

    def good_answers(self) -> DataFrame:
        """The good answer of each request, with the attempts of all starts."""
        attempts = self.answers().groupBy(*REQUEST).agg(F.sum("attempts").cast("int").alias("attempts"))
        return self.answers().where("good").drop("attempts", "good").join(attempts, REQUEST)

    def open_requests(self, requests: DataFrame) -> DataFrame:
        """Requests without a good answer; ``sent`` says how often each was sent already."""
        so_far = self.answers().groupBy(*REQUEST).agg(F.sum("attempts").alias("sent"),
                                                      F.max("good").alias("good"))
        return (requests.drop("sent").join(so_far, REQUEST, "left")
                .where(~F.coalesce("good", F.lit(False))).drop("good")
                .withColumn("sent", F.coalesce("sent", F.lit(0))))

    def start(self, requests: DataFrame, sender: Sender, at_once: int | None = SENT_AT_ONCE) -> None:
        """Send all open requests and store the answers.

        At most about ``at_once`` requests are sent before their answers are
        stored, so that a lost task or a stopped run repeats no more than these.
        """
        left = self.open_requests(requests)
        steps = 1 if at_once is None else -(-left.count() // at_once)
        part = F.pmod(F.xxhash64(*REQUEST), F.lit(max(1, steps)))
        for step in range(steps):
            answers = sender(left.where(part == step) if steps > 1 else left)
            (answers.select(*(F.col(c.split()[0]).cast(c.split()[1])
                              for c in ANSWER_COLUMNS.split(", ")), is_good().alias("good"))
             .write.mode("append").parquet(self.folder))

    def start_strict(self, requests: DataFrame, sender: Sender,
                     at_once: int | None = SENT_AT_ONCE) -> None:
        """Like :meth:`start`, but fails if a request is left without a good answer.

        The good answers are stored all the same.
        """
        self.start(requests, sender, at_once)
        failed = self.open_requests(requests)
        if failures := failed.count():
            first = failed.orderBy("range_start", "series_id").first()
            raise FetchFailed(f"{failures} requests without a good answer, the first for "
                              f"{first['series_id']} from {first['range_start']}")
