"""Raw API responses: parsing, classification and explosion into observations.

A response body is ``{"indicator": {"values": [{"value", "price",
"datetime", "geo_id", ...}, ...]}}``. The body is parsed once with an explicit
schema (``from_json``); payload-level facts such as "does any element carry a
geo_id" are computed on the parsed array *before* exploding, because the
zone filter and the price field choice are decided per payload, not per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.schemas import PAYLOAD


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``values`` (the parsed indicator.values array) and payload flags.

    ``values`` is null when the body is null, not JSON, has no indicator or
    no values array. The flags say whether at least one element has a
    non-null field; absent and always-null fields are the same, and a text
    ``"NaN"`` is no number and reads as null.
    """
    parsed = responses.withColumn(
        "_payload", F.from_json(F.col("body"), PAYLOAD, {"mode": "PERMISSIVE"}))
    number = lambda c: F.when(~F.isnan(c), c)
    values = F.transform("_payload.indicator.values", lambda v: v.withField(
        "value", number(v["value"])).withField("price", number(v["price"])))

    def any_field(name: str) -> Column:
        return F.coalesce(F.exists(values, lambda v: v[name].isNotNull()), F.lit(False))

    return (parsed
            .withColumn("has_indicator", F.col("_payload.indicator").isNotNull())
            .withColumn("values", values)
            .withColumn("has_value", any_field("value"))
            .withColumn("has_price", any_field("price"))
            .withColumn("has_datetime", any_field("datetime"))
            .withColumn("has_geo", any_field("geo_id"))
            .drop("_payload"))


def _parsed(responses: DataFrame) -> DataFrame:
    """Responses with their parsed values, unless they have them already."""
    return responses if "values" in responses.columns else parse_bodies(responses)


def reject_reason() -> Column:
    """Why a response of :func:`parse_bodies` is rejected: the first reason that applies, or null."""
    return (F.when(F.col("http_status") != 200, F.lit("http_error"))
            .when(~F.col("has_indicator"), F.lit("no_indicator"))
            .when(F.coalesce(F.size("values"), F.lit(-1)) <= 0, F.lit("no_values"))
            .when(~F.col("has_datetime"), F.lit("no_datetime"))
            .when(~(F.col("has_value") | F.col("has_price")), F.lit("no_price")))


def classify_payloads(responses: DataFrame) -> DataFrame:
    """Acceptance verdict per response with the first reason it is rejected.

    Reasons in order: http_error, no_indicator, no_values, no_datetime,
    no_price. ``reason`` is null and ``accepted`` true for a usable payload.
    """
    reason = reject_reason()
    return _parsed(responses).select("response_id", "series_id",
                                          reason.isNull().alias("accepted"), reason.alias("reason"))


def explode_payloads(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of indicator.values of each status-200 response.

    The responses may be parsed already (:func:`parse_bodies`).
    ``value_index`` is the 0-based position in the array. Payload flags
    (``has_value``, ``has_geo``) and the columns named in ``keep`` ride
    along so that later per-payload decisions need no second pass.
    """
    keep = keep or []
    base = ["response_id", "series_id"] + [c for c in keep
                                           if c not in ("response_id", "series_id")]
    p = _parsed(responses.where(F.col("http_status") == 200))
    # The outer form keeps Spark from adding a filter that parses the bodies again.
    exploded = p.select(*base, "has_value", "has_geo",
                        F.posexplode_outer("values").alias("value_index", "v")
                        ).where(F.col("value_index").isNotNull())
    return exploded.select(
        *base,
        F.col("value_index").cast("int").alias("value_index"),
        F.col("v.datetime").alias("datetime"),
        F.col("v.value").alias("value"),
        F.col("v.price").alias("price"),
        F.col("v.geo_id").alias("geo_id"),
        "has_value", "has_geo",
    )


def latest_responses(responses: DataFrame, range_cols: list[str] | None = None) -> DataFrame:
    """Keep the latest response per series and requested range.

    A re-fetch of the same range supersedes earlier answers: the greatest
    ``requested_at`` wins, then the greatest ``response_id``. The winners are
    chosen on the small metadata columns alone and the bodies are kept by a
    semi join, so the large bodies are never carried through an aggregate.
    """
    range_cols = range_cols or ["series_id", "range_start", "range_end"]
    winners = (responses.select(*range_cols, "requested_at", "response_id")
               .groupBy(*range_cols)
               .agg(F.max_by("response_id", F.struct("requested_at", "response_id"))
                    .alias("response_id"))
               .select("response_id"))
    return responses.join(winners, "response_id", "left_semi")

