"""Payload parsing, zone filter, price choice and timestamps on hand-made answers.

The payloads below are made up for the tests; they follow the shape of the
price API's answers.
"""

import json
from datetime import date, datetime

import pytest
from pricegrid.sources import payloads as P

CLOCK_CHANGE = {"indicator": {"values": [
    {"value": 100.5, "datetime": "2024-10-27T01:00:00.000+02:00", "geo_id": 8741},
    {"value": 90.0, "datetime": "2024-10-27T02:00:00.000+02:00", "geo_id": 8741},
    {"value": 80.0, "datetime": "2024-10-27T02:00:00.000+01:00", "geo_id": 8741},
    {"value": 70.0, "datetime": "2024-10-27T03:00:00.000+01:00", "geo_id": 8742},
    {"value": 60.0, "datetime": "junk", "geo_id": 8741},
]}}

RESPONSE_SCHEMA = ("response_id bigint, series_id string, request_kind string, range_start date, "
                   "range_end date, requested_at timestamp_ntz, http_status int, body string")


def responses(spark, bodies, status=200):
    rows = [(i + 1, "1001:8741", "day", date(2024, 10, 27), date(2024, 10, 27),
             datetime(2024, 10, 28, 3, 0, i), status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame([("1001:8741", 1001, 8741, "upsert")],
                                 "series_id string, indicator_id int, geo_id int, write_policy string")


def test_http_error_is_rejected_first(spark):
    r = responses(spark, [json.dumps(CLOCK_CHANGE)], status=500)
    assert P.classify_payloads(r).collect()[0].reason == "http_error"


def test_latest_response_per_range_wins(spark):
    r = responses(spark, ["{}", "{}", "{}"])
    assert [x.response_id for x in P.latest_responses(r).collect()] == [3]
