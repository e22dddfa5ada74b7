"""The fetcher over a fake transport: one call per request, failures, strict mode."""

from datetime import date

import pytest

from pricegrid.sources import fetch as FT


def requests(spark):
    plan = spark.createDataFrame(
        [("1001:8741", date(2024, 1, 1), date(2024, 3, 31)),
         ("1001:8741", date(2024, 4, 1), date(2024, 6, 29)),
         ("1002:8741", date(2024, 1, 1), date(2024, 3, 31))],
        "series_id string, range_start date, range_end date")
    catalog = spark.createDataFrame([("1001:8741", 1001, 8741), ("1002:8741", 1002, 8741)],
                                    "series_id string, indicator_id int, geo_id int")
    return FT.range_requests(plan, catalog)


def fake_transport(req):
    # Made-up answers for the test: indicator 1002 fails, others echo their bounds.
    if int(req["indicator_id"]) == 1002:
        return 500, "<html>error</html>"
    return 200, '{"indicator": {"values": [], "bounds": "%s/%s/%s"}}' % (
        req["start_text"], req["end_text"], req["geo_id"])


def test_request_bounds(spark):
    rows = {(r.series_id, r.range_start): r for r in requests(spark).collect()}
    r = rows[("1001:8741", date(2024, 1, 1))]
    assert (r.start_text, r.end_text, r.geo_id) == ("2024-01-01T00:00:00", "2024-03-31T23:59:59", 8741)


def test_failed_requests_yield_no_rows(spark):
    got = FT.fetch_ranges(requests(spark), fake_transport, parallelism=2).collect()
    assert sorted(r.range_start for r in got) == [date(2024, 1, 1), date(2024, 4, 1)]
    assert all(r.http_status == 200 and "2024-0" in r.body for r in got)
    everything = FT.fetch(requests(spark), fake_transport, parallelism=2).collect()
    assert sorted(r.http_status for r in everything) == [200, 200, 500]


def test_day_requests_end_at_next_midnight(spark):
    days = spark.createDataFrame([("1001:8741", date(2024, 10, 27))], "series_id string, day date")
    catalog = spark.createDataFrame([("1001:8741", 1001)], "series_id string, indicator_id int")
    r = FT.day_requests(days, catalog).collect()[0]
    assert (r.start_text, r.end_text, r.geo_id) == ("2024-10-27T00:00:00", "2024-10-28T00:00:00", None)


def test_strict_fetch_fails_on_error(spark):
    with pytest.raises(Exception, match="FetchFailed|status 500"):
        FT.fetch_days(requests(spark), fake_transport, parallelism=2).collect()


def test_transport_exception_is_kept_as_error(spark):
    def broken(req):
        raise TimeoutError("no answer")

    row = FT.fetch(requests(spark).limit(1), broken, parallelism=1).collect()[0]
    assert row.http_status is None and "TimeoutError" in row.error


def test_http_transport_sends_bounds_and_keeps_error_bodies(monkeypatch):
    import io
    import urllib.error

    sent = []

    def urlopen(request, timeout):
        # Stands in for the network: the first call succeeds, the next is refused.
        sent.append(request)
        if len(sent) > 1:
            raise urllib.error.HTTPError(request.full_url, 429, "busy", {}, io.BytesIO(b"wait"))
        answer = io.BytesIO(b"{}")
        answer.status = 200
        return answer

    monkeypatch.setattr(FT.urllib.request, "urlopen", urlopen)
    transport = FT.HttpTransport("https://api.invalid/indicators/", "made-up")
    request = {"indicator_id": 7, "geo_id": 8741, "start_text": "2024-01-01T00:00:00",
               "end_text": "2024-01-02T00:00:00"}
    assert transport(request) == (200, "{}")
    assert transport({**request, "geo_id": None}) == (429, "wait")
    assert "/7?" in sent[0].full_url and "8741" in sent[0].full_url
    assert "geo_ids" not in sent[1].full_url
    assert sent[0].get_header("X-api-key") == "made-up"
