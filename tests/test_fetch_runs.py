"""Fetch runs: first good answers, retries, and starts that repeat no good request.

All traffic here is made up for the tests.
"""

from datetime import date, datetime, timedelta

import pytest

from pricegrid.plans import fetch_jobs
from pricegrid.sources import fetch as FT
from pricegrid.sources.fetch_runs import FetchRun, api_sender, recorded_sender

GOOD, EMPTY = '{"indicator": {"id": 7, "values": [{"value": 1.5}]}}', '{"indicator": {"id": 7, "values": []}}'


def log_of(spark, rows):
    """Recorded requests of indicator 7: zone, first day, end text, then status and body by minute."""
    sent = datetime(2024, 5, 1)
    recorded = []
    for zone, start, end, answers in rows:
        for minute, (status, body) in enumerate(answers):
            recorded.append((len(recorded), 7, zone, f"{start}T00:00:00", end,
                             sent + timedelta(minutes=minute), status, body))
    return spark.createDataFrame(recorded, "log_id long, indicator_id int, geo_id int, start_date string, "
                                 "end_date string, sent_at timestamp_ntz, http_status int, body string")


def save(folder, **tables):
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def catalog_of(spark, zones):
    return spark.createDataFrame([(f"7:{z}", 7, z, "insert_only") for z in zones],
                                 "series_id string, indicator_id int, geo_id int, write_policy string")


def test_ranges_get_their_first_good_answer(spark, tmp_path):
    end = "2021-07-31T23:59:59"
    log = log_of(spark, [
        (1, "2021-05-02", end, [(502, None), (200, "{}"), (200, GOOD), (200, EMPTY), (500, None)]),
        (2, "2021-05-02", end, [(None, None), (200, GOOD[:20]), (404, "<html>")]),
        (3, "2021-05-02", "2021-07-31T23:59:00", [(200, GOOD)]),
        (4, "2021-05-02", end, [(200, EMPTY), (200, GOOD)]),
        (None, "2021-05-02", end, [(200, GOOD)])])
    tables = save(tmp_path, api_request_log=log, price_series=catalog_of(spark, [1, 2, 3, 4]))
    found = fetch_jobs.fetch_ranges(spark, tables, as_of=date(2024, 5, 1)).collect()
    assert {(r.series_id, r.range_start, r.range_end, r.requested_at.minute, r.http_status, r.body,
             r.attempts) for r in found} == {
        ("7:1", date(2021, 5, 2), date(2021, 7, 31), 2, 200, GOOD, 3),
        ("7:4", date(2021, 5, 2), date(2021, 7, 31), 0, 200, EMPTY, 1)}


def test_failed_days_are_repeated_and_good_ones_are_not(spark, tmp_path):
    bad = (500, None)
    log = log_of(spark, [
        (None, "2024-03-01", "2024-03-02T00:00:00", [(200, GOOD), bad, bad]),
        (None, "2024-03-02", "2024-03-03T00:00:00", [bad, bad, (200, GOOD)]),
        (None, "2024-03-03", "2024-03-04T00:00:00", [bad, bad, bad, bad, (200, GOOD)]),
        (None, "2024-03-05", "2024-03-06T00:00:00", [bad]),
        (1, "2024-03-04", "2024-03-05T00:00:00", [(200, GOOD)])])
    tables = save(tmp_path, api_request_log=log, price_series=catalog_of(spark, [1, 2]))

    def states(**how):
        days = fetch_jobs.fetch_days(spark, tables, attempts=2, **how).collect()
        return {r.day.day: (r.state, r.starts, r.attempts, r.http_status) for r in days}

    assert states(starts=1) == {1: ("loaded", 1, 1, 200), 2: ("failed", 1, 2, 500),
                                3: ("failed", 1, 2, 500), 4: ("failed", 0, 0, None),
                                5: ("failed", 1, 1, 500)}
    assert states(starts=2) == {1: ("loaded", 1, 1, 200), 2: ("loaded", 2, 3, 200),
                                3: ("failed", 2, 4, 500), 4: ("failed", 0, 0, None),
                                5: ("failed", 1, 1, 500)}
    assert states(starts=5)[3] == ("loaded", 3, 5, 200)


def test_a_strict_start_fails_and_keeps_its_good_answers(spark, tmp_path):
    log = log_of(spark, [(1, "2024-03-01", "2024-03-01T23:59:59", [(200, GOOD)]),
                         (2, "2024-03-01", "2024-03-01T23:59:59", [(500, None), (200, GOOD)])])
    plan = spark.createDataFrame([(f"7:{z}", date(2024, 3, 1), date(2024, 3, 1)) for z in (1, 2)],
                                 "series_id string, range_start date, range_end date")
    requests = FT.range_requests(plan, catalog_of(spark, [1, 2]))
    run = FetchRun(spark, str(tmp_path / "run"))
    with pytest.raises(FT.FetchFailed, match="1 requests .* 7:2 from 2024-03-01"):
        run.start_strict(requests, recorded_sender(log, attempts=1))
    assert [r.series_id for r in run.good_answers().collect()] == ["7:1"]
    run.start_strict(requests, recorded_sender(log, attempts=1))
    assert {(r.series_id, r.attempts) for r in run.good_answers().collect()} == {("7:1", 1), ("7:2", 2)}


def test_the_api_is_called_until_it_answers(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()

    def flaky(request):
        # Stands in for the API: each zone answers at its own number of calls.
        zone = int(request["geo_id"])
        count = len(list(calls.glob(f"{zone}-*")))
        (calls / f"{zone}-{count}").touch()
        return (200, GOOD) if count + 1 >= zone else (503, "busy")

    plan = spark.createDataFrame([(f"7:{z}", date(2024, 3, 1), date(2024, 3, 1)) for z in range(1, 6)],
                                 "series_id string, range_start date, range_end date")
    requests = FT.range_requests(plan, catalog_of(spark, range(1, 6)))
    run = FetchRun(spark, str(tmp_path / "run"))
    sender = api_sender(flaky, parallelism=2, attempts=3, wait_seconds=0)
    run.start(requests, sender, at_once=2)
    assert {r.geo_id for r in run.open_requests(requests).collect()} == {4, 5}
    run.start_strict(requests, sender)
    assert {r.attempts for r in run.good_answers().collect()} == {1, 2, 3, 4, 5}
    assert len(list(calls.iterdir())) == 1 + 2 + 3 + 4 + 5
