"""Forecasts, purchase blocks and the run log, on small inputs with known answers."""

import json
import os
from datetime import date, datetime
from pricegrid.plans.load_report import load_report, parsed_runs, report_runs

PRICES = "series_id string, price_date date, price_hour int, price double"
DAY = date(2024, 1, 5)


def body(*values):
    """A made-up API answer with (time, price, zone) values."""
    return json.dumps({"indicator": {"id": 1, "values": [
        {"datetime": t, "value": p, "geo_id": g} for t, p, g in values]}})


def test_run_log_counts_inserted_and_stored_hours(spark):
    one, two = "2024-01-05T01:00:00.000+01:00", "2024-01-05T02:00:00.000+01:00"
    answers = [
        (1, "keep", 200, body((one, 1.0, 7), (two, 2.0, 7), (two, 3.0, 7), (one, 1.0, 8))),
        (2, "keep", 200, body((one, 1.0, 7), (two, 2.0, 7))),
        (3, "keep", 200, body(("n/a", 1.0, 7), (one, None, 7))),
        (4, "renew", 200, body((one, 1.0, 7), (two, None, 7))),
        (5, "renew", 200, body((two, 2.0, 7), (two, 3.0, 7), (one, None, 8))),
        (6, "renew", 500, None),
        (7, "unknown", 200, body((one, 1.0, 7))),
    ]
    responses = spark.createDataFrame(
        [(*a, datetime(2024, 1, 6, a[0])) for a in answers],
        "response_id long, series_id string, http_status int, body string, requested_at timestamp_ntz")
    catalog = spark.createDataFrame([("keep", "insert_only", 7), ("renew", "upsert", 7)],
                                    "series_id string, write_policy string, geo_id int")
    stored = spark.createDataFrame([("keep", DAY, 1), ("keep", DAY, 1)],
                                   "series_id string, price_date date, price_hour int")
    got = {tuple(r)[0]: tuple(r)[2:] for r in report_runs(parsed_runs(responses, catalog), stored).collect()}
    assert got == {1: (None, 3, 2, 1), 2: (None, 2, 0, 2), 3: (None, 1, 0, 1),
                   4: ("bad_value", 0, 0, 0), 5: (None, 1, 1, 0), 6: ("http_error", 0, 0, 0)}


def test_run_log_grows_by_one_report_per_run(spark, data_root, tmp_path):
    folder, log = os.path.join(data_root, "sf0.001"), str(tmp_path / "log")
    rows = load_report(spark, folder, log).count()
    assert rows > 0 and load_report(spark, folder, log).count() == rows
    assert spark.read.parquet(log).count() == 2 * rows
