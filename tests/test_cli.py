"""The command line runs a job and saves its result."""

import os

from pricegrid.cli import JOBS, STREAMS, main


def test_cli_saves_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "daily_stats")
    assert main(["daily_stats", "--tables", os.path.join(data_root, "sf0.001"), "--save", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_registry_names_every_job():
    assert "market_report" in JOBS and "load_day_upsert" in JOBS
    assert set(STREAMS) == {"stream_append_new", "stream_upsert_stats"}
