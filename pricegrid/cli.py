"""Command line: run one job over a folder of tables and show or save its result.

    python -m pricegrid daily_stats --tables /data/prices --show 20
    python -m pricegrid market_report --tables /data/prices --save /data/out/report
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricegrid.plans import (
    fetch_jobs,
    history_jobs,
    load_jobs,
    load_report,
    payload_jobs,
    planning_jobs,
    report,
    report_jobs,
    store_jobs,
    upsert_jobs,
)
from pricegrid.streaming import append as stream_append
from pricegrid.streaming import upsert as stream_upsert

# Every batch job by name; each takes (spark, tables folder).
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "load_mode": history_jobs.load_mode,
    "plan_ranges": history_jobs.plan_ranges,
    "period_windows": history_jobs.period_windows,
    "fetch_ranges": fetch_jobs.fetch_ranges,
    "fetch_days": fetch_jobs.fetch_days,
    "backfill_history": history_jobs.backfill_history,
    "daily_update": history_jobs.daily_update,
    "sync_history": history_jobs.sync_history,
    "date_bounds": store_jobs.date_bounds,
    "daily_stats": store_jobs.daily_stats,
    "daily_peak_valley": store_jobs.daily_peak_valley,
    "rebuild_daily_stats": store_jobs.rebuild_daily_stats,
    "stale_daily_stats": store_jobs.stale_daily_stats,
    "chronological": store_jobs.chronological,
    "scan_prices": store_jobs.scan_prices,
    "scan_daily_stats": store_jobs.scan_daily_stats,
    "read_table": store_jobs.read_table_by_date,
    "hour_timestamp": store_jobs.hour_timestamp,
    "hour_key": store_jobs.hour_key,
    "date_labels": store_jobs.date_labels,
    "filter_period": report_jobs.filter_period,
    "high_price_rows": report_jobs.high_price_rows,
    "daily_average": report_jobs.daily_average,
    "price_evolution": report_jobs.price_evolution,
    "period_kpis": report_jobs.period_kpis,
    "threshold_exceedance": report_jobs.threshold_exceedance,
    "volatility": report_jobs.volatility,
    "assign_bands": report_jobs.assign_bands,
    "band_stats": report_jobs.band_stats,
    "band_hourly_profile": report_jobs.band_hourly_profile,
    "band_spread": report_jobs.band_spread,
    "extreme_bands": report_jobs.extreme_bands,
    "hourly_profile": report_jobs.hourly_profile,
    "extreme_hours": report_jobs.extreme_hours,
    "weekday_stats": report_jobs.weekday_stats,
    "weekday_label": report_jobs.weekday_label,
    "price_percentiles": report_jobs.price_percentiles,
    "price_percentiles_approx": report_jobs.price_percentiles_approx,
    "price_histogram": report_jobs.price_histogram,
    "hourly_risk": report_jobs.hourly_risk,
    "worst_risk_hour": report_jobs.worst_risk_hour,
    "value_labels": report_jobs.value_labels,
    "compare_periods": report_jobs.compare_periods,
    "pct_change": report_jobs.pct_change,
    "trend_signal": report_jobs.trend_signal,
    "volatility_signal": report_jobs.volatility_signal,
    "high_price_signal": report_jobs.high_price_signal,
    "band_spread_signal": report_jobs.band_spread_signal,
    "insights": report_jobs.insights,
    "recommendations": report_jobs.recommendations,
    "market_report": report.market_report,
    "hour_coverage": report_jobs.hour_coverage,
    "monthly_summary": report_jobs.monthly_summary,
    "purchase_plan": planning_jobs.purchase_plan,
    "zone_premium": planning_jobs.zone_premium,
    "alert_history": planning_jobs.alert_history,
    "forecast_prices": planning_jobs.forecast_prices,
    "plan_refetch": planning_jobs.plan_refetch,
    "explode_payloads": payload_jobs.explode_payloads,
    "classify_payloads": payload_jobs.classify_payloads,
    "filter_zone": payload_jobs.filter_zone,
    "drop_bad_timestamps": payload_jobs.drop_bad_timestamps,
    "resolve_price": payload_jobs.resolve_price,
    "parse_wall_clock": payload_jobs.parse_wall_clock,
    "local_date_hour": payload_jobs.local_date_hour,
    "positional_date_hour": payload_jobs.positional_date_hour,
    "normalize_prices": payload_jobs.normalize_prices,
    "union_batches": payload_jobs.union_batches,
    "archive_raw": payload_jobs.archive_raw,
    "write_prices_csv": payload_jobs.write_prices_csv,
    "write_history_backup": payload_jobs.write_history_backup,
    "cast_prices": load_jobs.cast_prices,
    "validate_prices": load_jobs.validate_prices,
    "stage_batch": load_jobs.stage_batch,
    "dedup_hours": load_jobs.dedup_hours,
    "batch_dates": load_jobs.batch_dates,
    "existing_for_dates": load_jobs.existing_for_dates,
    "new_rows": load_jobs.new_rows,
    "new_rows_scoped": load_jobs.new_rows_scoped,
    "append_new": load_jobs.append_new,
    "create_or_replace": load_jobs.create_or_replace,
    "load_landed_insert_only": load_jobs.load_landed_insert_only,
    "load_landed_upsert": load_jobs.load_landed_upsert,
    "upsert_prices": load_jobs.upsert_prices,
    "stamp_created_at": load_jobs.stamp_created_at,
    "refresh_daily_stats": load_jobs.refresh_daily_stats,
    "load_day_upsert": upsert_jobs.load_day_upsert,
    "load_report": load_report.load_report,
}

# Streaming loads take (spark, landing folder, tables folder).
STREAMS = {
    "stream_append_new": stream_append.stream_append_new,
    "stream_upsert_stats": stream_upsert.stream_upsert_stats,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricegrid", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    from pricegrid.session import build_session

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0
