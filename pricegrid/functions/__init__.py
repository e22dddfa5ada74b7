"""Column expressions: text parsing, timestamps, ratios and labels."""

from pricegrid.functions.columns import (
    clean_price,
    date_labels,
    hour_key,
    hour_label,
    hour_timestamp,
    local_date_hour,
    offset_minutes,
    parse_hour_text,
    parse_iso_date_text,
    parse_price_decimal,
    parse_price_double,
    pct_change,
    positional_date,
    positional_hour,
    round_label,
    wall_clock,
    weekday_en,
    weekday_es,
    weekday_number,
)

__all__ = [
    "clean_price", "date_labels", "hour_key", "hour_label", "hour_timestamp",
    "local_date_hour", "offset_minutes", "parse_hour_text",
    "parse_iso_date_text", "parse_price_decimal", "parse_price_double",
    "pct_change", "positional_date", "positional_hour", "round_label",
    "wall_clock", "weekday_en", "weekday_es", "weekday_number",
]
