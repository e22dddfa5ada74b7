"""Schemas, table names and fixed vocabularies of the price store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Unit the price API reports; prices are never converted.
PRICE_UNIT = "EUR/MWh"

# The hourly key of every store, in canonical column names.
KEY = ["series_id", "price_date", "price_hour"]

# Table names inside a tables folder.
PRICE_SERIES = "price_series"
API_RESPONSES = "api_responses"
API_REQUEST_LOG = "api_request_log"
LANDED_PRICES = "landed_prices"
PRICE_HISTORY = "price_history"
STORED_PRICES = "stored_prices"
STORED_DAILY_STATS = "stored_daily_stats"

INSERT_ONLY = "insert_only"
UPSERT = "upsert"

# Stored decimal type of prices and daily statistics.
PRICE_DECIMAL = T.DecimalType(10, 5)

# One element of indicator.values in an API payload. Every field is read as
# text or number with nulls allowed; absent and null are the same to us.
PAYLOAD_VALUE = T.StructType([
    T.StructField("value", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("datetime_utc", T.StringType()),
    T.StructField("geo_id", T.IntegerType()),
    T.StructField("geo_name", T.StringType()),
])

PAYLOAD = T.StructType([
    T.StructField("indicator", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("values", T.ArrayType(PAYLOAD_VALUE)),
    ])),
])

# Processed CSV files: the four columns of a normalised batch, with header.
CSV_COLUMNS = ["fecha", "hora", "precio_kwh", "unidad"]
CSV_SCHEMA = T.StructType([
    T.StructField("fecha", T.DateType()),
    T.StructField("hora", T.IntegerType()),
    T.StructField("precio_kwh", T.DoubleType()),
    T.StructField("unidad", T.StringType()),
])

# Stored layout of the insert-only history.
HISTORY_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("fecha", T.TimestampNTZType()),
    T.StructField("hora", T.IntegerType()),
    T.StructField("precio_kwh", T.DoubleType()),
    T.StructField("unidad", T.StringType()),
])

# Normalised batch: one row per hourly observation.
BATCH_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("price_hour", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])


@dataclass(frozen=True)
class Band:
    """A tariff band: a label and an inclusive range of hours of the day."""

    label: str
    order: int
    start_hour: int
    end_hour: int


# The three tariff bands of the Spanish market: valley, flat and peak hours.
DEFAULT_BANDS = (
    Band("Valle (0-7h)", 1, 0, 7),
    Band("Llano (8-17h)", 2, 8, 17),
    Band("Punta (18-23h)", 3, 18, 23),
)

# Weekday names, Monday first, in English and Spanish.
WEEKDAYS_EN = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
               "Saturday", "Sunday")
WEEKDAYS_ES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado",
               "Domingo")

# Report percentiles and their labels.
PERCENTILES = ((10, "P10"), (25, "P25"), (50, "Mediana (P50)"), (75, "P75"),
               (90, "P90"))

# Defaults of the price-risk report.
DEFAULT_THRESHOLD = 150.0
DEFAULT_TREND_PCT = 5.0
DEFAULT_VOLATILITY_PCT = 30.0
DEFAULT_HIGH_PCT = 20.0
DEFAULT_SPREAD_PCT = 30.0
DEFAULT_HISTOGRAM_BINS = 30

# Loading defaults: a series with fewer stored rows gets a full backfill, the
# backfill covers this many days back, split into requests of this many dates.
INITIAL_LOAD_MIN_ROWS = 100
BACKFILL_LOOKBACK_DAYS = 1095
RANGE_DAYS = 91

# Store rules: largest magnitude a DECIMAL(10,5) holds and longest unit text.
MAX_PRICE_MAGNITUDE = 100000
MAX_UNIT_LENGTH = 10

# Clock of the series' local hours.
DEFAULT_TIME_ZONE = "Europe/Madrid"

# Rows of an upsert store: prices and their daily statistics.
STORED_PRICE_SCHEMA = ("series_id string, price_date date, price_hour int, price decimal(10,5), "
                       "unit string, created_at timestamp_ntz")
DAILY_STATS_SCHEMA = ("series_id string, price_date date, avg_price decimal(10,5), "
                      "max_price decimal(10,5), min_price decimal(10,5), peak_hour int, "
                      "valley_hour int, created_at timestamp_ntz")
