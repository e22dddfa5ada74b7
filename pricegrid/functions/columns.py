"""Column-level building blocks.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricegrid.schemas import PRICE_DECIMAL, WEEKDAYS_ES

# ISO-8601 local time with an optional fraction and an optional trailing
# offset ('Z', '+hh:mm' or '-hh:mm').
_WALL_CLOCK_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
_ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
_INTEGER_SHAPE = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(text: Column | str) -> Column:
    """Local wall-clock time of an ISO-8601 text, ignoring its offset.

    '2024-10-27T02:00:00.000+02:00' and '...+01:00' both read as 02:00, so
    the autumn clock change repeats hour 2 instead of shifting to UTC. Text of
    any other shape, or with an impossible date or time, gives null.
    """
    t = _col(text)
    local = F.regexp_replace(t, _OFFSET_SUFFIX, "")
    return F.when(t.rlike(_WALL_CLOCK_SHAPE),
                  local.try_cast("timestamp_ntz"))


def offset_minutes(text: Column | str) -> Column:
    """UTC offset written at the end of an ISO-8601 text, in minutes.

    'Z' is 0, '+02:00' is 120, '-03:00' is -180; null when no offset is written.
    """
    t = _col(text)
    off = F.regexp_extract(t, _OFFSET_SUFFIX, 1)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = (F.substring(off, 2, 2).cast("int") * 60
               + F.substring(off, 5, 2).cast("int"))
    return (F.when(off == "Z", F.lit(0))
            .when(off != "", sign * minutes)
            .cast("int"))


def local_date_hour(text: Column | str) -> tuple[Column, Column]:
    """Date and hour of the wall-clock reading of a timestamp text."""
    wc = wall_clock(text)
    return F.to_date(wc), F.hour(wc)


def positional_date(text: Column | str) -> Column:
    """Fallback date: the first ten characters read as YYYY-MM-DD."""
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(_ISO_DATE_SHAPE), head.try_cast("date"))


def positional_hour(text: Column | str) -> Column:
    """Fallback hour: characters 12-13 when the text is longer than 13, else 0.

    The hour is not range-checked; two non-digit characters give null.
    """
    t = _col(text)
    two = F.substring(t, 12, 2)
    return (F.when(F.length(t) > 13,
                   F.when(two.rlike(r"^\d\d$"), two.cast("int")))
            .otherwise(F.lit(0)))


def hour_timestamp(date: Column | str, hour: Column | str) -> Column:
    """Midnight of a date plus a number of hours, as a zone-less timestamp."""
    return F.timestamp_add("HOUR", _col(hour), _col(date).cast("timestamp_ntz"))


def hour_key(date: Column | str, hour: Column | str) -> Column:
    """Text key 'YYYY-MM-DD-H' with the hour unpadded."""
    return F.concat_ws("-", F.date_format(_col(date), "yyyy-MM-dd"),
                       _col(hour).cast("string"))


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous * 100; null for a zero or null base.

    A negative base keeps the sign the formula gives.
    """
    cur, prev = _col(current), _col(previous)
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def weekday_number(date: Column | str) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_col(date))


def weekday_en(date: Column | str) -> Column:
    return F.date_format(_col(date), "EEEE")


def weekday_es(weekday: Column | str) -> Column:
    """Spanish weekday name of a weekday number (0 is Monday)."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS_ES])
    return F.element_at(names, _col(weekday) + 1)


def date_labels(date: Column | str) -> dict[str, Column]:
    """Text forms of a date used in file names, displays and API requests."""
    d = _col(date)
    iso = F.date_format(d, "yyyy-MM-dd")
    return {
        "iso": iso,
        "compact": F.date_format(d, "yyyyMMdd"),
        "display": F.date_format(d, "dd/MM/yyyy"),
        "request_start": F.concat(iso, F.lit("T00:00:00")),
        "request_end": F.concat(iso, F.lit("T23:59:59")),
    }


def round_label(value: Column | str, decimals: int) -> Column:
    """A number rounded half away from zero and written with fixed decimals.

    The rounding works on the shortest decimal form of the double, so 0.125
    gives '0.13' to two decimals.
    """
    return _col(value).try_cast(f"decimal(38,{decimals})").cast("string")


def hour_label(hour: Column | str) -> Column:
    """Hour of day as 'HH:00'."""
    return F.concat(F.lpad(_col(hour).cast("string"), 2, "0"), F.lit(":00"))


def clean_price(price: Column | str) -> Column:
    """A double price with NaN read as null."""
    p = _col(price)
    return F.nanvl(p, F.lit(None).cast("double"))


def parse_iso_date_text(text: Column | str) -> Column:
    """A date written YYYY-MM-DD, surrounding blanks ignored; null otherwise."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_ISO_DATE_SHAPE), t.try_cast("date"))


def parse_hour_text(text: Column | str) -> Column:
    """An integer written in text, surrounding blanks ignored; null otherwise."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_INTEGER_SHAPE), t.try_cast("int"))


def parse_price_decimal(text: Column | str) -> Column:
    """Price text rounded half away from zero to DECIMAL(10,5).

    Null for empty text, NaN, infinity, text that is not a number, or a value
    that does not fit (magnitude 100,000 or more after rounding).
    """
    return F.trim(_col(text)).try_cast(PRICE_DECIMAL)


def parse_price_double(text: Column | str) -> Column:
    """Price text as an unrounded double; null unless it fits DECIMAL(10,5)."""
    t = F.trim(_col(text))
    return F.when(parse_price_decimal(text).isNotNull(), t.try_cast("double"))


def ntz_literal(moment) -> Column:
    """A zone-less timestamp literal from a datetime or ISO text.

    Built from text so that the session time zone never shifts it.
    """
    if moment is None:
        return F.lit(None).cast("timestamp_ntz")
    text = moment.isoformat(sep=" ") if hasattr(moment, "isoformat") else str(moment)
    return F.lit(text).cast("timestamp_ntz")
