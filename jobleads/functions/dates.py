"""Date parsing, formatting and ages as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobleads import rules

MICROS_PER_DAY = 86_400_000_000
# Epoch values above this are read as milliseconds.
MILLIS_CUTOFF = 1e12
# Instants representable as calendar dates (years 1 to 9999), in microseconds.
_MIN_MICROS = -62_135_596_800_000_000
_MAX_MICROS = 253_402_300_799_999_999


def run_instant(as_of: str | Column) -> Column:
    """The run instant as a timestamp: ISO text with zone, or a column where rows belong to different runs."""
    return as_of if isinstance(as_of, Column) else F.to_timestamp(F.lit(as_of))


def start_of_day(day: Column) -> Column:
    """Midnight UTC of a date, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day) * 86_400)


def posting_age(posted: Column, as_of: str | Column) -> Column:
    """Whole 24-hour periods from ``posted`` to ``as_of``; 0 when in the
    future; 999 when undated."""
    diff = F.unix_micros(run_instant(as_of)) - F.unix_micros(posted)
    days = F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")
    return F.when(posted.isNull(), F.lit(rules.UNDATED_AGE)).otherwise(F.greatest(F.lit(0), days))


def posted_date(posted_day: Column) -> Column:
    """'YYYY-MM-DD' of the publication day in its own offset, '' when undated."""
    return F.coalesce(F.date_format(posted_day, "yyyy-MM-dd"), F.lit(""))


def epoch_to_timestamp(value: Column) -> Column:
    """Epoch seconds, or milliseconds above 1e12, as a timestamp; null out of range."""
    v = value.cast("double")
    micros = F.when(v > F.lit(MILLIS_CUTOFF), v * 1000.0).otherwise(v * 1_000_000.0)
    ok = micros.between(F.lit(float(_MIN_MICROS)), F.lit(float(_MAX_MICROS)))
    return F.when(ok, F.timestamp_micros(F.round(micros).cast("long")))


def utc_day(instant: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))


_WEEKDAY = r"^\s*[A-Za-z]{3,9}\.?,?\s+"


def parse_date_text(s: Column) -> Column:
    """Parse ISO 8601 (with or without zone), 'YYYY-MM-DD HH:MM:SS' and
    RFC 822 dates; no zone means UTC; anything else gives null."""
    t = F.trim(s)
    rfc = F.regexp_replace(t, _WEEKDAY, "")
    is_iso = t.rlike(r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{1,2}:\d{2}.*)?$")
    has_zone = t.rlike(r"[T ]\d{1,2}:\d{2}.*(?:[A-Za-z]|[+-]\d{1,2}(?::?\d{2})?)$")
    iso = F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00Z"))).when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.coalesce(
        F.when(is_iso, F.try_to_timestamp(iso)),
        F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm:ss z")),
        F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm Z")),
        F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm z")),
        F.try_to_timestamp(F.concat(rfc, F.lit(" +0000")), F.lit("d MMM yyyy HH:mm:ss Z")),
    )


def local_day_text(s: Column) -> Column:
    """Calendar day written in a date text, i.e. the day in its own offset."""
    t = F.trim(s)
    iso = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2})", 1)
    rfc = F.regexp_extract(F.regexp_replace(t, _WEEKDAY, ""), r"^(\d{1,2} [A-Za-z]{3} \d{4})", 1)
    return F.coalesce(
        F.when(iso != "", F.call_function("try_to_date", iso, F.lit("yyyy-MM-dd"))),
        F.when(rfc != "", F.call_function("try_to_date", rfc, F.lit("d MMM yyyy"))),
    )
