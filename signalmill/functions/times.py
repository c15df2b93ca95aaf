"""Date and time helpers for ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalmill.functions.numbers import as_column

_EPOCH = datetime(1970, 1, 1)
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"
_TEXT_DATE_FORMATS = ("MMMM d, yyyy", "MMM d, yyyy", "d MMMM yyyy", "d MMM yyyy")


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def days_before(end: Column, days: int) -> Column:
    return end - F.make_dt_interval(F.lit(days))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time floored to whole days, so one second before ``start`` gives -1."""
    interval = as_column(end) - as_column(start)
    whole_days = F.extract(F.lit("DAY"), interval)
    return whole_days.cast("bigint") - (interval < F.make_dt_interval(whole_days)).cast(
        "bigint"
    )


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def to_zoned_timestamp(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the time-zone-aware timestamp type that watermarks require."""
    return F.timestamp_seconds(
        (as_column(timestamp) - timestamp_literal(_EPOCH)).cast("decimal(18,6)")
    )


def strict_date(text: Column | str) -> Column:
    """Parse a date in exactly yyyy-MM-dd format. Return null for other formats and invalid dates."""
    return F.when(
        as_column(text).rlike(_ISO_DATE_PATTERN + r"\z"),
        as_column(text).try_cast("date"),
    )


def lenient_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp (converted to UTC) or a date with an English month name; otherwise return null."""
    # Add missing seconds, because Spark only parses a zone offset that follows the seconds field.
    text = F.regexp_replace(text, r"([T ]\d{2}:\d{2})(?= ?[Z+-])", "$1:00")
    epoch_micros = F.unix_micros(text.try_cast("timestamp"))
    utc_timestamp = F.timestamp_add(
        "MICROSECOND", epoch_micros, timestamp_literal(_EPOCH)
    )
    fallback_date = F.coalesce(
        *(F.try_to_date(text, pattern) for pattern in _TEXT_DATE_FORMATS)
    )
    return (
        F.when(
            text.rlike(_ISO_DATE_PATTERN + r"[T ][\d:.]+ ?[+-]\d{2}(:?\d{2})?\z"),
            utc_timestamp,
        )
        .when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp_ntz"))
        .otherwise(fallback_date.cast("timestamp_ntz"))
    )


def period_start(timestamp: Column | str, unit: str) -> Column:
    """Truncate a timestamp to the first day of its 'week' (Monday) or 'month'."""
    return F.trunc(as_column(timestamp).cast("date"), unit)
