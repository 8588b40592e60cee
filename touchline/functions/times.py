"""Timestamp parsing and arithmetic that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 patterns for calendar, week and ordinal dates and the time of day, in extended or basic format.
_CALENDAR_DATE = r"(\d{4})-?(\d{2})-?(\d{2})"
_WEEK_OR_ORDINAL_DATE = r"\A(\d{4})-?(?:W(\d{2})-?([1-7])|(\d{3}))(?=[T ])"
_TIME = r"[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?"
_ZONE = r"(Z|[+-]\d{2}(?::?\d{2})?)?"
_ISO_TIMESTAMP = rf"\A{_CALENDAR_DATE}{_TIME}{_ZONE}\z"

_MICROSECONDS_PER_DAY = 86_400_000_000
_THURSDAY = 4


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid. The time zone defaults to UTC.

    The date may be a calendar date, a week date such as 2024-W33-5 or an ordinal date such as 2024-229.
    Minutes, seconds and fractional seconds are optional. A date without a time returns null.
    """
    time_micros = F.unix_micros(
        _parse_calendar_timestamp(
            F.regexp_replace(text, _WEEK_OR_ORDINAL_DATE, "1970-01-01")
        )
    )
    week_or_ordinal_ts = F.timestamp_micros(
        F.unix_date(_parse_week_or_ordinal_date(text)) * _MICROSECONDS_PER_DAY
        + time_micros
    )
    return F.when(text.rlike(_WEEK_OR_ORDINAL_DATE), week_or_ordinal_ts).otherwise(
        _parse_calendar_timestamp(text)
    )


def _parse_calendar_timestamp(text: Column) -> Column:
    # Spark accepts an empty fraction, but not empty minutes or seconds.
    normalized = F.regexp_replace(
        F.regexp_replace(text, _ISO_TIMESTAMP, "$1-$2-$3T$4:$5:$6.$7$8"),
        r":(?=[:.])",
        ":00",
    )
    with_zone = F.regexp_replace(normalized, r"\.\d*\z", "$0Z")
    return F.when(text.rlike(_ISO_TIMESTAMP), with_zone.try_cast("timestamp"))


def _parse_week_or_ordinal_date(text: Column) -> Column:
    """Parse a leading week or ordinal date, or return null if out of range. A week belongs to its Thursday's year."""
    year, week, weekday, day = (
        F.regexp_extract(text, _WEEK_OR_ORDINAL_DATE, group).try_cast("int")
        for group in range(1, 5)
    )
    prev_year_end = F.make_date(year - 1, F.lit(12), F.lit(31))
    anchor_date = F.coalesce(
        F.date_add(prev_year_end, day),
        F.date_add(F.next_day(prev_year_end, "Thursday"), 7 * (week - 1)),
    )
    return F.when(
        F.year(anchor_date) == year,
        F.date_add(anchor_date, F.coalesce(weekday - _THURSDAY, F.lit(0))),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
