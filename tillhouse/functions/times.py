"""Expressions for local timestamps and calendar attributes.

Store timestamps have no time zone. These expressions never convert to a time-zone-aware type,
which would shift sales that fall in a daylight-saving gap of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    hour,
    lit,
    make_dt_interval,
    month,
    regexp_replace,
    trim,
    trunc,
    weekday,
    when,
    year,
)

# Till timestamp formats: month/day/year hour:minute or year-month-day hour:minute:second.
_US_TIME = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d?)\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d?-\d\d?"
_ISO_TIME = _ISO_DATE + r" \d\d?:\d\d?:\d\d?\z"
_ISO_DATE_OR_TIME = _ISO_DATE + r"(?:[ T]\d\d?:\d\d?(?::\d\d?(?:\.\d+)?)?)?\z"


def parse_sale_time(text: Column) -> Column:
    """Parse a timestamp in either till format. Other formats and invalid values become null.

    Both formats are normalised to a castable string. Trying each format pattern in turn would
    incur an exception for every row in the second format.
    """
    trimmed = trim(text)
    reordered = regexp_replace(trimmed, _US_TIME, "$3-$1-$2 $4:0")
    iso = when(trimmed.rlike(_ISO_TIME), trimmed).when(
        trimmed.rlike(_US_TIME), reordered
    )
    return iso.try_cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse a full ISO date (as midnight) or timestamp without time zone; otherwise return null."""
    trimmed = trim(text)
    return when(trimmed.rlike(_ISO_DATE_OR_TIME), trimmed.try_cast("timestamp_ntz"))


def interval(duration: timedelta) -> Column:
    """Convert a duration to a day-time interval that can be added to a local timestamp."""
    return make_dt_interval(secs=lit(duration.total_seconds()))


def day_of(timestamp: Column | str) -> Column:
    """Return the local date of a timestamp."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the hour without ``date_trunc``, which would apply the session time zone."""
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(day_of(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(timestamp), "month")


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day_of(timestamp)) + 1


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name."""
    return {
        "year": year(day),
        "month": month(day),
        "month_name": date_format(day, "MMMM"),
        "week_start_date": week_start(day),
        "day_of_week": iso_weekday(day),
        "day_name": date_format(day, "EEEE"),
        "is_weekend": iso_weekday(day) >= 6,
    }
