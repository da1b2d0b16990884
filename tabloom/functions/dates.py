"""Strict date parsing and calendar features, independent of the session time zone and time parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    day,
    length,
    lit,
    lpad,
    weekday,
    when,
)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for malformed input or invalid dates."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def compact_date(value: Column) -> Column:
    """Parse a ``yyyyMMdd`` integer or string, returning null for invalid input."""
    text = value.cast("string")
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(length(text) == 8, iso_date(iso_text))


def date_number(date: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer."""
    return F.year(date) * 10000 + F.month(date) * 100 + day(date)


def _zero_pad(number: Column, width: int) -> Column:
    """Left-pad a number with zeros. This is much cheaper per row than using a date formatter."""
    return lpad(number.cast("string"), width, "0")


def format_compact_date(date: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return _zero_pad(date_number(date), 8)


def format_year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return concat(_zero_pad(F.year(date), 4), lit("-"), _zero_pad(F.month(date), 2))


def calendar_features(as_of_date: Column) -> list[Column]:
    """Return the forecast's as-of date, year-month and day-of-week (Monday is 0) columns."""
    return [
        as_of_date.alias("as_of_date"),
        format_year_month(as_of_date).alias("yearmonth"),
        weekday(as_of_date).alias("day_of_week"),
    ]


def shift_month(year_month: str, n_months: int) -> str:
    """Add ``n_months`` to a ``yyyy-MM`` string."""
    year, month = map(int, year_month.split("-"))
    year, month_index = divmod(year * 12 + month - 1 + n_months, 12)
    return f"{year:04d}-{month_index + 1:02d}"
