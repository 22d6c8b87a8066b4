"""Strict parsers for text file fields. Malformed fields return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    dayofmonth,
    explode,
    get,
    length,
    lit,
    split,
    substr,
    when,
)

# Field formats in the rating and recipe files.
DIGITS = r"[0-9]+"
UNSIGNED_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
SIGNED_NUMBER = rf"-?{UNSIGNED_NUMBER}"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
LOOSE_DATE = r"[0-9]{1,4}-[0-9]{1,4}-[0-9]{1,4}"
LIST_SEPARATOR = ", "

# Year and month weights in an encoded date; the day has weight 1.
YEAR_WEIGHT = 1000
MONTH_WEIGHT = 32


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown does not copy it into each filter."""
    return explode(array(value))


def parse_unsigned_int(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits as ``data_type``, rejecting signs, padding and out-of-range values."""
    return when(matches(text, DIGITS), text.try_cast(data_type))


def parse_unsigned_double(text: Column) -> Column:
    return when(matches(text, UNSIGNED_NUMBER), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(matches(text, ISO_DATE), text.try_cast("date"))


def parse_double_array(text: Column) -> Column:
    """Parse comma-separated numbers into an array of doubles."""
    return split(text, ",").try_cast("array<double>")


def strip_brackets(text: Column) -> Column:
    """Remove the first and last character."""
    return substr(text, lit(2), length(text) - 2)


def split_bracketed_list(text: Column) -> Column:
    """Split a bracketed list such as ``[41, 6]`` into its non-empty elements, without trimming them."""
    return array_remove(split(strip_brackets(text), LIST_SEPARATOR), "")


def _encode_date_parts(year: Column, month: Column, day: Column) -> Column:
    return (year * YEAR_WEIGHT + month * MONTH_WEIGHT + day).cast("double")


def encode_date(date: Column | str) -> Column:
    """Encode a date as a number that preserves chronological order."""
    return _encode_date_parts(F.year(date), F.month(date), dayofmonth(date))


def encode_loose_date(text: Column) -> Column:
    """Encode a y-m-d string like ``encode_date``, without validating it as a calendar date."""
    parts = split(text, "-").try_cast("array<int>")
    return when(
        matches(text, LOOSE_DATE),
        _encode_date_parts(*(get(parts, index) for index in range(3))),
    )
