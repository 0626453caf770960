"""Regex patterns, string helpers and strict parsers. Malformed fields become NULL instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    instr,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substr,
    when,
)

from quern.functions.columns import ColumnOrName, as_column

# Unicode whitespace for Spark regexes. The Unicode property is ten times faster than an explicit character class.
WHITESPACE = r"\p{IsWhite_Space}"
NON_WHITESPACE = r"\P{IsWhite_Space}"
# The same characters for Python regexes, for use inside a character class.
PYTHON_WHITESPACE = r"\t-\r \u0085   -     　"
DECIMAL_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"

_NUMBER_PATTERN = rf"\A{WHITESPACE}*+({DECIMAL_PATTERN}){WHITESPACE}*+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3])[0-5][0-9]\z"


def matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract all matches of ``pattern`` in order, treating NULL text as empty."""
    return regexp_extract_all(coalesce(as_column(text), lit("")), lit(pattern), group)


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return matches(text, f"{NON_WHITESPACE}+")


def find(text: ColumnOrName, substring: str) -> Column:
    """Return the zero-based index of the first occurrence of ``substring``, or -1 if not found."""
    return instr(as_column(text), substring) - 1


def substring_after(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first ``separator``, or NULL if not found."""
    position = find(text, separator)
    return when(position >= 0, substr(as_column(text), position + len(separator) + 1))


def parse_number(field: Column) -> Column:
    """Parse a decimal, ignoring surrounding whitespace. Unlike a cast, this rejects ``NaN``, ``1e3`` and ``5d``."""
    return nullif(regexp_extract(field, _NUMBER_PATTERN, 1), lit("")).cast("double")


def parse_date(field: Column) -> Column:
    """Parse a valid calendar date in ``YYYYMMDD`` format."""
    iso_date = concat_ws(
        "-", field.substr(1, 4), field.substr(5, 2), field.substr(7, 2)
    )
    return when(field.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def parse_minute_of_day(field: Column) -> Column:
    """Parse an ``HHMM`` time into minutes since midnight."""
    return when(
        field.rlike(_TIME_PATTERN),
        field.substr(1, 2).try_cast("int") * 60 + field.substr(3, 2).try_cast("int"),
    )


def period_key(date_str: ColumnOrName, period: str) -> Column:
    """Truncate a ``YYYYMMDD`` string to ``day``, ``month`` or ``year`` granularity without validating it."""
    if period == "day":
        return as_column(date_str)
    return as_column(date_str).substr(1, {"month": 6, "year": 4}[period])
