"""Missing-value handling and date and number parsing for raw text fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholders written by spreadsheets and export tools, matched against the entire value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
FIRST_YEAR, LAST_YEAR = "1678", "2261"

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_DATE_PATTERN = r"\A[0-9]{8}\z"
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_missing_marker_sql(text: str) -> str:
    """Build a SQL predicate that checks whether an expression is a missing-value marker.

    Wide projections use SQL strings, which need one JVM call per column
    rather than one per literal.
    """
    return f"{text} IN ({_MARKER_LIST})"


def without_marker_sql(text: str) -> str:
    """Build a SQL expression that replaces missing-value markers with null and preserves other values."""
    return f"IF({is_missing_marker_sql(text)}, NULL, {text})"


def parse_date(text: Column | str) -> Column:
    """Parse an eight-digit ``MMDDYYYY`` date, returning null for invalid or out-of-range input."""
    text = to_column(text)
    year = text.substr(5, 4)
    iso_date = F.concat_ws("-", year, text.substr(1, 2), text.substr(3, 2))
    return F.when(
        text.rlike(_DATE_PATTERN) & year.between(FIRST_YEAR, LAST_YEAR),
        iso_date.try_cast("date"),
    )


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a finite double. Invalid input, such as ``1,204.50`` or ``1d``, becomes null."""
    text = to_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column | str) -> Column:
    """Parse an optionally signed integer of up to nine digits. Invalid input, such as ``2.0``, becomes null."""
    text = to_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def is_malformed(text: Column | str, parse: Callable[[Column | str], Column]) -> Column:
    """Check whether a value is non-null but cannot be parsed. Never returns null."""
    return to_column(text).isNotNull() & parse(text).isNull()


def is_in(value: Column | str, values: tuple[str, ...]) -> Column:
    """Check membership, returning false for null so that a negated filter keeps nulls."""
    return F.coalesce(to_column(value).isin(*values), F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def or_default(value: Column | str, default: object) -> Column:
    """Replace nulls with a literal default."""
    return F.coalesce(value, F.lit(default))
