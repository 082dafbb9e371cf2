"""Parsers for dates, numbers and membership terms in exported string columns.

Every parser returns null for invalid input and is independent of the session time zone and
ANSI mode. The expressions are deliberately small: Spark codegen may emit a single method for all
columns in a row, and the JVM does not JIT-compile methods larger than 8,000 bytes.
"""

import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewcast.functions.text import contains_any_case, is_full_match

# Years 1678 to 2261. Out-of-range values are typos or sentinels such as 9999.
_YEAR = "(?:2[01][0-9]{2}|1[7-9][0-9]{2}|167[89]|16[89][0-9]|22[0-5][0-9]|226[01])"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_SLASH_DATE = (
    "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR + "(?: (?:0?[1-9]|1[0-2]):[0-5][0-9] [AP]M)?"
)

# Formatting characters, ignored wherever they appear in a number.
_FORMATTING_CHARS = ", %$"
_OPTIONAL_FORMATTING = f"[{_FORMATTING_CHARS}]*+"
_NUMBER = rf"{_OPTIONAL_FORMATTING}-?(?:{_OPTIONAL_FORMATTING}[0-9]){{1,15}}+(?:{_OPTIONAL_FORMATTING}\.(?:{_OPTIONAL_FORMATTING}[0-9])++)?+{_OPTIONAL_FORMATTING}"
# Fast path for the common case of _NUMBER.
_PLAIN_NUMBER = r"[0-9]{1,15}+(?:\.[0-9]++)?+"

_LEADING_COUNT = r"\A([0-9]{1,3})(?:\.0)?(?: |\z)"


def parse_date(cell: Column) -> Column:
    """Parse ``2021-03-07``, ``2021-03-07 14:05:09``, ``3/7/2021`` or ``3/7/2021 2:05 PM``."""
    year_first = F.regexp_replace(
        cell, r"\A *(\d+)/(\d+)/(\d+)( \d+:\d+)?.*", "$3-$1-$2$4"
    )
    # Convert to 24-hour time: add 12 hours for PM, and subtract 12 when the hour is 12.
    half_day_offset = cell.contains("PM").cast("int") - cell.contains(" 12:").cast(
        "int"
    )
    slash_ts = year_first.try_cast("timestamp_ntz") + half_day_offset * F.expr(
        "INTERVAL 12 HOURS"
    )
    is_iso_date, is_slash_date = (
        is_full_match(cell, f" *{pattern} *") for pattern in (_ISO_DATE, _SLASH_DATE)
    )
    return F.when(is_iso_date, cell.try_cast("timestamp_ntz")).when(
        is_slash_date, slash_ts
    )


def detect_date_format(cell: Column, parsed: Column) -> Column:
    """Classify the format of a date string, given its :func:`parse_date` result."""
    style = F.when(cell.contains("/"), "slash").otherwise("iso")
    precision = F.when(cell.contains(":"), "time").otherwise("date")
    return (
        F.when(cell.isNull(), "missing")
        .when(parsed.isNull(), "unreadable")
        .otherwise(F.concat_ws(" ", style, precision))
    )


def read_number(cell: Column) -> Column:
    """Parse a signed decimal number, ignoring commas, spaces, ``%`` and ``$``."""
    # Most usage values are a single digit. Skipping the regex for them halves the scan cost.
    is_digit = (F.octet_length(cell) == 1) & F.lit(string.digits).contains(cell)
    is_number = is_full_match(cell, f"{_PLAIN_NUMBER}|{_NUMBER}")
    stripped = reduce(F.replace, map(F.lit, _FORMATTING_CHARS), cell)
    return F.when(is_digit, cell.cast("int")).when(is_number, stripped.cast("double"))


def read_stripped_number(cell: Column) -> Column:
    """Strip all punctuation and parse as an integer: ``2.5`` becomes 25 and ``-4`` becomes 4."""
    stripped = F.regexp_replace(cell, r"[^\p{L}\p{N}_]", "")
    return F.when(is_full_match(stripped, "[0-9]{1,18}"), stripped.cast("bigint"))


def parse_count(cell: Column) -> Column:
    """Parse a string consisting solely of one to nine digits as an integer."""
    return F.when(is_full_match(cell, "[0-9]{1,9}"), cell.cast("int"))


def parse_term_months(cell: Column) -> Column:
    """Parse a term into months: ``2 Year Membership`` is 24, ``18 Months`` 18 and ``12.0`` 12.

    If the text contains "membership", the leading number is always interpreted as years.
    """
    text = F.trim(cell)
    months_per_unit = F.when(contains_any_case(text, "membership"), 12).when(
        contains_any_case(text, "months") | ~text.contains(" "), 1
    )
    count = F.regexp_extract(text, _LEADING_COUNT, 1).cast("int")
    return F.when(text.rlike(_LEADING_COUNT), count * months_per_unit)
