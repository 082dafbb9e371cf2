"""String matching, value mapping and formatting helpers."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regex; a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def contains_any_case(text: Column, substring: str) -> Column:
    """Return whether the text contains an ASCII substring, ignoring case; false for null."""
    return text.isNotNull() & text.rlike(f"(?i){re.escape(substring)}")


def map_values(value: Column, mapping: Mapping) -> Column:
    """Map values using a small dictionary, returning null for unmapped values."""
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), value)


def format_percent(ratio: Column) -> Column:
    """Format a ratio as a percentage with two decimals and half-even rounding, e.g. ``3.12%``."""
    return F.concat(F.format_number(ratio * 100, 2), F.lit("%"))
