"""Row-level completeness metrics. Only nulls count as missing; blank strings do not."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_present(columns: Sequence[str]) -> Column:
    """Count the non-null values across the given columns."""
    return F.expr(" + ".join(f"int(`{name}` IS NOT NULL)" for name in columns))


def missing_ratio(columns: Sequence[str]) -> Column:
    """Return the fraction of the given columns that are null."""
    return (len(columns) - count_present(columns)) / len(columns)


def missing_column_names(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the null columns, in the given order."""
    return F.concat_ws(",", *(F.when(F.col(name).isNull(), name) for name in columns))
