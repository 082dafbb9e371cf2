"""Skew-resistant window functions that distribute large groups across tasks.

A standard window sorts each group in a single task. This module splits each group into contiguous
slices instead. The window runs within each slice, and a one-row summary per slice supplies the
state from preceding and following slices. Combining the two exactly matches the standard window.

The three entry points differ in how they choose slice boundaries:

* :func:`scan_slices` uses a caller-supplied expression, such as the year of a timestamp.
* :func:`scan_large_groups` derives them from a distributed sort.
* :func:`scan_groups` slices only the groups with known hot keys.

``order`` always lists expressions that sort ascending with nulls first.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from renewcast.sources.storage import materialize

_GROUP = "_group"
_SLICE = "_slice"
_ORIGIN = "_origin"
_CARRIED = "_carried"

Order = Sequence[Column | str]


@dataclass(frozen=True, eq=False)
class WindowOp(ABC):
    """A window function over ``value`` that can be computed per slice and then merged."""

    value: Column

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Evaluate the window function over the rows of one slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate that other slices need; ``sort_key`` orders the rows."""

    @abstractmethod
    def across(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from its group's slice summaries."""

    def combine(self, local_result: Column, carried: Column) -> Column:
        """Return the slice-local result, falling back to the carried value if it is null."""
        return F.coalesce(local_result, carried)


class RunningSum(WindowOp):
    """Cumulative sum of a non-null value through the current row. Summing 1 gives row numbers."""

    def within(self, row_window):
        return F.sum(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key):
        return F.sum(self.value)

    def across(self, summary, slice_window):
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_result, carried):
        return local_result + F.coalesce(carried, F.lit(0))


class GroupTotal(WindowOp):
    """The sum of a value over the row's entire group."""

    def within(self, row_window):
        return self.across(self.value, row_window)

    def summary(self, sort_key):
        return F.sum(self.value)

    def across(self, summary, slice_window):
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(summary).over(full_window)

    def combine(self, local_result, carried):
        return carried


class LastNonNull(WindowOp):
    """The last non-null value up to and including the current row (forward fill)."""

    def within(self, row_window):
        running_window = row_window.rowsBetween(Window.unboundedPreceding, 0)
        return F.last(self.value, ignorenulls=True).over(running_window)

    def summary(self, sort_key):
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def across(self, summary, slice_window):
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(summary, ignorenulls=True).over(preceding_window)


class NextRow(WindowOp):
    """A struct of the next row's columns (``lead``); null for the last row of a group."""

    def within(self, row_window):
        return F.lead(self.value).over(row_window)

    def summary(self, sort_key):
        return F.min_by(self.value, sort_key)

    def across(self, summary, slice_window):
        return F.lead(summary).over(slice_window)


def position() -> WindowOp:
    """Return an operation that computes the 1-based row number within each group."""
    return RunningSum(F.lit(1))


def nulls_last(column: str) -> Order:
    """Return sort expressions that order a column with nulls last."""
    return F.col(column).isNull(), column


def get_slice_number(row_id: Column) -> Column:
    """Map a row ID to a slice of 65,536 consecutive IDs, small enough to shuffle evenly."""
    return F.shiftright(row_id, 16)


def scan_slices(
    df: DataFrame, group: Sequence[str], order: Order, slice_id: Column, **ops: WindowOp
) -> DataFrame:
    """Add one column per window operation, splitting each group by ``slice_id``.

    ``slice_id`` must be non-null and non-decreasing along ``order``. The input is read twice.
    """
    # With no group columns, all slice summaries share one window partition. A literal key would
    # be optimised away, triggering Spark's misleading warning about an unpartitioned window.
    group_key = F.struct(*group) if group else F.hash(slice_id) * 0
    sliced = df.withColumns({_GROUP: group_key, _SLICE: slice_id})
    sort_key = F.struct(*order)
    summaries = sliced.groupBy(_GROUP, _SLICE).agg(
        *(op.summary(sort_key).alias(name) for name, op in ops.items())
    )
    slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    carried_exprs = (
        op.across(F.col(name), slice_window).alias(name) for name, op in ops.items()
    )
    carried = summaries.select(_GROUP, _SLICE, F.struct(*carried_exprs).alias(_CARRIED))

    row_window = Window.partitionBy(_GROUP, _SLICE).orderBy(*order)
    results = {
        name: op.combine(op.within(row_window), F.col(_CARRIED)[name])
        for name, op in ops.items()
    }
    # A left join lets Spark broadcast the summaries but never the input, however well it compresses.
    joined = sliced.join(carried, [_GROUP, _SLICE], "left")
    return joined.withColumns(results).drop(_GROUP, _SLICE, _CARRIED)


def scan_large_groups(
    df: DataFrame, group: Sequence[str], order: Order, **ops: WindowOp
) -> DataFrame:
    """Add one column per operation over a few large groups, or all rows if ``group`` is empty.

    The range partitioner samples its boundaries, so the sliced rows are materialized to keep them
    stable. The source partition ID is a tiebreaker that lets even identical rows be split; unlike
    a random salt, it is deterministic across task retries.
    """
    sliced = (
        df.withColumn(_ORIGIN, F.spark_partition_id())
        .repartitionByRange(*group, *order, _ORIGIN)
        .sortWithinPartitions(*group, *order)
        .withColumn(_SLICE, get_slice_number(F.monotonically_increasing_id()))
        .drop(_ORIGIN)
    )
    return scan_slices(
        materialize(sliced, "slices"), group, order, F.col(_SLICE), **ops
    )


def scan_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    hot: Column | None,
    **ops: WindowOp
) -> DataFrame:
    """Add one column per operation over mostly small groups, a few of which may be very large.

    ``hot`` identifies the skewed groups; see :func:`renewcast.operators.skew.detect_hot_keys`.
    The other groups need a single shuffle, as with a standard window.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    results = {name: op.within(window) for name, op in ops.items()}
    if hot is None:
        return df.withColumns(results)
    hot_results = scan_large_groups(df.filter(hot > 1), group, order, **ops)
    return df.filter(hot == 1).withColumns(results).unionByName(hot_results)
