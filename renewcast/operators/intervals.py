"""Point-in-interval joins of events to periods with the same key, without comparing all pairs.

An equi-join followed by a range filter costs periods x events per key, all in one task. Instead,
period boundaries and events are merged into one timeline per key and calendar year, and a single
sweep-line pass assigns each event to its period. For aggregations, keys with few periods skip the
sweep: their events look up their *span* (key, start, end) in a short per-year array.

A *small* key has few periods and is not hot. For these keys a plain hash join is cheaper: a task
keeps only their periods in memory and streams the events without sorting them.

Input requirements:

* Periods with the same key may be adjacent, duplicated or zero-length, but must not otherwise
  overlap. They are numbered in order, so that duplicates of a span can be joined in slices.
* Events are passed as *points*: pre-aggregated to a fixed number of rows per key and timestamp.
  With whole-second timestamps, this bounds the size of a yearly timeline regardless of how many
  raw rows the key has. For aggregations, keys that are not hot may use raw events.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.operators.columns import union_by_name
from renewcast.operators.joins import lookup_join
from renewcast.operators.ordered import GroupTotal, LastNonNull, RunningSum, scan_slices
from renewcast.operators.skew import detect_oversized_keys, detect_hot_keys
from renewcast.session import get_shuffle_partitions
from renewcast.sources.storage import materialize

# Roles in which a span can match a point: it is running (start <= time < end), ends at that time,
# or is zero-length at that time. For each key, at most one distinct span matches in each role.
_RUNNING, _ENDING, _INSTANT = range(3)

_ID = "_period_id"
_SLICE = "_span_slice"
_SLICES = ("_first_slice", "_last_slice")
_PERIODS_PER_SLICE = 256

# Up to this many periods per key, scanning a year's array of spans is cheaper than the sweep.
_LISTED_PERIODS = 128

# A hash join cannot spill, so cap the periods per task even if the session is configured with
# few shuffle partitions.
_PERIODS_PER_TASK = 200_000


def _num_join_partitions(periods: DataFrame) -> int:
    """Return the partition count for a hash join against the materialized periods."""
    return max(
        get_shuffle_partitions(periods.sparkSession),
        periods.count() // _PERIODS_PER_TASK + 1,
    )


@dataclass(frozen=True)
class Timeline:
    """Interval operators for tables that use the given column names."""

    key: str
    start: str
    end: str
    time: str
    number: str

    @property
    def span(self) -> tuple[str, str, str]:
        """The key, start and end columns that identify a span."""
        return self.key, self.start, self.end

    def by_key_size(
        self, events: DataFrame, periods: DataFrame, hot: Column | None
    ) -> list[tuple[DataFrame, DataFrame, bool]]:
        """Split raw events and materialized periods into two ``(events, periods, small_keys)``
        tuples: one for small keys and one for the rest. See :meth:`count_around` for ``hot``.

        Events of small keys are repartitioned by key, so aggregating them to points, joining
        those and grouping the matches within each key need no further shuffle.
        """
        is_small = self._is_small(periods, hot)
        # A task holds the state of all three steps at once, so it gets a third of the usual rows.
        partitioned = events.filter(is_small).repartition(
            3 * _num_join_partitions(periods), self.key
        )
        return [
            (partitioned, periods.filter(is_small), True),
            (events.filter(~is_small), periods.filter(~is_small), False),
        ]

    def inside(
        self,
        points: DataFrame,
        periods: DataFrame,
        small_keys: bool = False,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per point and distinct span containing it, with the span's start and end.
        If extra period ``columns`` are requested, return one row per point and period instead.

        Set ``small_keys`` only if all keys are small, as reported by :meth:`by_key_size`.
        """
        spans = periods.select(*self.span, *columns)
        if small_keys:
            return self._join_in_range(
                points, spans if columns else spans.distinct(), "inner"
            )
        unnumbered = periods.withColumn(self.number, F.lit(0))
        matches = self._inside(points, unnumbered).drop(*_SLICES)
        return lookup_join(matches, spans, self.span, "inner") if columns else matches

    def outside(
        self, points: DataFrame, periods: DataFrame, small_keys: bool = False
    ) -> DataFrame:
        """Return the points that match no period, including those with a null key or timestamp.
        See :meth:`inside` for ``small_keys``."""
        if small_keys:
            return self._join_in_range(points, periods.select(*self.span), "left_anti")
        swept, candidates = self._sweep(points, periods, include_end=True)
        is_matched = F.array_max(candidates["_holds"]).eqNullSafe(True)
        return swept.filter(~is_matched).select(*points.columns)

    def roll_up(
        self,
        periods: DataFrame,
        points: DataFrame,
        aggregates: Sequence[Column],
        include_end: bool = True,
        how: str = "left",
    ) -> DataFrame:
        """Aggregate the points within each period. Periods with no points get nulls, or are
        dropped if ``how`` is ``inner``."""
        periods = materialize(periods, "periods")
        is_oversized = detect_oversized_keys(periods, self.key, _LISTED_PERIODS)
        if is_oversized is None:
            parts = [self._inside_listed(points, periods, include_end)]
        else:
            parts = [
                self._inside_listed(
                    points.filter(~is_oversized),
                    periods.filter(~is_oversized),
                    include_end,
                ),
                self._inside(
                    points.filter(is_oversized),
                    periods.filter(is_oversized),
                    include_end,
                ),
            ]
        totals = (
            matches.groupBy(*self.span, *_SLICES).agg(*aggregates) for matches in parts
        )
        return self._attach(periods, union_by_name(totals), how)

    def join(
        self, periods: DataFrame, events: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join periods to the raw events within them (``inner`` or ``left``), bounds inclusive.

        ``events`` need not be aggregated: only their distinct timestamps go through the sweep.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"An interval join is 'inner' or 'left', not {how!r}")
        point_keys = [self.key, self.time]
        matches = materialize(
            self._inside(events.select(*point_keys).distinct(), periods), "links"
        )
        # A positive-length span has one period, which is joined to its matches before the events.
        # A zero-length span may have any number of periods, so its events are joined first.
        has_duration = ~self._is_instant
        instant_matches = matches.filter(self._is_instant)
        hot_spans = detect_hot_keys(matches, *self.span)
        enriched = lookup_join(
            matches, periods.filter(has_duration), self.span, "inner", hot_spans
        )
        hot_points = detect_hot_keys(events, *point_keys)
        parts = [
            lookup_join(
                events, enriched.drop(*_SLICES), point_keys, "inner", hot_points
            ),
            self._attach(
                periods,
                lookup_join(events, instant_matches, point_keys, "inner", hot_points),
                "inner",
            ),
        ]
        if how == "left":
            parts.append(
                self._attach(periods, matches.drop(self.time).distinct(), "left_anti")
            )
        return union_by_name(parts)

    def join_spans(self, periods: DataFrame, events: DataFrame) -> DataFrame:
        """Join each raw event to the distinct spans containing it (at most three). Adds
        ``n_periods`` and the first and last period number of each span."""
        point_keys = [self.key, self.time]
        matches = materialize(
            self.inside(events.select(*point_keys).distinct(), periods), "links"
        )
        spans = periods.groupBy(*self.span).agg(
            F.count("*").alias("n_periods"),
            F.min(self.number).alias(f"first_{self.number}"),
            F.max(self.number).alias(f"last_{self.number}"),
        )
        enriched = lookup_join(
            matches, spans, self.span, "inner", detect_hot_keys(matches, *self.span)
        )
        return lookup_join(
            events, enriched, point_keys, "inner", detect_hot_keys(events, *point_keys)
        )

    def count_around(
        self, periods: DataFrame, events: DataFrame, hot: Column | None = None
    ) -> DataFrame:
        """Count the raw events of each period's key relative to that period, adding ``n_before``,
        ``n_within``, ``n_after`` and ``n_undated``. ``hot`` identifies keys with too many events
        for one task (see ``skew.detect_hot_keys``) and is applied to both tables."""
        periods = materialize(
            periods.withColumn(_ID, F.monotonically_increasing_id()), "periods"
        )
        # Null keys must match each other, so they cannot go through the plain equi-join.
        is_small = self._is_small(periods, hot) & F.col(self.key).isNotNull()
        pairwise_counts = self._count_pairs(
            periods.filter(is_small),
            events.filter(is_small),
            _num_join_partitions(periods),
        )
        scan_counts = self._count_running(
            periods.filter(~is_small), events.filter(~is_small)
        )
        return pairwise_counts.unionByName(scan_counts).drop(_ID)

    def as_of(self, points: DataFrame, history: DataFrame, value_col: str) -> DataFrame:
        """As-of join each timestamped point to its key's latest non-null ``value_col`` at or before
        that time. ``history`` must have one row per key and timestamp, with no null timestamps.
        """
        merged = union_by_name(
            [
                history.select(self.key, self.time, value_col),
                points.withColumn("_asks", F.lit(True)),
            ]
        )
        filled = self._scan(
            merged, [self.time, "_asks"], _latest=LastNonNull(F.col(value_col))
        )
        return filled.filter("_asks").select(
            *points.columns, F.col("_latest").alias(value_col)
        )

    @property
    def _is_instant(self) -> Column:
        return F.col(self.start) == F.col(self.end)

    @property
    def _slice(self) -> Column:
        """The slice index, null for positive-length periods because they cannot share a span."""
        has_no_duration = F.col(self.start) >= F.col(self.end)
        return F.when(has_no_duration, F.floor(F.col(self.number) / _PERIODS_PER_SLICE))

    def _spans(self, periods: DataFrame) -> DataFrame:
        """Return the distinct spans, with the first and last slice index of their periods."""
        first, last = _SLICES
        spans = periods.groupBy(*self.span)
        return spans.agg(
            F.min(self._slice).alias(first), F.max(self._slice).alias(last)
        )

    def _is_small(self, periods: DataFrame, hot: Column | None) -> Column:
        """Build a non-null predicate for small keys. Scans the keys of the materialized periods."""
        is_oversized = detect_oversized_keys(periods, self.key, _LISTED_PERIODS)
        has_few_periods = F.lit(True) if is_oversized is None else ~is_oversized
        return has_few_periods if hot is None else has_few_periods & (hot == 1)

    def _join_in_range(
        self, points: DataFrame, spans: DataFrame, how: str
    ) -> DataFrame:
        """Hash join the points of small keys to the spans containing them, bounds inclusive."""
        build_side = spans.withColumnRenamed(self.key, "_span_key").hint("shuffle_hash")
        same_key = F.col(self.key) == F.col("_span_key")
        in_range = F.col(self.time).between(F.col(self.start), F.col(self.end))
        return points.join(build_side, same_key & in_range, how).drop("_span_key")

    def _count_pairs(
        self, periods: DataFrame, events: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Compute :meth:`count_around` for small keys by comparing all event-period pairs per key."""
        time = F.col(self.time)
        before_start = time < F.col(self.start)
        after_end = time > F.col(self.end)
        conditions = {
            "n_before": before_start & ~after_end,
            "n_within": before_start == after_end,
            "n_after": after_end & ~before_start,
            "n_undated": time.isNull(),
        }
        spans = periods.select(_ID, *self.span).repartition(num_partitions, self.key)
        pairs = events.select(self.key, time).join(spans.hint("shuffle_hash"), self.key)
        # There are many pairs, and grouping by a numeric id is far cheaper than by all columns.
        counts = pairs.groupBy(_ID).agg(
            *(F.count_if(cond).alias(name) for name, cond in conditions.items())
        )
        return periods.join(counts, _ID, "left").fillna(0, subset=list(conditions))

    def _count_running(self, periods: DataFrame, events: DataFrame) -> DataFrame:
        """Compute :meth:`count_around` for keys of any size from running counts at span bounds."""
        points = events.groupBy(self.key, self.time).agg(F.count("*").alias("_n"))
        # Boundary rows sort just before the events at a span's start and just after those at its
        # end, so both bounds are inclusive.
        bounds = F.stack(F.lit(2), self.start, F.lit(-1), self.end, F.lit(1))
        boundary_rows = self._spans(periods).select(
            "*", bounds.alias(self.time, "_side")
        )
        timeline = union_by_name([points, boundary_rows]).fillna(
            0, subset=["_n", "_side"]
        )
        n, side = F.col("_n"), F.col("_side")
        running_counts = self._scan(
            materialize(timeline, "timeline"),
            [self.time, "_side"],
            _so_far=RunningSum(n),
            _all=GroupTotal(n),
            _undated=GroupTotal(F.when(F.col(self.time).isNull(), n).otherwise(0)),
        )
        at_start = F.min("_so_far")
        at_end = F.max("_so_far")
        undated = F.max("_undated")
        counts = (
            running_counts.filter(side != 0)
            .groupBy(*self.span, *_SLICES)
            .agg(
                (at_start - undated).alias("n_before"),
                (at_end - at_start).alias("n_within"),
                (F.max("_all") - at_end).alias("n_after"),
                undated.alias("n_undated"),
            )
        )
        return self._attach(periods, counts, "left")

    def _inside(
        self, points: DataFrame, periods: DataFrame, include_end: bool = True
    ) -> DataFrame:
        """Match points to spans as in :meth:`inside`, including each span's slice range."""
        swept, candidates = self._sweep(points, periods, include_end)
        pairs = swept.select(*points.columns, *_SLICES, F.inline(candidates)).filter(
            "_holds"
        )
        slices = {name: F.when(self._is_instant, F.col(name)) for name in _SLICES}
        return pairs.withColumns(slices).drop("_holds")

    def _inside_listed(
        self, points: DataFrame, periods: DataFrame, include_end: bool
    ) -> DataFrame:
        """Compute :meth:`_inside` for keys with few periods, using a span array per key and year."""
        start = F.col(self.start)
        end = F.col(self.end)
        time = F.col(self.time)
        join_keys = ["_hash", self.key, "_year"]

        def add_join_keys(df: DataFrame, year: Column) -> DataFrame:
            return df.withColumn("_year", year).withColumn(
                "_hash", F.xxhash64(self.key, "_year")
            )

        valid_periods = periods.dropna(subset=list(self.span)).filter(start <= end)
        yearly = add_join_keys(
            self._spans(valid_periods),
            F.explode(F.sequence(F.year(start), F.year(end))),
        )
        spans = F.collect_list(F.struct(start, end, *_SLICES)).alias("_spans")
        span_arrays = yearly.repartition(*join_keys).groupBy(*join_keys).agg(spans)
        joined = add_join_keys(points, F.year(time)).join(
            span_arrays.hint("merge"), join_keys
        )
        in_range = (start <= time) & (time <= end if include_end else time < end)
        matches = joined.select(*points.columns, F.inline("_spans")).filter(in_range)
        # Sort by time so that floating-point sums accumulate in the same order as in the sweep.
        return matches.sortWithinPartitions(time)

    def _attach(self, periods: DataFrame, per_span: DataFrame, how: str) -> DataFrame:
        """Join on span and slice, limiting each join key to one slice of periods to avoid skew."""
        replicated = per_span.withColumn(
            _SLICE, F.explode_outer(F.sequence(*_SLICES))
        ).drop(*_SLICES)
        sliced = periods.withColumn(_SLICE, self._slice)
        return lookup_join(sliced, replicated, [*self.span, _SLICE], how).drop(_SLICE)

    def _scan(self, points: DataFrame, order: Sequence[str], **steps) -> DataFrame:
        """Scan each key's points year by year, with null timestamps first."""
        year = F.coalesce(F.year(self.time), F.lit(0))
        return scan_slices(points, [self.key], order, year, **steps)

    def _markers(self, periods: DataFrame, include_end: bool) -> DataFrame:
        """Emit a marker row per distinct span and year covered, plus an optional end marker."""
        start, end = F.col(self.start), F.col(self.end)

        def build_marker(year: Column, time: Column, role: Column) -> Column:
            return F.struct(
                year.alias("_year"), time.alias(self.time), role.alias("_role")
            )

        years = F.when(start < end, F.sequence(F.year(start), F.year(end))).otherwise(
            F.array()
        )
        markers = F.transform(
            years, lambda year: build_marker(year, start, F.lit(_RUNNING))
        )
        if include_end:
            role = F.when(start < end, _ENDING).otherwise(_INSTANT)
            markers = F.array_append(markers, build_marker(F.year(end), end, role))
        spans = self._spans(periods.dropna(subset=list(self.span)).filter(start <= end))
        return spans.select("*", F.inline(markers))

    def _sweep(
        self, points: DataFrame, periods: DataFrame, include_end: bool
    ) -> tuple[DataFrame, Column]:
        """Sweep each timeline, forward-filling the latest span for each role.

        Returns the points and an array expression of their candidate spans, each with a ``_holds``
        flag indicating whether it contains the point.
        """
        time, role = F.col(self.time), F.col("_role")
        # The hash speeds up the sort, which first compares an 8-byte prefix that ids often share.
        window = (
            Window.partitionBy(F.xxhash64(self.key, "_year"), self.key, "_year")
            .orderBy(time, role.asc_nulls_last())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        candidates = []
        filled_cols = {
            name: F.last(name, ignorenulls=True).over(window) for name in _SLICES
        }
        for role_id in (_RUNNING, _ENDING, _INSTANT) if include_end else (_RUNNING,):
            for bound in (self.start, self.end):
                marker_bound = F.when(role == role_id, F.col(bound))
                filled_cols[f"_{bound}_{role_id}"] = F.last(
                    marker_bound, ignorenulls=True
                ).over(window)
            start = F.col(f"_{self.start}_{role_id}")
            end = F.col(f"_{self.end}_{role_id}")
            in_range = time < end if role_id == _RUNNING else time == end
            candidates.append(
                F.struct(
                    start.alias(self.start),
                    end.alias(self.end),
                    in_range.alias("_holds"),
                )
            )
        timeline = union_by_name(
            [
                points.withColumn("_year", F.year(time)),
                self._markers(periods, include_end),
            ]
        )
        return timeline.withColumns(filled_cols).filter(role.isNull()), F.array(
            *candidates
        )
