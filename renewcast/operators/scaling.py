"""Min-max scaling with fitted ranges that can be saved and applied to new data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from renewcast.operators.columns import require_columns
from renewcast.sources.storage import create_local_dataframe, write_table

RANGE_SCHEMA = "feature string, min_value double, max_value double"


@dataclass(frozen=True)
class FeatureRanges:
    """The minimum and maximum of each feature column."""

    bounds: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute each column's range in one pass. Empty or all-null columns get (0, 0)."""
        stats = df.selectExpr(
            *(f"{agg}(`{name}`)" for name in columns for agg in ("min", "max"))
        )
        values = [float(value or 0) for value in stats.first()]
        return cls(dict(zip(columns, zip(values[::2], values[1::2]))))

    def scale(self, df: DataFrame, shift_constant: bool = False) -> DataFrame:
        """Scale each fitted column to ``(x - min) / (max - min)``, without clipping.

        A column that was constant during fitting becomes 0, or ``x - min`` with ``shift_constant``.
        The two differ only on unseen data.
        """
        require_columns(df.columns, self.bounds)

        def build_scale_expr(name: str) -> str:
            if name not in self.bounds:
                return f"`{name}`"
            low, high = self.bounds[name]
            if high == low and not shift_constant:
                return f"0D AS `{name}`"
            return f"(`{name}` - {low!r}D) / {high - low or 1.0!r}D AS `{name}`"

        return df.selectExpr(*map(build_scale_expr, df.columns))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, in a single partition to preserve order."""
        rows = [(name, *min_max) for name, min_max in self.bounds.items()]
        return create_local_dataframe(spark, rows, RANGE_SCHEMA).coalesce(1)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ranges to a table."""
        write_table(self.to_table(spark), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load ranges written by :meth:`save`."""
        rows = spark.read.schema(RANGE_SCHEMA).parquet(path).collect()
        return cls({name: (low, high) for name, low, high in rows})
