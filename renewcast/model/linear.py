"""Fitted linear models, persisted as a table with one row per feature.

The plain table format lets saved models be queried, compared and scored with SQL alone.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.catalog import FEATURES, NUMERIC_COLUMNS
from renewcast.functions.likelihood import sigmoid
from renewcast.operators.scaling import FeatureRanges
from renewcast.session import get_shuffle_partitions
from renewcast.sources.storage import materialize, create_local_dataframe, write_table

INTERCEPT = "intercept"

# Broadcast threshold in weights (8 MB). Above it, a shuffle join produces the same rows.
_BROADCAST_WEIGHTS = 1_000_000

_SCHEMA = (
    "model_id bigint, feature string, weight double, min_value double, max_value double"
)


@dataclass(frozen=True)
class LinearModel:
    """Weights for scaled features, keyed by feature name, with optional scaling ranges."""

    intercept: float
    weights: Mapping[str, float]
    ranges: FeatureRanges | None = None

    @property
    def terms(self) -> dict[str, float]:
        """The intercept and weights, keyed by name."""
        return {INTERCEPT: self.intercept, **self.weights}

    def score(self) -> Column:
        """Return an expression for the log-odds of renewal, given scaled features."""
        products = (f"{weight!r}D * `{name}`" for name, weight in self.weights.items())
        return F.expr(" + ".join([f"{self.intercept!r}D", *products]))

    def predict(self, scaled_df: DataFrame) -> DataFrame:
        """Add ``renew_likelihood`` and ``prediction`` (1 if the likelihood exceeds 0.5, else 0)."""
        scored_df = scaled_df.withColumn("renew_likelihood", sigmoid(self.score()))
        return scored_df.withColumn(
            "prediction", (F.col("renew_likelihood") > 0.5).cast("int")
        )

    def save(self, spark: SparkSession, path: str, model_id: int = 1) -> None:
        """Write weights, feature names and ranges to one table, overwriting existing data."""
        bounds = self.ranges.bounds if self.ranges else {}
        rows = [
            (model_id, name, weight, *bounds.get(name, (None, None)))
            for name, weight in self.terms.items()
        ]
        write_table(create_local_dataframe(spark, rows, _SCHEMA).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: Sequence[str] = ()) -> Self:
        """Load the model with the highest ``model_id`` from a weights table.

        ``features`` defaults to those with saved ranges, or ``FEATURES`` if there are none.
        Missing or non-finite weights are treated as 0, and unknown feature names are ignored.
        """
        names = features or NUMERIC_COLUMNS
        term = F.struct(
            "feature", _finite_weight().alias("weight"), "min_value", "max_value"
        )
        known_terms = F.collect_set(
            F.when(F.col("feature").isin(INTERCEPT, *names), term)
        )
        models = (
            spark.read.schema(_SCHEMA)
            .parquet(path)
            .groupBy("model_id")
            .agg(known_terms)
        )
        latest = models.orderBy(F.desc("model_id")).first()
        if latest is None:
            raise ValueError(f"No model is stored at {path}")
        weights = {name: weight for name, weight, _, _ in latest[1]}
        saved_bounds = {
            name: (low, high) for name, _, low, high in latest[1] if low is not None
        }
        bounds = {name: saved_bounds[name] for name in names if name in saved_bounds}
        return cls(
            intercept=weights.get(INTERCEPT, 0.0),
            weights={
                name: weights.get(name, 0.0) for name in features or bounds or FEATURES
            },
            ranges=FeatureRanges(bounds) if bounds else None,
        )


def _finite_weight() -> Column:
    return F.when(F.abs("weight") < float("inf"), F.col("weight")).otherwise(0.0)


@dataclass(frozen=True, eq=False)
class ModelTable:
    """A table of models. ``rows`` has the columns ``model_id`` and ``terms``, an array of the
    intercept followed by the weights in ``features`` order."""

    rows: DataFrame
    features: Sequence[str]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str] = FEATURES
    ) -> Self:
        """Load all models from a weights table, handling weights as in :meth:`LinearModel.load`."""
        weights = (
            spark.read.schema(_SCHEMA)
            .parquet(path)
            .withColumn("weight", _finite_weight())
        )
        names = (INTERCEPT, *features)
        term_exprs = (
            f"nvl(max(weight) FILTER (WHERE feature = '{name}'), 0)" for name in names
        )
        models = weights.groupBy("model_id").agg(
            F.expr(f"array({', '.join(term_exprs)}) AS terms")
        )
        return cls(materialize(models, "models"), features)

    def newest(self) -> LinearModel | None:
        """Return the model with the highest ``model_id``, or ``None`` if the table is empty."""
        row = self.rows.orderBy(F.desc("model_id")).first()
        return row and LinearModel(
            row.terms[0], dict(zip(self.features, row.terms[1:]))
        )

    def score(self, scaled_df: DataFrame) -> DataFrame:
        """Return one row per input row and model, adding ``model_id`` and ``score``.

        Input rows are hashed into blocks, and the models are replicated for each block. If the
        models are small enough to broadcast, one block is used and the input is not shuffled.
        """
        can_broadcast = (
            self.rows.count() * (len(self.features) + 1) <= _BROADCAST_WEIGHTS
        )
        num_blocks = (
            1 if can_broadcast else 4 * get_shuffle_partitions(scaled_df.sparkSession)
        )
        replicated = self.rows.withColumn(
            "_block", F.expr(f"explode(sequence(0, {num_blocks - 1}))")
        )
        joined = scaled_df.withColumn(
            "_block", F.pmod(F.hash("*"), F.lit(num_blocks))
        ).join(replicated.hint("broadcast" if can_broadcast else "merge"), "_block")
        products = (f"terms[{i}] * `{name}`" for i, name in enumerate(self.features, 1))
        score = F.expr(" + ".join(["terms[0]", *products]))
        return joined.withColumn("score", score).drop("_block", "terms")
