"""Job settings, validated on construction so that invalid values fail fast."""

from dataclasses import dataclass
from datetime import date

from renewcast.catalog import FEATURES, NUMERIC_COLUMNS


def validate_test_share(test_share: float) -> None:
    """Raise ``ValueError`` if the holdout fraction is NaN or outside [0, 1]."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")


@dataclass(frozen=True)
class ReportingConfig:
    """The reporting date and the grace period before a lapsed member counts as churned.
    Statuses are evaluated at 00:00 on ``as_of``."""

    as_of: date
    grace_months: int = 3

    def __post_init__(self) -> None:
        if self.grace_months < 0:
            raise ValueError(f"The grace period cannot be {self.grace_months} months")


@dataclass(frozen=True)
class ActivityRules:
    """Parsing rules for usage values.

    Attributes:
        strict: Fail on a malformed row instead of quarantining it.
        strip_punctuation: Also strip signs and decimal points, so ``2.5`` parses as 25. Provided
            for compatibility with models trained on values parsed that way.
    """

    strict: bool = False
    strip_punctuation: bool = False


@dataclass(frozen=True)
class FeatureRules:
    """Rules for selecting the periods and events in the feature table.

    Attributes:
        require_opportunity: Exclude accounts that never had a closed, dated opportunity.
        include_end: Make the period end inclusive. Boundary events also count in the next period.
        term_as_flag: Encode the term band as 1 instead of the number of distinct opportunity
            timestamps in the period.
    """

    require_opportunity: bool = True
    include_end: bool = True
    term_as_flag: bool = False
    activity: ActivityRules = ActivityRules()


@dataclass(frozen=True)
class PreparationConfig:
    """All settings that determine the output of the preparation job.

    Attributes:
        model_features: The numeric feature columns used for training. They are sorted into table
            order, so the input order has no effect.
        multi_line_csv: Allow line breaks in CSV fields. A file containing such a field is read by
            a single task.
    """

    reporting: ReportingConfig
    test_share: float = 0.3
    seed: int = 0
    features: FeatureRules = FeatureRules()
    model_features: tuple[str, ...] = FEATURES
    multi_line_csv: bool = True

    def __post_init__(self) -> None:
        validate_test_share(self.test_share)
        if unknown := sorted(set(self.model_features) - set(NUMERIC_COLUMNS)):
            raise ValueError(f"The feature table has no numeric columns {unknown}")
        if not 0 < len(self.model_features) == len(set(self.model_features)):
            raise ValueError("Choose at least one feature, and none twice")
        sorted_features = tuple(sorted(self.model_features, key=NUMERIC_COLUMNS.index))
        object.__setattr__(self, "model_features", sorted_features)


@dataclass(frozen=True)
class Penalty:
    """Regularization parameters.

    The objective is ``c * summed log loss + r * |w|_1 + (1 - r) / 2 * |w|^2``, r = ``l1_ratio``.
    """

    c: float = 1.0
    l1_ratio: float = 0.0

    def __post_init__(self) -> None:
        if not 0 < self.c < float("inf"):
            raise ValueError(f"c must be positive and finite, not {self.c}")
        if not 0 <= self.l1_ratio <= 1:
            raise ValueError(
                f"The L1 ratio must lie between 0 and 1, not {self.l1_ratio}"
            )

    @property
    def name(self) -> str:
        """The penalty type: ``l1``, ``l2`` or ``elasticnet``."""
        return {1.0: "l1", 0.0: "l2"}.get(self.l1_ratio, "elasticnet")


@dataclass(frozen=True)
class HyperparameterGrid:
    """The search space for tuning. An L1 ratio of 1 selects the L1 penalty, 0 selects L2,
    and values in between select elastic net."""

    strengths: tuple[float, ...] = (0.1, 1.0, 10.0, 100.0, 1000.0)
    l1_ratios: tuple[float, ...] = (1.0, 0.0)
    folds: int = 5

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError(
                f"Cross-validation needs at least two folds, not {self.folds}"
            )
        if not self.candidates:
            raise ValueError("The grid holds no candidate")

    @property
    def candidates(self) -> list[Penalty]:
        """All parameter combinations, in tie-breaking order."""
        return [
            Penalty(float(c), ratio) for c in self.strengths for ratio in self.l1_ratios
        ]
