"""Input and output paths for the model jobs. Any path accessible to Spark is supported."""

from dataclasses import dataclass, fields
from typing import Self

from renewcast.sources.tables import table_path


@dataclass(frozen=True)
class InputPaths:
    """Paths to the source exports and the reference table of expected columns.

    A file path or glob ending in ``.csv`` is read as CSV; any other path is read as Parquet.
    """

    deals: str
    opportunities: str
    activity: str
    column_reference: str

    @classmethod
    def tables_in(cls, base_dir: str) -> Self:
        """Build paths to the Parquet tables in ``base_dir``, one named after each field."""
        return cls(*(table_path(base_dir, field.name) for field in fields(cls)))


@dataclass(frozen=True)
class OutputPaths:
    """Paths where each stage writes its outputs for downstream stages."""

    quarantine: str
    features: str
    ranges: str
    scoring_set: str
    split: str
    tuning: str
    model: str
    predictions: str
    report: str
    confusion_matrix: str
    stage_records: str
    audits: str

    @classmethod
    def under(cls, base_dir: str) -> Self:
        """Build paths with one subdirectory of ``base_dir`` per output."""
        return cls(*(f"{base_dir}/{field.name}" for field in fields(cls)))
