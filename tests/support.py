"""Shared test settings and helpers for comparing results with each other and with DuckDB."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from renewcast.jobs.locations import OutputPaths
from renewcast.model.linear import LinearModel
from renewcast.plans.periods import get_labelled_periods
from renewcast.queries import sql
from renewcast.settings import ReportingConfig

REPORTING = ReportingConfig(date(2023, 6, 15))

# Force small inputs through the skew-handling paths, which split hot keys into multiple slices.
MANY_SLICES_CONFIG = {
    "spark.renewcast.hotKeyRows": "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def data_dir(scale: str) -> str:
    """Return the input table directory for a scale factor, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def rows_scanned(rows: DataFrame) -> int:
    """Execute a query and return the number of rows its scans read before filtering."""
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = rows.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    )
    return sum(scan.longMetric("numOutputRows").value() for scan in scans)


def collect_plan_metric(rows: DataFrame, node_name: str, metric: str) -> list[int]:
    """Execute a query and return ``metric`` for each physical plan node named ``node_name``."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(rows.sparkSession, settings):
        replanned_df = rows.select("*")
        replanned_df.collect()

    def iter_metric_values(node) -> Iterator[int]:
        if node.nodeName() == node_name:
            yield node.longMetric(metric).value()
        for index in range(node.children().size()):
            yield from iter_metric_values(node.children().apply(index))

    return list(iter_metric_values(replanned_df._jdf.queryExecution().executedPlan()))


def compute_model_auc(spark: SparkSession, outputs: OutputPaths) -> float:
    """Return the saved model's AUC: how often a renewed period scores above a churned one."""
    model = LinearModel.load(spark, outputs.model)
    labelled_df = model.ranges.scale(
        get_labelled_periods(spark.read.parquet(outputs.features))
    )
    scored = labelled_df.select("label", model.score().alias("score")).toPandas()
    churned, renewed = (
        scored.score[scored.label == label].to_numpy() for label in (0, 1)
    )
    return (renewed[:, None] > churned).mean()


def run_sql(query_name: str, folder: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB against the tables in ``folder``."""
    return run_statement(sql.build_statement(query_name), folder)


def run_statement(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows in a deterministic order, ignoring floating-point noise in the sort key."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(table, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            matches = [
                _is_close(a, b, tolerance)
                for a, b in zip(actual_row, expected_row, strict=True)
            ]
            assert all(matches), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, query_name: str, folder: str) -> None:
    """Assert that a result has the same columns, types and rows as its DuckDB reference query."""
    assert_same_table(result.toArrow(), run_sql(query_name, folder))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same columns, types and rows."""
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
