"""End-to-end tests that run all four pipeline stages through the CLI and check their outputs."""

import csv
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from renewcast import cli
from renewcast.catalog import FEATURES
from renewcast.jobs.locations import OutputPaths
from renewcast.model.linear import LinearModel
from renewcast.plans.features import feature_table
from renewcast.queries.learning import regression_assumption_review
from renewcast.settings import (
    HyperparameterGrid,
    Penalty,
    PreparationConfig,
    ReportingConfig,
)
from renewcast.sources.tables import read_table
from tests.support import REPORTING, data_dir, run_sql

SETTINGS = PreparationConfig(REPORTING)
KEY = ["account_id", "period_no"]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def datasets(folder):
    return run_sql("model_datasets", folder).to_pandas()


@pytest.fixture(scope="module")
def out(spark, folder, tmp_path_factory):
    """Run the pipeline and return its output directory."""
    path = str(tmp_path_factory.mktemp("run"))
    cli.main(["run", "--tables", folder, "--out", path, "--as-of", "2023-06-15"])
    return path


@pytest.fixture(scope="module")
def outputs(out):
    return OutputPaths.under(out)


def predict_probabilities(model: LinearModel, features) -> np.ndarray:
    logits = model.intercept + features[list(FEATURES)].to_numpy() @ [
        *model.weights.values()
    ]
    return 1 / (1 + np.exp(-logits))


def test_predictions_match_saved_model_and_confusion_matrix(spark, outputs):
    predictions = spark.read.parquet(outputs.predictions).toPandas()
    expected = predict_probabilities(
        LinearModel.load(spark, outputs.model), predictions
    )
    assert list(predictions.renew_likelihood) == pytest.approx(expected)
    assert (predictions.prediction == predictions.label).mean() >= 0.6
    cells = spark.read.parquet(outputs.confusion_matrix).collect()
    expected_counts = predictions.groupby(["label", "prediction"]).size().to_dict()
    assert {
        (cell.label, cell.prediction): cell.n_rows for cell in cells
    } == expected_counts
    assert (
        {cell.test_rows for cell in cells}
        == set(predictions.test_rows)
        == {len(predictions)}
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: replace(SETTINGS, test_share=-0.1),
        lambda: ReportingConfig(date(2023, 6, 15), grace_months=-1),
        lambda: replace(SETTINGS, model_features=("responses", "shoe_size")),
        lambda: replace(SETTINGS, model_features=()),
        lambda: Penalty(c=0),
        lambda: HyperparameterGrid(l1_ratios=(2,)),
        lambda: HyperparameterGrid(strengths=()),
        lambda: HyperparameterGrid(folds=1),
    ],
)
def test_invalid_settings_raise_on_construction(make):
    with pytest.raises(ValueError):
        make()
