"""Shared fixtures for the Spark session and input tables."""

from contextlib import ExitStack
from functools import cache

import pytest

from renewcast.queries import common, learning, preparation
from renewcast.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import MANY_SLICES_CONFIG, data_dir, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def many_slices(configure):
    """Force small inputs through the large-input code paths for one test."""
    configure(MANY_SLICES_CONFIG)


@pytest.fixture(scope="session")
def tables():
    """Return the input directory for the smallest supplied scale factor."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of synthetic input tables with many edge cases."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session", autouse=True)
def one_feature_table_per_folder():
    """Memoize the feature table across the queries that use it to speed up the test suite."""
    cached_features_of = cache(common.features_of)
    with pytest.MonkeyPatch.context() as patch:
        for module in (common, learning, preparation):
            patch.setattr(module, "features_of", cached_features_of)
        yield
