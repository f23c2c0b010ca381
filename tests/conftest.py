"""Fixtures for all tests. ``TEST_DATA_DIR`` names the folder that holds the sample data sets."""

import os

import pytest

from cardsignal.plans.workspace import Workspace
from cardsignal.session import build_session
from tests.awkward_data import write_edge_case_tables


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            f"set TEST_DATA_DIR to the folder that holds the sample data set {name}", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # DST transitions in this zone skip midnight, which exposes any time zone dependence.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("cardsignal-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    """Sample dataset with about 100 labelled cards, enough to run any job."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    """Sample dataset with over 1,000 labelled cards, enough for the models to learn a signal."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with nulls, duplicates, ties and malformed strings."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="session")
def workspace(spark, data_dir, tmp_path_factory):
    """Workspace shared by the model tests so that the feature table is built only once."""
    return Workspace(spark, data_dir, str(tmp_path_factory.mktemp("workspace")))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
