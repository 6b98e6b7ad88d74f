"""Shared fixtures for the Spark session and source datasets."""

import pytest
from pyspark.sql import SparkSession

from tests.deliveries import WORKED_EXAMPLE, generate_adversarial_deliveries
from tests.support import physical_plan, sample_folder, write_sources
from vitrine.scratch import generate_unique_name
from vitrine.session import build_session
from vitrine.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "vitrine-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            # This zone has a DST gap at midnight, which exposes unintended time zone conversions.
            "spark.sql.session.timeZone": "America/Asuncion",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small tables span all shuffle partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def stored_plans(monkeypatch):
    """Return a function that patches a module's checkpoint function to record physical plans."""

    def record_plans(module, function_name: str) -> list[str]:
        plans = []
        checkpoint = getattr(module, function_name)

        def checkpoint_spy(df):
            plans.append(physical_plan(df))
            return checkpoint(df)

        monkeypatch.setattr(module, function_name, checkpoint_spy)
        return plans

    return record_plans


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the smallest sample dataset."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory) -> str:
    """Return the path to the dataset with hand-computed expected results."""
    return write_sources(tmp_path_factory.mktemp("example"), **WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def hostile(spark, tmp_path_factory) -> str:
    """Return the path to an adversarial dataset of edge cases."""
    return write_sources(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_deliveries()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Return the path to a dataset of empty tables."""
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse with isolated namespaces."""
    return Warehouse(spark, str(tmp_path / "ware house"), generate_unique_name("test"))
