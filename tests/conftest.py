import os
from pathlib import Path

import pytest

from cdcmart.session import get_session
from tests import samples


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Allow one retry per task, as on a cluster. Results must not depend on the time zone.
        "spark.master": f"local[{os.cpu_count()}, 2]",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
    }
    session = get_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    original_values = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        spark.conf.set(name, value)
