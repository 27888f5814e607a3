import os
from pathlib import Path
from uuid import uuid4

import pytest

from tests import odd_tables
from tickmart.session import create_local_session
from tickmart.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from Seoul, with DST, to verify results ignore the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = create_local_session(cores=4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Directory of sample tables with injected nulls, duplicates, hot keys and extreme values."""
    output_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(data_root / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    schema = f"serving_{uuid4().hex}"
    return Lake(spark, str(tmp_path / "lake"), lock_wait_seconds=0.5, schema=schema)
