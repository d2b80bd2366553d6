import os

import pytest
from pyspark.sql import DataFrameWriter

from tallybook.plans.archive import Archive
from tallybook.session import build_session
from tallybook.sources.books import Books
from tallybook.sources.drop_folder import DropFolder
from tests import odd_snapshot


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to catch local timestamps being treated as instants.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def snapshots():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(snapshots):
    return f"{snapshots}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(snapshots):
    return f"{snapshots}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    odd_snapshot.write(data_dir)
    return str(data_dir)


@pytest.fixture
def books(spark, tmp_path):
    return Books(spark, str(tmp_path / "books"))


@pytest.fixture
def drop(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    return DropFolder(spark, str(tmp_path / "drop"))


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


@pytest.fixture
def writes(monkeypatch):
    """Capture the DataFrames written to Parquet during the test, keyed by output path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        dfs_by_path[path] = writer._df
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return dfs_by_path
