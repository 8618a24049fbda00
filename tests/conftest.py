import uuid

import pytest

from reelwright.session import build_session
from reelwright.sinks.warehouse import FolderWarehouse, open_warehouse
from tests import awkward_data
from tests.support import shared_data_dir, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone far from UTC, since results must not depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Tests compare shuffle sizes, which must not depend on how well the rows compress.
            "spark.shuffle.compress": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return FolderWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database(spark):
    """Create an in-memory Derby database embedded in the Spark JVM, with no server or open port."""
    return open_warehouse(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


class DataFolders(dict):
    """Maps dataset names to directories, resolving the generated dataset lazily."""

    def __missing__(self, name):
        return shared_data_dir({"generated": "sf0.01"}[name])


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory):
    """Return the directories of the generated, edge-case (``awkward``) and empty datasets."""
    return DataFolders(
        awkward=write_data_folder(
            tmp_path_factory.mktemp("awkward"), **awkward_data.TABLES
        ),
        empty=write_data_folder(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, data_folders):
    return data_folders[request.param]
