"""Shared fixtures for the Spark session and test data directories."""

import pytest
from pyspark.sql.types import StructType

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.support import shared_data_dir
from tierhouse.plans.lakehouse import Lakehouse
from tierhouse.runtime import create_local_dataframe, settings
from tierhouse.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.enabled": "false",
            # Make completed tasks visible to the status tracker immediately.
            "spark.ui.liveUpdate.period": "0",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory for tuples or dicts. Dict keys not in the schema are ignored."""

    def create_df(rows, schema):
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            [row[name] for name in struct.names] if isinstance(row, dict) else row
            for row in rows
        ]
        return create_local_dataframe(spark, records, struct)

    return create_df


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table plans by disabling auto broadcast joins and AQE partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def data_dir():
    return shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, data_dir):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), data_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_dir):
    tables = {name: [] for name in generate_edge_case_tables()}
    return write_tables(tmp_path_factory.mktemp("empty"), tables, data_dir)


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_data_dir(request):
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
