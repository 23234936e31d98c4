import os

import pytest
from pyspark import cloudpickle

import tests
from policyloom.jobs.locations import Locations
from policyloom.session import get_session
from tests import awkward_tables

# Pickle by value: test doubles run in worker processes, which cannot import this package.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # The remaining settings reduce per-job overhead.
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as on a cluster.
    session = get_session("policyloom-tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample, generated edge-case and empty datasets."""
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    tables = awkward_tables.build()
    awkward_tables.write(tables, like=sample_dir, folder=edge_case_dir)
    awkward_tables.write(
        {name: [] for name in tables}, like=sample_dir, folder=empty_dir
    )
    return {
        "sample": sample_dir,
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture
def locations(tmp_path) -> Locations:
    (tmp_path / "landing").mkdir()
    return Locations.under(str(tmp_path))
