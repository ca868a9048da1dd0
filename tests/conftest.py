import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from streetledger.operators import joins, skew
from streetledger.schemas import to_ddl
from streetledger.session import get_session
from streetledger.sources.snapshots import Snapshots
from streetledger.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import to_arrow_table, write_all_input_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, for which the JVM's optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and records."""
    return lambda schema, *records: spark.createDataFrame(
        to_arrow_table(schema, records), to_ddl(schema)
    )


@pytest.fixture
def ask(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """Run a named query over input tables given as records. Unspecified tables are empty."""
    return lambda query, **tables: query(
        spark, write_all_input_tables(tmp_path_factory.mktemp("tables"), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_all_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_all_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(monkeypatch, configure) -> None:
    """Force large-table code paths on small inputs: no broadcast joins, many hot keys and multiple tasks."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(skew, "MOST_LOOKUPS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def despite_crashes(monkeypatch) -> Callable:
    """Run a job with a crash injected after its first write to each table, retrying until it completes."""
    original_publish = Snapshots.publish

    def run_with_crashes(job: Callable):
        crashed_tables = set()

        def publish_then_crash(snapshots: Snapshots, *args, **kwargs) -> None:
            original_publish(snapshots, *args, **kwargs)
            [table_path] = snapshots.paths([""])
            if table_path not in crashed_tables:
                crashed_tables.add(table_path)
                raise RuntimeError("staged crash")

        with monkeypatch.context() as patch:
            patch.setattr(Snapshots, "publish", publish_then_crash)
            while True:
                try:
                    result = job()
                except Exception as error:
                    if "staged crash" not in str(error):
                        raise
                else:
                    assert crashed_tables
                    return result

    return run_with_crashes
