from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, now, unix_micros

from streetledger.sources import scratch


def make_stub_session(spark, master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a SparkSession stub with the given master and configuration."""
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=conf, sparkContext=spark_context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    cluster_session = make_stub_session(
        spark, "yarn", {"spark.checkpoint.dir": str(tmp_path)}
    )
    assert Path(scratch.scratch_path(cluster_session)).parent == tmp_path


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(make_stub_session(spark, "yarn", {}))


def test_materialized_returns_stable_rows_and_cleans_up_files(spark):
    with scratch.materialized(
        spark.range(3).select(unix_micros(now()).alias("now"))
    ) as df:
        assert df.collect() == df.select("*").collect()
        files = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.parent.exists() for file in files)


def test_chain_materialized_retains_only_current_step_input(spark):
    input_files: list[Path] = []

    def increment_id(df):
        input_files.extend(Path(urlparse(file).path) for file in df.inputFiles()[:1])
        assert [file for file in input_files if file.exists()] == input_files[-1:]
        return df.select((col("id") + 1).alias("id"))

    assert (
        scratch.chain_materialized(spark.range(1), [increment_id] * 3).first().id == 3
    )
    assert len(input_files) == 2 and not any(file.exists() for file in input_files)
