"""Room for intermediate results, in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from streetledger.sources.files import Folder

_PREFIX = "streetledger-"

Materializer = Callable[[DataFrame], DataFrame]


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def scratch_path(spark: SparkSession) -> str:
    """Create an empty folder accessible to all executors. It lasts until the application ends."""
    shared_folder = Folder(spark, _shared_folder(spark))
    return f"{shared_folder.path}/{shared_folder.new_temporary_subfolder(_PREFIX)}"


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and read it back from shared storage.

    This truncates the lineage and survives executor loss. Parquet also provides accurate size
    statistics for join planning and allows column pruning.
    """
    return _materialize(rows, scratch_path(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so that long-running streams don't leak files."""
    shared_folder = Folder(rows.sparkSession, _shared_folder(rows.sparkSession))
    name = shared_folder.new_subfolder(_PREFIX)
    try:
        yield _materialize(rows, f"{shared_folder.path}/{name}")
    finally:
        shared_folder.discard(name)


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a scoped ``materialize`` function whose results are all deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


def chain_materialized(
    rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply steps in order, materializing each result and deleting it once the next step has consumed it."""
    *intermediate_steps, final_step = steps
    with ExitStack() as stack:
        for step in intermediate_steps:
            with stack.pop_all():
                rows = stack.enter_context(materialized(step(rows)))
        return materialize(final_step(rows))
