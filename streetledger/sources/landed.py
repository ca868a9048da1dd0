"""Read landed files as one row per CSV line or one row per paginated API response."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
    xxhash64,
)

from streetledger.operators.joins import broadcast_if_small
from streetledger.schemas import LINES, PAGES
from streetledger.sources.scratch import materialize

_PAGE_NAME = r"^(\d+)-(\d+)-(\d+)-(\d+)\.json"
_PAGE_NAME_FIELDS = ["extract_id", "page_offset", "page_limit", "attempt"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under a path, with line numbers.

    Large files are read in parallel blocks. A first pass counts each block's lines to find the
    starting line number of the next block.
    """
    block_keys = ["file_path", "file_block_start"]
    lines_df = materialize(
        spark.read.text(path).select(
            *(
                col("_metadata")[name].alias(name)
                for name in [*block_keys, "file_name"]
            ),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    block_sizes_df = lines_df.groupBy(block_keys).agg(
        count("*").alias("size"), F.min("position").alias("first_position")
    )
    preceding_lines = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - col("size")
    offsets_df = materialize(
        block_sizes_df.select(
            *block_keys, (preceding_lines + 1 - col("first_position")).alias("shift")
        )
    )
    numbered_df = lines_df.join(broadcast_if_small(offsets_df), block_keys).withColumn(
        "line_no", col("position") + col("shift")
    )
    return numbered_df.select(*LINES)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under a path as one paginated API response."""
    return as_pages(spark.read.text(path, wholetext=True))


def as_pages(files_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame of whole text files to the page schema.

    Loads accept any file name. Audits require ``<extract>-<offset>-<limit>-<attempt>.json``.
    """
    metadata = col("_metadata")
    columns = {
        "page_id": xxhash64(metadata.file_path),
        **{
            name: regexp_extract(metadata.file_name, _PAGE_NAME, group)
            for group, name in enumerate(_PAGE_NAME_FIELDS, 1)
        },
        "fetched_at": metadata.file_modification_time,
        "body": col("value"),
    }
    return files_df.select(
        [columns[name].try_cast(dtype).alias(name) for name, dtype in PAGES.items()]
    )
