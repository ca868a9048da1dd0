"""Issue keys. An issue groups requests by type, location and creation day; deduplication never crosses issues.

Issues are identified by a hash, which keeps lists of them small enough to broadcast. Hash collisions are
harmless: the colliding issues are processed together.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from streetledger.functions.geo import COORDINATE_COLUMNS
from streetledger.operators.skew import skew_join


def _with_issue_key(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "issue",
        xxhash64("sr_type", *COORDINATE_COLUMNS, col("created_date").cast("date")),
    )


def distinct_issues(df: DataFrame) -> DataFrame:
    """Return the distinct issue keys of raw, staged or processed rows."""
    return _with_issue_key(df).select("issue").distinct()


def filter_by_issues(df: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the rows that belong to one of the given issues."""
    return skew_join(
        _with_issue_key(df), issues, ["issue"], by="sr_number", how="left_semi"
    ).drop("issue")
