"""Audit the weekly update deliveries for new, updated, resent and outdated requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from streetledger.functions.ordering import hash_prefixed_keys
from streetledger.operators.skew import prefilter_by_requests
from streetledger.operators.versions import to_initial_delivery


def audit_deliveries(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Count each delivery's new, updated, resent and outdated requests relative to the latest version seen before.

    Requests are compared by their maximum ``last_modified_date`` in the delivery, with null treated as oldest.
    """
    initial_load = to_initial_delivery(
        prefilter_by_requests(raw.select("sr_number", "last_modified_date"), updates)
    )
    versions = initial_load.union(updates.select(initial_load.columns))
    # Wrap the timestamp in a struct so that null compares as less than any other value instead of yielding null.
    requests = versions.groupBy("sr_number", "fetched_at").agg(
        count("*").alias("rows"), struct(F.max("last_modified_date")).alias("modified")
    )
    request_window = Window.partitionBy(hash_prefixed_keys("sr_number")).orderBy(
        "fetched_at"
    )
    preceding_window = request_window.rowsBetween(Window.unboundedPreceding, -1)
    modified = col("modified")
    prior_max_modified = col("known")
    with_prior_max = requests.withColumn(
        "known", F.max(modified).over(preceding_window)
    ).dropna(subset="fetched_at")
    return with_prior_max.groupBy("fetched_at").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("request_count"),
        count_if(prior_max_modified.isNull()).alias("new_count"),
        count_if(modified > prior_max_modified).alias("newer_count"),
        count_if(modified == prior_max_modified).alias("resent_count"),
        count_if(modified < prior_max_modified).alias("outdated_count"),
    )
