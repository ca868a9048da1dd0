"""Streaming daily counts of distinct requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from streetledger.operators.changes import net_requests
from streetledger.operators.cleaning import stage
from streetledger.operators.joins import with_side
from streetledger.sources.warehouse import TableSpec, Warehouse
from streetledger.streaming.running import (
    append_idempotent,
    deduplicate_stream,
    start_stream,
)

_INTAKE_KEY_SCHEMA = {"created_day": "date", "side": "string", "sr_category": "string"}

DAILY_INTAKE = TableSpec(
    "daily_intake", {**_INTAKE_KEY_SCHEMA, "request_count": "bigint"}, fold=net_requests
)


def count_daily_intake(
    warehouse: Warehouse,
    raw_df: DataFrame,
    categories_df: DataFrame,
    population_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact counts of distinct requests per creation day, side and category."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy(*_INTAKE_KEY_SCHEMA).agg(
            count("*").alias("request_count")
        )
        append_idempotent(warehouse[DAILY_INTAKE], increments_df, batch_id)

    staged_df = with_side(
        stage(raw_df, categories_df), population_df
    ).withColumnRenamed("created_date", "created_day")
    deduplicated_df = deduplicate_stream(
        staged_df.select(*_INTAKE_KEY_SCHEMA, "sr_number")
    )
    return start_stream(
        deduplicated_df, warehouse, "daily_intake", write_batch, interval
    )
