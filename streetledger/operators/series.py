"""Gap filling for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    sequence,
    struct,
    when,
)


def period_range(df: DataFrame, period: Column | str) -> Column:
    """Return a struct of the ``first`` and ``last`` period as a scalar subquery."""
    return df.agg(
        struct(F.min(period).alias("first"), F.max(period).alias("last"))
    ).scalar()


def fill_gaps(
    series: DataFrame, keys: Sequence[str], period: str, span: Column, step: Column
) -> DataFrame:
    """Return one row per key and period from ``span.first`` to ``span.last``; added rows have null values.

    ``series`` must have at most one row per key and period, all within the span. Each row generates the missing
    periods before it, and the last row of each key also generates those after it.
    """
    window = Window.partitionBy(*keys).orderBy(period)
    start = coalesce(lag(period).over(window) + step, col("span.first"))
    stop = when(lead(period).over(window).isNull(), col("span.last")).otherwise(
        col(period)
    )
    with_ranges = series.withColumn("span", span).withColumn(
        "stretch", sequence(start, stop, step)
    )
    is_original = col("filled") == col(period)
    value_columns = [name for name in series.columns if name not in (*keys, period)]
    return with_ranges.withColumn("filled", explode("stretch")).select(
        *keys,
        col("filled").alias(period),
        *(when(is_original, col(name)).alias(name) for name in value_columns)
    )
