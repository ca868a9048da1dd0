"""Update processed history from an incremental batch or a revised catalogue."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from streetledger.operators.joins import broadcast_if_small
from streetledger.schemas import CATEGORIES, PROCESSED


def get_cutoff_date(batch: DataFrame) -> date | None:
    """Return the earliest creation date in a processed batch, or None if it is empty."""
    return batch.agg(F.min("created_date")).collect()[0][0]


def is_before_cutoff(cutoff: date | None) -> Column:
    """Check whether a history row predates the cutoff. Always true for None, so an empty batch replaces nothing."""
    return lit(True) if cutoff is None else col("created_date") < cutoff


def replace_from_cutoff(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union the batch with the history rows that predate its cutoff.

    The source is extracted in full from a start date onwards, so a later row that is missing from the batch
    was deleted upstream and is dropped.
    """
    return history.filter(is_before_cutoff(get_cutoff_date(batch))).unionByName(batch)


def recategorize(history: DataFrame, categories: DataFrame) -> DataFrame:
    """Rebuild history with one row per request and category pair listed for its type in the current catalogue."""
    category_pairs = categories.select(*CATEGORIES).distinct()
    requests = history.drop("sr_category", "sr_subcategory").distinct()
    return requests.join(broadcast_if_small(category_pairs), "sr_type").select(
        *PROCESSED
    )


def filter_uncatalogued_types(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the rows whose type is null or missing from the catalogue."""
    return df.join(
        broadcast_if_small(categories.select("sr_type")), "sr_type", "left_anti"
    )
