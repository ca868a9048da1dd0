"""Model features that are available at request intake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, hour, lit

from streetledger.operators.joins import with_side

FEATURES = ["sr_type", "side", "origin", "part_of_day"]
PARTS_OF_DAY = ["night", "morning", "afternoon", "evening"]
UNKNOWN = "(unknown)"


def with_intake_features(requests: DataFrame, population: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` (type, location, channel and time of day) as strings, filling nulls with ``UNKNOWN``."""
    part_of_day = get(lit(PARTS_OF_DAY), (hour("created_date") / 6).cast("int"))
    requests_with_side = with_side(requests, population, area="community_area")
    return requests_with_side.withColumn("part_of_day", part_of_day).fillna(
        UNKNOWN, FEATURES
    )
