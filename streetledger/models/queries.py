"""Named queries that run the models on the tables in ``data_dir``.

Predictions are made on held-out rows and returned alongside the actual values. Trained models are saved
to the warehouse directory ``output_dir``, or to a scratch directory if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from streetledger.defaults import RUN_DATE
from streetledger.functions.dates import start_of_day
from streetledger.functions.geo import COORDINATE_COLUMNS, has_both_coordinates
from streetledger.models import area_borders, area_clusters, demand, depots, surprises
from streetledger.models.duration import DurationModel, with_actual_days
from streetledger.models.features import FEATURES, with_intake_features
from streetledger.models.overdue import OverdueModel, with_outcome
from streetledger.operators.joins import with_match_flag
from streetledger.operators.versions import latest_versions
from streetledger.sources.inputs import Inputs
from streetledger.sources.scratch import materialize
from streetledger.sources.warehouse import Warehouse

TRAIN_BEFORE = date(2025, 7, 1)
FIRST_FORECAST_WEEK = date(2024, 9, 2)


def _load_intake_features(inputs: Inputs) -> DataFrame:
    return with_intake_features(
        latest_versions(inputs.raw, through="community_area"), inputs.population
    )


def _split_by_time(
    requests: DataFrame, label_column: str, train_before: date
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(
        requests.select("sr_number", "created_date", *FEATURES, label_column)
    )
    is_training = col("created_date") < start_of_day(train_before)
    return examples.filter(is_training), examples.filter(~is_training)


def predict_completion_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on requests before ``train_before`` and predict completion times of later ones from intake features."""
    completed = with_actual_days(_load_intake_features(Inputs(spark, data_dir)))
    train_df, test_df = _split_by_time(completed, "actual_days", train_before)
    warehouse = Warehouse(spark, output_dir)
    DurationModel.fit(train_df).save(warehouse)
    return (
        DurationModel.load(warehouse)
        .predict(test_df)
        .select("sr_number", "actual_days", "predicted_days")
        .dropna()
    )


def predict_overdue_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Train on earlier requests, including open ones, and predict each later one's risk of taking over 14 days."""
    labelled = with_outcome(_load_intake_features(Inputs(spark, data_dir)), run_date)
    train_df, test_df = _split_by_time(labelled, "is_overdue", train_before)
    if train_df.isEmpty():
        return train_df.select("sr_number", "is_overdue", lit(0.0).alias("risk"))
    model = OverdueModel.fit(train_df)
    model.save(Warehouse(spark, output_dir))
    return model.predict(test_df).select("sr_number", "is_overdue", "risk")


def forecast_weekly_demand(
    spark: SparkSession,
    data_dir: str,
    first_week: date = FIRST_FORECAST_WEEK,
    weeks: int = 13,
) -> DataFrame:
    """Return forecast and actual weekly request counts per category. The default horizon is one quarter."""
    return demand.forecast_weeks(Inputs(spark, data_dir).history, first_week, weeks)


def impute_missing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid areas from request coordinates.

    Labelled requests whose ``sr_number`` ends in 0 are held out of training and also predicted, for validation.
    """
    inputs = Inputs(spark, data_dir)
    geolocated = (
        latest_versions(inputs.raw)
        .filter(has_both_coordinates())
        .select("sr_number", "community_area", *COORDINATE_COLUMNS)
    )
    known_areas = inputs.areas.select(col("area_numbe").alias("community_area"))
    requests = materialize(with_match_flag(geolocated, known_areas, "is_labelled"))
    is_training = col("is_labelled") & ~col("sr_number").endswith("0")
    return area_borders.predict_areas(
        requests.filter(is_training), requests.filter(~is_training)
    ).select(
        "sr_number",
        when(col("is_labelled"), col("community_area")).alias("known_area"),
        "predicted_area",
    )


def cluster_areas_by_request_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas by their distribution of request types, as an alternative to the geographic sides."""
    inputs = Inputs(spark, data_dir)
    return area_clusters.cluster_areas(inputs.history, inputs.population)


def place_crew_depots(
    spark: SparkSession, data_dir: str, how_many: int = 12
) -> DataFrame:
    """Propose crew depot sites close to historical request locations."""
    return depots.place_depots(Inputs(spark, data_dir).history, how_many)


def discover_hidden_trends(
    spark: SparkSession,
    data_dir: str,
    min_factor: float = surprises.MIN_FACTOR,
    min_timed: float = surprises.MIN_TIMED_REQUESTS,
) -> DataFrame:
    """Detect anomalies in request volume or completion time by type, location and period."""
    inputs = Inputs(spark, data_dir)
    return surprises.detect_anomalies(
        inputs.history, inputs.population, min_factor, min_timed
    )
