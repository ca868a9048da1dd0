"""Logistic regression model for the risk that a request is still open after two weeks."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, posexplode

from streetledger.functions.dates import start_of_day
from streetledger.models.features import FEATURES
from streetledger.operators.cleaning import is_open_or_completed
from streetledger.sources.scratch import materialize
from streetledger.sources.warehouse import Warehouse

DEADLINE = timedelta(days=14)
MODEL_NAME = "overdue_model"

# Smoothing pseudo-count: each type is fitted as if it had this many extra requests at the citywide overdue rate.
_PRIOR_WEIGHT = 2.0


def with_outcome(requests: DataFrame, run_date: date) -> DataFrame:
    """Filter to open and completed requests whose deadline passed before ``run_date``, and add ``is_overdue``."""
    created = col("created_date")
    closed = col("closed_date")
    eligible = requests.filter(
        is_open_or_completed() & (created < start_of_day(run_date - DEADLINE))
    )
    return eligible.withColumn(
        "is_overdue", closed.isNull() | (closed - created > DEADLINE)
    )


def _build_weighted_outcomes(train_df: DataFrame) -> DataFrame:
    """Aggregate to one weighted row per feature combination and label, so the solver doesn't scan every request.

    The prior gives both labels a non-zero weight, which prevents probabilities of 0 or 1 for rare types.
    """
    counts = materialize(
        train_df.groupBy(FEATURES).agg(
            count("*").alias("requests"), count_if("is_overdue").alias("overdue")
        )
    )
    n_requests = col("requests")
    n_overdue = col("overdue")
    base_rate = counts.agg((F.sum(n_overdue) + 0.5) / (F.sum(n_requests) + 1)).scalar()
    type_totals = counts.groupBy("sr_type").agg(F.sum(n_requests).alias("of_type"))
    prior = _PRIOR_WEIGHT * n_requests / col("of_type")
    weights = array(
        n_requests - n_overdue + prior * (1 - col("rate")),
        n_overdue + prior * col("rate"),
    )
    return (
        counts.join(type_totals, "sr_type")
        .withColumn("rate", base_rate)
        .select(*FEATURES, posexplode(weights).alias("label", "weight"))
    )


@dataclass(frozen=True)
class OverdueModel:
    """Fitted Spark ML pipeline for overdue risk. Feature values not seen in training have no effect."""

    stages: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "OverdueModel":
        """Fit the model on requests with the intake features and ``is_overdue``. Requires at least one row."""
        hasher = FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=2**16
        )
        regression = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5)
        return cls(
            Pipeline(stages=[hasher, regression]).fit(
                _build_weighted_outcomes(train_df)
            )
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> "OverdueModel":
        """Load the most recently saved model from a warehouse."""
        snapshots = warehouse.snapshots(MODEL_NAME)
        paths = snapshots.paths(snapshots.current().parts)
        if not paths:
            raise FileNotFoundError(f"{warehouse.path} has no {MODEL_NAME}")
        return cls(PipelineModel.load(f"{paths[0]}/stages"))

    def save(self, warehouse: Warehouse) -> None:
        """Save the model, replacing the previous version only after the write completes."""
        warehouse.snapshots(MODEL_NAME).publish(
            lambda path: self.stages.save(f"{path}/stages")
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of being overdue."""
        risk = vector_to_array(col("probability"))[1]
        return self.stages.transform(requests).select(
            *requests.columns, risk.alias("risk")
        )
