"""Predict request completion time.

A slow side or channel multiplies each type's typical duration by some factor, so the model is additive on a
log scale, with one effect per feature. Effects are fitted by median polish because duplicate requests that are
closed immediately would heavily bias a mean downwards.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    log,
    percentile_approx,
    when,
    zeroifnull,
)

from streetledger.functions.dates import elapsed_days
from streetledger.models.features import FEATURES
from streetledger.operators.joins import broadcast_if_small
from streetledger.schemas import COMPLETED
from streetledger.sources.scratch import materialize
from streetledger.sources.warehouse import TableSpec, Warehouse

EFFECTS = TableSpec(
    "duration_model", {"feature": "string", "level": "string", "effect": "double"}
)

# One minute in days, added to each duration before the log transform.
_LOG_OFFSET_DAYS = 1 / 1440

# Per pass: the features to fit and the shrinkage (the request count at which a level's effect is halved).
_FITTING_PASSES = [
    (["overall"], 0.0),
    (["sr_type"], 0.5),
    (FEATURES[1:], 20.0),
    (["sr_type"], 5.0),
]


def with_actual_days(requests: DataFrame) -> DataFrame:
    """Filter to completed requests closed at or after their creation time, and add ``actual_days``."""
    created = col("created_date")
    closed = col("closed_date")
    completed = requests.filter((col("status") == COMPLETED) & (closed >= created))
    return completed.withColumn("actual_days", elapsed_days(created, closed))


def _with_log_days(
    requests: DataFrame, effects: DataFrame | None, features: list[str]
) -> DataFrame:
    scored = requests.withColumns({"overall": lit("all"), "log_days": lit(0.0)})
    for feature in features:
        levels = effects.filter(col("feature") == feature).select(
            col("level").alias(feature), "effect"
        )
        if feature == "overall":
            scored = scored.withColumn("log_days", levels.agg(F.sum("effect")).scalar())
        else:
            scored = scored.join(broadcast_if_small(levels), feature, "left")
            scored = scored.withColumn(
                "log_days", col("log_days") + zeroifnull("effect")
            ).drop("effect")
    return scored


@dataclass(frozen=True)
class DurationModel:
    """Additive model of log duration. Feature values not seen in training have no effect."""

    effects: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "DurationModel":
        """Fit the model on requests with the intake features and ``actual_days``, using one scan per pass."""
        effects, fitted_features = None, []
        residual = log(col("actual_days") + _LOG_OFFSET_DAYS) - col("log_days")
        for features, shrinkage in _FITTING_PASSES:
            residuals = _with_log_days(train_df, effects, fitted_features).withColumn(
                "residual", residual
            )
            weight = count("*") / (count("*") + shrinkage)
            new_effects = (
                residuals.unpivot("residual", features, "feature", "level")
                .groupBy("feature", "level")
                .agg(
                    (percentile_approx("residual", 0.5, 1_000) * weight).alias("effect")
                )
            )
            if effects is not None:
                new_effects = (
                    new_effects.union(effects)
                    .groupBy("feature", "level")
                    .agg(F.sum("effect").alias("effect"))
                )
            effects = materialize(new_effects)
            fitted_features = list(dict.fromkeys(fitted_features + features))
        return cls(effects)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "DurationModel":
        """Load the most recently saved model from a warehouse."""
        return cls(warehouse[EFFECTS].read())

    def save(self, warehouse: Warehouse) -> None:
        """Save the model as a table of effects, overwriting the previous version."""
        warehouse[EFFECTS].replace(self.effects)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``predicted_days``, which is null only if the training data was empty."""
        scored = _with_log_days(requests, self.effects, ["overall", *FEATURES])
        days = exp("log_days") - _LOG_OFFSET_DAYS
        return scored.select(
            *requests.columns,
            when(days < 0, 0.0).otherwise(days).alias("predicted_days"),
        )
