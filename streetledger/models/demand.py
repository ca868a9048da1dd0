"""Forecast weekly request counts per category from seasonality and trend."""

from collections.abc import Callable
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    isnotnull,
    least,
    lit,
    struct,
    zeroifnull,
)

from streetledger.functions.dates import monday_week_start
from streetledger.operators.counting import count_distinct_requests
from streetledger.operators.series import fill_gaps

# Prior standard deviations of the log-scale coefficients: intercept, annual trend, and the cosine and sine
# terms for annual and semi-annual seasonality. With little data, the coefficients shrink towards zero.
PRIOR_SCALES = (10.0, 0.1, 0.4, 0.4, 0.05, 0.05)

# Weeks whose residual exceeds this many standard deviations (e.g. after a storm) are downweighted.
OUTLIER_THRESHOLD = 1.5


def _make_forecaster(first_week: date) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the ``applyInPandas`` function. It is self-contained, so executors don't need this package installed."""

    def fit(
        design_matrix: np.ndarray, counts: np.ndarray, exposure: np.ndarray
    ) -> np.ndarray:
        """Fit a robust Poisson regression with a ridge penalty using iteratively reweighted least squares."""
        penalty = np.diag(np.array(PRIOR_SCALES) ** -2.0)
        coefficients = np.zeros(design_matrix.shape[1])
        coefficients[0] = np.log(counts.sum() / exposure.sum())
        for _ in range(50):
            expected = exposure * np.exp(design_matrix @ coefficients)
            abs_residuals = np.abs(counts - expected) / np.sqrt(expected + 1)
            scale = max(1.0, 1.4826 * np.median(abs_residuals))
            weights = (
                1
                / np.maximum(1, abs_residuals / (OUTLIER_THRESHOLD * scale))
                / scale**2
            )
            hessian = (design_matrix.T * (weights * expected)) @ design_matrix + penalty
            step = np.linalg.solve(
                hessian,
                design_matrix.T @ (weights * (counts - expected))
                - penalty @ coefficients,
            )
            coefficients += step / max(1.0, np.abs(step).max())
        return coefficients

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start")
        years = np.array(
            [(week - first_week).days / 365.25 for week in pdf["week_start"]]
        )
        fourier_terms = [
            func(2 * np.pi * frequency * years)
            for frequency in (1, 2)
            for func in (np.cos, np.sin)
        ]
        design_matrix = np.column_stack([np.ones_like(years), years, *fourier_terms])
        history = pdf[years < 0]
        future = pdf[years >= 0].drop(columns="exposure")
        if not history["actual_count"].any():
            return future.head(0).assign(forecast_count=0.0)
        coefficients = fit(
            design_matrix[years < 0],
            history["actual_count"].to_numpy(),
            history["exposure"].to_numpy(),
        )
        return future.assign(
            forecast_count=np.exp(design_matrix[years >= 0] @ coefficients)
        )

    return forecast


def forecast_weeks(facts: DataFrame, first_week: date, n_weeks: int) -> DataFrame:
    """Return forecast and actual counts for ``n_weeks`` weeks starting at ``first_week``, which must be a Monday.

    Only earlier rows are used for training. Spark aggregates the facts to one row per category and week, and
    fits the categories in parallel.
    """
    if first_week.weekday():
        raise ValueError(f"{first_week} is not a Monday")
    created = col("created_date")
    week = col("week_start")
    last_week = first_week + timedelta(weeks=n_weeks - 1)
    filtered = facts.where(
        isnotnull("sr_category") & (created < last_week + timedelta(weeks=1))
    )
    counts = filtered.groupBy(
        "sr_category", monday_week_start(created).alias("week_start")
    ).agg(count_distinct_requests())
    min_created = filtered.agg(F.min(created)).scalar()
    week_range = struct(
        monday_week_start(min_created).alias("first"), lit(last_week).alias("last")
    )
    series = fill_gaps(
        counts, ["sr_category"], "week_start", week_range, expr("INTERVAL 7 DAY")
    ).select(
        "sr_category",
        week,
        zeroifnull("request_count").alias("actual_count"),
        least(datediff(week + 7, min_created) / 7, lit(1.0)).alias("exposure"),
    )
    schema = "sr_category string, week_start date, actual_count bigint, forecast_count double"
    return series.groupBy("sr_category").applyInPandas(
        _make_forecaster(first_week), schema
    )
