"""Test predictions on held-out requests against baselines and for target leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from streetledger.models import queries
from streetledger.models.duration import DurationModel
from streetledger.models.features import with_intake_features
from streetledger.models.overdue import OverdueModel
from streetledger.schemas import POPULATION, RAW
from streetledger.specifications import load_specification
from tests.support.comparing import assert_same_rows, run_sql
from tests.support.rows import (
    BRANCH_TYPE,
    LAMP_TYPE,
    fact,
    write_all_input_tables,
    make_request,
)

LATEST_REQUESTS_SQL = f"({load_specification('latest_requests')})"


def load_train_test_split(
    data_dir: str, label_expr: str, condition: str, predictions_df
) -> tuple[pd.DataFrame, ...]:
    columns = f"sr_number, sr_type, created_date < '2025-07-01' AS is_training, {label_expr} AS outcome"
    labeled_pdf = run_sql(
        data_dir, f"SELECT {columns} FROM {LATEST_REQUESTS_SQL} WHERE {condition}"
    ).df()
    test_pdf = labeled_pdf[~labeled_pdf.is_training]
    predictions_pdf = predictions_df.toPandas()
    assert sorted(predictions_pdf.sr_number) == sorted(test_pdf.sr_number)
    return labeled_pdf[labeled_pdf.is_training], test_pdf.merge(predictions_pdf)


def predict_baseline_by_type(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, statistic: str
) -> pd.Series:
    baseline_by_type = train_pdf.groupby("sr_type").outcome.agg(statistic)
    return test_pdf.sr_type.map(baseline_by_type).fillna(
        train_pdf.outcome.agg(statistic)
    )


def test_duration_model_beats_per_type_median_baseline(spark, sample_dir):
    completed_filter = "status = 'Completed' AND closed_date >= created_date"
    predictions_df = queries.predict_completion_days(spark, sample_dir)
    train_pdf, test_pdf = load_train_test_split(
        sample_dir, load_specification("elapsed_days"), completed_filter, predictions_df
    )

    def mean_absolute_log_error(predicted_days: pd.Series) -> float:
        return np.abs(np.log1p(predicted_days) - np.log1p(test_pdf.outcome)).mean()

    assert np.allclose(test_pdf.actual_days, test_pdf.outcome)
    assert test_pdf.predicted_days.between(0, 1_000).all()
    assert mean_absolute_log_error(test_pdf.predicted_days) < mean_absolute_log_error(
        predict_baseline_by_type(train_pdf, test_pdf, "median")
    )


def test_overdue_model_beats_per_type_rate_baseline(spark, sample_dir):
    is_overdue_expr = (
        "coalesce(closed_date > created_date + INTERVAL 14 DAY, true)::INT"
    )
    known_outcome_filter = (
        "status IN ('Open', 'Completed') AND created_date < '2025-10-19'"
    )
    predictions_df = queries.predict_overdue_risk(spark, sample_dir)
    train_pdf, test_pdf = load_train_test_split(
        sample_dir, is_overdue_expr, known_outcome_filter, predictions_df
    )

    def brier_score(risk: pd.Series) -> float:
        return ((risk - test_pdf.outcome) ** 2).mean()

    assert (test_pdf.is_overdue == test_pdf.outcome).all()
    assert test_pdf.risk.between(0, 1).all()
    assert brier_score(test_pdf.risk) < brier_score(
        predict_baseline_by_type(train_pdf, test_pdf, "mean")
    )


@pytest.mark.parametrize(
    ("query", "model", "score"),
    [
        (queries.predict_completion_days, DurationModel, "predicted_days"),
        (queries.predict_overdue_risk, OverdueModel, "risk"),
    ],
)
def test_saved_model_reproduces_scores_without_outcome_columns(
    spark, frame, tmp_path, warehouse, query, model, score
):
    def make_completed_request(
        sr_number: object,
        sr_type: str | None,
        created_at: datetime,
        completion_days: int,
    ):
        closed_at = created_at + timedelta(completion_days)
        return make_request(
            str(sr_number),
            sr_type=sr_type,
            status="Completed",
            created_date=created_at,
            closed_date=closed_at,
        )

    type_durations = [(LAMP_TYPE, 1), (BRANCH_TYPE, 30)] * 20
    train_rows = [
        make_completed_request(i, sr_type, datetime(2025, 3, 1), days)
        for i, (sr_type, days) in enumerate(type_durations)
    ]
    test_rows = [
        make_completed_request(sr_type, sr_type, datetime(2025, 8, 1), 5)
        for sr_type in (LAMP_TYPE, BRANCH_TYPE, "Unseen", None)
    ]
    scored_df = query(
        spark,
        write_all_input_tables(tmp_path / "data", requests_raw=train_rows + test_rows),
        warehouse.path,
    )
    scores = dict(scored_df.select("sr_number", score).collect())
    assert scores[LAMP_TYPE] <= scores["Unseen"] == scores["None"] < scores[BRANCH_TYPE]

    intake_df = frame(RAW, *test_rows).drop(
        "status", "closed_date", "last_modified_date"
    )
    rescored_df = model.load(warehouse).predict(
        with_intake_features(intake_df, frame(POPULATION))
    )
    assert_same_rows(rescored_df.select("sr_number", score), scores.items())


def test_imputes_held_out_areas_from_coordinates(spark, sample_dir):
    predictions_df = queries.impute_missing_areas(spark, sample_dir)
    expected = run_sql(
        sample_dir,
        f"""SELECT sr_number, area_numbe FROM {LATEST_REQUESTS_SQL} LEFT JOIN community_areas ON community_area = area_numbe
        WHERE latitude + longitude IS NOT NULL AND (area_numbe IS NULL OR sr_number LIKE '%0')""",
    )
    assert_same_rows(
        predictions_df.dropna(subset="predicted_area").drop("predicted_area"),
        expected.fetchall(),
    )
    test_pdf = predictions_df.dropna().toPandas()
    assert (test_pdf.predicted_area == test_pdf.known_area).mean() > 0.95


def test_area_imputation_uses_neighbour_majority_without_label_leakage(
    spark, tmp_path, as_if_large
):
    train_rows = [
        make_request(f"{i}1", community_area=area) for i, area in enumerate([1, 1, 2])
    ]
    north_rows = [
        make_request(f"north{i}1", community_area=2, latitude=44.8) for i in range(4)
    ]
    test_rows = [make_request(f"{i}0", community_area=3) for i in range(5)]
    distant_row = make_request("far", community_area=99, latitude=-80.0)
    areas = [{"area_numbe": area} for area in (1, 2, 3)]
    data_dir = write_all_input_tables(
        tmp_path,
        requests_raw=[*train_rows, *north_rows, *test_rows, distant_row],
        community_areas=areas,
    )
    expected = [("far", None, 2), *((row["sr_number"], 3, 1) for row in test_rows)]
    assert_same_rows(queries.impute_missing_areas(spark, data_dir), expected)


def test_forecast_beats_last_quarter_mean_baseline(spark, sample_dir):
    forecast_pdf = queries.forecast_weekly_demand(spark, sample_dir).toPandas()
    weekly_pdf = (
        run_sql(sample_dir, load_specification("weekly_volume_trend"))
        .df()
        .dropna(subset="sr_category")
    )
    last_quarter_pdf = weekly_pdf[
        weekly_pdf.week_start.between("2024-06-03", "2024-08-26")
    ]
    actual_pdf = weekly_pdf[weekly_pdf.week_start.between("2024-09-02", "2024-11-25")]
    merged_pdf = actual_pdf.merge(
        forecast_pdf.astype({"week_start": actual_pdf.week_start.dtype})
    )
    assert len(merged_pdf) == len(actual_pdf) == len(forecast_pdf)
    assert (merged_pdf.actual_count == merged_pdf.request_count).all()
    baseline = merged_pdf.sr_category.map(
        last_quarter_pdf.groupby("sr_category").request_count.mean()
    )
    assert (merged_pdf.forecast_count - merged_pdf.actual_count).abs().sum() < 0.8 * (
        baseline - merged_pdf.actual_count
    ).abs().sum()


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    past_rows = [
        fact(str(day), created_date=date(2024, 9, 1) - timedelta(day))
        for day in range(400)
    ]
    future_rows = [
        fact(category, created_date="2024-09-02", sr_category=category)
        for category in ("Roads", "New")
    ]
    without_future_df, with_future_df = (
        queries.forecast_weekly_demand(
            spark, write_all_input_tables(tmp_path / name, request_history=rows)
        ).drop("actual_count")
        for name, rows in {
            "without": past_rows,
            "with": past_rows + future_rows,
        }.items()
    )
    assert_same_rows(with_future_df, without_future_df)
    assert [row.forecast_count for row in without_future_df.collect()] == pytest.approx(
        [7] * 13, rel=0.01
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_completion_days,
        queries.predict_overdue_risk,
        queries.forecast_weekly_demand,
    ],
)
def test_edge_case_rows_get_finite_non_negative_scores(spark, awkward_dir, query):
    scores = query(spark, awkward_dir).toPandas().iloc[:, -1]
    assert len(scores) and np.isfinite(scores).all() and (scores >= 0).all()
