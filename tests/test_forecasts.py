"""Evaluate forecasts on a held-out season and check for data leakage."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.definitions import sql_definition
from starmart.models.in_play import (
    chase_forecast_calibration,
    chase_win_probability,
    first_innings_forecast,
)
from starmart.models.pre_match import match_winner_forecast, matchup_runs_forecast
from tests.support.results import assert_same_rows, run_sql
from tests.support.tables import make_ball, make_match_line, write_tables

SCORED_SEASON = "2023/24"

# (forecast job, SQL definition of the rows it must score, predicate for the valid output range)
FORECASTS = [
    (chase_win_probability, "chase_outcomes", "win_probability BETWEEN 0 AND 1"),
    (
        first_innings_forecast,
        "first_innings_outcomes",
        "forecast_runs BETWEEN halfway_runs AND 1e18",
    ),
    (match_winner_forecast, "match_outcomes", "team1_probability BETWEEN 0 AND 1"),
    (matchup_runs_forecast, "matchup_outcomes", "forecast_rate BETWEEN 0 AND 6"),
]


def collect_column_arrays(df, *columns):
    table = df.toArrow()
    return [table[column].to_numpy().astype(float) for column in columns]


@pytest.mark.parametrize(("job", "outcomes", "in_range"), FORECASTS)
@pytest.mark.side_by_side
def test_every_outcome_has_forecast_in_valid_range(
    spark, any_dir, job, outcomes, in_range
):
    columns, expected = run_sql(any_dir, sql_definition(outcomes))
    assert_same_rows(
        job(spark, any_dir).filter(in_range).select(*columns).collect(), expected
    )


@pytest.mark.parametrize(("job", "outcomes", "in_range"), FORECASTS)
@pytest.mark.parametrize("seasons", [[SCORED_SEASON], ["2022/23", SCORED_SEASON]])
@pytest.mark.side_by_side
def test_forecasts_handle_little_or_no_training_data(
    spark, tmp_path, seasons, job, outcomes, in_range
):
    match_rows = [
        make_match_line(match_id, season=season)
        for match_id, season in enumerate(seasons)
    ]
    balls = [
        make_ball(
            3 * match_id + n,
            match_id=match_id,
            season=season,
            innings=innings,
            ball=position,
        )
        for match_id, season in enumerate(seasons)
        for n, (innings, position) in enumerate([(1, 0.1), (1, 30.1), (2, 0.1)])
    ]
    data_dir = write_tables(tmp_path, raw_deliveries=balls, raw_matches=match_rows)
    assert job(spark, data_dir).filter(in_range).count() == 1


def test_chase_probabilities_are_calibrated_with_low_brier_score(
    spark, large_dir, tmp_path
):
    calibration_bins = chase_forecast_calibration(
        spark, large_dir, str(tmp_path)
    ).collect()
    forecasts_df = spark.read.parquet(f"{tmp_path}/chase_model/forecasts")
    won, probability = collect_column_arrays(
        forecasts_df, "chase_won", "win_probability"
    )
    brier_score = np.mean((probability - won) ** 2)
    assert brier_score < 0.17
    metrics = json.loads((tmp_path / "chase_model" / "error.json").read_text())
    assert metrics["mean_squared_error"] == pytest.approx(brier_score)
    assert sum(row.balls for row in calibration_bins) == len(won)
    for row in calibration_bins:
        assert (
            row.probability_from <= row.mean_probability <= row.probability_from + 0.1
        )
        assert row.share_won == pytest.approx(row.mean_probability, abs=0.12)


def test_first_innings_forecasts_beat_mean_baseline(spark, large_dir):
    forecasts_df = first_innings_forecast(spark, large_dir)
    actual, forecast = collect_column_arrays(
        forecasts_df, "final_runs", "forecast_runs"
    )
    assert np.sqrt(np.mean((forecast - actual) ** 2)) <= 0.68 * actual.std()


def test_winner_forecasts_beat_random_baseline(spark, large_dir):
    forecasts_df = match_winner_forecast(spark, large_dir)
    won, probability = collect_column_arrays(
        forecasts_df, "team1_won", "team1_probability"
    )
    pairwise_concordance = (
        np.sign(probability[won == 1, None] - probability[won == 0]) / 2 + 0.5
    )
    assert np.mean((probability - won) ** 2) < 0.245
    assert pairwise_concordance.mean() >= 0.58


def test_matchup_forecasts_beat_mean_baseline(spark, small_dir):
    forecasts_df = matchup_runs_forecast(spark, small_dir)
    balls, actual, forecast = collect_column_arrays(
        forecasts_df, "balls", "actual_rate", "forecast_rate"
    )
    baseline_mse = np.average(
        (actual - np.average(actual, weights=balls)) ** 2, weights=balls
    )
    assert np.average((forecast - actual) ** 2, weights=balls) <= 0.97 * baseline_mse


@pytest.fixture(scope="module")
def sample(small_dir):
    table_names = ("raw_deliveries", "raw_matches")
    return {
        name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }


def make_sample_with_altered_future(sample, data_dir, is_future):
    """Write a copy of the sample with altered outcomes in the held-out season.

    Deliveries matching `is_future` become sixes, and team1 wins every match that had a winner.
    """
    balls = [
        (
            row | {"runs_off_bat": 6}
            if row["season"] == SCORED_SEASON and is_future(row)
            else row
        )
        for row in sample["raw_deliveries"]
    ]
    match_rows = [
        (
            row | {"winner": row["team1"]}
            if row["season"] == SCORED_SEASON and row["winner"]
            else row
        )
        for row in sample["raw_matches"]
    ]
    return write_tables(data_dir, raw_deliveries=balls, raw_matches=match_rows)


def assert_same_forecasts(left_df, right_df, join_keys, forecast_col):
    joined_df = left_df.join(
        right_df.withColumnRenamed(forecast_col, "other"), join_keys
    ).select(forecast_col, "other")
    left_values, right_values = collect_column_arrays(joined_df, forecast_col, "other")
    assert len(left_values) > 10
    assert left_values == pytest.approx(right_values, abs=1e-9)


@pytest.mark.parametrize(
    ("job", "key", "estimate", "first_unknown_over"),
    [
        (first_innings_forecast, ["match_id"], "forecast_runs", 25),
        (match_winner_forecast, ["match_number"], "team1_probability", 0),
        (matchup_runs_forecast, ["striker", "bowler"], "forecast_rate", 0),
    ],
)
@pytest.mark.side_by_side
def test_future_data_does_not_leak_into_forecasts(
    spark, small_dir, sample, tmp_path, job, key, estimate, first_unknown_over
):
    altered_dir = make_sample_with_altered_future(
        sample, tmp_path, lambda row: (row["ball"] or 0) >= first_unknown_over
    )
    assert_same_forecasts(job(spark, small_dir), job(spark, altered_dir), key, estimate)


def test_later_balls_do_not_leak_into_chase_probabilities(
    spark, small_dir, sample, tmp_path
):
    forecasts_df = chase_win_probability(spark, small_dir)
    (cutoff_id,) = forecasts_df.approxQuantile("delivery_id", [0.5], 0.0)
    altered_dir = make_sample_with_altered_future(
        sample, tmp_path, lambda row: row["delivery_id"] > cutoff_id
    )
    up_to_cutoff_df = forecasts_df.filter(forecasts_df.delivery_id <= cutoff_id)
    altered_df = chase_win_probability(spark, altered_dir)
    assert_same_forecasts(
        up_to_cutoff_df, altered_df, ["delivery_id"], "win_probability"
    )


@pytest.mark.parametrize(
    ("job", "key", "estimate", "tolerance"),
    [
        (first_innings_forecast, "match_id", "forecast_runs", 6.0),
        (chase_win_probability, "delivery_id", "win_probability", 0.02),
    ],
)
@pytest.mark.side_by_side
def test_forecasts_are_robust_to_training_outliers(
    spark, small_dir, sample, tmp_path, job, key, estimate, tolerance
):
    # Synthetic outliers: one match with a third of all deliveries, and one with extreme extras.
    training_overrides = {"season": "2021/22", "runs_off_bat": 1}
    outliers = [
        make_ball(
            -n,
            match_id=-1,
            innings=1 + n % 3 // 2,
            ball=n % 50 + 0.1,
            **training_overrides,
        )
        for n in range(10, 30_000)
    ]
    outliers += [make_ball(-1, match_id=-2, **training_overrides)]
    outliers += [
        make_ball(-2, match_id=-2, ball=30.1, extras=2**40, **training_overrides)
    ]
    match_row = make_match_line(-1, season="2021/22", winner="Herons")
    altered_dir = write_tables(
        tmp_path,
        raw_deliveries=sample["raw_deliveries"] + outliers,
        raw_matches=[*sample["raw_matches"], match_row],
    )
    altered_df = job(spark, altered_dir).select(key, estimate).toDF(key, "other")
    before, after = collect_column_arrays(
        job(spark, small_dir).join(altered_df, key), estimate, "other"
    )
    assert np.mean(np.abs(after - before)) < tolerance
