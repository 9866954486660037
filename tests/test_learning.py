"""Test that the fitted models outperform their baselines on held-out data and have no target leakage."""

import itertools

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, run_definition
from tests.made_up import create_df, raw_match
from touchline.learning.fitting import fit_linear
from touchline.learning.forecasts import (
    TRAIN_BEFORE,
    match_goals_model,
    match_result_model,
    decayed_team_rates,
)
from touchline.learning.shots import HOLD_OUT_FROM, shot_xg_model
from touchline.learning.styles import STYLE_MEASURES, team_style_clusters
from touchline.models.staging import stg_matches, stg_matches_query
from touchline.sources.tables import read_table


@pytest.fixture
def matches(spark, data_root):
    return stg_matches_query(spark, str(data_root / "sf0.01"))


def test_result_model_beats_class_prior_baseline(matches):
    valid_matches = (
        matches.dropna(subset=["match_id", "match_date"])
        .where("result IN ('H', 'D', 'A')")
        .toPandas()
    )
    priors = valid_matches[valid_matches.match_date < TRAIN_BEFORE].result.value_counts(
        normalize=True
    )
    forecasts = match_result_model(matches).toPandas()
    probs = forecasts[["p_home", "p_draw", "p_away"]].to_numpy()
    assert len(forecasts) == (valid_matches.match_date >= TRAIN_BEFORE).sum()
    assert probs.min() > 0 and np.allclose(probs.sum(axis=1), 1, rtol=0, atol=1e-9)
    log_loss = -np.log(
        probs[np.arange(len(probs)), forecasts.result.map("HDA".index)]
    ).mean()
    assert log_loss < 0.98 * -np.log(forecasts.result.map(priors)).mean()


def test_goals_model_beats_training_mean_baseline(matches):
    valid_matches = (
        matches.dropna(subset=["match_id", "match_date"])
        .where("home_goals >= 0 AND away_goals >= 0")
        .toPandas()
    )
    train_means = (
        valid_matches[valid_matches.match_date < TRAIN_BEFORE][
            ["home_goals", "away_goals"]
        ]
        .mean()
        .to_numpy()
    )
    forecasts = match_goals_model(matches).toPandas()
    goals = forecasts[["home_goals", "away_goals"]].to_numpy()
    predicted = forecasts[["predicted_home_goals", "predicted_away_goals"]].to_numpy()
    assert len(forecasts) == (valid_matches.match_date >= TRAIN_BEFORE).sum()
    assert predicted.min() > 0
    assert ((goals - predicted) ** 2).mean() < 0.97 * (
        (goals - train_means) ** 2
    ).mean()


def test_outlier_score_is_not_clipped(spark):
    rows = [
        raw_match("1/1/2024", "Ash", "Birch", "31-0"),
        raw_match("2/1/2024", "Ash", "Birch"),
    ]
    rates = decayed_team_rates(
        stg_matches(create_df(spark, "raw_matches", rows))
    ).where("team = 'Ash' AND day(match_date) = 2")
    weight = np.exp(-1 / 500)
    assert rates.first().attack == pytest.approx(
        (31 * weight + 8 * 1.35) / (weight + 8)
    )


def test_fit_linear_handles_small_scale_and_high_cardinality_features(spark):
    columns = [
        "id % 7 * 1e-4 AS x",
        "string(id % 300) AS kind",
        "id % 7 + id % 300 AS label",
    ]
    examples = spark.range(1200).selectExpr(*columns)
    model = fit_linear(
        LinearRegression(solver="normal"), examples, ["x"], [0], categories=["kind"]
    )
    assert (
        model.transform(examples).selectExpr("max(abs(prediction - label))").first()[0]
        < 1e-3
    )


@pytest.mark.parametrize("model", [match_result_model, match_goals_model])
def test_forecasts_ignore_same_day_and_future_results(spark, data_root, model):
    original = stg_matches_query(spark, str(data_root / "sf0.001"))
    (cutoff,) = (
        original.where("match_date > '2025-01-01'").agg(F.min("match_date")).first()
    )
    overrides = {
        "home_goals": "home_goals + 3 * sign(home_goals)",
        "result": "translate(result, 'HDA', 'DAH')",
    }
    perturbed = original.withColumns(
        {
            name: F.expr(f"if(match_date >= '{cutoff}', {expr}, {name})")
            for name, expr in overrides.items()
        }
    )
    before, after = (
        model(df).where(F.col("match_date") <= cutoff).drop(*overrides)
        for df in (original, perturbed)
    )
    assert_tables_equal(after, before)


@pytest.mark.parametrize(
    "training", [[], [raw_match("1/1/0001", "Ash", "Birch", "2147483647-0")] * 3]
)
def test_forecasts_are_valid_with_empty_or_degenerate_training_data(spark, training):
    held_out = [
        raw_match("1/7/2024", "Ash", "Never Seen"),
        raw_match("31/12/9999", "Ash", "Ash", "0-0"),
    ]
    staged = stg_matches(create_df(spark, "raw_matches", training + held_out))
    probs = np.array([row[-3:] for row in match_result_model(staged).collect()])
    goals = np.array([row[-2:] for row in match_goals_model(staged).collect()])
    assert probs.shape == (2, 3) and ((probs > 0) & (probs < 1)).all()
    assert goals.shape == (2, 2) and (goals > 0).all() and np.isfinite(goals).all()


@pytest.mark.parametrize(
    ("model", "usable", "outputs"),
    [
        (match_result_model, "result IN ('H', 'D', 'A')", 3),
        (match_goals_model, "home_goals >= 0 AND away_goals >= 0", 2),
    ],
)
def test_forecasts_cover_all_valid_held_out_edge_cases(
    spark, awkward_dir, model, usable, outputs
):
    staged = stg_matches_query(spark, awkward_dir)
    held_out = staged.where(usable).where(
        (F.col("match_date") >= TRAIN_BEFORE) & F.isnotnull("match_id")
    )
    forecasts = model(staged)
    passthrough_columns = forecasts.columns[:-outputs]
    assert_tables_equal(
        forecasts.select(passthrough_columns), held_out.select(passthrough_columns)
    )
    assert (forecasts.drop(*passthrough_columns).toPandas().to_numpy() > 0).all()


def test_xg_model_beats_base_rate_without_provider_xg_or_held_out_labels(
    spark, data_root
):
    events = read_table(spark, str(data_root / "sf0.01"), "raw_event_docs")
    predictions = shot_xg_model(events)
    shots = predictions.toPandas()
    held_out = shots[shots.held_out]

    def log_loss(prob) -> float:
        return -np.log(np.where(held_out.is_goal, prob, 1 - prob)).mean()

    assert log_loss(held_out.goal_probability) < 0.95 * log_loss(
        shots[~shots.held_out].is_goal.mean()
    )
    assert held_out.goal_probability.mean() == pytest.approx(
        held_out.is_goal.mean(), abs=0.06
    )

    constant_xg = F.regexp_replace("event_json", r'"xg":[0-9.]+', '"xg":0.5')
    all_missed = F.when(
        F.col("ingested_at") >= HOLD_OUT_FROM,
        F.replace(constant_xg, F.lit('"Goal"'), F.lit('"Wide"')),
    )
    perturbed_predictions = shot_xg_model(
        events.withColumn("event_json", all_missed.otherwise(constant_xg))
    )
    assert_tables_equal(
        perturbed_predictions.drop("is_goal"), predictions.drop("is_goal")
    )


def test_xg_model_scores_shots_with_missing_or_out_of_range_features(
    spark, awkward_dir
):
    probs = (
        shot_xg_model(read_table(spark, awkward_dir, "raw_event_docs"))
        .toPandas()
        .goal_probability
    )
    assert len(probs) > 100 and probs.between(0, 1, inclusive="neither").all()


def test_style_clusters_are_comparable_to_reference_kmeans(matches):
    teams = team_style_clusters(matches).toPandas()
    features = teams.filter(like="avg_").to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    best_inertia = np.inf
    for seed in range(20):
        labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(50):
            labels = squared_distances(labels).argmin(axis=1)
        best_inertia = min(best_inertia, squared_distances(labels).min(axis=1).sum())

    actual_distances = squared_distances(teams.style_id.to_numpy())
    assert set(teams.style_id) == {0, 1, 2, 3} and teams.matches.min() >= 10
    assert np.mean(actual_distances.argmin(axis=1) == teams.style_id) >= 0.99
    assert (
        actual_distances[np.arange(len(points)), teams.style_id].sum()
        <= 1.1 * best_inertia
    )


def test_style_profiles_match_reference_on_edge_cases(spark, awkward_dir):
    stats_by_team = {}
    for side in run_definition("team_sides", awkward_dir).to_pylist():
        stats = [side[f"{side['venue']}_{measure}"] for measure in STYLE_MEASURES]
        if None not in (side["team"], *stats):
            stats_by_team.setdefault(side["team"], []).append(stats)
    expected = {
        team: (len(rows), *np.mean(rows, axis=0))
        for team, rows in stats_by_team.items()
        if len(rows) >= 10
    }
    teams = team_style_clusters(stg_matches_query(spark, awkward_dir)).collect()
    assert {row.team: pytest.approx(row[1:-1]) for row in teams} == expected


def test_style_clusters_handle_too_few_matches_and_identical_teams(spark):
    stats = dict(
        zip(
            ["hs", "as_raw", "hst", "ast", "hc", "ac", "hy", "ay"],
            itertools.repeat("3"),
        )
    )
    rows = [raw_match("1/1/2024", "Ash", "Birch", **stats)] * 10
    assert (
        team_style_clusters(
            stg_matches(create_df(spark, "raw_matches", rows[:9]))
        ).count()
        == 0
    )
    teams = team_style_clusters(
        stg_matches(create_df(spark, "raw_matches", rows))
    ).collect()
    assert sorted(map(tuple, teams)) == [
        (name, 10, 3.0, 3.0, 3.0, 3.0, 0) for name in ("Ash", "Birch")
    ]
