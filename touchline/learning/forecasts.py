"""Forecast results and goals from both teams' form before the match date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.scoring import RESULT_CODES, is_known_result
from touchline.learning.fitting import fit_linear, probability_of
from touchline.models.staging import filter_valid_sides, stg_matches_query, team_sides
from touchline.operators.keyed import lookup_join
from touchline.operators.sizing import is_hot
from touchline.session import materialize, shuffle_partitions

TRAIN_BEFORE = date(2024, 7, 1)

# A match's weight in a team's rates decays by a factor of e over this many days.
DECAY_DAYS = 500
# Rates are smoothed with a prior equivalent to this many matches at the typical rates below.
PRIOR_MATCHES = 8
PRIOR_RATES = {"attack": 1.35, "leak": 1.35, "yield": 1.37}
# Predicted log goals are soft-clipped to this bound, so forecasts stay finite even with extreme input scores.
_LOG_GOALS_BOUND = 100

_FIXTURE_COLUMNS = ["match_id", "match_date", "home_team", "away_team"]


def decayed_team_rates(matches: DataFrame) -> DataFrame:
    """Compute exponentially decayed per-match rates by team and match date, using strictly earlier dates.

    `attack` is goals scored, `leak` is goals conceded and `yield` is points.
    """
    has_valid_score = F.expr("goals_for >= 0 AND goals_against >= 0")
    metrics = {
        "attack": F.when(has_valid_score, F.col("goals_for")),
        "leak": F.when(has_valid_score, F.col("goals_against")),
        "yield": F.when(is_known_result(), F.col("points")),
    }
    agg_inputs = {
        f"{name}_sum": value.cast("bigint") for name, value in metrics.items()
    }
    agg_inputs |= {
        f"{name}_count": value.isNotNull().cast("bigint")
        for name, value in metrics.items()
    }

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy("team", "match_date").agg(
            *[F.sum(name).alias(name) for name in agg_inputs]
        )

    # The daily aggregation and the window share one shuffle by team. Only hot keys need pre-aggregation before it.
    sides = (
        filter_valid_sides(team_sides(matches))
        .withColumns(agg_inputs)
        .select("team", "match_date", *agg_inputs)
    )
    is_hot_key = is_hot(team_sides(matches), "team")
    if is_hot_key is not None:
        sides = sides.where(~is_hot_key).unionByName(
            aggregate_daily(sides.where(is_hot_key))
        )
    daily_df = aggregate_daily(
        sides.repartition(shuffle_partitions(matches.sparkSession), "team")
    )
    # One row per day bounds the window size by the date range. Weights that grow with the date turn the decayed
    # sum into a running sum; clamping the exponent only affects dates that are centuries out of range.
    history_window = (
        Window.partitionBy("team")
        .orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weight = F.expr(
        f"exp(least(greatest(unix_date(match_date) / {DECAY_DAYS}, -300), 300))"
    )
    decayed_df = daily_df.withColumn("weight", weight).withColumns(
        {
            name: F.coalesce(
                F.sum(F.col(name) * F.col("weight")).over(history_window), F.lit(0)
            )
            / F.col("weight")
            for name in daily_df.columns[2:]
        }
    )
    rate_template = "({0}_sum + {1}D * {2}) / ({0}_count + {2}) AS {0}"
    rate_exprs = [
        rate_template.format(name, prior_rate, PRIOR_MATCHES)
        for name, prior_rate in PRIOR_RATES.items()
    ]
    return decayed_df.selectExpr("team", "match_date", *rate_exprs)


def with_team_rates(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Join the home and away teams' `decayed_team_rates` onto the fixtures."""
    # There are more (team, date) rows than matches, so the rates are never worth broadcasting.
    rates = decayed_team_rates(matches).hint("merge")
    for side in ("home", "away"):
        side_rates = rates.toDF(
            f"{side}_team", "match_date", *[f"{side}_{name}" for name in PRIOR_RATES]
        )
        fixtures = lookup_join(fixtures, side_rates, [f"{side}_team", "match_date"])
    return fixtures


def _build_examples(
    fixtures: DataFrame,
    matches: DataFrame,
    train_before: date,
    features: dict[str, str],
) -> DataFrame:
    """Materialize `features` from both teams' rates for training and scoring, dropping fixtures with no id or date.

    The match id and team names dominate row size and are unused in training, so they are nulled in training rows.
    """

    def null_in_training_rows(*names: str) -> dict[str, Column]:
        return {
            name: F.when(F.col("match_date") >= train_before, F.col(name))
            for name in names
        }

    pruned_df = fixtures.withColumn("keyed", F.isnotnull("match_id")).withColumns(
        null_in_training_rows("match_id")
    )
    joined_df = with_team_rates(pruned_df, matches).withColumns(
        null_in_training_rows("home_team", "away_team")
    )
    examples = joined_df.select(
        *pruned_df.columns,
        *[F.expr(expr).alias(name) for name, expr in features.items()],
    )
    return materialize(examples).where("keyed AND match_date IS NOT NULL").drop("keyed")


def match_result_model(
    matches: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches on or after `train_before`.

    Trains a multinomial logistic regression on earlier matches, with features derived from both teams' rates.
    """
    features = {
        "goal_edge": "ln(home_attack / home_leak) - ln(away_attack / away_leak)",
        "points_edge": "home_yield - away_yield",
        "openness": "ln(home_attack * away_leak + away_attack * home_leak)",
    }
    labeled_df = matches.where(is_known_result()).select(*_FIXTURE_COLUMNS, "result")
    result_index = F.array_position(F.lit(list(RESULT_CODES)), F.col("result")) - 1
    examples = _build_examples(labeled_df, matches, train_before, features).withColumn(
        "label", result_index
    )
    is_training = F.col("match_date") < train_before
    model = fit_linear(
        LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-5),
        examples.where(is_training),
        numbers=list(features),
        prior_labels=range(len(RESULT_CODES)),
    )
    probabilities = [
        probability_of(label, 3).alias(name)
        for label, name in enumerate(("p_home", "p_draw", "p_away"))
    ]
    return model.transform(examples.where(~is_training)).select(
        *_FIXTURE_COLUMNS, "result", *probabilities
    )


def match_goals_model(
    matches: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict home and away goals for matches on or after `train_before`.

    Trains a Poisson regression on earlier matches, using each side's attack, its opponent's defence and the venue.
    """
    labeled_df = matches.where("home_goals >= 0 AND away_goals >= 0").select(
        *_FIXTURE_COLUMNS, "home_goals", "away_goals"
    )
    features = {
        "home_threat": "ln(home_attack * away_leak)",
        "away_threat": "ln(away_attack * home_leak)",
    }
    examples = _build_examples(labeled_df, matches, train_before, features)

    def with_side_features(df: DataFrame, side: str, opponent: str) -> DataFrame:
        return df.withColumns(
            {
                "at_home": F.lit(float(side == "home")),
                "threat": F.col(f"{side}_threat"),
                "counter_threat": F.col(f"{opponent}_threat"),
                "label": F.col(f"{side}_goals"),
            }
        )

    is_training = F.col("match_date") < train_before
    train_df = examples.where(is_training)
    model = fit_linear(
        GeneralizedLinearRegression(
            family="poisson", regParam=1e-3, tol=1e-3, linkPredictionCol="log_goals"
        ),
        with_side_features(train_df, "home", "away").union(
            with_side_features(train_df, "away", "home")
        ),
        numbers=["at_home", "threat", "counter_threat"],
        prior_labels=(1, 2),
    )
    forecasts = examples.where(~is_training)
    predicted_goals = F.exp(
        _LOG_GOALS_BOUND * F.tanh(F.col("log_goals") / _LOG_GOALS_BOUND)
    )
    for side, opponent in (("home", "away"), ("away", "home")):
        predictions = model.transform(with_side_features(forecasts, side, opponent))
        forecasts = predictions.select(
            *forecasts.columns, predicted_goals.alias(f"predicted_{side}_goals")
        )
    return forecasts.select(
        *labeled_df.columns, "predicted_home_goals", "predicted_away_goals"
    )


def match_result_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict result probabilities for staged matches on or after the default training cutoff."""
    return match_result_model(stg_matches_query(spark, data_dir))


def match_goals_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home and away goals for staged matches on or after the default training cutoff."""
    return match_goals_model(stg_matches_query(spark, data_dir))
