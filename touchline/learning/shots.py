"""An in-house expected goals (xG) model, which also scores shots that have no xG value in the feed."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.learning.fitting import fit_linear, probability_of
from touchline.models.documents import events_of_type
from touchline.schemas import EVENT_KEY
from touchline.session import materialize
from touchline.sources.tables import read_table

HOLD_OUT_FROM = datetime(2025, 7, 1, tzinfo=UTC)

# Pitch and goal dimensions. The target goal is centred on the far end line.
PITCH_LENGTH, PITCH_WIDTH = 120, 80
GOAL_WIDTH = 8


def shot_features(event_documents: DataFrame) -> DataFrame:
    """Build features for shots with a location and an outcome, using only what was known at the time of the shot."""
    shots = events_of_type(
        event_documents,
        "Shot",
        *[*EVENT_KEY, "ingested_at", "x", "y", "outcome"],
        contact=("shot.contact.name", "string"),
        under_pressure=("under_pressure", "boolean"),
        play_pattern=("play_pattern.name", "string"),
    )
    dx = f"({PITCH_LENGTH} - least(greatest(x, 0), {PITCH_LENGTH}))"
    dy = f"(least(greatest(y, 0), {PITCH_WIDTH}) - {PITCH_WIDTH / 2})"
    return shots.dropna(subset=["x", "y", "outcome"]).selectExpr(
        *EVENT_KEY,
        "ingested_at",
        "outcome = 'Goal' AS is_goal",
        f"hypot({dx}, {dy}) AS distance",
        f"atan2({dy} + {GOAL_WIDTH / 2}, {dx}) - atan2({dy} - {GOAL_WIDTH / 2}, {dx}) AS goal_angle",
        "double(contact <=> 'Head') AS header",
        "double(under_pressure <=> true) AS pressed",
        "play_pattern",
    )


def shot_xg_model(
    event_documents: DataFrame, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Predict each shot's goal probability with a logistic regression trained on shots ingested before `hold_out_from`.

    The feed's own xG is never read, so the two can be compared on the holdout set.
    """
    shots = materialize(shot_features(event_documents))
    shots = shots.withColumn("held_out", F.col("ingested_at") >= hold_out_from)
    model = fit_linear(
        LogisticRegression(regParam=5e-3, tol=1e-5),
        shots.where("NOT held_out").withColumn("label", F.col("is_goal")),
        numbers=["distance", "goal_angle", "header", "pressed"],
        prior_labels=(0, 1),
        categories=["play_pattern"],
    )
    goal_probability = probability_of(1, labels=2).alias("goal_probability")
    return model.transform(shots).select(
        *EVENT_KEY, "held_out", "is_goal", goal_probability
    )


def shot_xg_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict goal probabilities for the shots in `raw_event_docs`."""
    return shot_xg_model(read_table(spark, data_dir, "raw_event_docs"))
