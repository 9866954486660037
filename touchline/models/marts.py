"""The star schema of the results feed and the two marts on top of it."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.scoring import avg_points_per_match, goal_diff, outcome_counts
from touchline.functions.text import team_key
from touchline.models.staging import stg_matches_query, team_sides
from touchline.operators.keyed import ascending
from touchline.operators.ordered import with_lookback

FORM_LENGTH = 5
# Order a team's matches by date. The other columns are tie-breakers, so results never depend on input order.
FORM_SORT_COLUMNS = [
    "match_date",
    "match_id",
    "opponent",
    "goals_for",
    "goals_against",
    "points",
]
FORM_INPUT_COLUMNS = [
    "match_id",
    "match_date",
    "team",
    "opponent",
    "goals_for",
    "goals_against",
    "points",
    "goal_diff",
]

SPLITS_KEY = ["team", "venue"]


def dim_teams(matches: DataFrame) -> DataFrame:
    """Return one row per distinct home or away team name, compared exactly. Null names produce one all-null row."""
    team_names = matches.select(
        F.explode(F.array("home_team", "away_team")).alias("team_name")
    ).distinct()
    return team_names.select(team_key("team_name").alias("team_id"), "team_name")


def fct_matches(matches: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per staged match with foreign keys to `dim_teams`, passing through `extra_columns`.

    A team key depends only on the name, so deriving it here avoids two joins on a skewed column.
    """
    return matches.select(
        *["match_id", "division", "match_date", "source_season"],
        team_key("home_team").alias("home_team_id"),
        team_key("away_team").alias("away_team_id"),
        *["home_team", "away_team", "home_goals", "away_goals", "result"],
        *[
            f"{side}_{measure}"
            for measure in ("shots", "shots_on_target", "corners")
            for side in ("home", "away")
        ],
        *extra_columns,
    )


def form_inputs(matches: DataFrame) -> DataFrame:
    """Return the input rows for `team_form`, two per match, without the rolling sums."""
    return (
        team_sides(matches)
        .withColumn("goal_diff", goal_diff("goals_for", "goals_against"))
        .select(*FORM_INPUT_COLUMNS)
    )


def with_rolling_form(team_matches: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Add each team's rolling points and goal difference over the current and up to `length - 1` preceding rows.

    A match without a score occupies a row in the frame but adds nothing; if the frame has no scores, the sum is null.
    """

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        return {
            f"{name}_last_{length}": F.sum(name).over(frame)
            for name in ("points", "goal_diff")
        }

    return with_lookback(
        team_matches, "team", FORM_SORT_COLUMNS, length - 1, build_rolling_columns
    )


def team_form(matches: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Compute each team's rolling form after every match, without resetting between seasons or divisions."""
    return with_rolling_form(form_inputs(matches), length)


def home_away_splits(matches: DataFrame) -> DataFrame:
    """Aggregate each team's home and away records over all seasons. Supports streaming input."""
    totals = (
        team_sides(matches)
        .groupBy(*SPLITS_KEY)
        .agg(
            F.count("*").alias("matches_played"),
            *outcome_counts(),
            *[
                F.sum(name).alias(name)
                for name in ("goals_for", "goals_against", "points")
            ],
        )
    )
    return totals.withColumn(
        "avg_points_per_match", avg_points_per_match("points", "matches_played")
    )


def preview(df: DataFrame, sort_columns: list[str], n_rows: int = 10) -> DataFrame:
    """Return the first `n_rows` rows in ascending order, without a full sort."""
    return df.orderBy(*ascending(sort_columns)).limit(n_rows)


def dim_teams_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension."""
    return dim_teams(stg_matches_query(spark, data_dir))


def fct_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match fact table."""
    return fct_matches(stg_matches_query(spark, data_dir))


def team_form_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling five-match points and goal difference after every match."""
    return team_form(stg_matches_query(spark, data_dir))


def home_away_splits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away records."""
    return home_away_splits(stg_matches_query(spark, data_dir))


def preview_splits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the home/away splits mart."""
    return preview(home_away_splits_query(spark, data_dir), SPLITS_KEY)
