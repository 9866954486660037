"""Staging model for the results feed, and its unpivoted form with one row per team per match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scoring import (
    drew,
    lost,
    match_points,
    opponent_value,
    own,
    won,
)
from touchline.functions.text import (
    blank_to_null,
    match_key,
    parse_match_date,
    text_to_int,
)
from touchline.schemas import FIXTURE_KEY
from touchline.sources.tables import read_table

# Mappings from staged count columns to their raw source columns.
FULL_TIME_GOALS = {"home_goals": "fthg", "away_goals": "ftag"}
HALF_TIME_GOALS = {"home_goals_ht": "hthg", "away_goals_ht": "htag"}
MATCH_STATISTICS = {
    "home_shots": "hs",
    "away_shots": "as_raw",
    "home_shots_on_target": "hst",
    "away_shots_on_target": "ast",
    "home_corners": "hc",
    "away_corners": "ac",
    "home_yellow_cards": "hy",
    "away_yellow_cards": "ay",
    "home_red_cards": "hr",
    "away_red_cards": "ar",
}
COUNT_COLUMNS = FULL_TIME_GOALS | HALF_TIME_GOALS | MATCH_STATISTICS

DIVISION_SEASON = ["division", "source_season"]


def stg_matches(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Rename and cast the raw columns and add `match_id`, keeping all rows and any `passthrough_columns`."""

    def cast_counts(column_mapping: dict[str, str]) -> list:
        return [
            text_to_int(source).alias(name) for name, source in column_mapping.items()
        ]

    return raw_df.select(
        match_key(*FIXTURE_KEY).alias("match_id"),
        F.col("div_raw").alias("division"),
        parse_match_date("date_raw").alias("match_date"),
        F.col("hometeam").alias("home_team"),
        F.col("awayteam").alias("away_team"),
        *cast_counts(FULL_TIME_GOALS),
        F.col("ftr").alias("result"),
        *cast_counts(HALF_TIME_GOALS),
        F.col("htr").alias("result_ht"),
        blank_to_null("referee").alias("referee"),
        *cast_counts(MATCH_STATISTICS),
        "source_season",
        *passthrough_columns,
    )


def explode_venues(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows, with `venue` 'home' and 'away', in a single scan."""
    return matches.withColumn("venue", F.expr("explode(array('home', 'away'))"))


def team_sides(matches: DataFrame) -> DataFrame:
    """Return one row per team per match, adding `venue`, `team`, `opponent`, goals and `points`."""
    return explode_venues(matches).withColumns(
        {
            "team": own("team"),
            "opponent": opponent_value("team"),
            "goals_for": own("goals"),
            "goals_against": opponent_value("goals"),
            "points": match_points(),
        }
    )


def named_team_sides(matches: DataFrame) -> DataFrame:
    """Return the `team_sides` rows with a non-null team name."""
    return team_sides(matches).where("team IS NOT NULL")


def filter_valid_sides(sides: DataFrame) -> DataFrame:
    """Keep rows with both a team name and a match date, as required to build a team's history."""
    # Spark would push a standalone date filter down to the scan and parse every date twice.
    return sides.dropna(subset=["team", "match_date"])


def stg_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `raw_matches` and return the staged matches."""
    return stg_matches(read_table(spark, data_dir, "raw_matches"))


def team_match_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team per match, with points and 0/1 win, draw and loss flags."""
    flags = {"win": won(), "draw": drew(), "loss": lost()}
    return team_sides(stg_matches_query(spark, data_dir)).select(
        *[
            "match_id",
            "match_date",
            "venue",
            "team",
            "opponent",
            "goals_for",
            "goals_against",
            "points",
        ],
        *[flag.cast("int").alias(name) for name, flag in flags.items()],
    )
