"""Aggregations of staged matches: head-to-head records, home advantage, referees, shooting and half-time swings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scoring import (
    drew,
    is_known_result,
    lost,
    opponent_value,
    outcome_counts,
    own,
    won,
)
from touchline.models.staging import (
    DIVISION_SEASON,
    named_team_sides,
    stg_matches_query,
)
from touchline.operators.keyed import lookup_join
from touchline.session import materialize


def head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of opponents, where `team_a` is the name that sorts first."""
    meetings = matches.where("home_team != away_team").withColumn(
        "venue", F.expr("if(home_team < away_team, 'home', 'away')")
    )
    return meetings.groupBy(
        own("team").alias("team_a"), opponent_value("team").alias("team_b")
    ).agg(
        F.count("*").alias("meetings"),
        F.count_if(won()).alias("a_wins"),
        F.count_if(drew()).alias("draws"),
        F.count_if(lost()).alias("b_wins"),
        F.sum(own("goals")).alias("a_goals"),
        F.sum(opponent_value("goals")).alias("b_goals"),
        F.max("match_date").alias("last_meeting"),
    )


def home_advantage_rollup(matches: DataFrame) -> DataFrame:
    """Compute home advantage by division and season, with subtotals for each dimension and a grand total."""
    results = matches.where(is_known_result()).selectExpr(
        *DIVISION_SEASON, "result", "bigint(home_goals) - away_goals AS margin"
    )
    # Pre-aggregate before the cube so match rows are aggregated once, not for each of the four grouping sets.
    summary = results.groupBy(*DIVISION_SEASON, "result", "margin").count()
    result_codes = {"home_wins": "H", "draws": "D", "away_wins": "A"}
    totals = summary.cube(*DIVISION_SEASON).agg(
        F.expr(
            "array('division_season', 'division', 'season', 'all')[int(grouping_id())] AS grain"
        ),
        F.sum("count").alias("matches"),
        *[
            F.expr(f"sum(if(result = '{code}', count, 0)) AS {name}")
            for name, code in result_codes.items()
        ],
        F.expr(
            "sum(double(margin) * count) / sum(count) FILTER (WHERE margin IS NOT NULL) AS avg_home_margin"
        ),
    )
    return totals.selectExpr(
        "grain",
        *DIVISION_SEASON,
        "matches",
        *result_codes,
        "home_wins / matches AS home_win_share",
        "avg_home_margin",
    )


def referee_discipline(matches: DataFrame) -> DataFrame:
    """Compute each referee's card totals and `strictness`, their card rate relative to division-season averages."""
    card_columns = [
        f"{side}_{colour}_cards"
        for side in ("home", "away")
        for colour in ("yellow", "red")
    ]
    referee_totals = materialize(
        matches.where(" AND ".join(f"{column} >= 0" for column in card_columns))
        .groupBy(*DIVISION_SEASON, "referee")
        .agg(
            F.count("*").alias("matches"),
            F.expr("sum(home_yellow_cards) + sum(home_red_cards) AS home_cards"),
            F.expr("sum(away_yellow_cards) + sum(away_red_cards) AS away_cards"),
        )
    )
    cards_per_match = F.expr("sum(home_cards + away_cards) / sum(matches)")
    baselines = referee_totals.groupBy(*DIVISION_SEASON).agg(
        cards_per_match.alias("norm")
    )
    return (
        lookup_join(
            referee_totals.where("referee IS NOT NULL"), baselines, DIVISION_SEASON
        )
        .groupBy("referee")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("matches", "home_cards", "away_cards")
            ],
            cards_per_match.alias("cards_per_match"),
            F.expr(
                "try_divide(sum(home_cards + away_cards), sum(matches * norm)) AS strictness"
            ),
        )
    )


def shooting_efficiency(matches: DataFrame) -> DataFrame:
    """Compute shot accuracy, conversion rate and shot share by team and season, for matches with complete stats."""
    measures = ["goals", "shots", "shots_on_target"]
    valid_matches = matches.dropna(
        subset=[
            f"{side}_{measure}" for measure in measures for side in ("home", "away")
        ]
    )
    totals = (
        named_team_sides(valid_matches)
        .groupBy("team", "source_season")
        .agg(
            F.count("*").alias("matches"),
            *[F.sum(own(measure)).alias(measure) for measure in measures],
            F.sum(opponent_value("shots")).alias("shots_against"),
        )
    )
    return totals.selectExpr(
        "*",
        "try_divide(shots_on_target, shots) AS accuracy",
        "try_divide(goals, shots) AS conversion_rate",
        "try_divide(shots, shots + shots_against) AS shot_share",
    )


def half_time_swings(matches: DataFrame) -> DataFrame:
    """Aggregate each team's full-time results by half-time state: leading, level or trailing."""
    state = (
        F.when(won("result_ht"), "leading")
        .when(drew("result_ht"), "level")
        .otherwise("trailing")
    )
    return (
        named_team_sides(
            matches.where(is_known_result() & is_known_result("result_ht"))
        )
        .groupBy("team", state.alias("half_time_state"))
        .agg(
            F.count("*").alias("matches"),
            *outcome_counts(),
            F.avg("points").alias("points_per_match"),
        )
    )


def head_to_head_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time head-to-head record for each pair of opponents."""
    return head_to_head(stg_matches_query(spark, data_dir))


def home_advantage_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home advantage by division and season, with subtotals and a grand total."""
    return home_advantage_rollup(stg_matches_query(spark, data_dir))


def referee_discipline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referee's card stats relative to division-season averages."""
    return referee_discipline(stg_matches_query(spark, data_dir))


def shooting_efficiency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shot accuracy, conversion rate and shot share by team and season."""
    return shooting_efficiency(stg_matches_query(spark, data_dir))


def half_time_swings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's full-time results by half-time state."""
    return half_time_swings(stg_matches_query(spark, data_dir))
