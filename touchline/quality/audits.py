"""Audits of stored results and events for data quality issues that the declared checks do not cover."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.errors import ChecksFailed
from touchline.functions.scoring import is_known_result
from touchline.functions.text import is_unreadable_count, parse_match_date
from touchline.models.documents import stg_match_documents_query
from touchline.models.expected_goals import home_away_aggregates, team_event_totals
from touchline.models.staging import (
    COUNT_COLUMNS,
    DIVISION_SEASON,
    stg_matches,
    stg_matches_query,
)
from touchline.operators.keyed import lookup_join
from touchline.schemas import FIXTURE_KEY
from touchline.sources.tables import read_table


def unreadable_values(raw: DataFrame) -> DataFrame:
    """Return one row per date or count that staging cannot parse. Nulls and blank counts are not errors."""
    checks = {
        "date_raw": F.isnotnull("date_raw") & F.isnull(parse_match_date("date_raw"))
    }
    checks |= {name: is_unreadable_count(name) for name in COUNT_COLUMNS.values()}
    invalid = raw.where(F.greatest(*checks.values()))
    cells = [
        F.when(failed, F.expr(f"struct('{name}' AS name, {name} AS text)"))
        for name, failed in checks.items()
    ]
    errors = invalid.select(
        *FIXTURE_KEY,
        "source_season",
        F.inline(F.array(*cells)).alias("column_name", "bad_value"),
    )
    return errors.where("bad_value IS NOT NULL")


def with_unreadable_cells(raw: DataFrame) -> DataFrame:
    """Return the staged rows with a per-row count of `unreadable_values`, without parsing any value twice."""
    cast_failures = [
        f"{name} IS NULL AND {source} != ''" for name, source in COUNT_COLUMNS.items()
    ]
    count_expr = " + ".join(
        f"if({cond}, 1, 0)"
        for cond in ["match_date IS NULL AND date_raw IS NOT NULL", *cast_failures]
    )
    source_columns = ["date_raw", *COUNT_COLUMNS.values()]
    return (
        stg_matches(raw, *source_columns)
        .withColumn("unreadable_cells", F.expr(count_expr))
        .drop(*source_columns)
    )


def require_readable(raw: DataFrame) -> None:
    """Raise `ChecksFailed` if any value cannot be parsed and would become null in staging."""
    if count := unreadable_values(raw).count():
        raise ChecksFailed(
            f"{count} dates or counts cannot be typed; the query unreadable_values lists them."
        )


def score_consistency_audit(matches: DataFrame) -> DataFrame:
    """Return one row per match and violated consistency rule. Comparisons with null are not violations."""

    def is_result_mismatch(result_col: str, goals_suffix: str) -> Column:
        home = f"home_{goals_suffix}"
        away = f"away_{goals_suffix}"
        expected = f"CASE WHEN {home} > {away} THEN 'H' WHEN {home} = {away} THEN 'D' WHEN {home} < {away} THEN 'A' END"
        return is_known_result(result_col) & F.expr(f"{result_col} != {expected}")

    def exceeds_total(subtotal: str, total: str) -> Column:
        return F.expr(
            f"home_{subtotal} > home_{total} OR away_{subtotal} > away_{total}"
        )

    rules = {
        "result": is_result_mismatch("result", "goals"),
        "result_ht": is_result_mismatch("result_ht", "goals_ht"),
        "half_time_goals": exceeds_total("goals_ht", "goals"),
        "shots_on_target": exceeds_total("shots_on_target", "shots"),
        "negative_count": F.least(*COUNT_COLUMNS) < 0,
    }
    violated_rule = F.explode(
        F.array(*[F.when(rule, name) for name, rule in rules.items()])
    ).alias("rule_name")
    rule_results = matches.select(
        "match_id", "division", "match_date", "home_team", "away_team", violated_rule
    )
    return rule_results.where("rule_name IS NOT NULL")


def season_completeness(matches: DataFrame) -> DataFrame:
    """Compare stored fixtures with the full home-and-away schedule for each division and season.

    Missing fixtures are derived from the team count, without generating the schedule.
    """
    pairings = (
        matches.where("home_team != away_team")
        .groupBy(*DIVISION_SEASON, "home_team", "away_team")
        .count()
    )
    # Assign each pairing's row count to the home team only, so a single pass counts both teams and fixtures.
    unpivoted = pairings.selectExpr(
        *DIVISION_SEASON,
        "stack(2, home_team, count, away_team, NULL) AS (team, stored)",
    )
    totals = unpivoted.groupBy(*DIVISION_SEASON).agg(
        F.countDistinct("team").alias("teams"),
        F.count("stored").alias("played"),
        F.sum("stored").alias("stored"),
    )
    return totals.selectExpr(
        *DIVISION_SEASON,
        "teams",
        "teams * (teams - 1) AS expected_fixtures",
        "played AS played_fixtures",
        "teams * (teams - 1) - played AS missing_fixtures",
        "stored - played AS surplus_rows",
    )


def duplicate_fixtures(matches: DataFrame) -> DataFrame:
    """Find home/away pairings duplicated within a season, e.g. after a date is changed or reformatted."""
    pairing_key = [*DIVISION_SEASON, "home_team", "away_team"]
    return (
        matches.dropna(subset=["division", "home_team", "away_team"])
        .groupBy(*pairing_key)
        .agg(
            F.count("*").alias("copies"),
            F.countDistinct("match_date").alias("distinct_dates"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            F.expr("NOT min(result) <=> max(result) AS results_differ"),
        )
        .where("copies > 1")
    )


def event_score_reconciliation(
    matches: DataFrame, event_documents: DataFrame
) -> DataFrame:
    """Reconcile each staged match document's score with its goal events, flagging missing documents or events."""
    team_totals = lookup_join(team_event_totals(event_documents), matches, ["match_id"])
    match_totals = team_totals.groupBy("match_id").agg(*home_away_aggregates())
    joined = matches.withColumn("documented", F.lit(True)).join(
        match_totals, "match_id", "full"
    )
    return joined.selectExpr(
        "match_id",
        "home_score",
        "away_score",
        "coalesce(event_count, 0) AS event_count",
        "coalesce(home_goals, 0) AS home_event_goals",
        "coalesce(away_goals, 0) AS away_event_goals",
        """CASE
            WHEN documented IS NULL THEN 'no_document'
            WHEN event_count IS NULL THEN 'no_events'
            WHEN home_score IS NULL OR away_score IS NULL OR home_team_id IS NULL OR away_team_id IS NULL
                THEN 'incomplete_document'
            WHEN home_score != home_goals OR away_score != away_goals THEN 'mismatch'
            ELSE 'ok'
        END AS status""",
    )


def unreadable_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw dates and counts that cannot be parsed and would fail a refresh."""
    return unreadable_values(read_table(spark, data_dir, "raw_matches"))


def score_consistency_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches with inconsistent scores or statistics."""
    return score_consistency_audit(stg_matches_query(spark, data_dir))


def season_completeness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected, stored and missing fixture counts per division and season."""
    return season_completeness(stg_matches_query(spark, data_dir))


def duplicate_fixtures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixtures duplicated within a season."""
    return duplicate_fixtures(stg_matches_query(spark, data_dir))


def event_score_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each match document's score with the goals in its stored events."""
    events = read_table(spark, data_dir, "raw_event_docs")
    return event_score_reconciliation(
        stg_match_documents_query(spark, data_dir), events
    )
