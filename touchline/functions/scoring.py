"""Scoring expressions from one team's perspective, for rows whose `venue` is 'home' or 'away'.

The winner is always derived from the result code, never from goals, because awarded matches have no score.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Home win, draw and away win.
RESULT_CODES = ("H", "D", "A")

WIN_POINTS = 3
DRAW_POINTS = 1


def is_known_result(column: str = "result") -> Column:
    return F.col(column).isin(*RESULT_CODES)


def own(metric: str) -> Column:
    """Select the team's own value from the `home_<metric>` and `away_<metric>` columns."""
    return F.expr(f"if(venue = 'home', home_{metric}, away_{metric})")


def opponent_value(metric: str) -> Column:
    """Select the opponent's value from the `home_<metric>` and `away_<metric>` columns."""
    return F.expr(f"if(venue = 'home', away_{metric}, home_{metric})")


def won(result_col: str = "result") -> Column:
    return F.expr(f"{result_col} <=> if(venue = 'home', 'H', 'A')")


def drew(result_col: str = "result") -> Column:
    return F.expr(f"{result_col} <=> 'D'")


def lost(result_col: str = "result") -> Column:
    return F.expr(f"{result_col} <=> if(venue = 'home', 'A', 'H')")


def match_points(result_col: str = "result") -> Column:
    """Return 3 points for a win, 1 for a draw, and 0 for a loss or an unknown result."""
    return (
        F.when(won(result_col), WIN_POINTS)
        .when(drew(result_col), DRAW_POINTS)
        .otherwise(0)
    )


def outcome_counts() -> list[Column]:
    """Return the `wins`, `draws` and `losses` aggregates. Unknown results are not counted."""
    return [
        F.count_if(won()).alias("wins"),
        F.count_if(drew()).alias("draws"),
        F.count_if(lost()).alias("losses"),
    ]


def goal_diff(scored: Column | str, conceded: Column | str) -> Column:
    """Return the goal difference, or null if either count is null or the result overflows 32 bits."""
    return F.try_subtract(scored, conceded)


def avg_points_per_match(points_col: str, matches_col: str) -> Column:
    """Return the mean rounded half up to two decimals, using integer arithmetic so that 201 / 200 gives 1.01."""
    return F.expr(
        f"((200 * {points_col} + {matches_col}) div (2 * {matches_col})) / 100"
    )
