"""Expected threat (xT): the probability that possession in each pitch zone leads to a goal."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.documents import event_columns
from touchline.sources.tables import read_table

# The 120 x 80 pitch is divided into zones of size 10 x 10.
ZONE_SIZE = 10
ZONES_LONG, ZONES_WIDE = 12, 8
ZONES = ZONES_LONG * ZONES_WIDE

# Absorbing states for actions that do not end in a zone.
_GOAL, _LOST = ZONES, ZONES + 1


def zone_index(x: str, y: str) -> Column:
    """Return the zone index for a point. Out-of-bounds points are clamped to the nearest zone."""

    def bucketize(coordinate: str, num_zones: int) -> str:
        return f"int(least(greatest({coordinate} / {ZONE_SIZE}, 0), {num_zones - 1}))"

    return F.expr(
        f"{bucketize(x, ZONES_LONG)} * {ZONES_WIDE} + {bucketize(y, ZONES_WIDE)}"
    )


def expected_threat_grid(events: DataFrame) -> DataFrame:
    """Compute expected threat and counts of actions, goals and completed moves for every zone.

    Spark aggregates the events into a transition count matrix, which is at most 96 x 98 regardless of
    input size. The resulting Markov chain is solved exactly on the driver.
    """
    actions = events.where(
        "event_type IN ('Pass', 'Carry', 'Shot') AND x IS NOT NULL AND y IS NOT NULL"
    )
    end_state = (
        F.when(F.expr("event_type = 'Shot' AND outcome = 'Goal'"), _GOAL)
        .when(
            F.expr("outcome IS NULL AND end_x IS NOT NULL AND end_y IS NOT NULL"),
            zone_index("end_x", "end_y"),
        )
        .otherwise(_LOST)
    )
    transitions = (
        actions.groupBy(zone_index("x", "y").alias("start"), end_state.alias("end"))
        .count()
        .toArrow()
    )
    counts = np.zeros((ZONES, ZONES + 2), dtype=np.int64)
    counts[transitions["start"].to_numpy(), transitions["end"].to_numpy()] = (
        transitions["count"].to_numpy()
    )

    zone_x, zone_y = np.divmod(np.arange(ZONES, dtype=np.int32), ZONES_WIDE)
    grid = {
        "zone_x": zone_x,
        "zone_y": zone_y,
        "actions": counts.sum(axis=1),
        "goals": counts[:, _GOAL],
        "moves": counts[:, :ZONES].sum(axis=1),
        "threat": _compute_zone_threat(counts),
    }
    return events.sparkSession.createDataFrame(pa.table(grid))


def _compute_zone_threat(counts: np.ndarray) -> np.ndarray:
    transition_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    move_probs = transition_probs[:, :ZONES]
    goal_probs = transition_probs[:, _GOAL]
    # Exclude zones with no path to a goal: their threat is 0, and a closed set of them makes the system singular.
    can_reach_goal = goal_probs > 0
    for _ in range(ZONES):
        can_reach_goal |= move_probs @ can_reach_goal > 0
    active = np.flatnonzero(can_reach_goal)
    threat = np.zeros(ZONES)
    threat[active] = np.linalg.solve(
        np.eye(len(active)) - move_probs[np.ix_(active, active)], goal_probs[active]
    )
    return threat.clip(0, 1)


def expected_threat_grid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected threat for each pitch zone."""
    documents = read_table(spark, data_dir, "raw_event_docs")
    return expected_threat_grid(
        event_columns(documents, "event_type", "outcome", "x", "y", "end_x", "end_y")
    )
