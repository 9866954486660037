"""Compare the iterative ratings with simple reference implementations."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import run_definition
from tests.made_up import create_df, raw_match
from touchline.analytics import elo
from touchline.analytics.elo import elo_ratings
from touchline.analytics.passing import pass_centrality_query
from touchline.analytics.strength import (
    connected_team_groups_query,
    opponent_adjusted_ratings_query,
)
from touchline.analytics.threat import expected_threat_grid, expected_threat_grid_query
from touchline.models.staging import stg_matches, stg_matches_query


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.001")


def assert_close(result_df, expected: dict, key_length: int) -> None:
    rows = result_df.collect()
    assert len(rows) == len(expected) > 0
    assert {row[:key_length]: row[key_length:] for row in rows} == {
        key: pytest.approx(values, abs=1e-8) for key, values in expected.items()
    }


def reference_elo_ratings(matches: list) -> dict:
    sides_by_date = defaultdict(list)
    for match in matches:
        has_keys = None not in (
            match.division,
            match.match_date,
            match.home_team,
            match.away_team,
        )
        if (
            has_keys
            and match.home_team != match.away_team
            and match.result in ("H", "D", "A")
        ):
            score = {"H": 1, "D": 0.5, "A": 0}[match.result]
            home = (match.division, match.home_team)
            away = (match.division, match.away_team)
            sides_by_date[match.match_date] += [
                (home, away, score),
                (away, home, 1 - score),
            ]
    history = defaultdict(lambda: [1500])
    match_counts = Counter()
    for _, sides in sorted(sides_by_date.items()):
        residuals = defaultdict(list)
        for team, opponent, score in sides:
            residuals[team].append(
                score
                - 1 / (1 + 10 ** ((history[opponent][-1] - history[team][-1]) / 400))
            )
            match_counts[team] += 1
        for team, values in residuals.items():
            history[team].append(history[team][-1] + 20 * fmean(values))
    return {
        team: (match_counts[team], ratings[-1], max(ratings))
        for team, ratings in history.items()
    }


def test_elo(spark, folder):
    matches = stg_matches_query(spark, folder)
    assert_close(
        elo_ratings(matches), reference_elo_ratings(matches.collect()), key_length=2
    )


def test_elo_bounds_block_size_with_skewed_division_skewed_date_and_duplicates(
    spark, settings, monkeypatch
):
    def replay_with_size_check(games: pa.Table) -> pa.Table:
        if len(games) > 3 * 150:
            raise OverflowError("a task held too many rows")
        return original_replay(games)

    original_replay = elo._replay
    rng = random.Random(4)
    monkeypatch.setattr(elo, "_replay", replay_with_size_check)
    settings({"spark.touchline.blockRows": 150})
    days = [*rng.choices(range(1, 29), k=500), *[14] * 1000]
    teams = [*map(str, range(60)), *["Hub"] * 30]
    rows = [
        raw_match(f"{day}/2/2024", *rng.sample(teams, 2), ftr=rng.choice("HDA"))
        for day in days
    ]
    rows += rows[:1] * 800 + [
        row | {"div_raw": f"D{i % 20}"} for i, row in enumerate(rows)
    ]
    matches = stg_matches(create_df(spark, "raw_matches", rows))
    assert_close(
        elo_ratings(matches), reference_elo_ratings(matches.collect()), key_length=2
    )


def test_opponent_adjusted_ratings_with_seasons_split_into_blocks(
    spark, settings, awkward_dir
):
    settings({"spark.touchline.blockRows": 200})
    test_opponent_adjusted_ratings(spark, awkward_dir)


def test_opponent_adjusted_ratings(spark, folder):
    sides = [
        (
            (side["source_season"], side["team"]),
            (side["source_season"], side["opponent"]),
            side["points"],
        )
        for side in run_definition("team_sides", folder).to_pylist()
        if side["result"] in ("H", "D", "A")
        and len({side["team"], side["opponent"], None}) == 3
    ]
    team_index = {team: i for i, team in enumerate({team for team, _, _ in sides})}
    pair_counts = np.zeros((len(team_index), len(team_index)))
    points = np.zeros(len(team_index))
    for team, opponent, match_points in sides:
        pair_counts[team_index[team], team_index[opponent]] += 1
        points[team_index[team]] += match_points
    match_counts = pair_counts.sum(axis=1)
    opponent_weights = pair_counts / match_counts[:, None]
    rating = np.linalg.solve(
        2 * np.eye(len(team_index)) - opponent_weights, points / match_counts
    )
    expected = dict(
        zip(
            team_index,
            zip(match_counts, points / match_counts, opponent_weights @ rating, rating),
        )
    )
    assert_close(opponent_adjusted_ratings_query(spark, folder), expected, key_length=2)


def test_connected_team_groups(spark, folder):
    groups = []
    for match in stg_matches_query(spark, folder).collect():
        teams = {match.home_team, match.away_team} - {None}
        merged = teams.union(*[group for group in groups if group & teams])
        groups = [group for group in groups if not group & teams] + [merged]
    expected = sorted(
        (team, min(group), len(group)) for group in groups for team in group
    )
    assert (
        sorted(map(tuple, connected_team_groups_query(spark, folder).collect()))
        == expected
    )


def test_pass_centrality(spark, folder):
    edges = run_definition("pass_network", folder).to_pylist()
    expected = {}
    for team in {edge["team_id"] for edge in edges}:
        team_edges = [edge for edge in edges if edge["team_id"] == team]
        weights = {
            (edge["passer_id"], edge["recipient_id"]): edge["passes"]
            for edge in team_edges
        }
        players = sorted({player for pair in weights for player in pair})
        passes = np.array(
            [
                [weights.get((passer, recipient), 0) for recipient in players]
                for passer in players
            ]
        )
        transition = np.array(
            [
                (
                    row / row.sum()
                    if row.any()
                    else np.full(len(players), 1 / len(players))
                )
                for row in passes
            ]
        )
        rank = np.linalg.solve(
            np.eye(len(players)) - 0.85 * transition.T,
            np.full(len(players), 0.15 / len(players)),
        )
        expected |= {
            (team, p): values
            for p, values in zip(players, zip(passes.sum(1), passes.sum(0), rank))
        }
    assert_close(pass_centrality_query(spark, folder), expected, key_length=2)


def test_expected_threat(spark, folder):
    def get_zone(x: float, y: float) -> tuple[int, int]:
        return int(min(max(x // 10, 0), 11)), int(min(max(y // 10, 0), 7))

    actions = Counter()
    goals = Counter()
    moves = defaultdict(list)
    for event in run_definition("stg_events", folder).to_pylist():
        if event["event_type"] in ("Pass", "Carry", "Shot") and None not in (
            event["x"],
            event["y"],
        ):
            start = get_zone(event["x"], event["y"])
            actions[start] += 1
            goals[start] += event["event_type"] == "Shot" and event["outcome"] == "Goal"
            if event["outcome"] is None and None not in (
                event["end_x"],
                event["end_y"],
            ):
                moves[start].append(get_zone(event["end_x"], event["end_y"]))
    threat = dict.fromkeys(np.ndindex(12, 8), 0.0)
    for _ in range(1000):
        threat = {
            zone: (goals[zone] + sum(threat[end] for end in moves[zone]))
            / max(actions[zone], 1)
            for zone in threat
        }
    expected = {
        zone: (actions[zone], goals[zone], len(moves[zone]), value)
        for zone, value in threat.items()
    }
    assert_close(expected_threat_grid_query(spark, folder), expected, key_length=2)


def test_zones_in_closed_passing_cycle_have_zero_threat(spark):
    events = create_df(
        spark,
        "event_type string, outcome string, x double, y double, end_x double, end_y double",
        [
            ("Pass", None, 5, 5, 15, 5),
            ("Pass", None, 15, 5, 5, 5),
            ("Shot", "Goal", 1e300, -1, None, None),
        ],
    )
    grid = expected_threat_grid(events).where("actions > 0")
    assert {(row.zone_x, row.zone_y): row.threat for row in grid.collect()} == {
        (0, 0): 0,
        (1, 0): 0,
        (11, 0): 1,
    }
