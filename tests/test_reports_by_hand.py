"""Test reports on small synthetic inputs against hand-computed values, covering ties, nulls and same-day matches."""

import json
from datetime import date

import pytest

from tests.made_up import march_timestamp, results_csv, write_table
from touchline.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, order_by: str, **tables: list) -> list[tuple]:
        for table, rows in tables.items():
            write_table(tmp_path / f"{table}.parquet", table, rows)
        result_df = QUERIES[name](spark, str(tmp_path)).orderBy(*order_by.split())
        return [tuple(row.values()) for row in result_df.toArrow().to_pylist()]

    return run_report


def make_event(
    match_id: int,
    event_id: str,
    kind: str,
    team: int | None = None,
    player: int | None = None,
    **extra_fields,
) -> tuple:
    payload = {
        "type": {"name": kind},
        "team": {"id": team},
        "player": {"id": player},
    } | extra_fields
    return match_id, event_id, json.dumps(payload), march_timestamp(1)


def shot(xg: float | None, outcome: str = "Saved", key_pass: str | None = None) -> dict:
    return {"xg": xg, "outcome": {"name": outcome}, "key_pass_id": key_pass}


def document(
    match_id: int,
    match_date: str = "",
    home: int = 1,
    away: int | None = 2,
    score: tuple = (None, None),
) -> tuple:
    sides = {
        "home_team": {"id": home},
        "away_team": {"id": away},
        "home_score": score[0],
        "away_score": score[1],
    }
    return (
        match_id,
        7,
        8,
        json.dumps({"match_date": match_date} | sides),
        march_timestamp(1),
    )


def test_snapshot_changes(report):
    unchanged = "E0,1/9/2023,Ash,Birch,1,0,H"
    withdrawn = "E0,2/9/2023,Elm,Fir,0,0,D"
    corrected = "E0,3/9/2023,Oak,Yew,{},0,H"
    files = [
        (
            9,
            "E0",
            "2324",
            march_timestamp(5),
            200,
            results_csv(unchanged, withdrawn, corrected.format(1)),
        ),
        (2, "E0", "2324", march_timestamp(6), 200, results_csv()),
        (3, "E0", "2324", march_timestamp(7), 503, results_csv(unchanged)),
        (
            4,
            "E0",
            "2324",
            march_timestamp(9),
            200,
            results_csv(
                unchanged, unchanged.replace("1,0", "7,0"), corrected.format(2)
            ),
        ),
        (
            5,
            "E0",
            "2324",
            march_timestamp(9),
            200,
            results_csv(withdrawn, corrected.format(2), unchanged),
        ),
        (6, "E0", "2425", march_timestamp(12), 200, results_csv(unchanged)),
    ]
    assert report("snapshot_changes", "fetch_id date_raw", result_files=files) == [
        (4, 9, "E0", "2/9/2023", "Elm", "Fir", "withdrawn"),
        (4, 9, "E0", "3/9/2023", "Oak", "Yew", "changed"),
        (5, 4, "E0", "2/9/2023", "Elm", "Fir", "added"),
    ]


def test_player_season_stats(report):
    events = [
        make_event(1, "p", "Pass", player=10),
        make_event(1, "q", "Pass", player=10, **{"pass": {"outcome": {"name": "Out"}}}),
        make_event(1, "s", "Shot", player=11, shot=shot(0.5, "Goal", "p")),
        make_event(1, "t", "Shot", shot=shot(0.25, key_pass="p")),
        make_event(2, "p", "Carry", player=10),
        make_event(2, "s", "Shot", player=11, shot=shot(None, "Goal", "p")),
        make_event(3, "s", "Shot", player=11, shot=shot(0.75, "Goal")),
    ]
    documents = [document(1), document(2)]
    assert report(
        "player_season_stats",
        "player_id",
        raw_match_docs=documents,
        raw_event_docs=events,
    ) == [
        (7, 8, 10, 2, 2, 1, 0, 0, 0, 1, 0.75),
        (7, 8, 11, 2, 0, 0, 2, 2, 0.5, 0, 0),
    ]


def test_possession_chains(report):
    possession_1, possession_2 = (
        {"possession": i, "possession_team": {"id": i}} for i in (1, 2)
    )
    events = [
        make_event(
            1,
            "b",
            "Pass",
            1,
            index=1,
            minute=1,
            second=50,
            location=[30, 0],
            **possession_1,
        ),
        make_event(
            1,
            "B",
            "Pass",
            1,
            index=1,
            minute=1,
            second=55,
            location=[20, 0],
            **possession_1,
        ),
        make_event(
            1,
            "c",
            "Shot",
            2,
            index=2,
            minute=2,
            second=5,
            location=[5, 0],
            shot=shot(0.5, "Goal"),
            **possession_1,
        ),
        make_event(
            1,
            "a",
            "Shot",
            1,
            minute=9,
            location=[110, 0],
            shot=shot(0.25),
            **possession_1,
        ),
        make_event(1, "d", "Shot", 2, shot=shot(None, "Goal"), **possession_2),
        make_event(1, "e", "Pass", 2, possession=2),
    ]
    assert report("possession_chains", "possession", raw_event_docs=events) == [
        (1, 1, 1, 4, 15, 2, 1, 0.25, False, 20, 110),
        (1, 2, 2, 1, None, 0, 1, 0, True, None, None),
    ]


def test_xg_differential(report):
    documents = [document(1, "2025-09-06", score=(1, 3)), document(2, score=(1, None))]
    documents += [document(3, away=None), document(4)]
    shots = [(1, 0.1), (1, 0.2), (1, None), (2, 0.1234567), (3, 0.9), (None, 0.9)]
    events = [
        make_event(1, str(i), "Shot", team, shot=shot(xg))
        for i, (team, xg) in enumerate(shots)
    ]
    events += [make_event(2, "a", "Pass", 1), make_event(3, "a", "Pass", 1)]
    assert report(
        "xg_differential",
        "match_id team_id",
        raw_match_docs=documents,
        raw_event_docs=events,
    ) == [
        (1, "home", date(2025, 9, 6), 1, 2, 3, 0.3, 0.123457, 0.176543, -2),
        (1, "away", date(2025, 9, 6), 2, 1, 1, 0.123457, 0.3, -0.176543, 2),
        (2, "home", None, 1, 2, 0, 0, 0, 0, None),
        (2, "away", None, 2, 1, 0, 0, 0, 0, None),
    ]


def test_xg_form(report):
    # Match n has n / 8 expected goals. Matches 3 and 4 share a date; match 1 has no date and sorts last.
    dates = {
        2: "2025-09-01",
        3: "2025-09-02",
        4: "2025-09-02",
        5: "2025-09-03",
        6: "2025-09-04",
        1: "",
    }
    documents = [
        document(match_id, day, score=(None if match_id == 2 else match_id, 0))
        for match_id, day in dates.items()
    ]
    events = [
        make_event(match_id, "a", "Shot", 1, shot=shot(match_id / 8))
        for match_id in dates
    ]
    rows = report(
        "xg_form", "match_id", raw_match_docs=documents, raw_event_docs=events
    )
    assert [row[4:] for row in rows if row[1] == "home"] == [
        (5, 19 / 8, 19),
        (1, 2 / 8, None),
        (2, 5 / 8, 3),
        (3, 9 / 8, 7),
        (4, 14 / 8, 12),
        (5, 20 / 8, 18),
    ]


def test_failing_sources(report):
    results = [
        (1, "E0", "2324", march_timestamp(1), 503, None),
        (2, "E0", "2324", march_timestamp(5), 200, results_csv()),
        (3, "E0", "2324", march_timestamp(5), None, None),
        (4, "E0", "2324", march_timestamp(9), 200, "<html>"),
    ]
    recovered = [
        (1, 7, 8, march_timestamp(5), 404, None),
        (2, 7, 8, march_timestamp(9), 200, "[]"),
    ]
    never_usable = [(1, 6, march_timestamp(5), 200, "{}")]
    assert report(
        "failing_sources",
        "feed",
        result_files=results,
        match_files=recovered,
        event_files=never_usable,
    ) == [
        ("events", "events/6.json", "not_array", 1, march_timestamp(5), None),
        (
            "results",
            "2324/E0.csv",
            "no_div_header",
            2,
            march_timestamp(5),
            march_timestamp(5),
        ),
    ]


def test_incomplete_matches(report):
    def make_half_end(match_id: int, event_id: str, period: int, index: int) -> tuple:
        return make_event(
            match_id,
            event_id,
            "Half End",
            period=period,
            index=index,
            minute=45 * period,
        )

    complete_with_tied_index = [
        make_half_end(1, "a", 1, 1),
        make_half_end(1, "b", 2, 1),
    ]
    duplicate_period = [make_half_end(2, "a", 1, 1), make_half_end(2, "b", 1, 2)]
    index_gap = [make_half_end(3, "a", 1, 1), make_half_end(3, "b", 2, 5)]
    events = [
        *complete_with_tied_index,
        *duplicate_period,
        *index_gap,
        make_event(4, "a", "Pass"),
    ]
    assert report("incomplete_matches", "match_id", raw_event_docs=events) == [
        (2, 2, 45, 1, 0, "events/2.json"),
        (3, 2, 90, 2, 3, "events/3.json"),
        (4, 1, None, 0, 0, "events/4.json"),
    ]


def test_player_minutes(report):
    def make_substitution(
        event_id: str, index: int, minute: int, player_off: int, player_on: int
    ) -> tuple:
        fields = {
            "index": index,
            "minute": minute,
            "substitution": {"replacement": {"id": player_on}},
        }
        return make_event(1, event_id, "Substitution", 1, player_off, **fields)

    events = [
        make_event(
            1,
            "a",
            "Lineup",
            1,
            index=1,
            minute=0,
            tactics={"lineup": [{"id": 10}, {"id": 11}, {"id": "12"}, 13]},
        ),
        make_event(
            1,
            "b",
            "Lineup",
            2,
            index=1,
            minute=95,
            tactics={"lineup": [{"id": 10}, {"id": 10}]},
        ),
        make_event(
            1, "c", "Lineup", None, index=1, minute=0, tactics={"lineup": [{"id": 30}]}
        ),
        make_event(1, "D", "Shot", 1, index=5, minute=60, shot=shot(0.5, "Goal")),
        make_substitution("d", 5, 60, player_off=10, player_on=12),
        make_event(1, "e", "Shot", 2, index=5, minute=60, shot=shot(0.25)),
        make_event(1, "f", "Shot", None, index=6, minute=61, shot=shot(1.0, "Goal")),
        make_event(1, "g", "Shot", 1, index=6, shot=shot(1.0, "Goal")),
        make_substitution("h", 7, 70, player_off=12, player_on=10),
        make_event(1, "i", "Shot", 2, index=8, minute=90, shot=shot(None, "Goal")),
    ]
    assert report("player_minutes", "team_id player_id", raw_event_docs=events) == [
        (1, 1, 10, True, 0, 60, 60, 1, 0, 0.5, 0.0),
        (1, 1, 11, True, 0, 90, 90, 1, 1, 0.5, 0.25),
        (1, 1, 12, False, 60, 70, 10, 0, 0, 0.0, 0.25),
        (1, 2, 10, True, 95, 90, 0, 1, 1, 0.25, 0.5),
    ]
