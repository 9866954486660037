"""Test data builders. All names, scores and corrupted files are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import CSV_COLUMNS, KEPT_HEADERS, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Two seasons of a three-team league. The first has a byte-order mark, an odds column and a blank row;
# the second has a different column order, a duplicate fixture and an awarded match (a result with no score).
FIRST_SEASON_CSV = (
    "\N{BYTE ORDER MARK}Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,Odds\n"
    "E0,14/05/2023,Ash,Birch,2,0,H,1.5\n"
    "E0,21/05/2023,Cedar,Ash,1,1,D,2.5\n"
    "E0,28/05/2023,Ash,Cedar,0,1,A,1.8\n"
    ",,,,,,,\n"
)
SECOND_SEASON_CSV = (
    "Div,Date,Time,HomeTeam,AwayTeam,FTR,FTHG,FTAG\r\n"
    "E0,12/08/2023,15:00,Birch,Ash,A,0,3\r\n"
    "E0,19/08/2023,15:00,Ash,Birch,D,1,1\r\n"
    "E0,19/08/2023,15:00,Ash,Birch,H,9,0\r\n"
    "E0,02/09/2023,15:00,Cedar,Ash,H,2,1\r\n"
    "E0,16/09/2023,15:00,Birch,Cedar,H,,\r\n"
)

_EDGE_CASE_KEYS = {
    "": {"": True},
    "a`b": 1.5,
    "x: OBJECT<y>": {"ARRAY": [[{"z": None}], []], "9": 1e300},
}


def march_timestamp(day: float) -> datetime:
    """Return the UTC timestamp for a day of March 2026. The fractional part sets the time of day."""
    return datetime(2026, 2, 28, tzinfo=UTC) + timedelta(days=day)


def results_csv(*lines: str) -> str:
    return "\n".join(["Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR", *lines])


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts (which may omit columns). `schema` is a DDL string or table name."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    records = [
        row if isinstance(row, dict) else dict(zip((name for name, _ in fields), row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_table(path: Path, schema: str, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def result_files(spark: SparkSession, *bodies: str, day: float = 5) -> DataFrame:
    """Build a `result_files` DataFrame with one HTTP 200 response per body, all fetched on `day`."""
    rows = [
        (int(day * 100) + i, "E0", "2324", march_timestamp(day), 200, body)
        for i, body in enumerate(bodies)
    ]
    return create_df(spark, "result_files", rows)


def raw_match(
    date: str | None,
    home: str | None,
    away: str | None,
    score: str = "1-0",
    **overrides,
) -> dict:
    home_goals, away_goals = score.split("-")
    result = (
        "D"
        if home_goals == away_goals
        else "H" if int(home_goals) > int(away_goals) else "A"
    )
    fixture = {"div_raw": "E0", "date_raw": date, "hometeam": home, "awayteam": away}
    outcome = {"fthg": home_goals, "ftag": away_goals, "ftr": result}
    return (
        fixture
        | outcome
        | {"source_season": "2324", "ingested_at": march_timestamp(2)}
        | overrides
    )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    fixtures = [_random_fixture(rng) for _ in range(500)]
    raw_matches = [_random_raw_match(rng, fixture) for fixture in fixtures[:400]]
    match_ids = [2**53 + i for i in range(1, 25)]
    tables = {
        "division_list": list(enumerate(["E0", "e0", "E0", "A/B ", ""])),
        "season_list": list(enumerate(["2425", "2526", "2526"])),
        "competition_list": [(0, 1, 1), (1, 1, 1), (2, -(2**40), 2)],
        "raw_matches": raw_matches + raw_matches[:20] + raw_matches[:1] * 60,
        "result_files": [
            (
                fetch_id,
                rng.choice(["E0", "E1"]),
                "2526",
                *_random_response(rng, _random_csv_file(rng, fixtures[370:])),
            )
            for fetch_id in range(30)
        ],
        "raw_match_docs": [
            (
                match_id,
                match_id % 2,
                1,
                _random_payload(rng, _random_match(rng, match_id)),
                march_timestamp(1),
            )
            for match_id in match_ids[2:14]
        ],
        "raw_event_docs": [
            (
                match_id,
                f"e{i}",
                _random_payload(rng, _random_event(rng, i)),
                march_timestamp(rng.choice([-400, -300, 1])),
            )
            for match_id in match_ids[:10]
            for i in range(300 if match_id == match_ids[3] else 50)
        ],
        "match_files": [
            (
                fetch_id,
                fetch_id % 3,
                1,
                *_random_response(
                    rng,
                    _random_json_array(
                        rng, [_random_match(rng, m) for m in listed_ids]
                    ),
                ),
            )
            for fetch_id, listed_ids in enumerate(
                rng.choices(match_ids[:-2], k=6) for _ in range(30)
            )
        ]
        + [(99, 9, 9, march_timestamp(5), 404, None)],
        "event_files": [
            (
                fetch_id,
                rng.choice(match_ids),
                *_random_response(
                    rng, _random_json_array(rng, [_random_event(rng, n) for n in ids])
                ),
            )
            for fetch_id, ids in enumerate(
                rng.choices(range(40, 60), k=8) for _ in range(90)
            )
        ],
    }
    tables["raw_event_docs"] += [
        (
            match_id,
            f"t{i}",
            _random_payload(rng, _random_lineup_event(rng, i)),
            march_timestamp(1),
        )
        for match_id in match_ids[2:8]
        for i in range(0, 50, 4)
    ]
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)


def _maybe_edge_case(rng: random.Random, default, edge_cases: list, rate: float = 0.12):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _random_fixture(rng: random.Random) -> dict:
    teams = ["Ash"] * 6 + [
        "ash",
        "Ash\N{NO-BREAK SPACE}",
        "A",
        "AB",
        "BC",
        "C",
        "",
        'Elm, "B"',
        "Two\nLines",
    ]
    teams += [
        "\N{LATIN CAPITAL LETTER O WITH STROKE}re",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{GOAT}",
    ]
    edge_case_counts = [
        "",
        " ",
        " 3 ",
        "03",
        "+3",
        "-1",
        "1.0",
        "n/a",
        "\t2",
        "2\n",
        "99999999999",
        "+",
        "1 2",
    ]
    edge_case_dates = [
        "",
        "31/02/2025",
        "05/08/25",
        "2025-08-05",
        " 5/8/2025",
        "5/8/2025\n",
        "01/01/0000",
        "29/02/2024",
    ]
    day = rng.randint(1, 12)
    month = rng.choice([8, 9, 12])
    return {
        name: _maybe_edge_case(rng, str(rng.randint(0, 4)), edge_case_counts, 0.05)
        for name in CSV_COLUMNS
    } | {
        "div_raw": _maybe_edge_case(rng, rng.choice(["E0", "E1"]), ["", " ", "e0"]),
        "date_raw": _maybe_edge_case(
            rng,
            rng.choice([f"{day}/{month}/2025", f"{day:02}/{month:02}/2025"]),
            edge_case_dates,
        ),
        "hometeam": rng.choice(teams),
        "awayteam": _maybe_edge_case(
            rng, rng.choice(teams), [f"Guest {rng.randint(1, 30)}"]
        ),
        "ftr": _maybe_edge_case(rng, rng.choice("HHDA"), ["", "X", "h", "H "]),
        "htr": _maybe_edge_case(rng, rng.choice("HDA"), ["", "d"]),
        "referee": rng.choice(["", " ", "R One", "R Two", "long " * 900]),
    }


def _random_raw_match(rng: random.Random, fixture: dict) -> dict:
    record = {
        name: _maybe_edge_case(rng, value, [None], 0.03)
        for name, value in fixture.items()
    }
    ingested_at = march_timestamp(
        rng.choice([-300, -200.5, -192.5, -184.4, -85.01, -5, 2.6])
    )
    return record | {
        "source_season": rng.choice(["2425", "2526"]),
        "ingested_at": ingested_at,
    }


def _random_response(rng: random.Random, body: str) -> tuple:
    status = _maybe_edge_case(rng, 200, [None, 206, 404, 503])
    return (
        march_timestamp(rng.choice([5, 9, 12, 16])),
        status,
        _maybe_edge_case(rng, body, [None, "", "<html>\n</html>"]),
    )


def _random_csv_file(rng: random.Random, fixtures: list[dict]) -> str:
    headers = [
        *KEPT_HEADERS[:5],
        *rng.sample([*KEPT_HEADERS[5:], "FTHG", "ftr", "", "", "Odds, home"], 18),
    ]
    rng.shuffle(headers)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(
        [_maybe_edge_case(rng, header, [header.upper()], 0.02) for header in headers]
    )
    for fixture in rng.choices(fixtures, k=40):
        record = dict(zip(KEPT_HEADERS, fixture.values())) | _maybe_edge_case(
            rng, {}, [{"FTAG": "7"}, {"FTR": ""}], 0.3
        )
        row = [record.get(header, "1.5") for header in headers]
        writer.writerow(
            _maybe_edge_case(rng, row, [row[:7], row + ["surplus"], [], [""] * 9])
        )
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()


def _random_match(rng: random.Random, match_id: int) -> dict:
    return {
        "match_id": match_id,
        "match_date": _maybe_edge_case(
            rng, f"2025-09-0{rng.randint(1, 4)}", ["", "2025-02-30", "2025-9-1"], 0.3
        ),
        "match_week": rng.randint(1, 9),
        "home_team": {"id": 2**53 + 1, "name": " Ash "},
        "away_team": {"id": 2**53 + rng.randint(1, 3), "name": "Birch"},
        "home_score": rng.randint(0, 1),
        "away_score": rng.randint(0, 1),
        "referee": {"name": "R One"},
    }


def _random_event(rng: random.Random, event_number: int) -> dict:
    def random_location() -> list:
        return [rng.randint(-10, 260) / 2, rng.randint(20, 50)]

    def random_entity(num_ids: int) -> dict:
        return {"id": 2**53 + rng.randint(1, num_ids), "name": "Some \N{GOAT} One"}

    return {
        "id": f"e{event_number}",
        "index": event_number // 2,
        "period": 1,
        "minute": event_number // 9,
        "second": rng.randint(0, 59),
        "type": {
            "name": rng.choice(
                ["Pass", "Pass", "Pass", "Carry", "Shot", "Shot", "shot", "Half End"]
            )
        },
        "possession": event_number // 6,
        "possession_team": random_entity(2),
        "team": random_entity(3),
        "player": random_entity(6),
        "location": random_location(),
        "pass": {"end_location": random_location(), "recipient": random_entity(7)}
        | _maybe_edge_case(rng, {}, [{"outcome": {"name": "Out"}}]),
        "carry": {"end_location": random_location()},
        "shot": {
            "xg": round(rng.random(), 4),
            "outcome": {"name": rng.choice(["Goal", "Saved", "Wide", "goal"])},
            "key_pass_id": f"e{event_number - rng.randint(0, 3)}",
        },
    } | _maybe_edge_case(
        rng,
        {},
        [
            {"type.name": "dotted"},
            {"Type": {"a": {"b": {"c": [{"d": 1}]}}}},
            _EDGE_CASE_KEYS,
        ],
    )


def _random_lineup_event(rng: random.Random, event_number: int) -> dict:
    malformed_players = [None, 4, {}, {"id": "5"}, {"id": 2.5}, [{"id": 6}]]
    players = [
        _maybe_edge_case(rng, {"id": 2**53 + rng.randint(1, 6)}, malformed_players)
        for _ in range(4)
    ]
    return _random_event(rng, event_number) | {
        "type": {"name": rng.choice(["Lineup", "Substitution", "Substitution"])},
        "tactics": {"lineup": players[1:]},
        "substitution": {"replacement": players[0]},
    }


def _random_payload(rng: random.Random, document: dict) -> str:
    def corrupt(value):
        if isinstance(value, dict):
            value = {
                key: corrupt(member)
                for key, member in value.items()
                if rng.random() > 0.015
            }
        return _maybe_edge_case(
            rng, value, [None, "7", 2.5, True, [], [3], {}, 2**70], 0.025
        )

    text = json.dumps(corrupt(document), indent=rng.choice([None, 1]))
    with_duplicate_keys = (
        '{"index": 999, "home_score": 9, "type": {"name": "Shot"}, ' + text[1:]
    )
    return _maybe_edge_case(
        rng,
        text,
        [
            text[:-3],
            text + " x",
            with_duplicate_keys,
            text.replace("Shot", "Sh\\u006ft"),
        ],
    )


def _random_json_array(rng: random.Random, elements: list[dict]) -> str:
    bad_element = rng.choice(
        [
            None,
            3,
            {},
            {"id": 1, "match_id": "1"},
            {"id": None, "match_id": 1.5},
            '{"id":"a"}',
        ]
    )
    text = json.dumps(elements, indent=rng.choice([None, 2]))
    with_bad_element = json.dumps([*elements[:2], bad_element, bad_element])
    return _maybe_edge_case(
        rng,
        text,
        [
            "[]",
            "null",
            json.dumps(elements[0]),
            text[:-9],
            text + "]",
            with_bad_element,
        ],
        0.4,
    )
