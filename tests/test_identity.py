"""Tests for club entity resolution on synthetic leagues with known ground truth."""

import hashlib
import itertools

import pytest

from tests.made_up import create_df, raw_match
from touchline.models.staging import stg_matches
from touchline.quality.identity import (
    team_identity_resolution,
    team_identity_resolution_query,
)

NORTH_TEAMS = ["Ashford Town", "Ashford Down", "Birchwood Rovers", "Cedarville"]
WEST_TEAMS = [
    "Leeds United",
    "Stoke City",
    "Derby",
    "Wolverhampton Wanderers",
    "Manchester United",
    "Manchester City",
]
LEAGUES = {
    ("N1", "2324"): [*NORTH_TEAMS, "Elmstead"],
    ("N2", "2324"): ["Millers", "Firbank", "Gorsehill", "Hazelmere"],
    ("N1", "2425"): [*NORTH_TEAMS, "Millers"],
    ("N2", "2425"): ["Elmstead", "Firbank", "Gorsehill", "Hazelmere"],
    ("S1", "2324"): ["Millers", "Oakridge", "Pinefield", "Rowanton"],
    ("S1", "2425"): ["Millers", "Oakridge", "Pinefield", "Rowanton"],
    ("W1", "2324"): [*WEST_TEAMS, "Thornbury Rovers", "Larchmont", "Alder City"],
    ("W1", "2425"): [*WEST_TEAMS, "Thornbury Rov.", "Larchmont", "Aspen Celtic"],
    ("W1", "2526"): [*WEST_TEAMS, "Thornbury Rov.", "Larhcmont", "Aspen Celtic"],
}
NAME_VARIANTS = {
    ("N1", "2324"): [
        "BIRCHWOOD  ROVERS ",
        "Birchwood Rove.",
        "Cedarvile",
        "Cedraville",
        "Ashford Gown",
        "Birchwood",
    ],
    ("S1", "2425"): ["Milllers"],
    ("W1", "2324"): [
        "Leeds",
        "Stoke",
        "Derbby",
        "Wolverh.",
        "Man United",
        "Manchester Utd",
        "Manchester",
        "Luton",
        "",
    ],
    ("W1", "2425"): ["Thornbury"],
    ("CUP", "2425"): [
        "Millers",
        "Oakridge",
        "Pinefeld",
        "Rowanten",
        "Yewtree Amateurs",
    ],
}


@pytest.fixture(scope="module")
def entries(spark) -> dict:
    fixtures = [
        (key, *pair)
        for key, teams in LEAGUES.items()
        for pair in itertools.permutations(teams, 2)
    ]
    fixtures += [
        (key, name, None) for key, names in NAME_VARIANTS.items() for name in names
    ]
    rows = [
        raw_match("1/1/2024", *teams, div_raw=key[0], source_season=key[1])
        for key, *teams in fixtures
    ]
    return {
        row[:3]: row
        for row in team_identity_resolution(
            stg_matches(create_df(spark, "raw_matches", rows))
        ).collect()
    }


@pytest.mark.parametrize(
    ("entry", "club_name", "spelled"),
    [
        (("N1", "2324", "BIRCHWOOD  ROVERS "), "Birchwood Rovers", "case_or_spacing"),
        (("N1", "2324", "Birchwood Rove."), "Birchwood Rovers", "shortened"),
        (("N1", "2324", "Birchwood"), "Birchwood Rovers", "shortened"),
        (("N1", "2324", "Cedarvile"), "Cedarville", "mistyped"),
        (("N1", "2324", "Cedraville"), "Cedarville", "mistyped"),
        (("CUP", "2425", "Pinefeld"), "Pinefield", "mistyped"),
        (("CUP", "2425", "Oakridge"), "Oakridge", "exactly"),
        (("N1", "2324", "Ashford Down"), "Ashford Down", "exactly"),
        (("N1", "2324", "Ashford Gown"), "Ashford Gown", "unresolved"),
        (("CUP", "2425", "Rowanten"), "Rowanten", "exactly"),
        (("W1", "2324", "Leeds"), "Leeds United", "shortened"),
        (("W1", "2324", "Stoke"), "Stoke City", "shortened"),
        (("W1", "2324", "Derbby"), "Derby", "mistyped"),
        (("W1", "2324", "Wolverh."), "Wolverhampton Wanderers", "shortened"),
        (("W1", "2324", "Man United"), "Manchester United", "shortened"),
        (("W1", "2324", "Manchester Utd"), "Manchester United", "shortened"),
        (("W1", "2324", "Manchester"), "Manchester", "unresolved"),
        (("W1", "2324", "Luton"), "Luton", "unresolved"),
        (("W1", "2425", "Thornbury Rov."), "Thornbury Rovers", "shortened"),
        (("W1", "2425", "Thornbury"), "Thornbury Rovers", "shortened"),
        (("W1", "2526", "Larhcmont"), "Larchmont", "mistyped"),
        (("W1", "2425", "Aspen Celtic"), "Aspen Celtic", "exactly"),
    ],
)
def test_name_variant_is_resolved_only_when_unambiguous(
    entries, entry, club_name, spelled
):
    row = entries[entry]
    assert (row.club_name, row.spelled, row.name_use) == (club_name, spelled, "own")
    assert row.club_id == hashlib.md5(club_name.encode()).hexdigest()


def test_same_name_clubs_get_distinct_ids_stable_across_promotion(entries):
    north_ids = {
        entries[key].club_id
        for key in [("N2", "2324", "Millers"), ("N1", "2425", "Millers")]
    }
    south_ids = {
        row.club_id
        for row in entries.values()
        if row.division == "S1" and row.club_name == "Millers"
    }
    assert len(north_ids) == len(south_ids) == 1
    assert (
        len(north_ids | south_ids | {entries["CUP", "2425", "Millers"].club_id, None})
        == 4
    )
    assert entries["S1", "2425", "Milllers"].name_use == "shared"
    assert entries["CUP", "2425", "Millers"][5:] == ("Millers", "exactly", "ambiguous")


def test_returns_one_row_per_division_season_and_name(spark, awkward_dir):
    raw_df = spark.read.parquet(f"{awkward_dir}/raw_matches.parquet")
    names_df = raw_df.selectExpr(
        "div_raw", "source_season", "explode(array(hometeam, awayteam)) AS name"
    )
    expected = (
        names_df.dropna(subset="name").groupBy(*names_df.columns).count().collect()
    )
    resolved = [
        row[:4] for row in team_identity_resolution_query(spark, awkward_dir).collect()
    ]
    assert sorted(resolved, key=repr) == sorted(map(tuple, expected), key=repr)
