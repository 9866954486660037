"""Names, keys and schemas of the input tables and the published marts."""

# The headers kept from a result file, in stored order. All other columns in those files are betting odds.
KEPT_HEADERS = (
    "Div Date Time HomeTeam AwayTeam FTHG FTAG FTR HTHG HTAG HTR Referee HS AS HST AST HF AF HC AC HY AY HR AR"
).split()

_SQL_KEYWORDS = {"div", "date", "time", "as"}

# Raw column names are the lowercased headers, with a suffix where the name would be an SQL keyword.
CSV_COLUMNS = [
    name + "_raw" if name in _SQL_KEYWORDS else name
    for name in map(str.lower, KEPT_HEADERS)
]

FIXTURE_KEY = ["div_raw", "date_raw", "hometeam", "awayteam"]
FIXTURE_DETAILS = [name for name in CSV_COLUMNS if name not in FIXTURE_KEY]
EVENT_KEY = ["match_id", "event_id"]

# Sort columns that define the arrival order of fetched files.
ARRIVAL_ORDER = ["fetched_at", "fetch_id"]

_RESPONSE_SCHEMA = "fetched_at timestamp, http_status int, body string"
_CSV_STRING_SCHEMA = ", ".join(f"{name} string" for name in CSV_COLUMNS)

SCHEMAS = {
    "division_list": "entry_id bigint, division string",
    "season_list": "entry_id bigint, season string",
    "competition_list": "entry_id bigint, competition_id bigint, season_id bigint",
    "result_files": f"fetch_id bigint, division string, season string, {_RESPONSE_SCHEMA}",
    "match_files": f"fetch_id bigint, competition_id bigint, season_id bigint, {_RESPONSE_SCHEMA}",
    "event_files": f"fetch_id bigint, match_id bigint, {_RESPONSE_SCHEMA}",
    "raw_matches": f"{_CSV_STRING_SCHEMA}, source_season string, ingested_at timestamp",
    "raw_match_docs": (
        "match_id bigint, competition_id bigint, season_id bigint, match_json string, ingested_at timestamp"
    ),
    "raw_event_docs": "match_id bigint, event_id string, event_json string, ingested_at timestamp",
}

# The non-nullable columns of each raw table.
REQUIRED_COLUMNS = {
    "raw_matches": ["source_season", "ingested_at"],
    "raw_match_docs": [
        "match_id",
        "competition_id",
        "season_id",
        "match_json",
        "ingested_at",
    ],
    "raw_event_docs": ["match_id", "event_id", "event_json", "ingested_at"],
}

# The key column used to prune and update a raw table's partitions. Season is not part of the fixture key.
PARTITION_COLUMNS = {"raw_matches": "date_raw", "raw_event_docs": "match_id"}

MART_SCHEMAS = {
    "dim_teams": "team_id string, team_name string",
    "fct_matches": (
        "match_id string, division string, match_date date, source_season string, home_team_id string, "
        "away_team_id string, home_team string, away_team string, home_goals int, away_goals int, result string, "
        "home_shots int, away_shots int, home_shots_on_target int, away_shots_on_target int, "
        "home_corners int, away_corners int"
    ),
    "team_form": (
        "match_id string, match_date date, team string, opponent string, goals_for int, goals_against int, "
        "points int, goal_diff int, points_last_5 bigint, goal_diff_last_5 bigint"
    ),
    "home_away_splits": (
        "team string, venue string, matches_played bigint, wins bigint, draws bigint, losses bigint, "
        "goals_for bigint, goals_against bigint, points bigint, avg_points_per_match double"
    ),
}
