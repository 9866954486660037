"""Resolve team names to one identity per club, since the results feed has names but no ids.

Entity resolution relies on league structure: a club is a regular member of one league division per season, and
plays about as often as the other members. So a spelling that is never a member but matches exactly one that is
must be a typo or an abbreviation; a membership that ends as a similarly spelled one begins is the same club; and a
spelling with two memberships in the same season belongs to more than one club.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.text import fold_name
from touchline.models.staging import (
    DIVISION_SEASON,
    named_team_sides,
    stg_matches_query,
)
from touchline.operators.graph import connected_components
from touchline.operators.keyed import lookup_join
from touchline.quality.names import preferred_name
from touchline.session import materialize, run_concurrently

_ENTRY_KEY = [*DIVISION_SEASON, "spelling"]

_DELETION_HASHES = "transform(split(spelling, ''), (letter, i) -> xxhash64(overlay(spelling, '', i + 1, 1)))"
_DOTTED_PREFIX_HASHES = "transform(split(spelling, ''), (letter, i) -> xxhash64(left(spelling, i + 1) || '.'))"
_INITIALS = "transform(split(spelling, ' '), word -> left(word, 1))"
# Similar spellings share at least one blocking key, so only pairs with a common key are compared. The keys are
# hashed to keep the array small for long names.
_BLOCKING_KEYS = f"""array_distinct(
    array_append({_DELETION_HASHES}, xxhash64(spelling))
    || transform({_INITIALS}, (initial, i) -> xxhash64(slice({_INITIALS}, 1, i + 1)))
)"""


def team_identity_resolution(matches: DataFrame) -> DataFrame:
    """Map each team name, per division and season, to its club. Join the result to matches on those three columns.

    `spelled` describes how the name relates to `club_name`: 'exactly', 'case_or_spacing', 'shortened' or 'mistyped'.
    It is 'unresolved', and the name is treated as a separate club, if it is not a regular member of its league or
    matches several clubs. `name_use` is 'own' if one club has that name, 'shared' if several do and this is one of
    them, and 'ambiguous' if the club cannot be determined, as in a cup; such an entry gets a separate id.
    A club with a unique name keeps that name's `dim_teams` key as its id.
    """
    names = named_team_sides(matches).groupBy(
        *DIVISION_SEASON, F.col("team").alias("team_name")
    )
    names = materialize(
        names.agg(F.count("*").alias("appearances")).withColumn(
            "spelling", fold_name("team_name")
        )
    )
    entries = materialize(
        _with_league_membership(
            names.groupBy(*_ENTRY_KEY).agg(F.sum("appearances").alias("appearances"))
        )
    )
    memberships = entries.where("seated").select(*_ENTRY_KEY)
    concurrent_memberships = (
        memberships.groupBy("spelling", "source_season").count().where("count > 1")
    )
    shared_names = materialize(concurrent_memberships.select("spelling").distinct())
    corrections, canonical_spellings, club_origins = run_concurrently(
        matches.sparkSession,
        lambda: materialize(_find_spelling_corrections(entries, memberships)),
        lambda: materialize(
            _find_canonical_spellings(
                lookup_join(memberships, shared_names, ["spelling"], "left_anti")
            )
        ),
        lambda: _disambiguate_shared_names(memberships, shared_names),
    )

    corrected = lookup_join(names, corrections, _ENTRY_KEY).withColumns(
        {"written": F.col("spelling"), "spelling": F.coalesce("meant", "spelling")}
    )
    canonicalized = lookup_join(
        corrected, canonical_spellings, ["spelling"]
    ).withColumn("spelling", F.coalesce("usual", "spelling"))
    club_names = names.groupBy("spelling", "team_name").agg(
        F.sum("appearances").alias("appearances")
    )
    club_names = club_names.groupBy("spelling").agg(preferred_name().alias("club_name"))
    clubs = lookup_join(
        club_names, shared_names.withColumn("shared", F.lit(True)), ["spelling"]
    )
    resolved = lookup_join(
        lookup_join(canonicalized, clubs, ["spelling"]), club_origins, _ENTRY_KEY
    )
    fallback_origin = f"to_json(array({', '.join(DIVISION_SEASON)}))"
    return resolved.selectExpr(
        *DIVISION_SEASON,
        "team_name",
        "appearances",
        f"md5(if(shared, concat(club_name, ' ', coalesce(origin, {fallback_origin})), club_name)) AS club_id",
        "club_name",
        f"""CASE
            WHEN unresolved THEN 'unresolved'
            WHEN written = spelling THEN if(team_name = club_name, 'exactly', 'case_or_spacing')
            WHEN {_is_abbreviation_sql("written", "spelling")} THEN 'shortened'
            ELSE 'mistyped'
        END AS spelled""",
        "CASE WHEN shared IS NULL THEN 'own' WHEN origin IS NULL THEN 'ambiguous' ELSE 'shared' END AS name_use",
    )


def _is_abbreviation_sql(short_col: str, full_col: str) -> str:
    """Build a SQL predicate for whether `short_col` is `full_col` with words abbreviated or trailing words omitted.

    An abbreviated word keeps the initial of the full word and some of its other letters in order, as in 'man utd.'.
    A single missing letter without a dot counts as a typo instead.
    """
    is_subsequence = """aggregate(split(rtrim('.', word), ''), 0, (at, letter) -> nullif(
        if(at IS NULL, 0, locate(letter, whole, at + 1)), 0)) IS NOT NULL"""
    is_word_match = (
        f"word IS NULL OR left(word, 1) <=> left(whole, 1) AND {is_subsequence}"
    )
    word_matches = f"zip_with(split({short_col}, ' '), split({full_col}, ' '), (word, whole) -> {is_word_match})"
    is_shorter = f"len(replace({short_col}, '.')) + if(contains({short_col}, '.'), 0, 1) < len({full_col})"
    return f"({is_shorter} AND array_min({word_matches}))"


def _is_single_edit_sql(left_col: str, right_col: str) -> str:
    """Build a SQL predicate for whether one character was deleted, inserted, substituted or moved."""
    is_anagram = (
        f"sort_array(split({left_col}, '')) = sort_array(split({right_col}, ''))"
    )
    return f"(levenshtein({left_col}, {right_col}, 2) = if({is_anagram}, 2, 1))"


def _with_league_membership(entries: DataFrame) -> DataFrame:
    """Flag entries as `in_league` (the median team plays a sizeable share of the teams) and `seated` (regular member)."""
    season_stats = entries.groupBy(*DIVISION_SEASON).agg(
        F.count("*").alias("field"), F.median("appearances").alias("typical")
    )
    leagues = (
        season_stats.where("typical >= 3 AND 4 * typical >= field")
        .select("division")
        .distinct()
    )
    return lookup_join(
        entries,
        lookup_join(season_stats, leagues, ["division"], "left_semi"),
        DIVISION_SEASON,
    ).selectExpr(
        *_ENTRY_KEY,
        "typical IS NOT NULL AS in_league",
        "(appearances >= 2 AND 3 * appearances >= typical) IS TRUE AS seated",
    )


def _find_spelling_corrections(entries: DataFrame, memberships: DataFrame) -> DataFrame:
    """Map entries whose spelling has no membership to a unique member spelling (`meant`), or flag them `unresolved`.

    Within a division and season, any single edit or abbreviation matches. Outside it, as in a cup, similar names are
    usually different clubs, so only a deleted character or a dotted prefix matches. A key in that global search may
    have many spellings, so it is reduced to its min and max before the join; if those differ, it is ambiguous.
    """
    member_spellings = memberships.select("spelling").distinct()
    unmatched = materialize(
        lookup_join(
            entries.where("spelling != ''"), member_spellings, ["spelling"], "left_anti"
        )
    )
    local_members = lookup_join(
        memberships,
        unmatched.select(*DIVISION_SEASON).distinct(),
        DIVISION_SEASON,
        "left_semi",
    )
    local_candidates = _find_candidate_pairs(
        unmatched.select(*_ENTRY_KEY), local_members, DIVISION_SEASON
    )
    local_candidates = local_candidates.where(
        f"{_is_single_edit_sql('spelling', 'other')} OR {_is_abbreviation_sql('spelling', 'other')}"
    )

    probes = unmatched.withColumn("key", F.xxhash64("spelling"))
    variant_keys = member_spellings.selectExpr(
        "spelling", f"explode({_DELETION_HASHES} || {_DOTTED_PREFIX_HASHES}) AS key"
    )
    spellings_by_key = lookup_join(
        variant_keys, probes.select("key").distinct(), ["key"], "left_semi"
    ).groupBy("key")
    global_candidates = lookup_join(
        probes,
        spellings_by_key.agg(F.expr("array(min(spelling), max(spelling)) AS owners")),
        ["key"],
        "inner",
    )

    candidates = local_candidates.selectExpr(
        *_ENTRY_KEY, "other", "false AS elsewhere"
    ).union(global_candidates.selectExpr(*_ENTRY_KEY, "explode(owners)", "true"))
    unique_candidate = F.expr("if(min(other) = max(other), min(other), NULL) AS meant")
    candidates_by_scope = candidates.groupBy(*_ENTRY_KEY, "elsewhere").agg(
        unique_candidate
    )
    best_candidates = candidates_by_scope.groupBy(*_ENTRY_KEY).agg(
        F.min_by("meant", "elsewhere").alias("meant"), F.lit(True).alias("resembles")
    )
    unresolved_expr = "meant IS NULL AND (in_league OR resembles) AS unresolved"
    return lookup_join(unmatched, best_candidates, _ENTRY_KEY).selectExpr(
        *_ENTRY_KEY, "meant", unresolved_expr
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, scope_columns: list[str]
) -> DataFrame:
    """Pair each `spelling` with every `other` in its scope that shares a blocking key. League size bounds the pairs."""
    left, right = (
        df.withColumn("key", F.explode(F.expr(_BLOCKING_KEYS))) for df in (left, right)
    )
    return (
        lookup_join(
            left,
            right.withColumnRenamed("spelling", "other"),
            [*scope_columns, "key"],
            "inner",
        )
        .drop("key")
        .distinct()
    )


def _with_season_years(memberships: DataFrame) -> DataFrame:
    # A season code such as 1920 holds the season's two-digit start and end years.
    return memberships.withColumns(
        {
            "begins": F.expr("left(source_season, 2)"),
            "ends": F.expr("right(source_season, 2)"),
        }
    )


def _find_canonical_spellings(memberships: DataFrame) -> DataFrame:
    """Map member spellings that refer to the same club to one canonical spelling (`usual`).

    Two spellings are linked if one joins a division, with no membership the season before, in the summer the other
    disappears from it, they are similar, neither has a second such candidate, and they never play in the same season.
    """
    memberships = _with_season_years(memberships)
    season_ends, season_starts = (
        memberships.selectExpr("spelling", "division", f"{year_col} AS summer")
        for year_col in ("ends", "begins")
    )
    disappeared, appeared = (
        lookup_join(left, right.drop("division"), ["spelling", "summer"], "left_anti")
        for left, right in ((season_ends, season_starts), (season_starts, season_ends))
    )
    abbreviation_expr = f"CASE WHEN {_is_abbreviation_sql('a', 'b')} THEN a WHEN {_is_abbreviation_sql('b', 'a')} THEN b END AS shortened"
    pairs = _find_candidate_pairs(disappeared, appeared, ["division", "summer"])
    pairs = pairs.selectExpr("summer", "spelling AS a", "other AS b").selectExpr(
        "*", abbreviation_expr
    )
    similar_pairs = pairs.where(
        f"shortened IS NOT NULL OR {_is_single_edit_sql('a', 'b')}"
    )
    candidate_counts = {
        f"{side}_options": F.count("*").over(Window.partitionBy("summer", side))
        for side in ("a", "b")
    }
    one_to_one_pairs = materialize(
        similar_pairs.withColumns(candidate_counts).where(
            "a_options = 1 AND b_options = 1"
        )
    )
    a_seasons, b_seasons = (
        memberships.selectExpr(f"spelling AS {side}", "source_season")
        for side in ("a", "b")
    )
    overlapping_pairs = (
        one_to_one_pairs.join(a_seasons, "a")
        .join(b_seasons, ["b", "source_season"])
        .select("a", "b")
    )
    edges = materialize(
        one_to_one_pairs.join(overlapping_pairs, ["a", "b"], "left_anti")
    )

    abbreviations = edges.selectExpr(
        "shortened AS spelling", "true AS is_short"
    ).distinct()
    components = connected_components(edges.select("a", "b")).toDF("spelling", "club")
    components = components.join(
        memberships.groupBy("spelling").count(), "spelling"
    ).join(abbreviations, "spelling", "left")
    preference_window = Window.partitionBy("club").orderBy(
        F.asc_nulls_first("is_short"), F.desc("count"), "spelling"
    )
    return components.select(
        "spelling", F.first("spelling").over(preference_window).alias("usual")
    )


def _disambiguate_shared_names(
    memberships: DataFrame, shared_names: DataFrame
) -> DataFrame:
    """Return the club's `origin` (its first season and division) for each membership of a shared spelling.

    Consecutive seasons in a division form one stint of one club. Two stints are linked if one begins as the other
    ends, other clubs have moved between the two divisions, and neither stint has a second such candidate.
    """
    season_window = Window.partitionBy("spelling", "division").orderBy("source_season")
    with_boundaries = _with_season_years(memberships).withColumns(
        {
            "arrives": ~F.lag("ends").over(season_window).eqNullSafe(F.col("begins")),
            "leaves": ~F.lead("begins").over(season_window).eqNullSafe(F.col("ends")),
        }
    )
    stint_start_key = F.expr(
        "if(arrives, to_json(array(source_season, division, spelling)), NULL)"
    )
    stints = materialize(
        with_boundaries.withColumn(
            "stint", F.last(stint_start_key, ignorenulls=True).over(season_window)
        )
    )

    departures = stints.where("leaves").selectExpr(
        "spelling", "ends AS summer", "division AS source", "stint AS a"
    )
    arrivals = stints.where("arrives").selectExpr(
        "spelling", "begins AS summer", "division AS target", "stint AS b"
    )
    unambiguous_moves = lookup_join(
        departures, shared_names, ["spelling"], "left_anti"
    ).join(arrivals, ["spelling", "summer"])
    division_edges = unambiguous_moves.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    ).distinct()
    candidate_moves = lookup_join(
        lookup_join(departures, shared_names, ["spelling"], "left_semi"),
        division_edges,
        ["source"],
        "inner",
    )
    candidate_moves = candidate_moves.join(
        arrivals, ["spelling", "summer", "target"]
    ).withColumns(
        {
            f"{side}_options": F.count("*").over(Window.partitionBy(side))
            for side in ("a", "b")
        }
    )
    components = connected_components(
        candidate_moves.where("a_options = 1 AND b_options = 1").select("a", "b")
    )
    origins = components.selectExpr(
        "node AS stint", "min(node) OVER (PARTITION BY component) AS origin"
    )
    return lookup_join(
        lookup_join(stints, shared_names, ["spelling"], "left_semi"), origins, ["stint"]
    ).selectExpr(*_ENTRY_KEY, "coalesce(origin, stint) AS origin")


def team_identity_resolution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved club for every team name in every division and season."""
    return team_identity_resolution(stg_matches_query(spark, data_dir))
