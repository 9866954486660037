"""Surrogate keys and strict parsing for the string columns of the results feed.

Unparseable values become null and are never coerced; `quality.audits.unreadable_values`
reports them, and they cause a refresh to fail.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(division: str, date: str, home_team: str, away_team: str) -> Column:
    """Return the MD5 of the four concatenated raw values, or null if any of them is null."""
    return F.md5(F.concat(division, date, home_team, away_team))


def team_key(name: str) -> Column:
    """Return the MD5 of the exact name, so a team's key never depends on any other row."""
    return F.md5(name)


def blank_to_null(column: str) -> Column:
    return F.expr(f"nullif({column}, '')")


def text_to_int(column: str) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits, allowing surrounding spaces."""
    # The cast alone would also accept tabs and line breaks, and is slow on every value that it rejects.
    has_valid_chars = f"{column} != '' AND btrim({column}, ' +-0123456789') = ''"
    return F.expr(f"CASE WHEN {has_valid_chars} THEN try_cast({column} AS int) END")


def is_unreadable_count(column: str) -> Column:
    """Check whether `text_to_int` fails to parse a value. An empty string counts as missing, not invalid."""
    return F.expr(f"{column} != ''") & F.isnull(text_to_int(column))


def parse_match_date(column: str) -> Column:
    """Parse a valid day/month/year date with a four-digit year and no surrounding characters."""
    well_formed = F.col(column).rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z")
    return F.when(
        well_formed,
        F.expr(f"try_cast(array_join(reverse(split({column}, '/')), '-') AS date)"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date formatted exactly as YYYY-MM-DD."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def fold_name(column: str) -> Column:
    """Lowercase a name, then trim and collapse its whitespace. Accents and punctuation are preserved."""
    return F.lower(
        F.trim(F.regexp_replace(column, "[ \t\r\n\N{NO-BREAK SPACE}]+", " "))
    )
