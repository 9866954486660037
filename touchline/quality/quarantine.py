"""Separate raw rows that would fail a refresh from the valid rows that marts can be built on.

Raw rows are never deleted, and an invalid date is part of the fixture key, so no correction can overwrite it.
Without a quarantine, a single such row would permanently block the marts from being published.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scoring import is_known_result
from touchline.functions.text import is_unreadable_count, match_key, parse_match_date
from touchline.models.staging import COUNT_COLUMNS
from touchline.operators.checks import check_unique
from touchline.operators.keyed import lookup_join
from touchline.schemas import FIXTURE_KEY
from touchline.session import materialize
from touchline.sources.tables import read_table


def with_quarantine_reasons(raw_matches: DataFrame) -> DataFrame:
    """Add `faults`: the comma-separated reasons a row would fail a refresh, or '' if it is valid.

    All rows with a duplicate match id are flagged, since there is no way to tell which one is correct.
    """
    keyed = raw_matches.withColumn("match_id", match_key(*FIXTURE_KEY))
    duplicate_keys = materialize(
        check_unique(keyed, "match_id").withColumnRenamed("repeated_value", "match_id")
    )
    failure_conditions = {
        "incomplete_key": F.isnull("match_id"),
        "repeated_key": F.isnotnull("occurrences"),
        "no_date": parse_match_date("date_raw").isNull(),
        "no_result": F.isnull("ftr") | ~is_known_result("ftr"),
        "unreadable_count": F.greatest(
            *map(is_unreadable_count, COUNT_COLUMNS.values())
        ),
    }
    reasons = F.concat_ws(
        ",",
        *[F.when(condition, reason) for reason, condition in failure_conditions.items()]
    )
    return lookup_join(keyed, duplicate_keys, ["match_id"]).select(
        *raw_matches.columns, reasons.alias("faults")
    )


def without_quarantined(raw_matches: DataFrame) -> DataFrame:
    """Return only the valid rows. Models built on them pass every declared test."""
    return with_quarantine_reasons(raw_matches).where("faults = ''").drop("faults")


def quarantined_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored results that fail a refresh, or are excluded when quarantine is enabled, with the reasons."""
    quarantined = with_quarantine_reasons(
        read_table(spark, data_dir, "raw_matches")
    ).where("faults != ''")
    return quarantined.select(*FIXTURE_KEY, "source_season", "ingested_at", "faults")
