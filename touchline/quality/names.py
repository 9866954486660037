"""Find team names that create duplicate dimension rows because they differ only in case or whitespace."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.text import fold_name
from touchline.models.staging import named_team_sides, stg_matches_query
from touchline.operators.keyed import lookup_join


def preferred_name() -> Column:
    """Aggregate to the `team_name` with the most `appearances`, breaking ties by ascending code point order."""
    return F.expr("min_by(team_name, (-appearances, team_name))")


def team_name_variants(matches: DataFrame) -> DataFrame:
    """Return each name that shares its normalized form with another, along with the most frequent variant."""
    name_counts = (
        named_team_sides(matches)
        .groupBy(F.col("team").alias("team_name"))
        .agg(F.count("*").alias("appearances"))
    )
    normalized = name_counts.withColumn("folded_name", fold_name("team_name"))
    name_groups = normalized.groupBy("folded_name").agg(
        preferred_name().alias("preferred_name"), F.count("*").alias("names")
    )
    variants = lookup_join(
        normalized, name_groups.where("names > 1"), ["folded_name"], "inner"
    )
    return variants.select("team_name", "folded_name", "preferred_name", "appearances")


def team_name_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team names that differ only in case or whitespace."""
    return team_name_variants(stg_matches_query(spark, data_dir))
