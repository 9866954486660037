"""Cluster teams into playing styles by their per-match averages."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scoring import own
from touchline.models.staging import named_team_sides, stg_matches_query
from touchline.session import materialize, run_concurrently

STYLE_MEASURES = ["shots", "shots_on_target", "corners", "yellow_cards"]


def team_style_clusters(
    matches: DataFrame, k: int = 4, min_matches: int = 10, n_init: int = 3
) -> DataFrame:
    """Return each team's per-match means and its `style_id`, assigned by k-means on the standardized means.

    K-means can converge to a poor local optimum, so `n_init` seeds run concurrently and the lowest-cost model is used.
    """
    sides = (
        named_team_sides(matches)
        .select("team", *[own(name).alias(name) for name in STYLE_MEASURES])
        .dropna()
    )
    means = [F.avg(name).alias(f"avg_{name}") for name in STYLE_MEASURES]
    profiles = sides.groupBy("team").agg(F.count("*").alias("matches"), *means)
    profiles = materialize(profiles.where(F.col("matches") >= min_matches))

    # Drop zero-variance features, since they cannot distinguish teams.
    stats_sql = "if(min(avg_{0}) < max(avg_{0}), struct(avg(avg_{0}) AS centre, stddev_pop(avg_{0}) AS spread), NULL)"
    feature_stats = zip(
        STYLE_MEASURES,
        profiles.selectExpr(*map(stats_sql.format, STYLE_MEASURES)).first(),
    )
    standardized = [
        (F.col(f"avg_{name}") - stats.centre) / stats.spread
        for name, stats in feature_stats
        if stats
    ]
    if not standardized:
        return profiles.withColumn("style_id", F.lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    estimators = [
        KMeans(k=k, seed=seed, maxIter=100, tol=5e-3, predictionCol="style_id")
        for seed in range(n_init)
    ]
    models = run_concurrently(
        matches.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def team_style_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams into four playing styles by shots, shots on target, corners and yellow cards."""
    return team_style_clusters(stg_matches_query(spark, data_dir))
