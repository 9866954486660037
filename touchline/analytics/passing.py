"""Team passing networks and player centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.documents import events_of_type
from touchline.operators.keyed import lookup_join
from touchline.operators.linear import solve_linear
from touchline.session import materialize
from touchline.sources.tables import read_table

EDGE_KEYS = ["team_id", "passer_id", "recipient_id"]
DAMPING = 0.85


def completed_passes(event_documents: DataFrame) -> DataFrame:
    """Return completed passes between two distinct players, excluding null team or player IDs."""
    columns = ["match_id", "team_id", "player_id", "recipient_id", "outcome", "x", "y"]
    passes = events_of_type(event_documents, "Pass", *columns).withColumnRenamed(
        "player_id", "passer_id"
    )
    return passes.where(
        "outcome IS NULL AND team_id IS NOT NULL AND passer_id != recipient_id"
    )


def pass_network(passes: DataFrame) -> DataFrame:
    """Aggregate passes into passer-recipient edges with pass and match counts, pass share and mean origin."""
    edges = passes.groupBy(*EDGE_KEYS).agg(
        F.count("*").alias("passes"),
        F.countDistinct("match_id").alias("matches"),
        F.expr("avg(if(y IS NULL, NULL, x)) AS avg_x"),
        F.expr("avg(if(x IS NULL, NULL, y)) AS avg_y"),
    )
    edges_with_share = _with_share(
        edges, ["team_id", "passer_id"], "passes", "share_of_passer"
    )
    return edges_with_share.select(
        *EDGE_KEYS, "passes", "matches", "share_of_passer", "avg_x", "avg_y"
    )


def pass_centrality(passes: DataFrame) -> DataFrame:
    """Compute each player's weighted PageRank within their team's passing network.

    Dangling nodes (players who never pass) distribute their rank uniformly, as teleportation does. This only
    scales a team's ranks, so the system is solved without that term and the ranks are normalized to sum to 1.
    """
    edges = materialize(
        passes.groupBy(
            "team_id",
            F.col("recipient_id").alias("node"),
            F.col("passer_id").alias("source"),
        ).agg(F.count("*").alias("weight"))
    )
    endpoints = edges.selectExpr(
        "team_id",
        "stack(2, source, weight, 0L, node, 0L, weight) AS (node, made, received)",
    )
    players = endpoints.groupBy("team_id", "node").agg(
        F.sum("made").alias("passes_made"), F.sum("received").alias("passes_received")
    )
    # Solve for rank per pass made, so raw pass counts can be used as edge weights without normalization.
    out_degree = F.greatest("passes_made", F.lit(1))
    equations = players.withColumns(
        {"base": (1 - DAMPING) / out_degree, "scale": DAMPING / out_degree}
    )
    ranks = solve_linear(equations, edges, "team_id", DAMPING).withColumn(
        "rank", F.col("value") * out_degree
    )
    normalized = _with_share(ranks, ["team_id"], "rank", "centrality")
    return normalized.selectExpr(
        "team_id", "node AS player_id", "passes_made", "passes_received", "centrality"
    )


def _with_share(
    df: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with each row's fraction of the `value_col` total for its group."""
    df = materialize(df)
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias("total"))
    return (
        lookup_join(df, totals, keys)
        .withColumn(output_col, F.col(value_col) / F.col("total"))
        .drop("total")
    )


def pass_network_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's passing network."""
    return pass_network(completed_passes(read_table(spark, data_dir, "raw_event_docs")))


def pass_centrality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's centrality in their team's passing network."""
    return pass_centrality(
        completed_passes(read_table(spark, data_dir, "raw_event_docs"))
    )
