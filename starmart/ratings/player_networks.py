"""Graph analysis of batter-bowler duels and batting partnerships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from starmart.functions.cricket import is_bowler_wicket
from starmart.functions.text import is_non_empty
from starmart.operators.graph import (
    symmetrize_edges,
    connected_components,
    page_rank,
    canonicalize_edges,
)
from starmart.operators.joins import lookup
from starmart.sources import feed
from starmart.storage.scratch import materialize


def player_duel_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank players by PageRank over duels: a bowler wins with a wicket, a batter with a six.

    Edges point from the loser of each duel to the winner, so beating a highly ranked player is
    worth more. Only the latest version of each delivery is counted.
    """
    striker = col("striker")
    bowler = col("bowler")
    is_wicket = is_bowler_wicket()
    duels = materialize(
        feed.current_balls(
            spark, data_dir, "striker", "bowler", "runs_off_bat", "wicket_type"
        )
        .filter(is_non_empty("striker", "bowler") & (striker != bowler))
        .filter(is_wicket | (col("runs_off_bat") == 6))
        .groupBy(
            when(is_wicket, striker).otherwise(bowler).alias("source"),
            when(is_wicket, bowler).otherwise(striker).alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    players = (
        duels.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, won, lost)"
        )
        .groupBy("node")
        .agg(F.sum("won").alias("duels_won"), F.sum("lost").alias("duels_lost"))
    )
    scores = page_rank(duels, iterations, damping)
    return players.join(scores, "node").withColumnRenamed("node", "player_name")


def partnership_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the batting partnership graph.

    ``circle`` labels each component with its first player name in code point order. A component
    larger than a squad indicates teams linked by transfers or by two players with the same name.
    """
    edges = materialize(
        canonicalize_edges(
            feed.deliveries(spark, data_dir)
            .filter(is_non_empty("striker", "non_striker"))
            .selectExpr("striker AS source", "non_striker AS target")
        )
    )
    degrees = symmetrize_edges(edges).groupBy("source").count().toDF("node", "partners")
    members = materialize(connected_components(edges).join(degrees, "node"))
    components = members.groupBy("component").agg(
        F.min("node").alias("circle"), count("*").alias("circle_size")
    )
    return lookup(members, components, "component").select(
        col("node").alias("player_name"), "partners", "circle", "circle_size"
    )
