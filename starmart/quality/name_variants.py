"""Detection of likely spelling variants of player names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, least, struct

from starmart.functions.cricket import explode_players
from starmart.functions.text import is_non_empty, normalize_name
from starmart.operators.similar_text import find_single_edit_pairs
from starmart.sources import feed
from starmart.storage.scratch import materialize


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of spellings within a team that would duplicate a player in the dimension.

    Names are compared ignoring Unicode form, case, spaces and full stops. ``distance`` is 0 if the
    normalized names are equal and 1 if they are one edit apart. The occurrence counts help
    identify which spelling is the typo.
    """
    spellings = materialize(
        feed.deliveries(spark, data_dir)
        .select(explode_players())
        .filter(is_non_empty("player_name", "team"))
        .groupBy("team", "player_name")
        .agg(count("*").alias("uses"))
        .select(
            "team",
            normalize_name("player_name").alias("form"),
            struct("player_name", "uses"),
        )
        .toDF("team", "form", "spelling")
    )
    exact_pairs = spellings.selectExpr(
        "team", "form AS text_a", "form AS text_b"
    ).distinct()
    candidate_pairs = find_single_edit_pairs(spellings, ["team"], "form").union(
        exact_pairs
    )
    pairs = (
        candidate_pairs.join(
            spellings.toDF("team", "text_a", "one"), ["team", "text_a"]
        )
        .join(spellings.toDF("team", "text_b", "other"), ["team", "text_b"])
        .filter("text_a != text_b OR one < other")
    )
    first = least("one", "other")
    second = greatest("one", "other")
    return pairs.select(
        "team",
        first["player_name"].alias("name_a"),
        second["player_name"].alias("name_b"),
        (col("text_a") != col("text_b")).cast("int").alias("distance"),
        first["uses"].alias("uses_a"),
        second["uses"].alias("uses_b"),
    )
