"""Fuzzy string matching without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    xxhash64,
)


def find_single_edit_pairs(
    df: DataFrame, keys: Sequence[str], text_column: str
) -> DataFrame:
    """Find all pairs ``text_a`` < ``text_b`` within a group that have an edit distance of 1.

    A string of length n expands to 2n + 1 patterns, each with one wildcard inserted or replacing a
    character. Two distinct strings share a pattern if and only if they differ by one insertion,
    deletion or substitution, so the join yields only true matches, regardless of group size.
    """
    text, wildcard_pos = col("text"), col("gap")
    prefix = text.substr(lit(1), shiftright(wildcard_pos, 1))
    suffix = text.substr(shiftright(wildcard_pos + 1, 1) + 1, length(text))
    patterns = (
        df.select(*keys, col(text_column).alias("text"))
        .distinct()
        .withColumn("gap", explode(sequence(lit(0), 2 * length(text))))
        .select(*keys, "text", xxhash64(*keys, prefix, suffix).alias("pattern"))
    )
    # Force a sort-merge join: Spark underestimates the exploded patterns and might broadcast them.
    pairs = patterns.withColumnRenamed("text", "text_a").join(
        patterns.withColumnRenamed("text", "text_b").hint("merge"), ["pattern", *keys]
    )
    # Patterns are joined by hash, so verify the edit distance to rule out collisions.
    is_match = (col("text_a") < col("text_b")) & (levenshtein("text_a", "text_b") == 1)
    return pairs.filter(is_match).select(*keys, "text_a", "text_b").distinct()
