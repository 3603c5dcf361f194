"""Frequent itemset mining within each group."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    col,
    count,
    desc,
    element_at,
    expr,
    pmod,
    row_number,
    xxhash64,
)

from starmart.operators.joins import lookup
from starmart.storage.scratch import materialize

_ITEMS_PER_SALT_BUCKET = 32


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` in at least ``min_baskets`` baskets of a group.

    ``basket_items`` has one row per (group, basket, item) and a basket-level ``marked`` flag.
    Returns (group, items, baskets, marked_baskets), with the items in ascending order.

    Only frequent itemsets are extended, one item at a time. A frequent itemset must also occur
    outside its group's ``min_baskets - 1`` largest baskets, so those are never expanded. Instead,
    each item has a bitmask of the largest baskets that contain it, and an itemset's mask is the AND
    of its items' masks. The cost of a heavily skewed basket is therefore linear in its row count.
    Other large baskets are salted in proportion to their size to spread their expansion across
    tasks, and only frequent itemsets are materialized.
    """
    if not 1 <= min_baskets <= 64 or max_size < 2:
        raise ValueError("min_baskets must be from 1 to 64, and max_size at least 2")
    items = materialize(_get_expandable_items(materialize(basket_items), min_baskets))
    all_salts = "explode(sequence(1, lanes)) AS lane"
    extensions = items.selectExpr(
        "group", "basket", "item", "in_large AS item_in_large", all_salts
    )
    occurrences = items.withColumn("items", array("item")).drop("item")
    frequent = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(occurrences, extensions)
        support_counts = candidates.groupBy("group", "items").agg(
            expr("count(*) + max(bit_count(in_large))").alias("baskets"),
            expr("count_if(marked) + max(bit_count(in_large & in_marked_large))").alias(
                "marked_baskets"
            ),
        )
        frequent.append(
            materialize(support_counts.filter(col("baskets") >= min_baskets))
        )
        if size < max_size:
            occurrences = materialize(
                candidates.join(frequent[-1], ["group", "items"], "left_semi")
            )
    return reduce(DataFrame.unionByName, frequent)


def _extend_itemsets(occurrences: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each itemset with each later-sorting item in its basket, using a salted join."""
    return (
        occurrences.withColumn("lane", pmod(xxhash64("items"), "lanes") + 1)
        .join(extensions.hint("merge"), ["group", "basket", "lane"])
        .filter(col("item") > element_at("items", -1))
        .withColumns(
            {
                "items": array_append("items", col("item")),
                "in_large": expr("in_large & item_in_large"),
            }
        )
        .drop("item", "item_in_large", "lane")
    )


def _get_expandable_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the frequent items of all but the largest baskets.

    Each row includes its bitmasks for the largest baskets and its salt bucket count (``lanes``).
    """
    basket_sizes = basket_items.groupBy("group", "basket").count()
    size_rank = row_number().over(
        Window.partitionBy("group").orderBy(desc("count"), "basket")
    )
    largest_baskets = (
        basket_sizes.withColumn("place", size_rank)
        .filter(col("place") < min_baskets)
        .selectExpr("group", "basket", "shiftleft(1L, place - 1) AS bit")
    )
    flagged = basket_items.join(largest_baskets, ["group", "basket"], "left").fillna(
        {"bit": 0}
    )
    frequent_items = (
        flagged.groupBy("group", "item")
        .agg(
            count("*").alias("baskets"),
            bit_or("bit").alias("in_large"),
            expr("bit_or(IF(marked, bit, 0))").alias("in_marked_large"),
        )
        .filter(col("baskets") >= min_baskets)
        .drop("baskets")
    )
    items = lookup(
        flagged.filter("bit = 0").drop("bit"),
        frequent_items,
        ["group", "item"],
        "inner",
    )
    num_salts = expr(f"ceil(count(*) / {_ITEMS_PER_SALT_BUCKET}) AS lanes")
    return lookup(
        items, items.groupBy("group", "basket").agg(num_salts), ["group", "basket"]
    )
