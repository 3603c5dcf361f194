"""Bitmap sets of 64-bit ids, stored as one (_word, _members) row per 64 consecutive ids.

The feed's ball ids are consecutive, so a bitmap is far smaller than a list of ids and benefits from
map-side aggregation. Small sets are broadcast, so membership checks need no shuffle; larger sets
require shuffling the input by word. Sparse ids are less efficient but give the same results.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, expr, when

from starmart.operators.id_ranges import build_interval_filter
from starmart.operators.joins import BulkLookup
from starmart.operators.running import id_blocks, with_running_sums
from starmart.storage.scratch import materialize

_HELPER_COLUMNS = ("_word", "_bit", "_members")

# Using the same predicate after inner and left joins lets a plan with both reuse one broadcast.
_IS_MEMBER = "coalesce(_members & _bit, 0) != 0"

# Reads stored rows pruned to the ranges covering the given ids, like ``AppendTable.read_around``.
PrunedReader = Callable[[DataFrame], DataFrame]


def _with_bitmap_position(df: DataFrame, id_column: str) -> DataFrame:
    return df.selectExpr(
        "*",
        f"shiftright({id_column}, 6) AS _word",
        f"shiftleft(1L, int({id_column} & 63)) AS _bit",
    )


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge partial bitmaps and counts into one row per word; the result can be merged again."""
    return bitmaps.groupBy("_word").agg(
        expr("sum(row_count) AS row_count"),
        expr("bit_or(seen) AS seen"),
        expr("bit_xor(odd) AS odd"),
        expr("bit_or(earlier) AS earlier"),
    )


class IdSet:
    """A materialized bitmap of non-null ids, used to filter rows by membership."""

    def __init__(self, words: DataFrame, id_column: str) -> None:
        bounds = expr("min(_word) * 64 AS low"), expr("max(_word) * 64 + 63 AS high")
        self._words = BulkLookup(words, ["_word"], *bounds)
        self._id_column = id_column

    @cached_property
    def _is_near(self) -> Column:
        bounds = self._words.table.selectExpr("_word * 64", "_word * 64 + 63")
        return build_interval_filter(self._id_column, bounds)

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> Self:
        """Build a set from the ids in ``df``."""
        words = _with_bitmap_position(df, id_column).groupBy("_word")
        return cls(words.agg(expr("bit_or(_bit) AS _members")), id_column)

    @classmethod
    def repeated(
        cls,
        df: DataFrame,
        id_column: str,
        existing: DataFrame | PrunedReader | None = None,
    ) -> Self:
        """Build a superset of the ids in ``df`` that are duplicated or also in ``existing``.

        An id that occurs twice is set in its word's bitwise OR but not in its XOR. If such ids do
        not account for all of a word's duplicate rows, every id seen in that word is included.

        If ``existing`` is callable, it receives the first and last id of each word and returns the
        rows in those ranges. The bitmaps are materialized first so ``df`` is scanned only once.
        """
        bitmaps = _with_bitmap_position(df, id_column).selectExpr(
            "_word", "1L AS row_count", "_bit AS seen", "_bit AS odd", "0L AS earlier"
        )
        if callable(existing):
            bitmaps = materialize(_merge_bitmaps(bitmaps))
            bounds = f"explode(array(_word * 64, _word * 64 + 63)) AS {id_column}"
            existing = existing(bitmaps.selectExpr(bounds))
        if existing is not None:
            existing_bits = _with_bitmap_position(existing, id_column).selectExpr(
                "_word", "0L", "0L", "0L", "_bit"
            )
            bitmaps = bitmaps.union(existing_bits)
        words = _merge_bitmaps(bitmaps).selectExpr(
            "_word",
            "seen",
            "row_count - bit_count(seen) AS surplus",
            "seen & ~odd AS paired",
            "seen & earlier AS known",
        )
        members = "IF(surplus = bit_count(paired), paired | known, seen) AS _members"
        return cls(
            words.selectExpr("_word", members).filter("_members != 0"), id_column
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Return rows whose id is in the set, skipping files outside its covering ranges."""
        candidates = _with_bitmap_position(df.filter(self._is_near), self._id_column)
        return (
            self._words.attach(candidates, "inner")
            .filter(_IS_MEMBER)
            .drop(*_HELPER_COLUMNS)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into (matched, unmatched) rows by id. The input may be scanned twice.

        Repeating a broadcast join is much cheaper than writing a copy, so the join is materialized
        only if it needs a shuffle. The matched side skips files outside the set's id bounds and
        reads none if the set is empty.
        """
        joined = self._words.attach(_with_bitmap_position(df, self._id_column))
        if not self._words.is_small:
            joined = materialize(joined)
        bounds = self._words.measured
        is_member = expr(_IS_MEMBER)
        in_range = joined.filter(
            col(self._id_column).between(bounds["low"], bounds["high"])
        )
        return in_range.filter(is_member).drop(*_HELPER_COLUMNS), joined.filter(
            ~is_member
        ).drop(*_HELPER_COLUMNS)


def count_duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return a single row with the non-null id count minus the distinct id count."""
    words = _with_bitmap_position(
        df.filter(f"{id_column} IS NOT NULL"), id_column
    ).groupBy("_word")
    duplicate_counts = words.agg(expr("count(*) - bit_count(bit_or(_bit)) AS surplus"))
    return duplicate_counts.selectExpr("coalesce(sum(surplus), 0) AS repeats")


def with_preceding_count(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    condition: Column,
    output_column: str,
) -> DataFrame:
    """Add the count of rows in the same group that match ``condition`` and have a smaller id.

    Ids must be unique. The running count uses windows over bitmap words rather than individual
    rows. The input is materialized because it is read twice.
    """
    df = _with_bitmap_position(materialize(df), id_column)
    members = bit_or(when(condition, col("_bit")).otherwise(0)).alias("_members")
    words = materialize(df.groupBy(*keys, "_word").agg(members))
    running_counts = with_running_sums(
        words,
        keys,
        id_blocks("_word"),
        ["_word"],
        {output_column: bit_count("_members")},
    )
    remaining_in_word = (
        f"bit_count(shiftrightunsigned(_members, int({id_column} & 63)))"
    )
    return (
        df.join(materialize(running_counts), [*keys, "_word"])
        .withColumn(output_column, expr(f"{output_column} - {remaining_in_word}"))
        .drop(*_HELPER_COLUMNS)
    )
