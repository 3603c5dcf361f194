"""Weakly supervised document quality scoring, using only built-in Spark functions.

Each rule is a labeling function that votes good or bad, or abstains. A label model estimates rule
accuracies from their agreement across the corpus, and documents are filtered on the posterior
probability of being good given all the votes, rather than on any single rule.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    count_distinct,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.columns import (
    let,
    sanitized_text,
    unique_column_name,
    with_struct_fields,
)
from starmart.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from starmart.storage.scratch import materialize

WINDOW_WORDS = 5


class Rule(NamedTuple):
    """A labeling function: a SQL expression over text metrics, with a condition for each vote."""

    name: str
    value: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """Return the rule's vote, abstaining if neither condition holds or the value is null."""
        return (
            when(expr(f"({self.value}) {self.bad_if}"), BAD)
            .when(expr(f"({self.value}) {self.good_if}"), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words", ">= 50", "< 10"),
    Rule(
        "word_size",
        "try_divide(word_chars, n_words)",
        "BETWEEN 3 AND 7",
        "NOT BETWEEN 2 AND 12",
    ),
    Rule("symbols", "try_divide(n_symbols, n_words)", "<= 0.02", "> 0.1"),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", "<= 0.1", "> 0.4"),
    Rule(
        "repeated_passages", "try_divide(n_repeat_words, n_words)", "<= 0.05", "> 0.2"
    ),
    Rule("stutter", "try_divide(n_stutters, n_words)", "<= 0.05", "> 0.2"),
    Rule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        ">= 0.85",
        "< 0.75",
    ),
    Rule("marks", "try_divide(n_marks, word_chars)", "<= 0.1", "> 0.25"),
    Rule("capitals", "try_divide(n_capitals, word_chars)", "<= 0.1", "> 0.3"),
    Rule(
        "punctuation_runs",
        "try_divide(n_punctuation_runs, n_words)",
        "<= 0.02",
        "> 0.15",
    ),
    Rule("lone_marks", "try_divide(n_lone_marks, n_words)", "<= 0.05", "> 0.2"),
)


def _count_duplicate_window_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. ``windows`` must be sorted."""

    def is_duplicate(window: Column, index: Column) -> Column:
        before, after = (get(windows, index + offset)["words"] for offset in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(lit(WINDOW_WORDS), start - get(starts, i - 1)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    return let(
        sort_array(F.filter(windows, is_duplicate)["start"]), count_covered_words
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in sliding windows (n-grams) that occur more than once in the text.

    Most texts have no duplicate windows, so unique window hashes serve as a fast path. Otherwise,
    the windows are sorted to make duplicates adjacent and their words are compared exactly.
    """

    def get_window(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def to_struct(window_hash: Column, start: Column) -> Column:
        window_text = concat_ws(" ", *get_window(start))
        return struct(
            window_hash.alias("hash"), window_text.alias("words"), start.alias("start")
        )

    def count_repeats(hashes: Column) -> Column:
        count = let(
            sort_array(transform(hashes, to_struct)), _count_duplicate_window_words
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(count)

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    return when(size(words) > WINDOW_WORDS, let(hashes, count_repeats)).otherwise(0)


def _compute_text_metrics(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    outline = parts["outline"]

    def count_matches(pattern: str) -> Column:
        return regexp_count(outline, lit(pattern))

    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_marks": count_matches(r"[^\s\p{L}\p{N}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_punctuation_runs": count_matches(r"\p{Punct}{2,}"),
        "n_lone_marks": count_matches(r"(?<!\S)[^\s\p{L}\p{N}]++(?!\S)"),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def text_measures(text: Column) -> Column:
    """Return a struct of the text metrics used by the rules. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (duplicates of an earlier line);
    - ``n_repeat_words``: words in a five-word window that occurs more than once;
    - ``n_stutters``: words equal to the previous word;
    - ``n_symbols`` (``# * $ % & | < >``), ``n_capitals`` and ``n_marks``
      (non-alphanumeric characters in words);
    - ``n_punctuation_runs`` (such as ``!!``) and ``n_lone_marks`` (words with no letter or digit).
    """
    # Collapse each run of lowercase prose to one letter so later regexes have less text to scan.
    letters = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
    outline = regexp_replace(text, rf"[{letters}](?:[ {letters}]*[{letters}])?", "a")
    parts = struct(
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        outline.alias("outline"),
    )
    return let(parts, _compute_text_metrics)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 10,
    max_repeated_percent: int = 20,
    keep_text: bool = True,
) -> DataFrame:
    """Score each ``text``, adding its ``text_measures``, rule ``votes`` and a filter decision.

    ``quality`` is the posterior probability that the document is good. ``base_failed`` flags
    documents that fail a hard filter regardless of the votes: fewer than ``min_words`` words, or
    more than ``max_repeated_percent`` of them in repeated windows. ``kept`` is true if the document
    passes the hard filters and its ``quality`` is at least ``min_probability``.

    Metrics are computed once per row on the full text. Rows are materialized while the label model
    is fitted, dropping ``text`` unless ``keep_text`` is set. Only the counts per vote combination
    are collected to the driver.

    All rows are returned, including duplicates, but identical texts count once when estimating
    accuracies. Null or empty text has no words and fails. Other columns are passed through, or
    overwritten if they share a name with an output column. Empty input returns an empty result.
    """
    hash_col = unique_column_name(docs, "content")
    votes = array(*(rule.vote() for rule in rules))
    votes_df = with_struct_fields(
        docs, let(sanitized_text(), text_measures)
    ).withColumns({"votes": votes, hash_col: xxhash64(sanitized_text())})
    votes_df = materialize(votes_df if keep_text else votes_df.drop("text"))

    vote_counts = votes_df.groupBy("votes").agg(count_distinct(hash_col)).collect()
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in vote_counts}, len(rules)
    )

    too_repetitive = 100 * col("n_repeat_words") > max_repeated_percent * col("n_words")
    return (
        votes_df.drop(hash_col)
        .withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)
        .withColumn("quality", model.probability(col("votes")))
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_probability))
    )


def drop_low_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with their original columns unchanged."""
    packed_df = docs.select("text", struct("*").alias("row"))
    scored_df = judge_quality(
        packed_df, min_probability=min_probability, keep_text=False
    )
    return scored_df.filter("kept").select("row.*")
