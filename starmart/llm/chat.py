"""Deduplicate logged conversations by prefix and render them as training text.

A service that logs the full history on every request stores one snapshot per turn. Training on such
a log would repeat the early turns many times, so only conversations that are not a prefix of a
longer one are rendered. Prefix detection uses only hashes, so the text is shuffled once.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from starmart.llm.columns import sanitized_text
from starmart.operators.joins import BulkLookup
from starmart.operators.running import with_row_number, with_running_sums
from starmart.storage.scratch import materialize

TURNS_PER_PART = 1_024
UNKNOWN_ROLE = "unknown"

_HASH_HALVES = ("low", "high")


class ChatTemplate(NamedTuple):
    """Delimiters placed before a turn's role, between the role and text, and after the text."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


CHATML = ChatTemplate()


def _build_messages(turns: DataFrame) -> DataFrame:
    """Key each turn by ``conversation`` and ``place``, as structs for null-safe joins and sorts."""
    role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE))
    digest = unhex(
        sha2(concat_ws(":", length(role), role, sanitized_text()), 256).substr(1, 32)
    )
    sort_key = struct(
        col("turn").isNull().alias("unnumbered"), "turn", digest.alias("digest")
    )
    return turns.select(struct("conv_id"), sort_key, role, sanitized_text()).toDF(
        "conversation", "place", "role", "text"
    )


def _assign_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each message's ``part``. Only conversations exceeding ``turns_per_part`` are sorted."""
    join_keys = ["conversation", "place"]
    counts = messages.groupBy("conversation").count()
    oversized = BulkLookup(
        counts.filter(col("count") > turns_per_part), ["conversation"]
    )
    message_keys = (
        oversized.attach(messages.select(*join_keys), "inner")
        .select(*join_keys)
        .distinct()
    )
    numbered = with_row_number(message_keys, ["place"], "position", ["conversation"])
    parts = numbered.select(
        *join_keys, expr(f"(position - 1) div {turns_per_part} AS part")
    )
    return (
        BulkLookup(parts.filter("part > 0"), join_keys)
        .attach(messages)
        .fillna(0, "part")
    )


def _collect_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Collect the given fields into one sorted, deduplicated ``messages`` array per part."""
    sorted_messages = sort_array(collect_set(struct("place", *fields)))
    return messages.groupBy("conversation", "part").agg(
        sorted_messages.alias("messages")
    )


def _find_maximal_conversations(turn_digests: DataFrame) -> DataFrame:
    """Drop duplicate and prefix conversations, returning the rest with turn and copy counts.

    A prefix hash is the sum of its turns' hashes, each salted by position. This makes it a running
    sum, so a long conversation can be hashed across many tasks.
    """
    terms = {
        half: xxhash64(lit(half), "position", "digest").cast("decimal(20)")
        for half in _HASH_HALVES
    }
    rolling_hashes = with_running_sums(
        turn_digests, ["conversation"], ["part"], ["position"], terms
    )
    prefixes = rolling_hashes.select(
        (col("position") - 1).alias("n_turns"),
        *(
            (col(half) - term).cast("decimal(30)").alias(half)
            for half, term in terms.items()
        ),
    )
    conversation_hashes = turn_digests.groupBy("conversation").agg(
        count("*").alias("n_turns"),
        *(F.sum(term).alias(half) for half, term in terms.items()),
    )
    deduplicated = conversation_hashes.groupBy("n_turns", *_HASH_HALVES).agg(
        F.min("conversation").alias("conversation"), count("*").alias("n_copies")
    )
    return deduplicated.join(
        prefixes.distinct(), ["n_turns", *_HASH_HALVES], "left_anti"
    ).drop(*_HASH_HALVES)


def _render_messages(messages: Column, template: ChatTemplate) -> list[Column]:
    """Render an array of messages into ``text`` and ``trained_spans`` columns."""

    def render_header(message: Column) -> Column:
        return concat(lit(template.opening), message["role"], lit(template.separator))

    def render_body(message: Column) -> Column:
        return concat(message["text"], lit(template.closing))

    def add_span(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(render_header(message))
        end = start + length(render_body(message))
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial_acc = struct(
        lit(0).cast("long").alias("length"), empty_spans.alias("spans")
    )
    turns = transform(
        messages, lambda message: concat(render_header(message), render_body(message))
    )
    return [
        array_join(turns, "").alias("text"),
        aggregate(messages, initial_acc, add_span)["spans"].alias("trained_spans"),
    ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render conversations from ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation is dropped if its roles and texts are a prefix of a longer one, regardless of
    turn numbers. Among identical conversations the smallest ``conv_id`` is kept, and ``n_copies``
    counts them. The output columns are ``conv_id``, ``n_turns``, ``n_copies``, ``part``, ``text``
    and ``trained_spans``: the code point ranges of the trained role's turns, used as the loss mask.
    Text is not escaped, so only the spans distinguish template markers from markers in the content.
    A conversation longer than ``turns_per_part`` turns is split across rows, whose texts
    concatenate in ``part`` order.

    Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by
    hash, and null turn numbers sort last. A null role becomes ``unknown`` and null text becomes
    empty. Rows with a null ``conv_id`` form one conversation, whose id sorts first. Other columns
    are ignored, and empty input returns an empty result.
    """
    messages = _assign_parts(_build_messages(turns), turns_per_part)
    digests = posexplode("messages.place.digest").alias("position", "digest")
    turn_digests = materialize(
        _collect_messages(messages)
        .select("conversation", "part", digests)
        .withColumn("position", col("part") * turns_per_part + col("position") + 1)
    )
    part_numbers = expr(f"explode(sequence(0L, (n_turns - 1) div {turns_per_part}))")
    maximal_parts = _find_maximal_conversations(turn_digests).withColumn(
        "part", part_numbers
    )

    deduplicated = _collect_messages(messages, "role", "text").join(
        maximal_parts, ["conversation", "part"]
    )
    rendered = _render_messages(col("messages"), template)
    return deduplicated.select(
        "conversation.conv_id", "n_turns", "n_copies", "part", *rendered
    )
