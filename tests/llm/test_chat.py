"""Test conversation deduplication and rendering. All chat turns are synthetic."""

import re
from collections import defaultdict
from random import Random

from starmart.llm import jobs
from starmart.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpus import read_stored_rows, with_conflicting_columns
from tests.support.faults import settings
from tests.support.results import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<", ">", ";")


def collect_full_texts(df):
    texts = defaultdict(str)
    for conv_id, _, text in collect_sorted_rows(df, "conv_id", "part", "text"):
        texts[conv_id] += text
    return texts


def render_maximal_conversations(turns):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(set(turns)):
        conversations[conv_id].append((role, text))
    return {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
        )
        for conv_id, messages in conversations.items()
        if not any(
            other[: len(messages)] == messages
            and (len(other) > len(messages) or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    }


def test_generated_conversations_are_fully_rendered(spark, small_dir):
    turns = read_stored_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert collect_full_texts(
        jobs.chat_transcripts(spark, small_dir)
    ) == render_maximal_conversations(turns)


def test_drops_prefix_duplicates_and_keeps_branches(spark, many_partitions):
    rng = Random(0)
    turns = [
        (conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(["", "a"]))
        for conv_id in range(400)
        for turn in rng.sample(range(-5, 10**12), rng.randint(1, 7))
    ]
    result = format_conversations(
        spark.createDataFrame(turns * 2, TURNS_SCHEMA), turns_per_part=3
    )
    assert 100 < len(render_maximal_conversations(turns)) < 300
    assert collect_full_texts(result) == render_maximal_conversations(turns)


def test_handles_duplicates_and_nulls_and_computes_loss_mask(spark):
    turns = [(conv_id, 0, "user", "Hé") for conv_id in (1, 2, 3)]
    turns += [(conv_id, 5, "assistant", "😀 Hi") for conv_id in (2, 3)]
    turns += [
        (4, None, "assistant", "last"),
        (4, 9, None, None),
        (None, 0, "us", "erHé"),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(turns, TURNS_SCHEMA), "part", "position", "conversation"
    )
    assert collect_sorted_rows(format_conversations(df, MINIMAL_TEMPLATE)) == [
        (None, 1, 1, 0, "<us>erHé;", []),
        (2, 2, 2, 0, "<user>Hé;<assistant>😀 Hi;", [(20, 25)]),
        (4, 2, 1, 0, "<unknown>;<assistant>last;", [(21, 26)]),
    ]


def test_splits_long_conversation_into_bounded_parts_when_turn_numbers_tie(spark):
    turns = spark.range(5_000).selectExpr(
        "1L conv_id", "0L turn", "'u' role", "string(id) text"
    )
    parts = [
        text
        for (text,) in format_conversations(turns, MINIMAL_TEMPLATE)
        .select("text")
        .collect()
    ]
    assert sorted(part.count(";") for part in parts) == [
        904,
        1_024,
        1_024,
        1_024,
        1_024,
    ]
    assert set("".join(parts).split(";")) == {"", *(f"<u>{n}" for n in range(5_000))}


def test_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    rendered = "".join(
        collect_full_texts(jobs.chat_transcripts(spark, odd_corpus)).values()
    )
    turns = read_stored_rows(odd_corpus, "conversations", "text")
    assert all(text in rendered for (text,) in turns if text)
    assert jobs.chat_transcripts(spark, empty_corpus).isEmpty()


def test_texts_are_shuffled_once(spark, small_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        jobs.chat_transcripts(spark, small_dir).explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput .*(?:text|buf|messages)#", capsys.readouterr().out
    )
    assert len(shuffles) == 1
