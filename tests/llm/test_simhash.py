"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.llm import jobs
from starmart.llm.popcount_grid import find_similarity_edges, embed
from starmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    enumerate_texts,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.faults import settings
from tests.support.results import assert_same_rows, collect_sorted_rows


def reference_fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_labels(n_nodes, edges):
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_close_pairs(fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.side_by_side
def test_groups_match_brute_force(spark, any_corpus):
    rows = read_stored_rows(any_corpus, "documents", "doc_id", "text")
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = reference_component_labels(
        len(rows), brute_force_close_pairs(fingerprints, 3)
    )
    expected = [
        (row[0], f"{fingerprints[n]:016x}", rows[labels[n]][0])
        for n, row in enumerate(rows)
    ]
    assert_same_rows(jobs.near_duplicates(spark, any_corpus).collect(), expected)


@pytest.mark.parametrize(
    ("distance", "segment_bits", "cell_size"),
    [(3, 2, 2_048), (3, 8, 24), (0, 4, 1), (5, 16, 64)],
)
@pytest.mark.side_by_side
def test_similarity_edges_give_same_components_as_brute_force(
    spark, distance, segment_bits, cell_size
):
    rng, values = Random(distance), {0, 2**64 - 1, 2**63}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(20):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            values.add(value)
    # These values have identical popcounts, so no popcount grid can separate them.
    values |= {
        sum(rng.choice((1, 2)) << 2 * pair for pair in range(10)) for _ in range(200)
    }
    values = sorted(map(signed, values))

    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = find_similarity_edges(df, distance, segment_bits, cell_size).collect()

    index_pairs = [
        (values.index(source), values.index(target)) for source, target in edges
    ]
    expected = reference_component_labels(
        len(values), brute_force_close_pairs(values, distance)
    )
    assert reference_component_labels(len(values), index_pairs) == expected


def test_embedding_encodes_popcount_per_segment(spark):
    value = signed(0xF0_01_00_FF_A5_80_7E_03)
    df = spark.createDataFrame([(value,)], "fingerprint long")
    assert df.select(embed(df.fingerprint, 8)).first()[0] == 0x0F_01_00_FF_0F_01_3F_03


def test_dense_group_produces_few_edges(spark):
    assert (
        find_similarity_edges(spark.range(1_024).toDF("fingerprint"), 3).count()
        < 10 * 1_024
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = prose(1, 3_000)
    rows = [(7, long_text), (3, long_text.encode().upper().decode())]
    rows += [
        (5, f"{long_text} more"),
        (None, long_text),
        (8, prose(2)),
        (8, prose(2)),
        (8, prose(3)),
    ]
    rows += [(None, prose(4)), (None, prose(4)), (11, None), (10, " ")]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [rows[1], (8, prose(2)), (8, prose(3)), (None, prose(4)), (10, " ")]
    assert_same_rows(collect_sorted_rows(deduplicated, "doc_id", "text"), expected)
    assert_conflicting_columns_preserved(deduplicated)


def test_many_exact_duplicates_form_one_group(spark):
    texts = [prose(n % 3 and n, 20) for n in range(3_000)]
    groups = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, enumerate_texts(texts)))
    )
    assert collect_sorted_rows(groups, "doc_id", "component_id") == [
        (n, n % 3 and n) for n in range(3_000)
    ]


def test_deduplication_shuffles_texts_once(spark, small_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(jobs.read_corpus(spark, small_dir, "documents")).explain(
            "formatted"
        )
    assert len(re.findall(r"\) Exchange\nInput .*text#", capsys.readouterr().out)) == 1
