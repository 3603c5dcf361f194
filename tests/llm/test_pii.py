"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import jobs
from starmart.llm.pii import random_field
from starmart.llm.pii.examples import generate_synthetic_examples
from starmart.llm.pii.mentions import SKIP_EDGES, MentionFinder
from starmart.llm.pii.patterns import KINDS, layout_spans, pattern_spans
from starmart.llm.pii.random_field import Graph, RandomField
from starmart.llm.pii.tagging import (
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    checksum,
    make_documents_df,
    enumerate_texts,
    prose,
    generate_random_strings,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, collect_sorted_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    weighted = [
        digit * (1 + n % 2) for n, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        14 <= len(weighted) <= 19 and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_matches(text):
    matches = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(matches, key=lambda span: span[1])


def adjacent_cards(text):
    """Return spans of adjacent valid card numbers that the reference regex reads as one overlong number."""
    pairs = re.finditer(r"\b([0-9]{16}) ([0-9]{16})\b", text)
    return [
        ("card", *pair.span(n)) for pair in pairs for n in (1, 2) if is_card(pair[n])
    ]


def format_spans(spans):
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger(generate_synthetic_examples([prose(n) for n in range(100)], 300))


def redact_texts(spark, tagger, *texts):
    result = redact_personal_data(
        make_documents_df(spark, enumerate_texts(texts)).coalesce(1), tagger
    )
    return [text for _, text in collect_sorted_rows(result)]


def test_pattern_spans_match_reference_rules():
    parts = [
        *"..  -+@()a_é",
        "1",
        "25",
        "007",
        "256",
        "4242",
        "4242 4242",
        "+1 555",
        "b.c",
    ]
    texts = generate_random_strings(parts, 30_000, 14) + generate_random_strings(
        ["1.", "255.", "256.", "0", " "], 2_000
    )
    texts += generate_random_strings(["4242", "4242 ", "0-", "0", "+"], 2_000, 8)
    kind_counts = Counter()
    for text in texts:
        actual = [
            (KINDS[span.kind], span.start, span.end) for span in pattern_spans(text)
        ]
        assert actual == find_reference_matches(text), text
        kind_counts.update(kind for kind, _, _ in actual)
    assert min(kind_counts[kind] for kind in REFERENCE_RULES) > 100


def test_long_alphanumeric_runs_avoid_excessive_backtracking():
    assert pattern_spans(f"{'a' * 500_000} {'7' * 500_000}.1.1.1 @ +1") == []
    assert not list(
        layout_spans(f"+{'7' * 500_000} {'7777 ' * 100_000} +1{'.' * 500_000}")
    )


@pytest.mark.side_by_side
def test_report_includes_all_matches_without_false_positives(spark, any_corpus):
    expected = []
    for doc_id, text in read_stored_rows(any_corpus, "documents", "doc_id", "text"):
        matches = find_reference_matches(text or "")
        counts = [sum(span[0] == kind for span in matches) for kind in REFERENCE_RULES]
        spans = format_spans([*matches, *adjacent_cards(text or "")])
        expected.append(
            (doc_id, *counts, checksum(format_spans(matches)), ",".join(spans))
        )
    assert_same_rows(jobs.personal_data(spark, any_corpus).collect(), expected)


def test_context_cue_propagates_to_all_mentions_within_document(spark, tagger):
    filler = prose(5, 500)
    assert redact_texts(
        spark,
        tagger,
        f"Quillon rang. {filler} We met Dr. Ada Quillon today. {filler} Ask QUILLON or Bexley.",
        "Quillon rang. Ask Ada Quillon on (212) 555-0199.",
        f"Ring +1 212 555 0199 now. {filler} It was (212) 555-0199, not order 555-0142.",
        "Paid with 4242 4242 4242 4242 in 2019, the one ending in 4242.",
        "Phone: 030 555 0134 is new.",
    ) == [
        f"[NAME] rang. {filler} We met Dr. [NAME] today. {filler} Ask [NAME] or Bexley.",
        "Quillon rang. Ask Ada Quillon on (212) 555-0199.",
        f"Ring [PHONE] now. {filler} It was [PHONE], not order 555-0142.",
        "Paid with [CARD] in 2019, the one ending in [CARD].",
        "Phone: [PHONE] is new.",
    ]


def test_repeated_mentions_are_redacted_only_with_context_cue(spark, tagger):
    repeated_text = "So said Quillon. Quillon left, and then " * 2_000
    with_cue, without_cue = redact_texts(
        spark, tagger, f"{repeated_text}Mrs Quillon came.", repeated_text
    )
    assert "Quillon" not in with_cue and without_cue == repeated_text


def test_skip_edges_improve_recall_on_held_out_examples(spark, tagger):
    examples = generate_synthetic_examples(
        [prose(n) for n in range(500, 600)], 200, seed=9
    )
    docs = make_documents_df(
        spark, enumerate_texts(example.text for example in examples)
    )
    expected = {
        (n, KINDS[s.kind], s.start, s.end)
        for n, e in enumerate(examples)
        for s in e.spans
    }

    def compute_precision_recall(model):
        rows = (
            find_personal_data(docs, model)
            .selectExpr("doc_id", "inline(spans)")
            .collect()
        )
        predicted = {row[:4] for row in rows}
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    chain_only_weights = tagger.edge_weights.copy()
    chain_only_weights[SKIP_EDGES] = 0
    assert min(compute_precision_recall(tagger)) > 0.95
    assert (
        compute_precision_recall(tagger._replace(edge_weights=chain_only_weights))[1]
        < 0.6
    )


def test_context_cue_propagates_to_full_name_or_number(spark, tagger):
    assert redact_texts(
        spark,
        tagger,
        "We sat with Ada Bo Quillon and waited, until Dr. Quillon spoke.",
        "Use the phone 0800 5550 0134 today.",
    ) == [
        "We sat with [NAME] and waited, until Dr. [NAME] spoke.",
        "Use the phone [PHONE] today.",
    ]


def test_loopy_belief_propagation_converges(tagger, monkeypatch):
    examples = generate_synthetic_examples(
        [prose(n) for n in range(700, 800)], 400, seed=4
    )
    graph = MentionFinder().find(pa.array([example.text for example in examples])).graph
    labels = tagger.marginals(graph)[0].argmax(axis=0)
    monkeypatch.setattr(random_field, "SWEEPS", random_field.SWEEPS + 1)
    assert (tagger.marginals(graph)[0].argmax(axis=0) == labels).all()


def test_skipping_message_passing_for_texts_without_evidence_preserves_labels(tagger):
    clean_texts = [prose(n) for n in range(700, 800)]
    pairs = zip(
        clean_texts, generate_synthetic_examples(clean_texts, 100, seed=5), strict=True
    )
    mentions = MentionFinder().find(
        pa.array([text for a, b in pairs for text in (a, b.text)])
    )
    labels = tagger.likeliest_labels(mentions.graph, mentions.text_numbers())
    assert (
        labels.tolist() == tagger.marginals(mentions.graph)[0].argmax(axis=0).tolist()
    )


def test_belief_propagation_gives_exact_marginals_on_tree():
    rng = np.random.default_rng(0)
    model = RandomField(rng.normal(size=(3, 5)), np.array([0.7, 2.0]))
    endpoints = np.array([[0, 1, 1, 3], [1, 2, 3, 4]])
    graph = Graph(np.arange(5)[None], endpoints, np.array([0, 1, 0, 1]))
    exact = np.zeros((3, 5))
    for labels in map(np.array, np.ndindex(*[3] * 5)):
        labels_differ = labels[graph.ends[0]] != labels[graph.ends[1]]
        cost = model.edge_weights[graph.edge_types][labels_differ].sum()
        exact[labels, range(5)] += np.exp(
            model.node_weights[labels, range(5)].sum() - cost
        )
    assert model.marginals(graph)[0] == pytest.approx(
        exact / exact.sum(axis=0), abs=1e-5
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_columns(spark, tagger):
    assert redact_texts(spark, tagger, "é 10.0.0.1@host.example!", None, "") == [
        "é [EMAIL]!",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "at 10.0.0.1")] * 2), "spans"
    )
    result = redact_personal_data(docs, tagger)
    assert (
        collect_sorted_rows(result, "doc_id", "text", "spans")
        == [(None, "at [IP]", "spans")] * 2
    )
    assert_conflicting_columns_preserved(result)


def test_redacts_adjacent_numbers(spark):
    # All numbers are synthetic; the last card number fails the Luhn check.
    redactions = {
        "+1 (269) 555-0196 4111111111111111": "[PHONE] [CARD]",
        "192.0.2.17 4111111111111111": "[IP] [CARD]",
        "4111111111111111 192.0.2.17": "[CARD] [IP]",
        "12345 4111111111111112": "12345 4111111111111112",
    }
    docs = make_documents_df(
        spark,
        enumerate_texts(f"It was {original} and so on." for original in redactions),
    )
    rows = find_personal_data(docs).orderBy("doc_id").collect()
    assert [row.redacted_text for row in rows] == [
        f"It was {redacted} and so on." for redacted in redactions.values()
    ]
    assert not any(span.by_pattern for span in rows[0].spans)


def test_redacting_adjacent_pii_values_leaves_no_digits(spark, tagger):
    # All addresses and numbers are synthetic.
    values = (
        *("+1 (269) 555-4081", "+44 20 7946 0958", "+33 1 99 00 12 34", "+12125550199"),
        *(
            "4111111111111111",
            "5555 5555 5555 4444",
            "4012-8888-8888-1881",
            "3782 822463 10005",
        ),
        *("192.0.2.17", "7ada@host.example"),
    )
    texts = [f"It was {' '.join(pair)} and so on." for pair in permutations(values, 2)]
    assert [
        text for text in redact_texts(spark, tagger, *texts) if extract_digits(text)
    ] == []


def test_preserves_non_pii_numbers_adjacent_to_pii(spark, tagger):
    # All numbers are synthetic; the long order number fails the Luhn check.
    redactions = {
        "4012 8888 8888 1881 12/27": "[CARD] 12/27",
        "2019 4012 8888 8888 1881": "2019 [CARD]",
        "4012-8888-8888-1881 2019": "[CARD] 2019",
        "+1 212 555 0199 2019 2020": "[PHONE] 2019 2020",
        "+1 (269) 555-4081 9000426309966100": "[PHONE] 9000426309966100",
    }
    texts = [f"It was {original} and so on." for original in redactions]
    expected = [f"It was {redacted} and so on." for redacted in redactions.values()]
    assert redact_texts(spark, tagger, *texts) == expected


def test_numeric_tables_are_not_redacted(spark, tagger):
    rng = Random(0)
    rows = [
        range(1990, 2030),
        *(rng.sample(range(1_000, 10_000), 24) for _ in range(200)),
    ]
    texts = [" ".join(map(str, row)) for row in rows]
    assert redact_texts(spark, tagger, *texts) == texts


def test_redacted_corpus_has_no_pattern_matches(spark, large_dir):
    result = redact_personal_data(jobs.read_corpus(spark, large_dir, "documents"))
    rows = collect_sorted_rows(result.filter("text RLIKE '[0-9@]'"), "doc_id", "text")
    assert [doc_id for doc_id, text in rows if find_reference_matches(text)] == []
