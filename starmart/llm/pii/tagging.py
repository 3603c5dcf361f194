"""Train the PII tagger and apply it to a corpus."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, octet_length, struct, xxhash64

from starmart.llm.blocks import map_blocks, struct_array
from starmart.llm.columns import sanitized_text, with_struct_fields
from starmart.llm.pii.examples import Example, generate_synthetic_examples
from starmart.llm.pii.mentions import MentionFinder, kinds_by_character, weight_limits
from starmart.llm.pii.patterns import KINDS, Span, layout_spans
from starmart.llm.pii.random_field import RandomField, fit_random_field

TRAINING_TEXTS = 300
TRAINING_TEXT_BYTES = 2_000

_FINDINGS = """
    spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>,
    redacted_text string"""

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def fit_tagger(examples: Sequence[Example]) -> RandomField:
    """Train the CRF on labelled examples, using pattern matches as additional labels."""
    mentions = MentionFinder().find(
        pa.array([example.text for example in examples], pa.string())
    )
    pairs = zip(examples, mentions.matches, strict=True)
    spans = [
        [*layout_spans(text), *gold_spans, *matches]
        for (text, gold_spans), matches in pairs
    ]
    labels = kinds_by_character(spans, mentions.offsets)[mentions.starts]
    return fit_random_field(mentions.graph, labels, *weight_limits())


def fit_tagger_to_corpus(
    docs: DataFrame,
    sample_size: int = TRAINING_TEXTS,
    max_text_bytes: int = TRAINING_TEXT_BYTES,
) -> RandomField:
    """Train on synthetic entities injected into a corpus sample, which supplies non-PII vocabulary.

    The sample has up to ``sample_size`` distinct texts of at most ``max_text_bytes`` each. Sampling
    is hash-based, so the tagger does not depend on row order or partitioning.
    """
    modulus = docs.count() // (10 * sample_size) + 1
    eligible_df = docs.filter(octet_length("text") <= max_text_bytes).select(
        sanitized_text().alias("text")
    )
    sample_df = eligible_df.filter(xxhash64("text") % modulus == 0).distinct()
    sample_rows = sample_df.orderBy(xxhash64("text"), "text").take(sample_size)
    return fit_tagger(
        generate_synthetic_examples([row.text for row in sample_rows], sample_size)
    )


def _redacted(text: str, spans: Sequence[Span]) -> str:
    """Replace sorted spans with placeholders like ``[EMAIL]``; overlaps share the first one."""
    parts, pos = [], 0
    for span in spans:
        if span.start >= pos:
            parts += [text[pos : span.start], f"[{KINDS[span.kind].upper()}]"]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])


def _tag(block: pa.Array, finder: MentionFinder, tagger: RandomField) -> pa.Array:
    mentions = finder.find(block)
    labels = tagger.likeliest_labels(mentions.graph, mentions.text_numbers())
    spans_by_text = [dict.fromkeys(matches, True) for matches in mentions.matches]
    for text_idx, span in mentions.new_spans(labels):
        spans_by_text[text_idx][span] = False
    records = [
        [
            (KINDS[span.kind], span.start, span.end, spans[span])
            for span in sorted(spans)
        ]
        for spans in spans_by_text
    ]
    pairs = zip(mentions.texts, spans_by_text, strict=True)
    redacted = [
        _redacted(text, sorted(spans)) if spans else None for text, spans in pairs
    ]
    return struct_array(
        spans=pa.array(records, pa.list_(_SPAN)),
        redacted_text=pa.array(redacted, pa.string()),
    )


def find_personal_data(docs: DataFrame, tagger: RandomField | None = None) -> DataFrame:
    """Detect PII in the full ``text`` of each row and add ``spans`` and ``redacted_text`` columns.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``by_pattern``
    flag. Every pattern match is a span. The tagger only adds spans outside those matches, and only
    in texts with a match, a cue, or a valid phone or card number. Spans are sorted by start, with
    ties broken in the order email, ip, card, phone, name. If no ``tagger`` is given, one is fitted
    on ``docs``. Tagging itself does not shuffle.

    Null or empty texts have no spans and are unchanged. Rows are tagged independently, so other
    columns may contain nulls or duplicates. Existing columns with an output column's name are
    overwritten. Empty input returns no rows.
    """
    finder = MentionFinder()
    model = tagger or fit_tagger_to_corpus(docs)
    findings = map_blocks(
        lambda block: _tag(block, finder, model), _FINDINGS, sanitized_text()
    )
    tagged_df = with_struct_fields(docs, findings)
    return tagged_df.withColumn("redacted_text", coalesce("redacted_text", "text"))


def redact_personal_data(
    docs: DataFrame, tagger: RandomField | None = None
) -> DataFrame:
    """Replace PII in ``text`` with placeholders, preserving all rows and columns of ``docs``."""
    tagged_df = find_personal_data(
        docs.select("text", struct("*").alias("row")), tagger
    )
    redacted_row = col("row").withField("text", col("redacted_text"))
    return tagged_df.select(redacted_row.alias("row")).select("row.*")
