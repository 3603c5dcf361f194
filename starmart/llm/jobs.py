"""Jobs that run each operator on the tables in a data directory, using production settings.

Each job returns one compact row per input row. Large outputs, such as token IDs, are reduced to
checksums so that runs can be compared. Call the operator directly to get the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from starmart.llm.byte_bpe import encode_texts
from starmart.llm.chat import format_conversations
from starmart.llm.decontamination import find_contamination
from starmart.llm.language_model import score_texts
from starmart.llm.pii.tagging import find_personal_data
from starmart.llm.quality import judge_quality
from starmart.llm.simhash import near_duplicate_groups
from starmart.llm.token_counts import count_tokens
from starmart.llm.url_filter import ALLOW, BLOCK, classify_urls
from starmart.llm.vocabularies import (
    BYTE_BPE_RANKS,
    SENTENCE_PIECES,
    read_piece_scores,
    read_ranks,
)
from starmart.llm.warc import read_warc_files, write_warc_files
from starmart.llm.web_archive import archive_pages, index_captures, read_records
from starmart.sources.feed import table_path
from starmart.storage.scratch import resolve_output_folder

# URL filter rules for crawled pages, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Documents are split into folds, one of which is held out from language model training.
FOLDS = 7
HELD_OUT_FOLD = 2


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _checksum(values: Column) -> Column:
    """Return the SHA-256 hex digest of an array's comma-joined values."""
    return sha2(concat_ws(",", values.cast("array<string>")), 256)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and the smallest ID among its near duplicates."""
    groups_df = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and a keep/drop decision from weighted rule votes."""
    return judge_quality(_read_documents(spark, data_dir), keep_text=False).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _checksum(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str = SENTENCE_PIECES
) -> DataFrame:
    """Count each document's tokens using the unigram tokenizer vocabulary in ``model_file``."""
    return count_tokens(
        _read_documents(spark, data_dir), read_piece_scores(model_file)
    ).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans and count the pattern-based matches by kind."""
    pattern_matches = F.filter("spans", lambda span: span["by_pattern"])

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    def count_matches(kind: str) -> Column:
        kind_matches = F.filter(pattern_matches, lambda span: span["kind"] == kind)
        return size(kind_matches).cast("long").alias(f"n_{kind}")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        _checksum(format_spans(pattern_matches)).alias("base_sha256"),
        concat_ws(",", format_spans(col("spans"))).alias("spans"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding duplicates and earlier snapshots."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to ``archive``, export them to ``warc``, and index the exported captures."""
    output_path = resolve_output_folder(spark, output_dir)
    archive_pages(read_corpus(spark, data_dir, "pages"), f"{output_path}/archive")
    write_warc_files(
        read_records(spark, f"{output_path}/archive"), f"{output_path}/warc"
    )
    return index_captures(read_warc_files(spark, f"{output_path}/warc"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on all but the held-out fold."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    return score_texts(docs, is_training=~col("held_out")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, defaulting to allow."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules_df = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    pages_df = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, rules_df).drop("url")


def encoding_checksums() -> list[Column]:
    """Return columns for the token count and the SHA-256 of the token IDs and decoded text."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        _checksum(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str = BYTE_BPE_RANKS
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and checksum both outputs."""
    docs = _read_documents(spark, data_dir)
    ranks = read_ranks(ranks_file)
    encoded_df = encode_texts(docs, ranks, offsets=False, decoded=True)
    return encoded_df.select("doc_id", *encoding_checksums())


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        page_archive,
        quality_verdicts,
        language_scores,
        near_duplicates,
        benchmark_overlap,
        personal_data,
        chat_transcripts,
        token_counts,
        bpe_round_trip,
    )
}
