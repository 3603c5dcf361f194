"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input columns. Each operator documents how it handles nulls, duplicates and empty
input: documents without text are dropped in the first stage, and duplicate rows in the second.
Usage: ``spark-submit corpus_pipeline.py run DATA_DIR --output-dir FOLDER``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starmart import cli
from starmart.llm.byte_bpe import encode_texts
from starmart.llm.columns import unique_column_name
from starmart.llm.decontamination import decontaminate
from starmart.llm.jobs import encoding_checksums, read_corpus
from starmart.llm.pii.tagging import redact_personal_data
from starmart.llm.quality import drop_low_quality
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.vocabularies import read_ranks
from starmart.storage import files
from starmart.storage.scratch import (
    discarding_intermediates,
    resolve_output_folder,
    overwrite,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark corpus in ``sf_dir``."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for modified documents."""
    if "n_chars" not in docs.columns:
        return redact_personal_data(docs)
    original_col = unique_column_name(docs, "original")
    redacted = redact_personal_data(docs.withColumn(original_col, col("text")))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(col("text") != col(original_col), length).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` per ``doc_id``, with checksums of the tokens and the decoded text."""
    encoded = encode_texts(docs, read_ranks(), offsets=False, decoded=True)
    return encoded.select("doc_id", *encoding_checksums(), "token_ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` corpus in ``sf_dir`` and return the final output.

    Each stage writes Parquet to its own subdirectory of ``output_dir`` (by default a new directory
    under ``spark.checkpoint.dir``), which the next stage reads. Reusing a directory resumes the run
    and skips completed stages, so different input requires a different output directory.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_root}/{name}"
        if not files.exists(spark, f"{path}/_SUCCESS"):
            with discarding_intermediates(spark):
                overwrite(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    sys.exit(cli.main(jobs={"run": run}))
