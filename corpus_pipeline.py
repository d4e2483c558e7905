"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and writes its own to Parquet, so an interrupted run
can resume and intermediate results can be inspected. All stages except the last preserve the input
columns. The first stage drops null and empty texts and the second drops duplicate rows; each stage
also handles such input on its own, as documented by its operator. Long texts are never truncated:
they are evaluated and transformed in full, then split into chunks for packing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.llm.decontamination import drop_contaminated
from mailwright.llm.jobs import SEQUENCE_TOKENS, TRAINING_TOKENIZER
from mailwright.llm.packing import tokenize_and_chunk, pack_chunks
from mailwright.llm.pseudonyms import (
    KEY_SPARK_CONF,
    derive_corpus_key,
    pseudonymize,
    get_session_key,
)
from mailwright.llm.quality_rules import NgramModel, drop_low_quality
from mailwright.llm.simhash import drop_near_duplicates
from mailwright.llm.tables import read_labels, read_table
from mailwright.llm.tokenizer import resolve_tokenizer_path
from mailwright.sources import files
from mailwright.sources.scratch import resolve_output_folder
from mailwright.sources.store import Version, Versions

logger = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, training the model on the labelled documents in ``sf_dir``."""
    examples = read_table(spark, sf_dir, "documents")
    labels = read_labels(spark, sf_dir, "quality")
    return drop_low_quality(docs, NgramModel.train(examples, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII using the session key, falling back to a key derived from the corpus."""
    key = get_session_key(spark)
    if not key:
        logger.warning(
            "%s is not set; pseudonyms will hold for this corpus only", KEY_SPARK_CONF
        )
        key = derive_corpus_key(docs)

    def adjust_char_count(df: DataFrame, sign: int) -> DataFrame:
        if "n_chars" not in df.columns:
            return df
        length = F.coalesce(F.length("text"), F.lit(0))
        return df.withColumn("n_chars", F.col("n_chars") + sign * length)

    # Dates with month names can change length, so adjust ``n_chars`` by the difference.
    return adjust_char_count(
        pseudonymize(adjust_char_count(docs, -1), key, count_as=None), 1
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized chunks into training sequences, including token ids and their checksum."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), SEQUENCE_TOKENS, end_id=0
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_pseudonyms", replace_personal_data),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Stages already completed in the same ``output_dir`` are skipped unless the input files have
    changed. Changing the session key reruns pseudonymization and all later stages.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs, *other_tables = (
        read_table(spark, sf_dir, t) for t in ("documents", "labels", "benchmark")
    )
    input_files = (
        file for table in (docs, *other_tables) for file in table.inputFiles()
    )
    idempotency_key = files.signature(spark, input_files)
    for name, stage in STAGES:
        if stage is replace_personal_data:
            idempotency_key += f" with {get_session_key(spark)}"

        def write(version: Version, stage=stage, docs=docs) -> None:
            stage(spark, docs, sf_dir).write.parquet(version.path)

        docs = spark.read.parquet(
            Versions(spark, f"{folder}/{name}").commit(write, once=idempotency_key).path
        )
    return docs
