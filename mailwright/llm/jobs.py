"""Corpus jobs. Each applies one operator to the tables in a data directory and returns a report.

The directory contains ``documents.parquet`` (``doc_id``, ``text``) and, for jobs that need them,
``labels.parquet`` (``doc_id``, ``quality``, ``toxic``), ``benchmark.parquet`` (``item_id``,
``text``), ``conversations.parquet`` (``conv_id``, ``turn``, ``role``, ``text``) and
``embeddings.parquet`` (``vec_id``, ``embedding``, ``label``). Tokenizers are specified by full path
or by file name within ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.llm.decontamination import ContaminationRules, find_benchmark_matches
from mailwright.llm.hard_negatives import MiningConfig, mine_hard_negatives
from mailwright.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    replicate_rows,
    plan_mix,
    word_count,
)
from mailwright.llm.packing import tokenize_and_chunk, pack_chunks
from mailwright.llm.prefix_trie import build_prefix_trie
from mailwright.llm.pseudonyms import pseudonymize, get_session_key
from mailwright.llm.quality_discriminant import classify_quality
from mailwright.llm.quality_rules import (
    NgramModel,
    QualityThresholds,
    with_quality_results,
)
from mailwright.llm.repeated_spans import remove_repeated_spans
from mailwright.llm.simhash import near_duplicate_groups
from mailwright.llm.tables import read_labels, read_table
from mailwright.llm.token_counts import count_tokens
from mailwright.llm.token_shards import write_token_shards
from mailwright.llm.tokenizer import resolve_tokenizer_path
from mailwright.llm.toxicity import ToxicityModel, with_toxicity
from mailwright.llm.training import is_held_out
from mailwright.sources.scratch import resolve_output_folder, stage

TRAINING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024


def benchmark_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and its alignment."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_matches(docs_df, benchmark_df, rules)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(tokenizer)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    docs_df = read_table(spark, data_dir, "documents")
    groups_df = near_duplicate_groups(docs_df, shingle_words, max_distance)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = TRAINING_TOKENIZER,
    window: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Pack document chunks into training sequences and return their positions and checksums."""
    docs_df = read_table(spark, data_dir, "documents")
    chunks_df = tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(tokenizer), window, end_id
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens"), window
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and the number of replacements."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs_df, get_session_key(spark))


def repeated_span_removal(
    spark: SparkSession, data_dir: str, *, min_length: int = 50
) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining text."""
    deduped_df = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_length
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=4, fold=2)
    model = ToxicityModel.train(
        docs_df, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _build_predictions(
        with_toxicity(docs_df, model), "toxicity", held_out, threshold
    )


def token_shard_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer: str = TRAINING_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write token IDs to searchable shards, then read them back and summarize each document."""
    docs_df = read_table(spark, data_dir, "documents")
    shard_dir = resolve_output_folder(spark, output_dir)
    stored_df = write_token_shards(
        docs_df, shard_dir, resolve_tokenizer_path(tokenizer), end_id
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels for evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=5, fold=0)
    scored_df = classify_quality(
        docs_df, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _build_predictions(scored_df, "score", held_out, threshold)


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return whether each document passes the quality filter, with the underlying metrics."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = NgramModel.train(docs_df, read_labels(spark, data_dir, "quality"))
    return with_quality_results(docs_df, model, thresholds).drop("text")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    recipe: MixConfig = MixConfig(),
) -> DataFrame:
    """Mix sources by weight and report the number of words sampled from each document.

    ``weights`` are assigned round-robin to the sources in code point order.
    """
    docs_df = read_table(spark, data_dir, "documents")
    row_id = F.monotonically_increasing_id().alias("row")
    sizes_df = stage(
        docs_df.select(row_id, "doc_id", "source", word_count(docs_df).alias("size"))
    )
    plan_df = plan_mix(
        sizes_df, assign_round_robin_weights(sizes_df, weights), recipe, F.col("size")
    )
    # Union with the plan so documents excluded from the mix are still reported.
    combined_df = replicate_rows(plan_df).unionByName(plan_df, allowMissingColumns=True)
    return (
        combined_df.groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(
            (F.count("copy") * F.col("size")).alias("taken"),
            F.count("copy").alias("copies"),
        )
        .drop("row")
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation prefix with its conversation count and prefix-sharing savings."""
    return build_prefix_trie(
        read_table(spark, data_dir, "conversations")
    ).with_ending_digests()


def hard_negative_triples(
    spark: SparkSession,
    data_dir: str,
    *,
    anchor_every: int = 100,
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Mine positives and hard negatives for rows whose ID is a multiple of ``anchor_every``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(
        embeddings_df, F.col("vec_id") % anchor_every == 0, mining
    )


def _build_predictions(
    scored_df: DataFrame, score: str, held_out: Column, threshold: float
) -> DataFrame:
    """Build binary predictions, assigning label 1 to scores at or above the threshold."""
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score).alias("score"),
        (F.col(score) >= threshold).cast("int").alias("predicted"),
    )
