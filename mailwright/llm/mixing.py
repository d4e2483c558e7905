"""Mix corpus sources to target weights by upsampling and downsampling documents.

A source's sampling rate is its target size divided by the total size of its documents. Each
document is emitted ``floor(rate)`` times, plus once more if its normalized hash is below the
fractional part of the rate. Documents are never sorted or grouped, so large sources do not cause
skew. The source table is never collected to the driver, so every web host can be its own source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.llm.columns import id_column, text_column, unique_column_name
from mailwright.operators.joins import lookup_join
from mailwright.operators.ranking import with_rank
from mailwright.sources.scratch import stage

_PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies")


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: output size as a fraction of the corpus (``share``) and maximum copies per document."""

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.share < math.inf or self.max_repeats < 1:
            raise ValueError(
                "a mix needs a share of zero or more, and at least one repeat"
            )


def word_count(docs: DataFrame) -> Column:
    """Count words delimited by ASCII whitespace without materializing a word array."""
    initials = F.regexp_replace(
        F.concat(F.lit(" "), text_column(docs)), r"\s++(\S?)\S*+", "$1"
    )
    return F.length(initials).cast("bigint")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order, nulls last."""
    if not weights:
        raise ValueError("there has to be at least one weight")
    sources = docs.select(docs["source"].cast("string").alias("source")).distinct()
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    return with_rank(sources, [F.asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    recipe: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return the mixed corpus: each ``plan_mix`` row repeated ``copies`` times, numbered by ``copy``."""
    return replicate_rows(plan_mix(docs, weights, recipe, size))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    recipe: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Add per-document ``size`` and ``copies``, and per-source ``source_size``, ``target`` and ``rate``.

    ``weights`` has ``source`` and ``weight`` columns. ``size`` defaults to the word count, but can
    be another column such as a token count. The mix is allocated to sources in proportion to weight.
    Each target is capped at ``max_repeats`` times the source size. The excess is redistributed to
    other sources, and the mix is smaller than requested if all are capped. A source's expected
    sampled size equals its target, with a standard deviation of at most half the square root of the
    sum of its squared document sizes.

    A null source is treated like any other. Sources without a positive, finite weight get a target
    of zero, and multiple weights for a source are summed. Null or empty texts and null or negative
    sizes count as size zero; very long texts are counted in full. Duplicate rows are kept, and rows
    with the same id, source and size get the same sampling hash, so the mix is deterministic across
    reruns and partitionings. Empty input produces empty output. Other columns are preserved unless
    an added column has the same name.
    """
    doc_size = (
        word_count(docs) if size is None else F.greatest(size.cast("bigint"), F.lit(0))
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        id_column(docs),
        _source_key(docs),
        doc_size.alias("size"),
    )
    source_sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    with_rates = lookup_join(
        rows, _compute_sampling_rates(source_sizes, weights, recipe), ["source"]
    )

    sampling_hash = F.xxhash64(F.lit(recipe.seed), "doc_id", "source", "size")
    uniform_draw = F.shiftrightunsigned(sampling_hash, 11) / float(1 << 53)
    base_copies = F.floor("rate")
    copies = base_copies + (uniform_draw < F.col("rate") - base_copies).cast("bigint")

    plan_col = unique_column_name(docs, "plan")
    mix_plan = with_rates.withColumn("copies", copies).select(
        "row.*", F.struct(*_PLAN_COLUMNS).alias(plan_col)
    )
    return mix_plan.withColumns(
        {name: mix_plan[plan_col][name] for name in _PLAN_COLUMNS}
    ).drop(plan_col)


def replicate_rows(mix_plan: DataFrame) -> DataFrame:
    """Repeat each ``plan_mix`` row ``copies`` times, adding a 1-based ``copy`` number."""
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return mix_plan.withColumn("copy", F.explode(copy_numbers))


def mix_report(mix_plan: DataFrame) -> DataFrame:
    """Summarize ``plan_mix`` by source: target, sampled size (``taken``) and standard deviation (``spread``)."""
    size, fraction = F.col("size"), F.col("rate") % 1
    return mix_plan.groupBy("source", "source_size", "target", "rate").agg(
        F.count("*").alias("documents"),
        F.sum("copies").alias("copies"),
        F.sum(size * F.col("copies")).alias("taken"),
        F.sqrt(F.sum(fraction * (1 - fraction) * size * size)).alias("spread"),
    )


def _source_key(df: DataFrame) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(df["source"].cast("string").alias("name")).alias("source")


def _compute_sampling_rates(
    source_sizes: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    weight = F.col("weight")
    size = F.col("source_size")
    valid_weights = (
        weights.select(
            _source_key(weights), weights["weight"].cast("double").alias("weight")
        )
        .filter((weight > 0) & (weight < math.inf))
        .groupBy("source")
        .agg(F.sum(weight).alias("weight"))
    )
    sources = stage(
        source_sizes.join(valid_weights, "source", "left").fillna(0.0, "weight")
    )
    limit = size.cast("double") * recipe.max_repeats
    target = F.when(weight > 0, F.least(weight * _level(sources, limit, recipe), limit))
    rate = F.when(target == limit, recipe.max_repeats).otherwise(
        F.try_divide(target, size)
    )
    return sources.select(
        "source",
        "source_size",
        F.coalesce(target, F.lit(0.0)).alias("target"),
        F.when(target > 0, rate).otherwise(0.0).alias("rate"),
    )


def _level(sources: DataFrame, limit: Column, recipe: MixConfig) -> float:
    """Solve for the size per unit weight that reaches the mix size, with each source capped at ``limit``.

    Redistributing the excess from capped sources is Newton's method on a concave function, so the
    number of iterations is at most logarithmic in the sizes and weights.
    """
    weight, size_per_weight = F.col("weight"), 0.0
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= limit)
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return size_per_weight
        next_estimate = (
            recipe.share * corpus_size - (capped_size or 0.0)
        ) / uncapped_weight
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
