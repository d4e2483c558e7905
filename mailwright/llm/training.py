"""Shared classifier utilities: label cleaning, holdout folds, bounded sampling and an optimizer."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.llm.arrays import dot
from mailwright.llm.columns import id_column, select_keyed_texts
from mailwright.llm.texts import Texts
from mailwright.sources.scratch import literal_frame, stage

logger = logging.getLogger(__name__)

NUM_FOLDS = 3
# Texts short enough for this many to fit in a label's byte budget are sampled before longer ones.
_MIN_EXAMPLES = 16
_CONVERGENCE_WINDOW = 10


class TrainingError(RuntimeError):
    """Raised when labelled data exists but training cannot produce a reliable model."""


def is_held_out(folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id``, cast to string, maps to ``fold``. False for nulls."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, dropping null ids, non-binary labels and ids with conflicts."""
    return (
        labels.select(id_column(labels), F.col("label").try_cast("int"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )


@dataclass(frozen=True)
class SampleSize:
    """Per-label limits on the document count and total text bytes of a training sample."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """Untruncated labelled texts, with ``weights`` that restore the original class distribution."""

    texts: Texts
    labels: np.ndarray
    weights: np.ndarray

    @property
    def log_odds(self) -> float:
        """The smoothed log odds of label 1, the only signal available in a single-class sample."""
        smoothed_counts = np.bincount(self.labels, self.weights, minlength=2) + 0.5
        return float(np.log(smoothed_counts[1] / smoothed_counts[0]))


def draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleSize
) -> Sample:
    """Sample the first documents of each label, ordered by a hash of their ids.

    This keeps a rare class in full and downsamples a common one. Duplicate ids resolve to the
    lexicographically smallest text. Texts are never truncated: those over budget are skipped, and
    very long ones are considered last. Raises ``TrainingError`` if this leaves a label with too
    few examples.
    """
    matched_labels = stage(
        clean_labels(labels).join(docs.select(id_column(docs)), "doc_id", "left_semi")
    )
    label_counts = dict(matched_labels.groupBy("label").count().collect())
    totals = np.array([label_counts.get(label, 0) for label in (0, 1)])
    if not totals.all():
        logger.warning(
            "the documents lack a label (%s), so a model can learn only shares",
            label_counts,
        )
    id_hash = F.xxhash64("doc_id").alias("ticket")
    strata = (
        matched_labels.filter(F.col("label") == n).orderBy(id_hash).limit(limits.rows)
        for n in (0, 1)
    )
    candidates = stage(
        select_keyed_texts(docs)
        .join(F.broadcast(DataFrame.unionByName(*strata)), "doc_id")
        .filter(F.octet_length("text") <= limits.text_bytes)
        .groupBy(id_hash, "label")
        .agg(F.min("text").alias("text"))
    )
    text_sizes = candidates.select("ticket", "label", F.octet_length("text")).collect()
    selected_hashes = literal_frame(
        docs.sparkSession,
        _select_within_budget(text_sizes, limits.text_bytes),
        "ticket bigint",
    )
    sampled = (
        candidates.join(F.broadcast(selected_hashes), "ticket")
        .toArrow()
        .sort_by("ticket")
    )

    sampled_labels = sampled["label"].to_numpy()
    sampled_counts = np.bincount(sampled_labels, minlength=2)
    if (sampled_counts < np.minimum(totals, min(limits.rows, NUM_FOLDS))).any():
        raise TrainingError(
            f"only {sampled_counts} of {totals} labelled texts fit into {limits}"
        )
    weights = (
        len(sampled_labels)
        * totals[sampled_labels]
        / (totals.sum() * sampled_counts[sampled_labels])
    )
    return Sample(Texts.of(sampled["text"]), sampled_labels, weights)


def _select_within_budget(
    text_sizes: list[tuple[int, int, int]], byte_budget: int
) -> Iterator[tuple[int]]:
    remaining_bytes = [byte_budget] * 2
    size_threshold = byte_budget // _MIN_EXAMPLES
    for id_hash, label, size in sorted(
        text_sizes, key=lambda row: (max(row[2], size_threshold), row[0])
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            yield (id_hash,)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_steps: int = 2_000,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimize ``objective``, which returns its value and gradient, using L-BFGS.

    Converges when the relative improvement over ten steps is below ``tolerance``, or when the line
    search finds no useful step. Raises ``TrainingError`` if not converged within ``max_steps``.
    """
    value, gradient = objective(point)
    recent_values = deque([np.inf], maxlen=_CONVERGENCE_WINDOW)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=6)
    scale = 1 / max(dot(gradient, gradient) ** 0.5, 1e-12)
    for step in range(max_steps):
        if recent_values[0] - value < tolerance * abs(value):
            break
        recent_values.append(value)
        direction, alphas = -gradient, []
        for point_delta, grad_delta, curvature in reversed(history):
            alphas.append(dot(point_delta, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for (point_delta, grad_delta, curvature), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            direction += (alpha - dot(grad_delta, direction) / curvature) * point_delta

        while (expected_decrease := -dot(gradient, direction)) > 1e-7 * max(value, 1.0):
            new_value, new_gradient = objective(point + direction)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            break
        grad_delta = new_gradient - gradient
        if (curvature := dot(direction, grad_delta)) > 0:
            history.append((direction, grad_delta, curvature))
            scale = curvature / dot(grad_delta, grad_delta)
        point = point + direction
        value = new_value
        gradient = new_gradient
    else:
        raise TrainingError(
            f"no convergence in {max_steps} steps; the objective is at {value:.6g}"
        )
    logger.info("converged after %s steps, with the objective at %.6g", step, value)
    return point
