"""Quality filter: two heuristic rules plus a calibrated logistic regression on hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_to_buckets,
    dot,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_sums,
    sigmoid,
)
from mailwright.llm.statistics import compute_text_statistics
from mailwright.llm.tasks import Columns, with_text_metrics
from mailwright.llm.texts import Texts
from mailwright.llm.training import (
    NUM_FOLDS,
    Sample,
    SampleSize,
    draw_stratified_sample,
    minimize,
)

SAMPLE_SIZE = SampleSize(rows=1_000, text_bytes=3 << 20)
_BUCKET_BITS = 18
# Extra zero-weight bucket for n-grams that extend past the end of a text.
_SENTINEL_BUCKET = 1 << _BUCKET_BITS
_CHAR_NGRAM_SIZES = (1, 2, 3)
_CODE_POINT_BITS = np.uint64(21)
_REGULARIZATION_STRENGTH = 1e-4

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_QUALITY_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "probability": pa.float64(),
    }
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """Calibrated linear classifier over hashed word 1-2-grams and character 1-3-grams.

    Each feature is an n-gram's relative frequency among the text's n-grams of the same type, which
    normalizes for text length.
    """

    weights: np.ndarray
    intercept: float

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, sample_size: SampleSize = SAMPLE_SIZE
    ) -> NgramModel:
        """Train on a bounded sample of the documents labeled 1 (high quality) or 0."""
        return cls.fit(draw_stratified_sample(docs, labels, sample_size))

    @classmethod
    def fit(cls, sample: Sample) -> NgramModel:
        """Fit an L2-regularized model per fold, average them, and calibrate with Platt scaling.

        Calibration uses out-of-fold scores, weighted to the true class proportions. As an
        exception, a class's only example is included in every training split. If either class is
        missing, the model predicts the class prior for every text.
        """
        class_counts = np.bincount(sample.labels, minlength=2)
        if not class_counts.all():
            return cls(np.zeros(_SENTINEL_BUCKET + 1), sample.log_odds)
        features = _SparseRows.of(sample.texts)
        folds = np.argsort(np.argsort(sample.labels, kind="stable")) % NUM_FOLDS
        oof_margins = np.zeros(len(folds))
        mean_weights = np.zeros(_SENTINEL_BUCKET + 1)
        for fold in range(NUM_FOLDS):
            train_idx = np.flatnonzero(
                (folds != fold) | (class_counts[sample.labels] == 1)
            )
            weights = _fit_logistic_regression(
                features.take(train_idx), sample.labels[train_idx]
            )
            oof_margins[folds == fold] = features.margins(weights)[folds == fold]
            mean_weights += weights / NUM_FOLDS
        slope, intercept = _fit_platt_scaling(oof_margins, sample)
        return cls(
            np.append(slope * mean_weights[:-1], 0.0),
            slope * mean_weights[-1] + intercept,
        )

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        weight_sums, counts = texts.summed(self._totals, overlap=1).transpose(1, 0, 2)
        return sigmoid(
            self.intercept + (weight_sums / np.maximum(counts, 1)).sum(axis=0)
        )

    def _totals(self, texts: Texts) -> np.ndarray:
        """Return the weight sum and position count for each n-gram type and text."""
        totals_by_type = (
            (
                run_sums(self.weights.take(buckets), offsets, np.float64),
                np.diff(offsets),
            )
            for buckets, offsets in _iter_ngram_buckets(texts)
        )
        return np.array(list(totals_by_type))


def with_quality_results(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add each text's counts, ``base_failed``, the model's ``probability``, and ``kept``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; see ``compute_text_statistics``. A text fails the base rules if it has too
    few words or too many words in repeated n-grams. It is kept if it passes both rules and meets
    the probability threshold. All thresholds are inclusive.

    Null text is treated as empty: all counts are zero and it fails. Very long texts are scored in
    chunks without truncation, using a few numbers of memory per word. Rows are scored
    independently, so ids and duplicates have no effect, and empty input gives empty output. Input
    columns are preserved unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def evaluate_quality(texts: Texts) -> Columns:
        counts = compute_text_statistics(texts)
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        is_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        base_failed = (n_words < thresholds.min_words) | is_repetitive
        probability = broadcast_model.value.probabilities(texts)
        is_kept = ~base_failed & (probability >= thresholds.min_probability)
        return {
            **counts,
            "base_failed": base_failed,
            "kept": is_kept,
            "probability": probability,
        }

    return with_text_metrics(docs, evaluate_quality, _QUALITY_RESULT_SCHEMA)


def drop_low_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass the quality filter, with only their original columns."""
    scored = with_quality_results(
        docs.select(F.struct("*").alias("row"), "text"), model, thresholds
    )
    return scored.filter("kept").select("row.*")


def _iter_ngram_buckets(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-position hash buckets and per-text offsets for each n-gram type."""

    def assign_buckets(
        hashes: np.ndarray, offsets: np.ndarray, n: int
    ) -> tuple[np.ndarray, ...]:
        buckets = hash_to_buckets(hashes, _BUCKET_BITS)
        num_incomplete = np.minimum(np.diff(offsets), n - 1)
        buckets[concat_ranges(offsets[1:] - num_incomplete, num_incomplete)] = (
            _SENTINEL_BUCKET
        )
        return buckets, offsets

    words = texts.words()
    hashes = words.hashes()
    yield assign_buckets(hashes, words.offsets, 1)
    yield assign_buckets(
        hashes * GOLDEN_RATIO_64 + np.roll(hashes, -1), words.offsets, 2
    )
    code_points, offsets = texts.code_points()
    ngrams = np.zeros(len(code_points), np.uint64)
    for n in _CHAR_NGRAM_SIZES:
        ngrams <<= _CODE_POINT_BITS
        ngrams |= np.roll(code_points, 1 - n) + 1
        yield assign_buckets(ngrams, offsets, n)


@dataclass(frozen=True)
class _SparseRows:
    """Feature matrix in compressed sparse row (CSR) format."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> _SparseRows:
        parts = []
        for batch in texts.in_portions():
            keys, values = [], []
            for buckets, offsets in _iter_ngram_buckets(batch):
                ngram_keys = (offsets_to_run_ids(offsets) << 32 | buckets)[
                    buckets != _SENTINEL_BUCKET
                ]
                unique_keys, counts = np.unique(ngram_keys, return_counts=True)
                keys.append(unique_keys)
                values.append(counts / np.diff(offsets)[unique_keys >> 32])
            keys = np.concatenate(keys)
            values = np.concatenate(values)
            order = np.argsort(keys, kind="stable")
            sizes = np.bincount(keys >> 32, minlength=len(batch))
            parts.append(
                (keys[order] & 0xFFFFFFFF, values[order].astype(np.float32), sizes)
            )
        buckets, values, sizes = map(np.concatenate, zip(*parts, strict=True))
        return cls(buckets, values, sizes_to_offsets(sizes))

    def take(self, row_indices: np.ndarray) -> _SparseRows:
        sizes = np.diff(self.offsets)[row_indices]
        entries = concat_ranges(self.offsets[row_indices], sizes)
        return _SparseRows(
            self.buckets[entries], self.values[entries], sizes_to_offsets(sizes)
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with the weights, plus the intercept ``weights[-1]``."""
        terms = weights.astype(np.float32).take(self.buckets) * self.values
        return run_sums(terms, self.offsets, np.float32) + weights[-1]

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        terms = np.repeat(residuals, np.diff(self.offsets))
        terms *= self.values
        return np.append(
            np.bincount(self.buckets, terms, minlength=_SENTINEL_BUCKET),
            residuals.sum(),
        )


def _fit_logistic_regression(features: _SparseRows, labels: np.ndarray) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.margins(weights)
        coefs = np.append(weights[:-1], 0.0)
        loss = (np.logaddexp(0, margins) - labels * margins).sum()
        gradient = features.gradient(sigmoid(margins) - labels)
        return (
            loss + _REGULARIZATION_STRENGTH * dot(coefs, coefs) / 2,
            gradient + _REGULARIZATION_STRENGTH * coefs,
        )

    return minimize(objective, np.zeros(_SENTINEL_BUCKET + 1))


def _fit_platt_scaling(margins: np.ndarray, sample: Sample) -> np.ndarray:
    """Fit a slope and intercept mapping margins to log odds. Label smoothing keeps both finite."""
    smoothing = 1 / (np.bincount(sample.labels) + 2)
    targets = np.where(sample.labels == 1, 1 - smoothing[1], smoothing[0])
    design_matrix = np.stack([margins, np.ones_like(margins)], axis=1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ params
        loss = sample.weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return loss, (sample.weights * (sigmoid(log_odds) - targets)) @ design_matrix

    return minimize(objective, np.zeros(2))
