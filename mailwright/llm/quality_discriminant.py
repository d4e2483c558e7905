"""Classify quality with regularized quadratic discriminant analysis (QDA) of document statistics.

Each class is modeled as a Gaussian over twelve transformed statistics. High-quality text forms a
tight cluster surrounded by low-quality text, which per-class covariances capture but a linear
decision boundary cannot. Regularization follows Friedman ("Regularized Discriminant Analysis",
1989).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.llm.arrays import sigmoid
from mailwright.llm.columns import id_column
from mailwright.llm.statistics import compute_text_statistics
from mailwright.llm.tasks import Columns, to_list_array, map_batches, with_text_metrics
from mailwright.llm.texts import Texts
from mailwright.llm.training import clean_labels
from mailwright.sources.scratch import stage

# Each ratio feature is a (numerator, denominator) pair of counts.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
NUM_FEATURES = len(_RATIO_FEATURES) + 2
# Variance floor for features that are constant in the training data, such as the symbol ratio.
_MIN_VARIANCE = 1e-3

_FEATURE_SCHEMA = pa.schema({"features": pa.list_(pa.float64())})
_MOMENT_SCHEMA = pa.schema({"cell": pa.int32(), "sum": pa.float64()})
_SCORE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "score": pa.float64(), "log_odds": pa.float64()}
)


def classify_quality(
    docs: DataFrame, labels: DataFrame, shrinkage: float = 0.05
) -> DataFrame:
    """Train on all of ``labels`` (``doc_id``, ``label``) and score every row of ``docs``.

    Returns ``doc_id``, ``score`` (the probability of label 1) and ``log_odds``, which can still
    rank documents whose scores round to 0 or 1. The texts are scanned once.

    Null text is scored as empty. Duplicate rows, duplicate ids and null ids are preserved in the
    output. Training deduplicates rows and ignores invalid or conflicting labels. If either class
    has no examples, every document gets the smoothed prior for label 1. Very long text is processed
    in full, in slices, using a few numbers per word. Empty input produces empty output. Other
    columns are dropped.
    """
    featurized = with_features(docs.select("doc_id", "text"))
    features = stage(featurized.select(id_column(featurized), "features"))
    return Discriminant.fit(features, labels, shrinkage).score(features)


def with_features(docs: DataFrame) -> DataFrame:
    """Add ``features``: log-scaled sizes and variance-stabilized (arcsine square root) ratios."""

    def extract_features(texts: Texts) -> Columns:
        counts = compute_text_statistics(texts)
        ratios = [
            counts[num] / np.maximum(counts[denom], 1) for num, denom in _RATIO_FEATURES
        ]
        sizes = [
            counts["n_words"],
            counts["word_chars"] / np.maximum(counts["n_words"], 1),
        ]
        matrix = np.concatenate([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).T
        return {
            "features": to_list_array(
                matrix.ravel(), np.arange(len(texts) + 1) * NUM_FEATURES
            )
        }

    return with_text_metrics(docs, extract_features, _FEATURE_SCHEMA)


@dataclass(frozen=True)
class Gaussian:
    """A Gaussian that stores its inverse Cholesky factor so scoring takes one matrix product."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, samples: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant shared by all classes."""
        mahalanobis = np.square((samples - self.mean) @ self.whitener.T).sum(axis=1)
        return np.log(self.whitener.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """A QDA model: class-conditional densities for labels 0 and 1, and label 1's prior log odds."""

    negative: Gaussian
    positive: Gaussian
    prior_log_odds: float

    @classmethod
    def fit(
        cls, features: DataFrame, labels: DataFrame, shrinkage: float
    ) -> Discriminant:
        """Estimate the class densities from moments aggregated in Spark over all labeled documents.

        Each class covariance is blended with the pooled covariance, weighted as one extra example
        per feature, which matters only for rare classes. It is then shrunk towards its diagonal by
        ``shrinkage``.
        """
        examples = features.distinct().join(clean_labels(labels), "doc_id")
        sums = (
            map_batches(examples, _compute_moments, _MOMENT_SCHEMA)
            .groupBy("cell")
            .agg(F.sum("sum"))
        )
        moments = np.zeros((2, NUM_FEATURES + 1, NUM_FEATURES + 1))
        for flat_idx, total in sums.collect():
            moments.flat[flat_idx] = total
        counts = moments[:, 0, 0]
        prior = float(np.log((counts[1] + 0.5) / (counts[0] + 0.5)))
        if not counts.all():
            standard_normal = Gaussian.of(np.zeros(NUM_FEATURES), np.eye(NUM_FEATURES))
            return cls(standard_normal, standard_normal, prior)

        means = moments[:, 0, 1:] / counts[:, None]
        scatters = moments[:, 1:, 1:] - np.einsum("k,ki,kj->kij", counts, means, means)
        pooled_cov = scatters.sum(axis=0) / counts.sum()
        densities = []
        for count, mean, scatter in zip(counts, means, scatters, strict=True):
            cov = (scatter + NUM_FEATURES * pooled_cov) / (count + NUM_FEATURES)
            shrunk_cov = (1 - shrinkage) * cov + np.diag(
                shrinkage * cov.diagonal() + _MIN_VARIANCE
            )
            densities.append(Gaussian.of(mean, shrunk_cov))
        return cls(*densities, prior)

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        log_likelihood_ratio = self.positive.log_density(
            samples
        ) - self.negative.log_density(samples)
        return self.prior_log_odds + log_likelihood_ratio

    def score(self, features: DataFrame) -> DataFrame:
        """Score the ``features`` column, returning ``doc_id``, ``score`` and ``log_odds``."""

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                log_odds = self.log_odds(_points(batch))
                yield {
                    "doc_id": batch["doc_id"],
                    "score": sigmoid(log_odds),
                    "log_odds": log_odds,
                }

        return map_batches(
            features.select(id_column(features), "features"),
            score_batches,
            _SCORE_SCHEMA,
        )


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch["features"].flatten().to_numpy().reshape(-1, NUM_FEATURES)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Accumulate each class's Gram matrix of the features with a constant 1 prepended."""
    sums = np.zeros((2, NUM_FEATURES + 1, NUM_FEATURES + 1))
    for batch in batches:
        samples = np.insert(_points(batch), 0, 1.0, axis=1)
        for label in (0, 1):
            class_samples = samples[batch["label"].to_numpy() == label]
            sums[label] += class_samples.T @ class_samples
    yield {"cell": np.arange(sums.size), "sum": sums.ravel()}
