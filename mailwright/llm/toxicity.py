"""A bag-of-subwords toxicity classifier (Joulin et al., "Bag of Tricks", 2016).

Each word is represented by itself and its character n-grams, so an unseen misspelling shares most
of its embeddings with the original word. A passage's subword embeddings are averaged and passed
through a linear softmax layer. The layer and the embeddings are trained jointly.

Averaging over a whole document would dilute a single insult in a long text. Embeddings are
therefore averaged over passages of a few words, and the softmax has one "clean" class plus one
"toxic" class for each passage of the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailwright.llm.arrays import (
    hash_to_buckets,
    dot,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_sums,
    sigmoid,
)
from mailwright.llm.tasks import with_text_metrics
from mailwright.llm.texts import Texts
from mailwright.llm.training import Sample, SampleSize, draw_stratified_sample, minimize

SAMPLE_SIZE = SampleSize(rows=4_000, text_bytes=16 << 20)
_BUCKET_BITS = 18
_SUBWORD_BYTES = (3, 4, 5)
_VOCABULARY_BYTES = 1 << 18
_SCORE_SCHEMA = pa.schema({"toxicity": pa.float64()})


@dataclass(frozen=True)
class Hyperparameters:
    """The model shape and the L2 ``penalty`` on the embeddings and output layer."""

    dimensions: int = 4
    passage_words: int = 3
    penalty: float = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with one ``embeddings`` row per hash bucket and one ``layer`` row per label."""

    embeddings: np.ndarray
    layer: np.ndarray
    bias: float
    passage_words: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_size: SampleSize = SAMPLE_SIZE,
        hparams: Hyperparameters = Hyperparameters(),
    ) -> ToxicityModel:
        """Train on a bounded sample of the documents labelled 1 (toxic) or 0 in ``labels``."""
        return cls.fit(draw_stratified_sample(docs, labels, sample_size), hparams)

    @classmethod
    def fit(
        cls, sample: Sample, hparams: Hyperparameters = Hyperparameters()
    ) -> ToxicityModel:
        """Minimise L2-regularised log loss over the layer and the observed subwords' embeddings.

        If either class is missing, the model predicts the positive class prior for every text.
        """
        bags = SubwordBags.of(sample.texts, hparams.passage_words)
        pa.default_memory_pool().release_unused()
        seen_buckets = np.flatnonzero(bags.shared_out(bags.sizes))

        def build_model(params: np.ndarray) -> ToxicityModel:
            weights = params[1:].reshape(-1, hparams.dimensions)
            embeddings = np.zeros((1 << _BUCKET_BITS, hparams.dimensions), params.dtype)
            embeddings[seen_buckets] = weights[2:]
            return cls(embeddings, weights[:2], float(params[0]), hparams.passage_words)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, bias_grad, layer_grad, embedding_grad = build_model(params).loss(
                bags, sample
            )
            weights = params[1:]
            weight_grad = np.concatenate(
                [layer_grad, embedding_grad[seen_buckets]]
            ).ravel()
            # Add one empty, non-toxic example to anchor the score of texts with no known subwords.
            loss += (
                np.logaddexp(0, params[0]) + hparams.penalty * dot(weights, weights) / 2
            )
            bias_grad += sigmoid(params[0])
            return loss, np.append(bias_grad, weight_grad + hparams.penalty * weights)

        init_params = np.zeros((len(seen_buckets) + 2, hparams.dimensions))
        init_params[:2] = np.random.default_rng(0).normal(size=init_params[:2].shape)
        init_params = np.append(sample.log_odds, init_params)
        has_both_labels = np.bincount(sample.labels, minlength=2).all()
        return build_model(
            minimize(objective, init_params) if has_both_labels else init_params
        )

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic."""

        def aggregate_passages(chunk: Texts) -> np.ndarray:
            bags = SubwordBags.of(chunk, self.passage_words)
            odds_sums = run_sums(
                bags.odds(self.subword_logits), bags.first_passage, np.float64
            )
            return np.array([odds_sums, np.diff(bags.first_passage)])

        return sigmoid(
            self.bias + np.log(_mean_odds(*texts.summed(aggregate_passages)))
        )

    @cached_property
    def subword_logits(self) -> np.ndarray:
        """The logit of each bucket. The layer is linear, so it can be applied before averaging."""
        return np.einsum("rd,d", self.embeddings, self.layer[1] - self.layer[0])

    def loss(
        self, bags: SubwordBags, sample: Sample
    ) -> tuple[float, float, np.ndarray, np.ndarray]:
        """Return the weighted log loss and its gradients for the bias, layer and embeddings."""
        odds = bags.odds(self.subword_logits)
        passage_counts = np.diff(bags.first_passage)
        odds_sums = run_sums(odds, bags.first_passage, np.float64)
        log_odds = self.bias + np.log(_mean_odds(odds_sums, passage_counts))
        loss = dot(sample.weights, np.logaddexp(0, log_odds) - sample.labels * log_odds)
        errors = sample.weights * (sigmoid(log_odds) - sample.labels)
        logit_grad = bags.shared_out(
            errors.repeat(passage_counts) * odds / odds_sums.repeat(passage_counts)
        )
        layer_grad = np.einsum("r,rd", logit_grad, self.embeddings)
        embedding_grad = np.outer(logit_grad, self.layer[1] - self.layer[0])
        return loss, errors.sum(), np.array([-layer_grad, layer_grad]), embedding_grad


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability (0 to 1) that any part of the text is toxic.

    Null or empty texts score the same as texts with no known subwords. Very long texts are scored
    in full, a megabyte at a time. Rows are scored independently, so ids and duplicates have no
    effect, and empty input produces an empty result. An existing ``toxicity`` column is replaced;
    other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_metrics(
        docs,
        lambda texts: {"toxicity": broadcast_model.value.scores(texts)},
        _SCORE_SCHEMA,
    )


@dataclass(frozen=True)
class SubwordBags:
    """Ragged arrays mapping texts to passages, passages to word ids, and words to hash buckets.

    ``spellings`` holds one ``(buckets, offsets)`` pair per vocabulary chunk, which keeps
    intermediate arrays small.
    """

    first_passage: np.ndarray
    first_word: np.ndarray
    word_ids: np.ndarray
    spellings: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: Texts, passage_words: int) -> SubwordBags:
        """Split each text evenly into the fewest passages of at most ``passage_words`` words."""
        vocabulary, word_ids, offsets = texts.numbered(Texts.plain_words)
        vocab_chunks = list(vocabulary.in_portions(_VOCABULARY_BYTES)) or [vocabulary]
        word_counts = np.diff(offsets)
        passage_counts = -(-word_counts // passage_words)
        text_idx = offsets_to_run_ids(sizes_to_offsets(passage_counts))
        relative_starts = (
            concat_ranges(0 * passage_counts, passage_counts)
            * word_counts[text_idx]
            // passage_counts[text_idx]
        )
        first_word = np.append(offsets[text_idx] + relative_starts, len(word_ids))
        return cls(
            sizes_to_offsets(passage_counts),
            first_word,
            word_ids,
            list(map(_hash_subwords, vocab_chunks)),
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of subwords in each passage."""
        return self._per_passage([np.diff(offsets) for _, offsets in self.spellings])

    def odds(self, subword_logits: np.ndarray) -> np.ndarray:
        """Compute each passage's odds from the mean logit of its subwords."""
        word_logits = [
            run_sums(subword_logits.take(buckets), offsets, np.float64)
            for buckets, offsets in self.spellings
        ]
        return np.exp(np.clip(self._per_passage(word_logits) / self.sizes, -500, 500))

    def shared_out(self, passage_values: np.ndarray) -> np.ndarray:
        """Distribute each passage's value evenly over its subwords and sum by hash bucket."""
        occurrence_values = (passage_values / self.sizes).repeat(
            np.diff(self.first_word)
        )
        word_sums = np.bincount(self.word_ids, occurrence_values)
        bucket_sums = np.zeros(1 << _BUCKET_BITS)
        for buckets, offsets in self.spellings:
            chunk_sums, word_sums = np.split(word_sums, [len(offsets) - 1])
            bucket_sums += np.bincount(
                buckets, chunk_sums.repeat(np.diff(offsets)), len(bucket_sums)
            )
        return bucket_sums

    def _per_passage(self, word_values: list[np.ndarray]) -> np.ndarray:
        return run_sums(
            np.concatenate(word_values)[self.word_ids], self.first_word, np.float64
        )


def _mean_odds(odds_sums: np.ndarray, passage_counts: np.ndarray) -> np.ndarray:
    return np.divide(
        odds_sums, passage_counts, out=np.ones(len(odds_sums)), where=passage_counts > 0
    )


def _hash_subwords(words: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash each space-padded word and its n-grams, returning bucket ids and per-word offsets."""
    padded_data = np.insert(words.data, np.repeat(words.offsets, 2)[1:-1], ord(" "))
    padded = Texts(padded_data, words.offsets + 2 * np.arange(len(words) + 1))
    starts = padded.offsets[:-1]
    ngram_counts = [np.maximum(padded.sizes - size + 1, 0) for size in _SUBWORD_BYTES]
    offsets = sizes_to_offsets(1 + sum(ngram_counts))
    hashes = np.empty(offsets[-1], np.uint64)
    hashes[offsets[:-1]] = padded.hashes(starts, padded.offsets[1:])
    write_pos = offsets[:-1] + 1
    for size, count in zip(_SUBWORD_BYTES, ngram_counts, strict=True):
        hashes[concat_ranges(write_pos, count)] = padded.grams(
            size, concat_ranges(starts, count)
        )
        write_pos += count
    return hash_to_buckets(hashes, _BUCKET_BITS).astype(np.int32), offsets
