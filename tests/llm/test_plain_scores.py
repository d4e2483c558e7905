"""Tests that model scores match loop-based references and are independent of chunk size."""

from __future__ import annotations

import math
import re
import string
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailwright.llm import jobs, simhash, statistics, texts
from mailwright.llm.arrays import GOLDEN_RATIO_64
from mailwright.llm.quality_discriminant import with_features
from mailwright.llm.quality_rules import NgramModel
from mailwright.llm.toxicity import SubwordBags, ToxicityModel
from mailwright.llm.training import Sample
from tests.llm.corpus import (
    documents,
    reference_counts,
    generate_text,
    make_texts,
    split_words,
)
from tests.support import make_df

BUCKETS = 1 << 18
STRINGS = [
    "",
    " ",
    "a",
    "Ab, 12! #x\nAb, 12! #x\n\né; ok?",
    generate_text(1, 30),
    f"{generate_text(2, 9)} " * 3,
]


def word_hash(word: bytes) -> int:
    return int(make_texts([word]).hashes(np.array([0]), np.array([len(word)]))[0])


def bucket_index(value: int) -> int:
    return value * int(GOLDEN_RATIO_64) % 2**64 * BUCKETS >> 64


def subword_buckets(word: str) -> list[int]:
    padded = f" {word} ".encode()
    ngrams = (padded[i : i + n] for n in (3, 4, 5) for i in range(len(padded) - n + 1))
    return [
        bucket_index(word_hash(padded)),
        *(bucket_index(int.from_bytes(g, "little")) for g in ngrams),
    ]


@pytest.fixture(scope="module")
def ngram_model() -> NgramModel:
    return NgramModel(np.append(np.random.default_rng(0).normal(size=BUCKETS), 0), 0.25)


@pytest.fixture(scope="module")
def toxicity_model() -> ToxicityModel:
    normal = np.random.default_rng(0).normal
    return ToxicityModel(normal(size=(BUCKETS, 3)), normal(size=(2, 3)), -0.5, 8)


@pytest.mark.parametrize("text", [*STRINGS, "你好世界 🙂\x00"])
def test_quality_probability_sums_word_and_character_ngram_weights(ngram_model, text):
    word_hashes = [word_hash(word.encode()) for word in split_words(text)]
    bigram_hashes = [
        a * int(GOLDEN_RATIO_64) + b
        for a, b in zip(word_hashes, word_hashes[1:], strict=False)
    ]
    char_ngrams = (text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))
    packed_ngrams = [
        sum(ord(char) + 1 << 21 * i for i, char in enumerate(g[::-1]))
        for g in char_ngrams
    ]
    log_odds = ngram_model.intercept
    log_odds += sum(
        ngram_model.weights[bucket_index(n)] / len(word_hashes)
        for n in word_hashes + bigram_hashes
    )
    log_odds += sum(
        ngram_model.weights[bucket_index(n)] / len(text) for n in packed_ngrams
    )
    actual = ngram_model.probabilities(make_texts(["before", text, "after"]))[1]
    assert actual == pytest.approx(1 / (1 + math.exp(-log_odds)))


@pytest.mark.parametrize("text", STRINGS)
def test_toxicity_score_is_softmax_over_mean_pooled_embeddings(toxicity_model, text):
    model = toxicity_model
    words = re.findall(r"[^\W_]+", text.lower())
    n_passages, odds = math.ceil(len(words) / 8), []
    for n in range(n_passages):
        passage = words[
            n * len(words) // n_passages : (n + 1) * len(words) // n_passages
        ]
        bag = [
            model.embeddings[bucket]
            for word in passage
            for bucket in subword_buckets(word)
        ]
        clean, toxic = np.exp(model.layer @ np.mean(bag, axis=0))
        odds.append(toxic / clean)
    toxic = math.exp(model.bias) * np.mean(odds or [1])
    actual = model.scores(make_texts(["before", text, "after"]))[1]
    assert actual == pytest.approx(toxic / (1 + toxic))


def test_toxicity_gradient_matches_finite_differences(toxicity_model):
    sample = Sample(make_texts(STRINGS), np.arange(6) % 2, np.linspace(0.5, 2, 6))
    bags = SubwordBags.of(sample.texts, 8)
    rng = np.random.default_rng(1)
    _, *gradients = toxicity_model.loss(bags, sample)
    for name, gradient in zip(["bias", "layer", "embeddings"], gradients, strict=True):
        param, step = getattr(toxicity_model, name), 1e-6 * rng.normal(
            size=np.shape(gradient)
        )
        model_plus, model_minus = (
            replace(toxicity_model, **{name: param + sign * step}) for sign in (1, -1)
        )
        loss_delta = (
            model_plus.loss(bags, sample)[0] - model_minus.loss(bags, sample)[0]
        )
        assert loss_delta / 2 == pytest.approx(np.sum(gradient * step), rel=1e-4)


def test_every_training_subword_gets_an_embedding():
    examples = [generate_text(n, 20) for n in range(30)]
    model = ToxicityModel.fit(
        Sample(make_texts(examples), np.arange(30) % 2, np.ones(30))
    )
    seen_buckets = {
        bucket
        for word in re.findall(r"\w+", " ".join(examples))
        for bucket in subword_buckets(word)
    }
    assert set(np.flatnonzero(model.embeddings.any(axis=1))) == seen_buckets


def test_discriminant_features_match_transformed_reference_counts(spark):
    for _, text, features in with_features(documents(enumerate(STRINGS))).collect():
        n_words, n_chars, n_symbols, repeated_lines, repeats = reference_counts(text)
        words, n_lines = split_words(text), sum(
            bool(split_words(line)) for line in text.split("\n")
        )
        char_classes = (string.ascii_uppercase, string.digits, ".,;:", "!?")
        char_counts = [
            n_symbols,
            *(sum(char in char_class for char in text) for char_class in char_classes),
        ]
        word_counts = [
            sum(len(word.encode()) <= 3 for word in words),
            len(set(words)),
            repeats,
            n_lines,
        ]
        ratios = [n / max(n_chars, 1) for n in char_counts] + [
            n / max(n_words, 1) for n in word_counts
        ]
        arcsine_ratios = (
            math.asin(ratio**0.5)
            for ratio in [*ratios, repeated_lines / max(n_lines, 1)]
        )
        log_sizes = (math.log1p(n_words), math.log1p(n_chars / max(n_words, 1)))
        assert features == pytest.approx([*log_sizes, *arcsine_ratios])


def test_prediction_threshold_is_inclusive(spark):
    scores_df = make_df(
        "doc_id bigint, score double", [(1, math.nextafter(0.3, 0)), (2, 0.3)]
    )
    predictions = jobs._build_predictions(
        scores_df, "score", F.lit(False), 0.3
    ).collect()
    assert [row.predicted for row in sorted(predictions)] == [0, 1]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("aabé你 \n", max_size=60), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_metrics_are_independent_of_chunk_size(ngram_model, strings, chunk_bytes):
    def compute_metrics() -> np.ndarray:
        batch = make_texts(strings)
        fingerprint_halves = simhash._compute_fingerprints(3, batch)[
            "fingerprint"
        ].view(np.int32)
        counts = statistics.compute_text_statistics(batch).values()
        return np.concatenate(
            [fingerprint_halves, *counts, ngram_model.probabilities(batch)]
        )

    expected = compute_metrics()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(texts, "PORTION_BYTES", chunk_bytes)
        patch.setattr(statistics, "_WINDOWS_AT_ONCE", chunk_bytes)
        assert compute_metrics() == pytest.approx(expected, abs=1e-9, rel=0)
