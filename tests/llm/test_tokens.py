"""Test token counts, packing and shards against the tokenizer library's full-text encoding."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers

from mailwright.llm import jobs, tokenizer
from mailwright.llm.packing import (
    assemble_sequences,
    best_fit_plan,
    tokenize_and_chunk,
    pack_chunks,
)
from mailwright.llm.token_counts import count_tokens, build_pre_token_vocabulary
from mailwright.llm.token_shards import TokenShards, write_token_shards
from mailwright.llm.tokenizer import Encoder, BroadcastTokenizer, resolve_tokenizer_path
from mailwright.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    with_conflicting_columns,
    documents,
    reference_token_ids,
    library_tokenizer,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    make_texts,
)
from tests.support import make_df, rows_of

SPACES = " \n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u2028\u3000"
EDGE_CASE_FRAGMENTS = [*SPACES, *"\u0301aZİΣé你1.,;!'", "'s", "<|endoftext|>"]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def reference_best_fit(lengths: list[int], window: int) -> list[int]:
    """Run best-fit decreasing chunk by chunk and return each sequence's remaining capacity."""
    capacities = []
    for length in sorted(lengths, reverse=True):
        if not any(capacity >= length for capacity in capacities):
            capacities.append(window)
        capacities[
            capacities.index(
                min(capacity for capacity in capacities if capacity >= length)
            )
        ] -= length
    return sorted(capacities)


def check_remaining_capacity(placements, window: int) -> list[int]:
    """Assert that ``(sequence_id, offset, length)`` placements are contiguous.

    Return the remaining capacity of each sequence, sorted ascending.
    """
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    assert max(token_counts.values(), default=0) <= window
    return sorted(window - used for used in token_counts.values())


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_pre_token_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 10_000)
    encoder = Encoder(library_tokenizer(name).to_str())

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def check_encoding(texts):
        ids, offsets = encoder.encode(make_texts(texts), end_id=7)
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [[*reference_token_ids(text, name), 7] for text in texts]
        assert encoder._memo.nbytes < 30_000

    check_encoding()


def test_rejects_tokenizer_that_crosses_pre_token_boundaries(spark, tmp_path):
    stripping_tokenizer = Tokenizer.from_str(library_tokenizer(BYTE_BPE).to_str())
    stripping_tokenizer.normalizer = normalizers.Strip()
    stripping_tokenizer.save(str(tmp_path / "stripping.json"))
    with pytest.raises(ValueError, match="does not end a token"):
        BroadcastTokenizer.load(spark, str(tmp_path / "stripping.json"))


@pytest.mark.parametrize(
    "name, common", [(WORD_BPE, 0), (WORD_BPE, 10**5), (BYTE_BPE, 50)]
)
def test_edge_case_token_counts_are_independent_of_join_split(
    like_a_cluster, name, common
):
    counts_df = count_tokens(
        with_conflicting_columns(documents(edge_case_rows())),
        resolve_tokenizer_path(name),
        common,
    )
    assert rows_of(counts_df) == Counter(
        (doc_id, len((text or "").encode()), len(reference_token_ids(text, name)))
        for doc_id, text in edge_case_rows()
    )


def test_vocabulary_aggregates_pre_tokens_across_partitions(spark):
    docs = documents(
        [(n, "the cat unquestionablyish cat") for n in range(20)]
    ).repartition(4)
    vocabulary_df = build_pre_token_vocabulary(
        docs, BroadcastTokenizer.load(spark, resolve_tokenizer_path(WORD_BPE))
    )
    long_word = (
        b" unquestionablyish",
        20,
        len(reference_token_ids("unquestionablyish", WORD_BPE)),
    )
    assert rows_of(vocabulary_df) == Counter(
        [(b"the", 20, 1), (b" cat", 40, 1), long_word]
    )


def test_stored_corpus_token_counts_match_library(spark, small_dir):
    sizes = [
        (n, len(t.encode()), len(reference_token_ids(t, WORD_BPE)))
        for n, t in read_stored_rows(small_dir)
    ]
    assert rows_of(jobs.token_counts(spark, small_dir)) == Counter(
        (*s, s[2] > 2048) for s in sizes
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.data())
def test_packing_plan_matches_reference_best_fit(data):
    window = data.draw(st.integers(1, 40))
    histogram = data.draw(st.dictionaries(st.integers(1, window), st.integers(1, 15)))
    placements, ranks = [], []
    for length, first_rank, last_rank, seq_id, per_seq, offset in best_fit_plan(
        histogram, window
    ):
        ranks += range(first_rank, last_rank + 1)
        indices = range(last_rank + 1 - first_rank)
        placements += [
            (seq_id + i // per_seq, offset + i % per_seq * length, length)
            for i in indices
        ]
    lengths = sorted(Counter(histogram).elements(), reverse=True)
    assert ranks == list(range(1, len(lengths) + 1))
    assert [length for _, _, length in placements] == lengths
    assert check_remaining_capacity(placements, window) == reference_best_fit(
        lengths, window
    )


def test_packing_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**10) for length in range(1, 1025)}
    plan = best_fit_plan(histogram, 1024)
    assert plan[-1].last_rank == sum(histogram.values())
    assert len(plan) < 10_000


def test_packing_edge_case_rows_assigns_each_token_to_one_sequence(like_a_cluster):
    window = 96
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(documents(edge_case_rows())),
        resolve_tokenizer_path(BYTE_BPE),
        window,
        0,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'x' AS piece", "1 AS rank", "2 AS offset"), window
    )
    expected = Counter()
    for doc_id, text in edge_case_rows():
        ids = [*reference_token_ids(text), 0]
        starts = range(0, len(ids), window)
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + window]) for start in starts
        )
    rows = packed_df.collect()
    assert (
        Counter((r.doc_id, r.start, r.doc_tokens, *unpacked(r.ids)) for r in rows)
        == expected
    )
    assert {(row.piece, row.rank) for row in rows} == {("x", 1)}
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert check_remaining_capacity(placements, window) == reference_best_fit(
        [row.length for row in rows], window
    )

    sequences = {
        s.sequence_id: s.ids for s in assemble_sequences(packed_df, window, 9).collect()
    }
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in rows
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs = documents([(1, "a b c d"), (2, "a b c")])
    packed_df = pack_chunks(
        tokenize_and_chunk(docs, resolve_tokenizer_path(BYTE_BPE), 7, end_id=0), 7
    )
    actual = [
        unpacked(row.ids)
        for row in sorted(assemble_sequences(packed_df, 7, 9).collect())
    ]
    assert actual == [
        [*reference_token_ids("a b c d"), 0, 9, 9],
        [*reference_token_ids("a b c"), 0],
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(make_df("doc_id int, start int, length int", [(1, 0, length)]), 8)


def test_stored_corpus_packs_with_low_padding_overhead(spark, small_dir):
    ids = {
        doc_id: [*reference_token_ids(text), 0]
        for doc_id, text in read_stored_rows(small_dir)
    }
    rows = jobs.packed_pieces(spark, small_dir).collect()
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    for row in rows:
        assert row.ids_crc32 == checksum(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    remaining_capacities = check_remaining_capacity(
        [(row.sequence_id, row.offset, row.length) for row in rows], 1024
    )
    assert sum(remaining_capacities) < 0.02 * 1024 * len(remaining_capacities)


@pytest.mark.parametrize(
    "size, different", [(1, 1), (256, 2), (700, 256), (3000, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy(size, different):
    rng = np.random.default_rng(size)
    alphabet = rng.permutation(different)[: size // 2 + 1].astype("<u4")
    ids = rng.permutation(np.resize(alphabet, size))
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.unpacked().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token_id in [*ids[:20], different + 1]:
        start, end = sorted(rng.integers(0, size + 1, 2))
        assert (
            matrix.find(token_id).tolist() == np.flatnonzero(ids == token_id).tolist()
        )
        assert matrix.count(token_id, start, end) == (ids[start:end] == token_id).sum()


def test_edge_case_rows_round_trip_through_shards_in_doc_id_order(
    like_a_cluster, tmp_path
):
    docs = with_conflicting_columns(documents(edge_case_rows()))
    store = write_token_shards(
        docs, str(tmp_path), resolve_tokenizer_path(BYTE_BPE), 2, shard_tokens=300
    )
    rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert Counter((row.doc_id, *unpacked(row.ids)) for row in rows) == Counter(
        (doc_id, *reference_token_ids(text), 2) for doc_id, text in edge_case_rows()
    )
    non_null_ids = sorted(
        doc_id for doc_id, _ in edge_case_rows() if doc_id is not None
    )
    assert [row.doc_id for row in rows] == [None] * 3 + non_null_ids
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(docs, str(tmp_path), resolve_tokenizer_path(BYTE_BPE), 2)


def test_shards_are_compact_and_searchable_without_decoding(
    spark, like_a_cluster, tmp_path
):
    rows = [(n, generate_text(n, 2000)) for n in range(40)]
    write_token_shards(
        documents(rows), str(tmp_path), resolve_tokenizer_path(BYTE_BPE), 2, 30_000
    )
    corpus = [
        (n, *occurrence)
        for n, text in rows
        for occurrence in enumerate([*reference_token_ids(text), 2])
    ]
    ids = [token_id for _, _, token_id in corpus]
    shards = list(tmp_path.glob("shards/*.parquet"))
    assert len(shards) > 3
    assert sum(file.stat().st_size for file in shards) < 1.3 * len(ids)

    store = TokenShards(spark, str(tmp_path))
    positions = [0, 1, 50_000, len(ids) - 1]
    assert dict(store.tokens_at([*positions, len(ids)]).collect()) == {
        p: ids[p] for p in positions
    }
    counts = dict(store.count([2, ids[5], 50_255], 100, 90_000).collect())
    assert counts == {
        target_id: ids[100:90_000].count(target_id) for target_id in (2, ids[5])
    }
    occurrences = [
        (pos, n, offset)
        for pos, (n, offset, token) in enumerate(corpus)
        if token == ids[5]
    ]
    assert rows_of(store.find(ids[5])) == Counter(occurrences)


def test_stored_corpus_round_trips_through_shards(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_stored_rows(small_dir)):
        ids = [*reference_token_ids(text), 2]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert rows_of(jobs.token_shard_export(spark, small_dir)) == Counter(expected)


def test_empty_input_produces_no_counts_chunks_or_shards(spark, tmp_path):
    empty_df = documents([])
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE)
    assert count_tokens(empty_df, tokenizer_path).collect() == []
    assert (
        pack_chunks(tokenize_and_chunk(empty_df, tokenizer_path, 8, 0), 8).collect()
        == []
    )
    assert (
        write_token_shards(empty_df, str(tmp_path), tokenizer_path, 2)
        .documents()
        .collect()
        == []
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_encoding_long_text_without_spaces_matches_library(name):
    rng = random.Random(0)
    encoder = Encoder(library_tokenizer(name).to_str())
    alphabets = [
        "x",
        "=",
        "0123456789",
        "你好世界，🙂",
        ["e\u0301", "Σ", "'s", "<|endoftext|>"],
    ]
    texts = ["".join(rng.choices(alphabet, k=150_001)) for alphabet in alphabets]
    for text in [*texts, "".join(filter(str.isalpha, generate_text(1, 40_000)))]:
        ids, _ = encoder.encode(make_texts([text]), end_id=0)
        assert ids.tolist() == [*reference_token_ids(text, name), 0]
