"""Tests for repeated span removal against a brute-force window index and a naive suffix sort."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise, takewhile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailwright.llm import jobs, repeated_spans
from mailwright.llm.burrows_wheeler import lcp_array, suffix_array, encode_symbols
from mailwright.llm.exchange import Exchange
from mailwright.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    make_texts,
)
from tests.support import explain_plan, rows_of


def reference_span_removal(rows, length: int) -> list[tuple]:
    """Return the expected ``(doc_id, n_bytes, spans, kept)`` for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[offset : offset + length]] < doc_id
            ):
                removal_mask[offset : offset + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append((doc_id, len(data), spans, kept_bytes))
    return results


def run_span_removal(rows, length: int, **options) -> Counter:
    results = remove_repeated_spans(
        with_conflicting_columns(documents(rows)), length, **options
    ).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept) for r in results
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0é", max_size=30), min_size=1, max_size=8), st.integers(1, 12)
)
def test_suffix_and_lcp_arrays_match_reference(strings, limit):
    symbols = encode_symbols(make_texts(strings))
    order = suffix_array(symbols)
    symbol_list = symbols.tolist()
    sentinel = symbols[-1]
    assert order.tolist() == sorted(
        range(len(symbol_list)), key=lambda offset: symbol_list[offset:]
    )

    def common_prefix_length(a: int, b: int) -> int:
        pairs = zip(symbol_list[a : a + limit], symbol_list[b:], strict=False)
        return len(list(takewhile(lambda pair: pair[0] == pair[1] != sentinel, pairs)))

    expected = [0, *(common_prefix_length(a, b) for a, b in pairwise(order))]
    assert lcp_array(symbols[order - 1], limit).tolist() == expected


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    rows = [
        (1, "abcdefgh"),
        (2, "ijklm-ijklm"),
        (3, "abcd|bcdefg|fghij"),
        (4, "abcdeijklm"),
        (5, "d|bcd"),
    ]
    assert run_span_removal(rows, 5) == Counter(
        [
            (1, 8, (), b"abcdefgh"),
            (2, 11, (), b"ijklm-ijklm"),
            (3, 17, ((5, 11),), b"abcd||fghij"),
            (4, 10, ((0, 10),), b""),
            (5, 5, ((0, 5),), b""),
        ]
    )


def test_edge_case_rows_match_reference(like_a_cluster):
    rows = [
        *edge_case_rows(),
        (0, generate_text(10, 30_000)[90_000:90_400]),
        (13, f"{'x' * 49} {'x' * 50} {generate_text(9, 30)} {generate_text(8, 30)}"),
    ]
    assert run_span_removal(rows, 50, block_bytes=20_000) == Counter(
        reference_span_removal(rows, 50)
    )


@pytest.mark.parametrize("length", [2, 9, 51, 90])
def test_spliced_texts_match_reference_for_any_window_length(like_a_cluster, length):
    rng = random.Random(length)
    source = "".join(rng.choices("abé", k=1500))
    offsets_per_doc = (
        [rng.randrange(1400) for _ in range(rng.randrange(5))] for _ in range(120)
    )
    texts = (
        "".join(
            source[offset : offset + rng.randrange(2 * length)] for offset in offsets
        )
        for offsets in offsets_per_doc
    )
    rows = [(rng.randrange(100), text) for text in texts]
    assert run_span_removal(rows, length) == Counter(
        reference_span_removal(rows, length)
    )


def test_passage_repeated_in_many_contexts_matches_reference(like_a_cluster):
    passage = generate_text(0, 30)[:46]
    rows = [
        (n, f"{generate_text(n, 4)}{passage}{generate_text(-n - 9000, 4)}")
        for n in range(1, 6000)
    ]
    expected = reference_span_removal(rows, 50)
    assert run_span_removal(rows, 50) == Counter(expected)
    assert 0 < sum(not spans for _, _, spans, _ in expected) < 1000


def test_block_emits_one_mark_per_distinct_anchor():
    texts = [
        f"{generate_text(n, 4)}{generate_text(0, 30)}{generate_text(-n - 9000, 4)}"
        for n in range(1, 3000)
    ]
    ids = list(range(len(texts)))
    block = pa.table(
        {"doc_id": ids, "key": ids, "text": texts, "block": [0] * len(texts)}
    )
    mark_exchange, reply_exchange = (
        Exchange(schema, 1, 2)
        for schema in (
            repeated_spans._MARK_SCHEMA,
            repeated_spans._SHARED_ANCHOR_SCHEMA,
        )
    )
    steps = repeated_spans._SpanDedupSteps(
        length=50, blocks=1, marks=mark_exchange, replies=reply_exchange
    )
    sent_batches = steps.list_marks(block, pa.table({"copy": pa.array([], pa.int64())}))
    marks, _ = repeated_spans._unpack_marks(mark_exchange.open(sent_batches)["marks"])
    assert len(set(marks & repeated_spans._ANCHOR_MASK)) == len(marks) < 5 * len(texts)
    assert reply_exchange.open(steps.find_shared(sent_batches))["crowded"][0].as_py()


@pytest.mark.parametrize(
    ("places", "fan_out"), [(1, 2), (7, 7), (27, 3), (50, 4), (125, 5)]
)
def test_all_to_all_exchange_delivers_messages_with_bounded_fan_out(places, fan_out):
    message_schema = pa.schema({"to": pa.int32(), "sender": pa.int32()})
    exchange = Exchange(message_schema, places, fan_out)
    partition_ids = list(range(places))
    partitions = {
        n: pa.table([partition_ids, [n] * places], schema=message_schema)
        for n in partition_ids
    }
    for hop in range(1, exchange.hops + 1):
        outgoing = [
            exchange.post(messages, partition_id, hop)
            for partition_id, messages in partitions.items()
        ]
        assert max(map(len, outgoing)) <= fan_out
        batches = pa.concat_tables(outgoing)
        destinations = batches["stop"].to_numpy()
        partitions = {
            dest: exchange.open(batches.filter(destinations == dest))
            for dest in set(destinations)
        }
        assert max(map(len, partitions.values())) <= 2 * places
    for partition_id in partition_ids:
        received = partitions[partition_id].sort_by("sender").to_pydict()
        assert received == {"to": [partition_id] * places, "sender": partition_ids}


def test_multi_hop_exchange_matches_reference(like_a_cluster):
    rows = [
        (
            n,
            f"{generate_text(n, 12)} {generate_text(-(n % 40), 14)} {generate_text(n + 999, 12)}",
        )
        for n in range(150)
    ]
    assert run_span_removal(rows, 50, block_bytes=2_000, fan_out=3) == Counter(
        reference_span_removal(rows, 50)
    )


def test_stored_corpus_matches_reference_and_is_shuffled_once(spark, small_dir):
    result = jobs.repeated_span_removal(spark, small_dir)
    assert rows_of(result) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_span_removal(
            read_stored_rows(small_dir), 50
        )
    )
    assert explain_plan(result).partition("Initial Plan")[0].count("text:string") == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_input_without_a_full_window_is_unchanged(spark, rows):
    assert run_span_removal(rows, 50) == Counter(reference_span_removal(rows, 50))
