"""Tests that the prefix trie matches the reference under any sharding. Chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailwright.llm import jobs
from mailwright.llm.prefix_trie import build_prefix_trie
from mailwright.llm.turn_matrix import ConversationPaths
from tests.llm.corpus import with_conflicting_columns
from tests.llm.plain_trie import reference_trie
from tests.support import to_multiset, make_df, rows_of

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_trie(conversations: dict, **options):
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids_df = make_df("conv_id bigint", [(conv_id,) for conv_id in conversations])
    return build_prefix_trie(make_df(SCHEMA, rows), conv_ids_df, **options)


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "héllo")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    trie = make_trie(
        {4: [hello, yes], 2: [hello, no], 9: [hello, yes], 7: [hello], 1: []}
    )
    assert rows_of(trie.nodes) == to_multiset(
        [
            (1, 0, None, 5, 1, 2, 21),
            (2, 1, 1, 4, 2, 2, 21),
            (2, 2, 2, 1, 0, 1, 0),
            (4, 2, 2, 2, 0, 1, 3),
        ]
    )
    assert sorted(trie.endings.collect()) == [
        (1, 0, [1]),
        (2, 1, [7]),
        (2, 2, [2]),
        (4, 2, [4, 9]),
    ]
    fixed_token_trie = make_trie({1: [hello, yes], 2: [hello, no]}, tokens=F.lit(100))
    assert fixed_token_trie.nodes.filter("depth = 0").first().saved_tokens == 100


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.lists(st.integers(1, 2), max_size=3)),
        min_size=1,
    )
)
def test_banded_sort_and_prefix_lengths_match_full_row_comparison(path_specs):
    rows = [
        ([1] * prefix_length + suffix, -n)
        for n, (prefix_length, suffix) in enumerate(path_specs)
    ]
    turn_ids = np.array([turn for turns, _ in rows for turn in turns], np.int32)
    lengths = np.array([len(turns) for turns, _ in rows])
    paths = ConversationPaths(
        np.array([conv_id for _, conv_id in rows]), lengths, turn_ids, turn_ids
    ).in_order()
    rows.sort()
    assert paths.conv_ids.tolist() == [conv_id for _, conv_id in rows]
    lcp_lengths = [
        len(commonprefix([a, b]))
        for (a, _), (b, _) in zip(rows, rows[1:], strict=False)
    ]
    assert paths.shared_turns().tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize("shard_turns", [10**6, 4_000, 600])
def test_trie_matches_reference_for_any_shard_size(like_a_cluster, shard_turns):
    rng = random.Random(shard_turns)
    turns = [("user", "a"), ("assistant", "a"), ("user", "ßß"), ("user", "")]
    common_path = rng.choices(turns, k=4)
    long_path = rng.choices(turns, k=300)
    paths = [rng.choices(turns, k=rng.randrange(6)) for _ in range(150)]
    paths += (
        [common_path] * 80
        + [[]] * 12
        + [
            long_path,
            long_path,
            long_path[:8],
            long_path[:16],
            long_path[:290] + common_path,
        ]
    )
    conversations = dict(
        zip(rng.sample(range(-500, 500), len(paths)), paths, strict=True)
    )
    trie = make_trie(conversations, shard_turns=shard_turns)
    assert rows_of(trie.with_ending_digests()) == reference_trie(conversations)


def test_duplicate_conversations_are_distributed_across_shards(spark):
    conversations = {conv_id: [("user", "again")] for conv_id in range(600)}
    trie = make_trie(conversations, shard_turns=200)
    assert max(len(row.members) for row in trie.endings.collect()) <= 150
    assert rows_of(trie.with_ending_digests()) == reference_trie(conversations)


def test_edge_case_rows(spark):
    long_text = "x" * 5_000_000
    rows = [
        *[(1, 5, "user", "b"), (1, None, None, "a"), (1, 5, "user", "b")],
        *[(2, 0, "", "a"), (2, 1, "user", None)],
        *[(3, 0, "a", ""), (None, 0, "user", "nobody's")],
        *[
            (4, 0, "user", long_text),
            (5, 0, "user", long_text),
            (2**62, 0, "user", f"{long_text}y"),
        ],
    ]
    turns_df = with_conflicting_columns(make_df(SCHEMA, rows)).withColumns(
        {"step": F.lit(1), "shard": F.lit("s")}
    )
    assert rows_of(build_prefix_trie(turns_df).with_ending_digests()) == reference_trie(
        {
            1: [("", "a"), ("user", "b"), ("user", "b")],
            2: [("", "a"), ("user", "")],
            3: [("a", "")],
            **dict.fromkeys([4, 5], [("user", long_text)]),
            2**62: [("user", f"{long_text}y")],
        }
    )
    tied_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert rows_of(build_prefix_trie(make_df(SCHEMA, tied_rows)).nodes, "n_convs") == {
        (2,): 3
    }
    assert rows_of(make_trie({1: [], 2: []}).with_ending_digests()) == reference_trie(
        {1: [], 2: []}
    )
    assert build_prefix_trie(make_df(SCHEMA, [])).with_ending_digests().collect() == []


def test_stored_conversations_match_reference(spark, small_dir):
    conversations = defaultdict(list)
    for row in (
        pq.read_table(f"{small_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        conversations[row["conv_id"]].append((row["role"] or "", row["text"] or ""))
    assert rows_of(jobs.conversation_trie(spark, small_dir)) == reference_trie(
        conversations
    )
