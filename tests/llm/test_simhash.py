"""Test SimHash grouping against pure-Python fingerprints and brute-force connected components."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from mailwright.llm import byte_index, jobs
from mailwright.llm.byte_index import find_near_duplicate_edges
from mailwright.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import make_df, explain_plan, rows_of


def to_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42) for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def partition(nodes, edges) -> dict[int, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_partition(fingerprints, max_distance: int) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return partition(fingerprints, edges)


def reference_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_partition([fp for _, fp in fingerprints], 4)
    docs_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min((n for n, other in docs_with_id if other in groups[fp]), default=None),
        )
        for doc_id, fp in fingerprints
    ]


def make_fingerprints_df(fingerprints):
    return make_df("fingerprint bigint", [(fp,) for fp in fingerprints])


def test_edge_case_fingerprints_and_groups_match_reference(like_a_cluster):
    rows = [
        *edge_case_rows(),
        (13, generate_text(10, 29_990)),
        (14, generate_text(1, 60).replace("a", "A")),
    ]
    expected = [
        (doc_id, to_int64(fp), group_id)
        for doc_id, fp, group_id in reference_groups(rows)
    ]
    assert rows_of(
        near_duplicate_groups(with_conflicting_columns(documents(rows)))
    ) == Counter(expected)
    assert {(3, 2), (4, 2), (13, 10), (14, 1), (None, None)} <= {
        (e[0], e[2]) for e in expected
    }


def test_deduplication_keeps_one_row_per_group(like_a_cluster):
    docs = with_conflicting_columns(documents(edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 5, 6, 7, 7, None, -5, 2**62, 10, 11]
    )
    final_plan = explain_plan(deduplicated_df).partition("Initial Plan")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(.*document", final_plan)) == 1


@pytest.mark.parametrize("distance", [0, 4, 7])
def test_finds_near_duplicates_regardless_of_differing_bit_positions(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for num_flips in (distance, distance + 1):
        for positions in combinations(range(8), num_flips):
            base = rng.getrandbits(64)
            flip_mask = sum(
                1 << 8 * position + rng.randrange(8) for position in positions
            )
            fingerprints |= {
                to_int64(base),
                to_int64(base ^ flip_mask),
                to_int64(base ^ 0xFF << 56),
            }
    edges = find_near_duplicate_edges(
        make_fingerprints_df(fingerprints), distance
    ).collect()
    assert partition(fingerprints, edges) == reference_partition(fingerprints, distance)


def test_splitting_oversized_cells_preserves_connected_components(like_a_cluster):
    rng = random.Random(1)
    base = rng.getrandbits(64)
    variable_bits = [*range(8, 16), *range(40, 64)]
    fingerprints = {
        to_int64(base ^ sum(1 << b for b in rng.sample(variable_bits, 5)))
        for _ in range(300)
    }
    edges = find_near_duplicate_edges(
        make_fingerprints_df(fingerprints), 4, max_cell=150
    ).collect()
    expected = reference_partition(fingerprints, 4)
    assert partition(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < 100
    cell_sizes = rows_of(
        byte_index._partition_into_cells(make_fingerprints_df(fingerprints), 4, 150),
        "mask",
        "value",
    )
    assert max(cell_sizes.values()) <= 150


def test_rejects_distance_too_large_to_guarantee_a_shared_byte(spark):
    with pytest.raises(ValueError, match="0 to 7"):
        find_near_duplicate_edges(make_fingerprints_df([]), 8)


def test_stored_corpus_groups_match_brute_force_reference(spark, small_dir):
    groups = reference_groups(read_stored_rows(small_dir))
    expected = Counter(
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in groups
    )
    assert rows_of(jobs.simhash_groups(spark, small_dir)) == expected
    assert len({group_id for *_, group_id in groups}) < len({fp for _, fp, _ in groups})


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents([])).collect() == []
    assert drop_near_duplicates(documents([])).collect() == []
