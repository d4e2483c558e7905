"""Tests for benchmark decontamination, using injected matches and a reference Smith-Waterman."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mailwright.llm import decontamination, jobs
from mailwright.llm.alignment import smith_waterman
from mailwright.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    find_benchmark_matches,
    find_unsearchable_items,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    make_texts,
)
from tests.support import make_df, rows_of


def make_benchmark_df(rows):
    return make_df("item_id bigint, text string", rows)


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def reference_score(query: list, target: list) -> int:
    best, prev_row = 0, [0] * (len(target) + 1)
    for query_word in query:
        row = [0]
        for j, target_word in enumerate(target):
            diagonal = prev_row[j] + (2 if query_word == target_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[j] - 1))
        best, prev_row = max(best, *row), row
    return best


def perturb_text(text: str, rng: random.Random, edit_rate: float) -> str:
    """Apply a substitution, deletion or insertion at each word with probability ``edit_rate``."""
    edits = ["changed", "", "{} added"]
    return " ".join(
        rng.choice(edits).format(word) if rng.random() < edit_rate else word
        for word in text.split()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 3), max_size=25)] * 2),
        min_size=1,
        max_size=6,
    )
)
def test_batched_alignment_matches_reference(pairs):
    arrays = (
        pa.array(sequences, pa.list_(pa.int32()))
        for sequences in zip(*pairs, strict=True)
    )
    for (query, target), (score, start, end) in zip(
        pairs, smith_waterman(*arrays).T, strict=True
    ):
        assert (
            score
            == reference_score(query, target)
            == reference_score(query, target[start:end])
        )


def test_tokenization_ignores_case_and_punctuation():
    words = make_texts(["¿QUÉ «tal»—It’s 4.5", None, "你好。世界ok"]).plain_words()
    actual = [word.decode() for word in words.texts().to_arrow().to_pylist()]
    assert actual == ["qué", "tal", "it", "s", "4", "5", "你", "好", "世", "界", "ok"]
    assert words.counts.tolist() == [6, 0, 5]


def test_fuzzy_matches_equal_brute_force_alignment(like_a_cluster):
    rng = random.Random(0)
    items = [(n, generate_text(1000 + n, rng.randint(15, 50))) for n in range(8)]
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {perturb_text(rng.choice(items)[1], rng, n / 150)} {generate_text(500 + n, 30)}",
        )
        for n in range(100)
    ]
    expected = {}
    for doc_id, text in rows:
        for item_id, item in items:
            score = reference_score(plain_words(item), plain_words(text))
            if score >= len(plain_words(item)):
                expected[doc_id, item_id] = score
    # A filter this small passes most n-grams; its false positives must not change the result.
    matches = find_benchmark_matches(
        documents(rows), make_benchmark_df(items), ContaminationRules(filter_bits=512)
    )
    assert {
        (row.doc_id, row.item_id): row.score for row in matches.collect()
    } == expected
    assert 40 < len(expected) < 90


def test_locates_best_match_and_ignores_weak_matches(spark):
    item = generate_text(100, 20)
    long_item = generate_text(101, 400)
    words = item.split()
    rows = [
        (
            1,
            f"{generate_text(1, 900)} {item.upper().replace(' ', '!! ')} {generate_text(2, 900)} {item}",
        ),
        (2, " ".join([*words[:10], "other", *words[11:]])),
        (3, f"{generate_text(3, 50)} {' '.join(words[:9])}"),
        (4, " ".join(reversed(words))),
        (5, " ".join(long_item.split()[100:130])),
        (6, "which is larger " * 50),
    ]
    items = make_benchmark_df([(1, item), (2, long_item), (3, "Which is larger?")])
    assert rows_of(find_benchmark_matches(documents(rows), items)) == Counter(
        [(1, 1, 40, 1.0, 900, 920), (2, 1, 37, 0.925, 0, 20), (5, 2, 60, 0.075, 0, 30)]
    )


def test_matches_all_items_with_a_shared_prefix(spark):
    prefix = generate_text(200, 40)
    items = [(n, f"{prefix} ending{n % 101}") for n in range(120)]
    rows = [
        (1, f"{generate_text(1, 30)} {prefix}"),
        (2, items[3][1]),
        (3, generate_text(200, 12)),
    ]
    scores = (
        (doc_id, item_id, reference_score(plain_words(item), plain_words(text)))
        for doc_id, text in rows
        for item_id, item in items
    )
    expected = Counter(pair for pair in scores if pair[2] >= 41)
    matches = find_benchmark_matches(documents(rows), make_benchmark_df(items))
    assert (
        rows_of(matches, "doc_id", "item_id", "score") == expected
        and len(expected) == 240
    )


def test_short_item_matches_only_if_rare_and_exact(spark, caplog):
    rare_item = "quokka zither fjord sphinx glyph"
    texts = [
        f"{generate_text(1, 20)} {rare_item}.",
        rare_item.replace("fjord", "bay"),
        "is it so " * 99,
    ]
    docs = documents(enumerate(texts, start=1))
    items = make_benchmark_df([(1, rare_item), (2, "Is it so?"), (3, "bay"), (4, None)])
    assert find_benchmark_matches(docs, items).collect() == [(1, 1, 10, 1.0, 20, 25)]
    assert "3 benchmark items are too short" in caplog.text
    assert rows_of(find_unsearchable_items(docs, items)) == Counter([(2,), (3,), (4,)])


def test_long_item_does_not_widen_passages_for_other_items(spark, monkeypatch):
    item = generate_text(100, 20)
    original_fn = decontamination._seeded_stretches
    widths = []

    def record_widths(passages, seeds):
        widths.append(sorted(len(row.words) for row in passages.collect()))
        return original_fn(passages, seeds)

    monkeypatch.setattr(decontamination, "_seeded_stretches", record_widths)
    docs = documents([(1, f"{'so on ' * 3000} {item} {'so on ' * 3000}")])
    for extra_items in ([], [(2, " ".join(f"w{n}" for n in range(5000)))]):
        assert (
            find_benchmark_matches(
                docs, make_benchmark_df([(1, item), *extra_items])
            ).count()
            == 1
        )
    assert widths[0] == widths[1] and sum(widths[0]) <= 100


def test_finds_match_across_chunk_boundary(spark):
    item, offset = "quokka zither fjord", 2**18 - 2
    docs = documents([(1, f"{'and ' * offset}{item} {'and ' * offset}")])
    matches = find_benchmark_matches(
        docs, make_benchmark_df([(1, item)]), ContaminationRules(max_seed_chance=1e-15)
    )
    assert matches.collect() == [(1, 1, 6, 1.0, offset, offset + 3)]


def test_edge_case_rows_are_dropped_only_if_contaminated(like_a_cluster, monkeypatch):
    # Use few slots to force collisions between clean and contaminated rows.
    monkeypatch.setattr(decontamination, "_SLOTS", 6)
    suffix = " ".join(generate_text(10, 30_000).split()[-20:])
    items = [
        (1, generate_text(6, 40)),
        (1, generate_text(6, 40)),
        (None, generate_text(8, 30)),
        (3, generate_text(9, 30)),
    ]
    benchmark = with_conflicting_columns(
        make_benchmark_df([*items, (4, suffix), (5, None), (6, ""), (7, "one")])
    )
    docs = with_conflicting_columns(documents(edge_case_rows()))
    matches = rows_of(
        find_benchmark_matches(docs, benchmark), "doc_id", "item_id", "first_word"
    )
    assert matches == Counter([(6, 1, 0), (7, None, 0), (None, 3, 0), (10, 4, 29_980)])

    clean_df = drop_contaminated(docs, benchmark)
    contaminated_texts = {generate_text(10, 30_000), *(text for _, text in items)}
    assert clean_df.columns == docs.columns
    assert rows_of(clean_df, "doc_id", "text") == Counter(
        r for r in edge_case_rows() if r[1] not in contaminated_texts
    )


def test_empty_inputs_produce_no_matches(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_benchmark_matches(documents([]), make_benchmark_df(rows)).collect() == []
    )
    assert rows_of(
        drop_contaminated(documents(rows), make_benchmark_df([]))
    ) == Counter(rows)


def test_finds_verbatim_matches_in_stored_corpus_without_false_positives(
    spark, small_dir
):
    texts = {doc_id: plain_words(text) for doc_id, text in read_stored_rows(small_dir)}
    items = {
        item_id: plain_words(text)
        for item_id, text in read_stored_rows(small_dir, "benchmark")
    }
    matches = jobs.benchmark_copies(spark, small_dir).collect()
    scores = {(row.doc_id, row.item_id): row.score for row in matches}
    verbatim = {
        (d, i) for d in texts for i in items if " ".join(items[i]) in " ".join(texts[d])
    }
    assert verbatim and verbatim <= scores.keys()
    assert all(
        reference_score(items[i], texts[d]) == score for (d, i), score in scores.items()
    )
