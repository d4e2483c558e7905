"""Exact per-text counts of words, lines, character classes and repetitions."""

from __future__ import annotations

import string

import numpy as np

from mailwright.llm.arrays import offsets_to_run_ids, run_offsets, run_sums
from mailwright.llm.texts import IS_SPACE, Spans, Texts, build_byte_mask

REPEAT_WINDOW = 5
_WINDOWS_AT_ONCE = 1 << 19

_CHARACTER_CLASSES = {
    # Count each code point once by skipping UTF-8 continuation bytes (10xxxxxx).
    "word_chars": ~IS_SPACE & (np.arange(256) >> 6 != 0b10),
    "n_symbols": build_byte_mask(b"#*$%&|<>"),
    "n_capitals": build_byte_mask(string.ascii_uppercase.encode()),
    "n_digits": build_byte_mask(string.digits.encode()),
    "n_stops": build_byte_mask(b".,;:"),
    "n_exclamations": build_byte_mask(b"!?"),
}


def compute_text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute per-text counts, splitting words on ASCII whitespace and lines on line feeds.

    The result includes ``n_words``, ``n_distinct_words``, the character class counts, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a 5-gram that occurs more than once in the text).
    """
    vocabulary, word_ids, offsets = texts.numbered(Texts.words)
    lines = _get_nonblank_lines(texts)
    _, line_ids = lines.texts().distinct()
    return {
        **dict(
            zip(_CHARACTER_CLASSES, texts.summed(_count_character_classes), strict=True)
        ),
        "n_words": np.diff(offsets),
        "n_short_words": run_sums((vocabulary.sizes <= 3)[word_ids], offsets),
        "n_distinct_words": _count_distinct_ids(word_ids, offsets),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts - _count_distinct_ids(line_ids, lines.offsets),
        "n_repeat_words": run_sums(_mark_repeated_ngrams(word_ids, offsets), offsets),
    }


def _count_character_classes(texts: Texts) -> np.ndarray:
    return np.array(
        [
            run_sums(texts.marked(mask), texts.offsets)
            for mask in _CHARACTER_CLASSES.values()
        ]
    )


def _get_nonblank_lines(texts: Texts) -> Spans:
    lines = texts.runs(texts.data != ord("\n"))
    nonblank = np.flatnonzero(
        ~np.logical_and.reduceat(texts.marked(IS_SPACE), lines.starts)
    )
    return Spans(
        texts,
        lines.starts[nonblank],
        lines.ends[nonblank],
        np.searchsorted(nonblank, lines.offsets),
    )


def _count_distinct_ids(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(offsets_to_run_ids(offsets) << 32 | ids)
    return np.diff(np.searchsorted(run_offsets(sorted_keys), offsets))


def _mark_repeated_ngrams(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    last_offset = REPEAT_WINDOW - 1
    text_ids = offsets_to_run_ids(offsets).astype(np.int32)
    is_complete = text_ids[:-last_offset] == text_ids[last_offset:]
    columns = [
        word_ids[shift : shift + len(is_complete)] for shift in range(REPEAT_WINDOW)
    ]
    # Equal n-grams have equal word id sums, so a long text can be compared one bucket at a time.
    num_buckets = len(is_complete) // _WINDOWS_AT_ONCE + 1
    bucket_ids = sum(columns) % num_buckets
    is_covered = np.zeros(len(word_ids), bool)
    for bucket in range(num_buckets):
        starts = np.flatnonzero(is_complete & (bucket_ids == bucket))
        keys = np.stack(
            [column[starts] for column in (text_ids, *columns)], axis=1
        ).view(np.uint8)
        _, ngram_ids = Texts(
            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
        ).distinct()
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        for shift in range(REPEAT_WINDOW):
            is_covered[repeated_starts + shift] = True
    return is_covered
