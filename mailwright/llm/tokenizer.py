"""Tokenization by pre-token, a span of text that the tokenizer never merges with its neighbours.

Texts are split where whitespace follows non-whitespace, and where sentence punctuation follows a
letter. A text's token ids are the concatenated ids of its pre-tokens, so ``tokenizers`` only needs
to encode each distinct pre-token rather than every occurrence.
"""

from __future__ import annotations

import hashlib
import os
import string
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mailwright.llm.texts import IS_SPACE, Texts, build_byte_mask

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZE_BATCH_BYTES = 4 << 20
_MEMO_BYTES = 96 << 20
_ENCODE_BATCH_SIZE = 512
_WINDOW_CHARACTERS = 1 << 16
_TAIL_TOKENS = range(256, 320)

_IS_PUNCTUATION = build_byte_mask(b".,;:!?")
_IS_LETTER = build_byte_mask(string.ascii_letters.encode())

# Lookup table of byte pairs that can end a character some tokenizer treats as whitespace.
_ENDS_SPACE = np.zeros((256, 256), bool)
for _space in [*filter(str.isspace, map(chr, range(0x3001))), "\u180e"]:
    *_before, _last = _space.encode()
    _ENDS_SPACE[_before[-1] if _before else slice(None), _last] = True

_PROBE_TEXT = "It's  a test,\n\n  of 12 cuts.\r\nOne\xa0 more:\t(x) \n"


def resolve_tokenizer_path(name: str, base_dir: str | None = None) -> str:
    """Resolve a relative tokenizer path against ``base_dir``, defaulting to ``$TOKENIZER_DIR``."""
    if os.path.isabs(name):
        return name
    return os.path.join(base_dir or os.environ["TOKENIZER_DIR"], name)


def pre_tokenize(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts into pre-tokens and return them with per-text pre-token offsets."""
    data = texts.data
    spaces = np.flatnonzero(texts.marked(IS_SPACE)[1:]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_ENDS_SPACE[data[spaces - 2], data[spaces - 1]]]] = True
    punctuation = np.flatnonzero(texts.marked(_IS_PUNCTUATION)[1:]) + 1
    is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Texts(data, boundaries), np.searchsorted(boundaries, texts.offsets)


class Encoder:
    """A tokenizer with a bounded cache of token ids, keyed by pre-token."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = _PreTokenCache()

    def respects_pre_tokens(self) -> bool:
        """Check that pre-tokenizing preserves the ids of a probe text with all special tokens."""
        special = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT + "".join(special)])
        pre_tokenized_ids, _ = self.encode(Texts.of(probe), end_id=0)
        return pre_tokenized_ids[:-1].tolist() == next(self._ids_of(probe))

    def count(self, texts: pa.Array) -> list[int]:
        """Return the number of tokens in each text."""
        return list(map(len, self._ids_of(texts)))

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        if self._memo.nbytes > _MEMO_BYTES:
            self._memo = _PreTokenCache()
        pre_tokens, pre_token_offsets = pre_tokenize(texts)
        distinct, indices = pre_tokens.distinct()
        packed = Texts.of(self._memo.ids_of(distinct, self._packed_ids).take(indices))
        offsets = packed.offsets[pre_token_offsets] // TOKEN_ID_DTYPE.itemsize
        ids = np.insert(packed.data.view(TOKEN_ID_DTYPE), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _packed_ids(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            (array("I", ids).tobytes() for ids in self._ids_of(texts)), pa.binary()
        )

    def _ids_of(self, texts: pa.Array) -> Iterator[Sequence[int]]:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch = strings[start : start + _ENCODE_BATCH_SIZE].tolist()
            short_texts = [
                text if len(text) <= _WINDOW_CHARACTERS else "" for text in batch
            ]
            encodings = self._tokenizer.encode_batch_fast(
                short_texts, add_special_tokens=False
            )
            for text, encoding in zip(batch, encodings, strict=True):
                yield (
                    encoding.ids
                    if len(text) <= _WINDOW_CHARACTERS
                    else self._long_ids(text)
                )

    def _long_ids(self, text: str) -> Sequence[int]:
        """Encode a very long pre-token in windows, as ``tokenizers`` uses 100 bytes per character.

        Each window's last few hundred tokens are deferred to the next, which starts at a token from
        which re-encoding reproduces the same ids. If there is none, the window size is doubled.
        """
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids = array("I")
        start = 0
        window_size = _WINDOW_CHARACTERS
        while start + window_size < len(text):
            window = text[start : start + window_size]
            encoding = encode(window)
            window_ids = encoding.ids
            for split in (
                len(window_ids) - tail
                for tail in _TAIL_TOKENS
                if tail < len(window_ids)
            ):
                char_offset, _ = encoding.token_to_chars(split)
                if encode(window[char_offset:]).ids == window_ids[split:]:
                    ids.extend(window_ids[:split])
                    start = start + char_offset
                    window_size = _WINDOW_CHARACTERS
                    break
            else:
                window_size *= 2
        ids.extend(encode(text[start:]).ids)
        return ids


class _PreTokenCache:
    """An Arrow-backed cache from pre-token to token ids, using a third of a dict's memory.

    Lookups binary-search sorted hashes for one candidate row, then compare bytes to confirm a hit.
    """

    def __init__(self) -> None:
        self._keys = self._ids = pa.array([b""])
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            arr.nbytes for arr in (self._keys, self._ids, self._hashes, self._rows)
        )

    def ids_of(
        self, pre_tokens: Texts, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token ids for distinct pre-tokens, encoding and storing any cache misses."""
        hashes = pre_tokens.hashes(pre_tokens.offsets[:-1], pre_tokens.offsets[1:])
        order = np.argsort(hashes)
        hashes = hashes[order]
        keys = pre_tokens.to_arrow().cast(pa.binary()).take(order)
        slots = np.searchsorted(self._hashes, hashes)
        rows = self._rows.take(slots, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self._keys.take(rows), keys))
        rows[misses] = len(self._keys) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, encode_fn(keys.take(misses))])
        self._keys = pa.concat_arrays([self._keys, keys.take(misses)])
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._rows = np.insert(self._rows, slots[misses], rows[misses])
        # Arrow's pool would otherwise retain the old buffers, which together exceed the cache size.
        pa.default_memory_pool().release_unused()
        rows_in_input_order = np.empty_like(rows)
        rows_in_input_order[order] = rows
        return self._ids.take(rows_in_input_order)


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A ``tokenizers`` JSON definition, broadcast so that only the driver needs the file."""

    digest: str
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BroadcastTokenizer:
        """Load and broadcast a tokenizer, rejecting one found to merge across pre-tokens."""
        definition = Path(path).read_text(encoding="utf-8")
        if not Encoder(definition).respects_pre_tokens():
            raise ValueError(f"{path} does not end a token at the end of every word")
        digest = hashlib.sha256(definition.encode()).hexdigest()
        return cls(digest, spark.sparkContext.broadcast(definition))

    def encoder(self) -> Encoder:
        """Return the per-process encoder, whose cache is reused across tasks."""
        return _get_encoder(self)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: BroadcastTokenizer) -> Encoder:
    # Each task has one core, so tokenizer parallelism would only cause thread contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer.definition.value)
