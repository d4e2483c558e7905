"""Small corpora for the tests. All texts, including any personal data in them, are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailwright.llm.texts import Texts
from mailwright.llm.tokenizer import resolve_tokenizer_path
from tests.support import make_df

Row = tuple[int | None, str | None]

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

_SYLLABLES = "ba ko mi ru te sha lon vé ñu dar pe zi qua ot el".split()
# Names that the operators use for their results and their working columns.
_CONFLICTING_COLUMNS = (
    "score features fingerprint kept label count block mask value row document piece outcome start "
    "length offset sequence_id ids n_words n_tokens text_hash toxicity n_pseudonyms copy origin a.b"
).split()


def generate_text(seed: int, words: int) -> str:
    """Sentences of invented words; texts of different seeds share no passage."""
    rng = random.Random(seed)
    made = ("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))
    return " ".join(word + rng.choice([""] * 10 + [",", "."]) for word in made)


def edge_case_rows() -> list[Row]:
    """Nulls, empty and very long texts, unusual characters, repeated rows and repeated ids."""
    return [
        (1, generate_text(1, 60)),
        (2, None),
        (3, ""),
        (4, " \t\r\n\v\f "),
        (5, "one"),
        (6, generate_text(6, 40)),
        (6, generate_text(6, 40)),
        (7, generate_text(7, 30)),
        (7, generate_text(8, 30)),
        (None, generate_text(9, 30)),
        (None, generate_text(1, 60)),
        (None, None),
        (
            -5,
            "Ünïcödé İSTANBUL ΣΊΣΥΦΟΣ e\u0301 \u0301x 你好，世界 🙂🙂 \x00 \x1c a\xa0 \xa0b\u2003 \n c",
        ),
        (
            2**62,
            "It's <|endoftext|> they'll <|startoftext|>end<|endoftext|>  12,345.6\n\n\nz  ",
        ),
        (10, generate_text(10, 30_000)),
        (11, "x" * 20_000),
        (12, generate_text(1, 60)),
    ]


def documents(rows: Iterable[Row]) -> DataFrame:
    return make_df("doc_id bigint, text string", rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """The documents with extra columns of clashing names, in a type that cannot be compared."""
    return docs.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in _CONFLICTING_COLUMNS}
    )


def make_labels_df(rows: Iterable[tuple[int | None, int | None]]) -> DataFrame:
    return make_df("doc_id bigint, label int", rows)


def read_stored_rows(
    data_dir: str, table: str = "documents", column: str = "text"
) -> list[tuple]:
    stored = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(stored[0].to_pylist(), stored[column].to_pylist(), strict=True))


def make_texts(strings: Iterable[str | bytes | None]) -> Texts:
    return Texts.of(pa.array(list(strings), pa.binary()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
    uses = Counter(windows)
    repeated = {
        at + n
        for at, window in enumerate(windows)
        if uses[window] > 1
        for n in range(5)
    }
    symbols = sum(sign in "#*$%&|<>" for sign in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = BYTE_BPE) -> list[int]:
    """What the library gives for a whole text."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def auc(scored: Iterable[tuple[float, int]]) -> float:
    """The share of pairs of a positive and a negative that are in order, ties counting half."""
    scored = list(scored)
    high, low = (
        [score for score, label in scored if label == wanted] for wanted in (1, 0)
    )
    return sum((a > b) + (a == b) / 2 for a in high for b in low) / (
        len(high) * len(low)
    )
