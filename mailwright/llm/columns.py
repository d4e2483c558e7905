"""Column expressions that normalize a document table for the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_column(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("bigint").alias("doc_id")


def text_column(docs: DataFrame) -> Column:
    """Return ``text`` as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(docs["text"].cast("string"), F.lit(""))).alias(
        "text"
    )


def text_hash(docs: DataFrame) -> Column:
    """Hash the text. Combined with the id, this distinguishes documents with duplicate or null ids."""
    return F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit(""))).alias(
        "text_hash"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, cast to the types that the tasks expect."""
    return docs.select(id_column(docs), text_hash(docs), text_column(docs))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name
