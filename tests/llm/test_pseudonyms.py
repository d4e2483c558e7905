"""Tests that pseudonyms are format-preserving, valid, consistent and reversible. Data is synthetic."""

from __future__ import annotations

import ipaddress
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from mailwright.llm import jobs
from mailwright.llm.pseudonyms import (
    KEY_SPARK_CONF,
    KEY_ENV_VAR,
    derive_corpus_key,
    pseudonymize,
    depseudonymize,
    get_session_key,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.llm.plain_pseudonyms import is_iban, passes_luhn, reference_pseudonymize
from tests.support import explain_plan, rows_of

# Dummy key used only in these tests.
KEY = "a key that guards nothing"


def make_date_validator(date_format: str):
    return lambda text: 1900 <= datetime.strptime(text, date_format).year <= 2099


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


VALIDATORS = {
    "4111111111111111": passes_luhn,
    "4111 1111 1111 1111": passes_luhn,
    "5555-5555-5555-4444": passes_luhn,
    "3782 822463 10005": passes_luhn,
    "GB82 WEST 1234 5698 7654 32": is_iban,
    "DE89370400440532013000": is_iban,
    "BE68 5390 0754 7034": is_iban,
    "ES9121000418450200051332": is_iban,
    "123-45-6789": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "899-01-0001": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "+1 (212) 555-0147": re.compile(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}").fullmatch,
    "+1 (152) 555-0147": re.compile(r"\+1 \([01]\d\d\) [2-9]\d\d-\d{4}").fullmatch,
    "646.555.0199": re.compile(r"[2-9]\d\d\.[2-9]\d\d\.\d{4}").fullmatch,
    "+44 20 7946 0958": re.compile(r"\+44 .*").fullmatch,
    "203.0.113.77": ipaddress.IPv4Address,
    "2024-02-29": make_date_validator("%Y-%m-%d"),
    "12/31/2099": make_date_validator("%m/%d/%Y"),
    "01.01.1900": make_date_validator("%d.%m.%Y"),
    "Jo.Doe+81@mail7.example.com": re.compile(r".*\.com").fullmatch,
    "josé@example.org": re.compile(r".*\.org").fullmatch,
}


def pseudonymize_texts(texts, key: str = KEY) -> list[str]:
    rows = pseudonymize(documents(enumerate(texts)), key).collect()
    return [row.text for row in sorted(rows)]


def test_pseudonym_is_a_different_valid_value_with_same_format(spark):
    results = pseudonymize_texts([f"See ({value}), then." for value in VALIDATORS])
    for (value, is_valid), text in zip(VALIDATORS.items(), results, strict=True):
        pseudonym = text.removeprefix("See (").removesuffix("), then.")
        assert pseudonym != value
        assert shape(pseudonym) == shape(value)
        assert is_valid(pseudonym), pseudonym


def test_invalid_values_are_unchanged(spark):
    text = (
        "4111111111111112; GB83 WEST 1234 5698 7654 32; 000-12-3456; 666-12-3456; 900-12-3456; "
        "123-00-4567; (123) 555-0147; 256.1.1.1; 01.2.3.4; 1.2.3.4.5; v1.2.3.4; 2023-02-29; "
        "1899-12-31; 2100-01-01; 0000-00-00; 13/13/2020; June 31, 2020; 3.4111111111111111; "
        "CC BY-NC 4.0; a@b; @handle; 1999; 99999999999999999999999999999999"
    )
    assert pseudonymize(documents([(1, text)]), KEY).collect() == [(1, text, 0)]


def test_pseudonyms_are_consistent_across_formats(spark, foreign_settings):
    cards = pseudonymize_texts(
        ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]
    )
    phones = pseudonymize_texts(["+1 (212) 555-0147", "212-555-0147", "+12125550147"])
    assert len({re.sub(r"\D", "", card) for card in cards}) == 1
    assert len({re.sub(r"\D", "", phone)[-10:] for phone in phones}) == 1
    assert (
        len(
            {
                text.lower()
                for text in pseudonymize_texts(["ann@example.com", "ANN@Example.COM"])
            }
        )
        == 1
    )

    date_formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%B %d, %Y",
        "%d %B %Y",
        "%Y-%m-%dT00:00",
    ]
    dates = pseudonymize_texts(
        f"{date(1984, 3, 15):{date_format}}" for date_format in date_formats
    )
    (parsed_date,) = set(map(datetime.strptime, dates, date_formats))
    assert parsed_date != datetime(1984, 3, 15)


def test_date_pseudonyms_are_consistent_with_or_without_leading_zeros(spark):
    date_formats = {
        "3/5/1980": "%m/%d/%Y",
        "5.3.1980": "%d.%m.%Y",
        "05 March 1980": "%d %B %Y",
        "March 05, 1980": "%B %d, %Y",
        "Mar 5, 1980": "%b %d, %Y",
    }
    (parsed_date,) = set(
        map(datetime.strptime, pseudonymize_texts(date_formats), date_formats.values())
    )
    assert parsed_date != datetime(1980, 3, 5)


def test_pseudonym_is_independent_of_surrounding_text(spark):
    templates = [
        "IBAN {} BIC GKCCBEBB",
        "{} EUR 5",
        "in 2024 {}",
        "{} 24 hours",
        "4000 {} 2024 7",
    ]
    texts = [template.format(value) for template in templates for value in VALIDATORS]
    texts += [f"{first} {second}" for first in VALIDATORS for second in VALIDATORS]
    pseudonyms = pseudonymize_texts(VALIDATORS)
    expected = [
        template.format(value) for template in templates for value in pseudonyms
    ]
    assert pseudonymize_texts(texts) == expected + [
        f"{a} {b}" for a in pseudonyms for b in pseudonyms
    ]


def test_random_value_sequences_match_reference(spark):
    rng = random.Random(0)
    extra_values = [
        "+44 (0)20 7946 0958",
        "+49 30 901820",
        "+299 32 10 00 12",
        "3/5/1980",
        "5 Mar 1980",
    ]
    fragments = [
        *VALIDATORS,
        *extra_values,
        "4000",
        "6011 0009",
        "12",
        "EUR",
        "May",
        "🙂",
        "x@",
        "(",
        "+",
    ]
    separators = [" ", " ", " ", "", "-", ".", "\n", "/"]
    sizes = [*(rng.randrange(8) for _ in range(1500)), 600]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n))
        for n in sizes
    ]
    actual = sorted(pseudonymize(documents(enumerate(texts)), KEY).collect())
    assert [row[1:] for row in actual] == [
        reference_pseudonymize(text, KEY) for text in texts
    ]


def test_each_key_produces_a_different_permutation(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    first, second = (
        pseudonymize_texts([" ".join(addresses)], key)[0].split()
        for key in (KEY, "another")
    )
    assert sorted(first) == sorted(second) == addresses
    for other in (addresses, second):
        assert sum(a == b for a, b in zip(first, other, strict=True)) < 10


def test_depseudonymize_restores_original_text(spark):
    dates = (f"{date(1900, 1, 1) + timedelta(73 * n)}" for n in range(1001))
    ssns = (f"{area:03d}-45-6789" for area in range(1000))
    texts = [" and ".join(VALIDATORS), ", ".join(dates), " ".join(ssns), "May 5, 1980"]
    rows = list(enumerate(texts))
    pseudonymized_rows = [
        row[:2] for row in pseudonymize(documents(rows), KEY).collect()
    ]
    assert not set(pseudonymized_rows) & set(rows)
    assert rows_of(depseudonymize(documents(pseudonymized_rows), KEY)) == Counter(rows)


def test_preserves_edge_case_rows_and_columns(spark):
    long_text = f"{generate_text(1, 30_000)} 203.0.113.77"
    docs = with_conflicting_columns(
        documents(
            [*edge_case_rows(), (99, long_text), (98, "a." * 20_000 + "@1" * 20_000)]
        )
    )
    result = pseudonymize(docs, KEY)
    assert result.columns == docs.columns
    changed_rows = rows_of(result, "doc_id", "text", "n_pseudonyms") - Counter(
        (row.doc_id, row.text, 0) for row in docs.collect()
    )
    ((doc_id, text, count),) = changed_rows
    assert (doc_id, text[:-12], count) == (99, long_text[:-12], 1)
    assert result.count() == docs.count()
    assert pseudonymize(documents([]), KEY).collect() == []


def test_key_must_be_configured_explicitly(spark, tiny_dir, monkeypatch):
    monkeypatch.delenv(KEY_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret key"):
        jobs.pseudonymized_texts(spark, tiny_dir)
    monkeypatch.setenv(KEY_ENV_VAR, "from the environment")
    other_session = spark.newSession()
    other_session.conf.set(KEY_SPARK_CONF, KEY)
    assert (get_session_key(spark), get_session_key(other_session)) == (
        "from the environment",
        KEY,
    )


def test_corpus_key_depends_on_content_but_not_row_order(spark):
    keys = [
        derive_corpus_key(documents(rows))
        for rows in (edge_case_rows(), edge_case_rows()[::-1], edge_case_rows()[1:])
    ]
    assert keys[0] == keys[1] != keys[2]


def test_replaces_only_pii_in_stored_corpus(spark, small_dir, monkeypatch):
    monkeypatch.setenv(KEY_ENV_VAR, KEY)
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\+1 \(\d+\) \d+-\d+|\b\d+(?:\.\d+){3}\b"
    )
    result = jobs.pseudonymized_texts(spark, small_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", explain_plan(result))
    result_by_id = {row.doc_id: row for row in result.collect()}
    for doc_id, text in read_stored_rows(small_dir):
        matches = pii_pattern.findall(text)
        pii_values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert result_by_id[doc_id].n_pseudonyms == len(pii_values)
        assert all(
            (value in result_by_id[doc_id].text) != (value in pii_values)
            for value in matches
        )
        assert pii_pattern.sub("", result_by_id[doc_id].text) == pii_pattern.sub(
            "", text
        )
    assert sum(row.n_pseudonyms for row in result_by_id.values()) > 10
