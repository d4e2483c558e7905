"""Format-preserving pseudonymization of PII using only built-in Spark functions.

Each value is parsed into a mixed-radix list of numbers and permuted by a keyed Feistel network.
A pseudonym is therefore a valid value of the same type and format. Equal values map to equal
pseudonyms across documents and runs regardless of punctuation, distinct values never collide, and
the mapping is reversible with the key. No shuffle or lookup table is needed.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.llm import value_formats as formats
from mailwright.llm.columns import text_column, unique_column_name

Permute = Callable[[Column, Column], Column]

# Spark redacts config entries with "secret" in their name from its logs.
KEY_SPARK_CONF = "spark.mailwright.pseudonyms.secret"
KEY_ENV_VAR = "MAILWRIGHT_PSEUDONYM_KEY"

_FEISTEL_ROUNDS = 10
# The 200 years starting on this date contain exactly 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_MAX_NUMBER_LENGTH = 70
_STEPS_PER_CHUNK = 128


def get_session_key(spark: SparkSession) -> str | None:
    """Return the key from the Spark conf, falling back to the environment. There is no default."""
    return spark.conf.get(KEY_SPARK_CONF, None) or os.environ.get(KEY_ENV_VAR)


def derive_corpus_key(docs: DataFrame) -> str:
    """Derive a fallback key from all the original texts, for use when no secret key is available.

    Pseudonyms are consistent only within this corpus. The key is as hard to guess as all replaced
    values combined, so it does not protect a corpus that contains only one or two of them.
    """
    digests = docs.select(F.sha2(text_column(docs), 256).alias("digest"))
    lanes = (
        F.conv(F.substring("digest", 1 + 16 * lane, 16), 16, 10) for lane in range(4)
    )
    sums = digests.select(*(F.sum(lane.cast("decimal(28)")) for lane in lanes)).first()
    return ":".join(map(str, sums))


def pseudonymize(
    docs: DataFrame, key: str | None, count_as: str | None = "n_pseudonyms"
) -> DataFrame:
    """Replace PII in ``text`` and write the number of replacements to the ``count_as`` column.

    Supports Luhn-valid payment cards, checksum-valid IBANs, US social security numbers in issuable
    ranges, North American and international phone numbers, IPv4 addresses, calendar dates from 1900
    to 2099, and email addresses. Every format is tried at each candidate position. Matches that
    fail validation are left unchanged, and when valid matches overlap the first takes precedence.
    Cards keep their first two digits, phone numbers and IBANs their country code, and email
    addresses their top-level domain. Raises ``ValueError`` if no key is given.

    Rows are processed independently, so ids and duplicates do not matter, and empty input produces
    empty output. Null text stays null with a count of zero, and very long text is rewritten in
    full. Other columns pass through, except that an existing ``count_as`` column is overwritten.
    The query plan contains a digest of the key, so protect event logs as you would the key itself.
    """
    return _rewrite_pii(docs, key, 1, count_as)


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key. Dates may gain or lose a leading zero."""
    return _rewrite_pii(docs, key, -1, None)


def _rewrite_pii(
    docs: DataFrame, key: str | None, direction: int, count_as: str | None
) -> DataFrame:
    if not key:
        raise ValueError(
            f"pseudonyms need a secret key: set {KEY_SPARK_CONF} or {KEY_ENV_VAR}"
        )
    digest = hashlib.sha256(key.encode()).hexdigest()

    def try_format(lookahead: Column, fmt: _PiiFormat) -> Column:
        def build_replacement(found: Column) -> Column:
            rewritten = fmt.rewrite(
                found, partial(_feistel_permute, f"{digest}:{fmt.kind}", direction)
            )
            replacement = F.struct(
                F.length(found).alias("size"),
                F.when(found != "", rewritten).alias("new"),
            )
            return _let(replacement, lambda r: F.when(r["new"].isNotNull(), r))

        return _let(
            F.regexp_extract(lookahead, f"^{fmt.pattern}", 0), build_replacement
        )

    def build_step(segment: Column, lookahead: Column) -> Column:
        replacement = F.coalesce(
            *(try_format(lookahead, fmt) for fmt in (_EMAIL_FORMAT, *_NUMBER_FORMATS))
        )
        return F.struct(segment.alias("piece"), replacement.alias("change"))

    def rewrite_text(lookaheads: Column) -> Column:
        steps = F.zip_with(
            F.split(padded, _PII_START_PATTERN),
            F.array_prepend(lookaheads, ""),
            build_step,
        )
        unchanged = F.struct(
            padded.alias("text"), F.lit(0).cast("bigint").alias("count")
        )
        return F.when(
            F.size(lookaheads) > 0, _let(steps, _apply_replacements)
        ).otherwise(unchanged)

    # Text is split at each candidate match. The leading space keeps PII out of the first segment.
    padded = F.concat(F.lit(" "), docs["text"].cast("string"))
    lookaheads = F.when(
        padded.rlike("[0-9@]"),
        F.regexp_extract_all(padded, F.lit(_PII_START_PATTERN), 1),
    )

    # Spark evaluates a generator once per row, however its two fields are used downstream.
    result_col = unique_column_name(docs, "outcome")
    df = docs.withColumn(
        result_col, F.explode_outer(F.transform(F.array(lookaheads), rewrite_text))
    )
    count_columns = {count_as: df[result_col]["count"]} if count_as else {}
    return df.withColumns(
        {"text": F.substr(df[result_col]["text"], F.lit(2)), **count_columns}
    ).drop(result_col)


def _apply_replacements(steps: Column) -> Column:
    """Apply replacements that overlap no earlier one, returning the ``text`` and their ``count``.

    Segments are concatenated in chunks to avoid copying the full text once per match.
    """

    def make_state(text: Column, count: Column, skip_chars: Column) -> Column:
        return F.struct(
            text.alias("text"), count.alias("count"), skip_chars.alias("covered")
        )

    def append_segment(acc: Column, step: Column) -> Column:
        should_replace = (acc["covered"] == 0) & step["change"].isNotNull()
        skip_chars = F.when(should_replace, step["change"]["size"]).otherwise(
            acc["covered"]
        )
        replacement = F.when(should_replace, step["change"]["new"])
        suffix = F.substr(step["piece"], skip_chars + 1)
        return make_state(
            F.concat_ws("", acc["text"], replacement, suffix),
            acc["count"] + should_replace.cast("bigint"),
            F.greatest(skip_chars - F.length(step["piece"]), F.lit(0)),
        )

    def append_chunk(acc: Column, start: Column) -> Column:
        def finish(chunk: Column) -> Column:
            return make_state(
                F.array_append(acc["text"], chunk["text"]),
                chunk["count"],
                chunk["covered"],
            )

        initial = make_state(F.lit(""), acc["count"], acc["covered"])
        return F.aggregate(
            F.slice(steps, start, _STEPS_PER_CHUNK), initial, append_segment, finish
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.size(steps), F.lit(_STEPS_PER_CHUNK)),
        make_state(F.array().cast("array<string>"), F.lit(0).cast("bigint"), F.lit(0)),
        append_chunk,
        lambda acc: F.struct(F.array_join(acc["text"], "").alias("text"), acc["count"]),
    )


def _feistel_permute(
    key: str, direction: int, values: Column, radices: Column
) -> Column:
    """Apply a keyed permutation to mixed-radix values, or its inverse if ``direction`` is -1.

    The even and odd indices form the two halves of the Feistel network. Each round shifts one half,
    modulo each radix, by amounts derived from the SHA-256 of the key, round number and other half.
    """

    def apply_round(radices: Column, state: Column, round_idx: Column) -> Column:
        def is_active(index: Column) -> Column:
            return (index + round_idx) % 2 == 0

        def shift_value(digest: Column, value: Column, index: Column) -> Column:
            shift = direction * F.pmod(F.xxhash64(digest, index), radices[index])
            return F.when(
                is_active(index), F.pmod(value + shift, radices[index])
            ).otherwise(value)

        fixed_half = F.filter(state, lambda _, index: ~is_active(index))
        message = F.concat(F.array(round_idx), radices, fixed_half).cast(
            "array<string>"
        )
        digest = F.sha2(F.concat_ws(":", F.lit(key), message), 256)
        return _let(
            digest, lambda d: F.transform(state, lambda v, i: shift_value(d, v, i))
        )

    first, last = (0, _FEISTEL_ROUNDS - 1)[::direction]
    rounds = F.sequence(F.lit(first), F.lit(last))
    initial = F.when(F.size(values) > 0, values).cast("array<bigint>")
    return _let(
        radices,
        lambda r: F.aggregate(rounds, initial, lambda s, n: apply_round(r, s, n)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how many times ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace successive matches of ``pattern`` with ``values``; null if ``values`` is null."""
    segments = F.zip_with(
        F.split(text, pattern),
        values.cast("array<string>"),
        lambda a, b: F.concat_ws("", a, b),
    )
    return F.array_join(segments, "")


def _extract_numbers(text: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<bigint>")


def _permute_digits(digits: Column, permute: Permute) -> Column:
    return permute(digits, F.array_repeat(F.lit(10), F.size(digits)))


def _permute_in_ranges(
    values: Column, lower_bounds: Column, radices: Column, permute: Permute
) -> Column:
    """Permute values within their ``[low, low + radix)`` ranges; null if any is out of range."""
    offsets = F.zip_with(values, lower_bounds, lambda value, low: value - low)
    in_range = F.zip_with(
        offsets, radices, lambda offset, radix: offset.between(0, radix - 1)
    )
    permuted = F.zip_with(
        permute(offsets, radices), lower_bounds, lambda offset, low: offset + low
    )
    return F.when(F.array_min(in_range), permuted)


def _array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")


def _luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to ``digits``."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 0) & (digit < 9), 2 * digit % 9).otherwise(digit)

    weighted = F.transform(F.reverse(digits), weight_digit)
    return F.pmod(
        -F.aggregate(weighted, F.lit(0).cast("bigint"), lambda a, b: a + b), F.lit(10)
    )


def _rewrite_card_number(found: Column, permute: Permute) -> Column:
    digits = _extract_numbers(found)
    size = F.size(digits)
    is_valid = _luhn_check_digit(F.slice(digits, 1, size - 1)) == F.element_at(
        digits, -1
    )
    payload = F.concat(
        F.slice(digits, 1, 2), _permute_digits(F.slice(digits, 3, size - 3), permute)
    )
    new_digits = _let(
        payload, lambda payload: F.array_append(payload, _luhn_check_digit(payload))
    )
    return F.when(is_valid, _replace_matches(found, "[0-9]", new_digits))


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two ISO 13616 check digits, mapping the letters A-Z to 10-35."""
    chars = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit("[A-Z0-9]"), 0
    )

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    return F.lpad(
        (98 - F.aggregate(chars, F.lit(0), update_remainder)).cast("string"), 2, "0"
    )


def _rewrite_iban(found: Column, permute: Permute) -> Column:
    country = found.substr(1, 2)
    check_digits = found.substr(3, 2)
    account = found.substr(5, 64)
    permuted = _replace_matches(
        account, "[0-9]", _permute_digits(_extract_numbers(account), permute)
    )
    rewritten = _let(
        permuted,
        lambda bban: F.concat(country, _iban_check_digits(country, bban), bban),
    )
    return F.when(_iban_check_digits(country, account) == check_digits, rewritten)


def _rewrite_ssn(found: Column, permute: Permute) -> Column:
    # Valid area numbers are 001-899 excluding 666, so map 899 to 666 during the permutation.
    def replace_area(ssn: Column, old: str, new: str) -> Column:
        return F.regexp_replace(ssn, f"^{old}", new)

    parts = _extract_numbers(replace_area(found, "899", "666"), "[0-9]+")
    permuted = _permute_in_ranges(
        parts, _array_literal([1, 1, 1]), _array_literal([898, 99, 9999]), permute
    )
    formatted = _let(
        permuted,
        lambda p: F.when(
            p.isNotNull(), F.format_string("%03d-%02d-%04d", p[0], p[1], p[2])
        ),
    )
    return F.when(~found.startswith("666"), replace_area(formatted, "666", "899"))


def _rewrite_north_american_phone(found: Column, permute: Permute) -> Column:
    # Area codes and exchanges start with 2-9. Numbers prefixed "+1" are rewritten even if mistyped.
    def select_by_digit(
        valid_leading: int, invalid_leading: int, default: int
    ) -> Column:
        def select_value(digit: Column, index: Column) -> Column:
            return (
                F.when(~index.isin(0, 3), default)
                .when(digit >= 2, valid_leading)
                .otherwise(invalid_leading)
            )

        return F.transform(national, select_value)

    digits = _extract_numbers(found)
    national = F.slice(digits, -10, 10)
    country = F.slice(digits, 1, F.size(digits) - 10)
    permuted = _permute_in_ranges(
        national, select_by_digit(2, 0, 0), select_by_digit(8, 2, 10), permute
    )
    is_valid = found.startswith("+") | (F.least(national[0], national[3]) >= 2)
    return F.when(
        is_valid, _replace_matches(found, "[0-9]", F.concat(country, permuted))
    )


def _rewrite_international_phone(found: Column, permute: Permute) -> Column:
    dialled_digit_pattern = r"(?!(?<=\()0\))[0-9]"
    digits = _extract_numbers(found, dialled_digit_pattern)
    permuted = _permute_digits(F.slice(digits, 4, 15), permute)
    return _replace_matches(
        found, dialled_digit_pattern, F.concat(F.slice(digits, 1, 3), permuted)
    )


def _rewrite_ip_address(found: Column, permute: Permute) -> Column:
    # Preserve each octet's digit count: 0-9, 10-99 or 100-255.
    def select_by_width(*choices: int) -> Column:
        return F.transform(
            F.split(found, r"\."), lambda o: _array_literal(choices)[F.length(o) - 1]
        )

    octets = _extract_numbers(found, "[0-9]+")
    permuted = _permute_in_ranges(
        octets, select_by_width(0, 10, 100), select_by_width(10, 90, 156), permute
    )
    return _replace_matches(found, "[0-9]+", permuted)


def _rewrite_date(found: Column, permute: Permute) -> Column:
    date_formats = formats.DATE_LAYOUTS.items()
    date_format = F.coalesce(
        *(F.when(found.rlike(f"^{pattern}$"), fmt) for fmt, pattern in date_formats)
    )
    day_offset = F.datediff(
        F.call_function("try_to_date", found, date_format), F.lit(_FIRST_DAY)
    )
    radix = _DAY_RADICES[1]
    halves = F.array(F.floor(day_offset / radix), day_offset % radix)
    permuted = _permute_in_ranges(
        halves, _array_literal([0, 0]), _array_literal(_DAY_RADICES), permute
    )
    new_offset = _let(
        permuted, lambda halves: (halves[0] * radix + halves[1]).cast("int")
    )
    return F.call_function(
        "date_format", F.date_add(F.lit(_FIRST_DAY), new_offset), date_format
    )


def _rewrite_email(found: Column, permute: Permute) -> Column:
    # Digits map to digits and letters keep their case, so pseudonyms match case-insensitively.
    non_tld_pattern = r"[A-Za-z0-9](?=.*\.)"
    chars = F.regexp_extract_all(found, F.lit(non_tld_pattern), 0)
    codes = F.transform(chars, lambda char: F.ascii(char))

    def get_base_code(code: Column) -> Column:
        letter_base = F.when(code >= ord("a"), ord("a")).when(
            code >= ord("A"), ord("A")
        )
        return letter_base.otherwise(ord("0"))

    radices = F.transform(
        codes, lambda code: F.when(code >= ord("A"), 26).otherwise(10)
    )
    permuted = _permute_in_ranges(
        codes, F.transform(codes, get_base_code), radices, permute
    )
    return _replace_matches(
        found, non_tld_pattern, F.transform(permuted, lambda code: F.char(code))
    )


@dataclass(frozen=True)
class _PiiFormat:
    """A text format for one type of PII. ``rewrite`` returns null for invalid values."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permute], Column]


def _build_number_pattern(*patterns: str) -> str:
    return f"(?:{'|'.join(patterns)}){formats.RIGHT_BOUNDARY}"


_EMAIL_FORMAT = _PiiFormat("email", formats.EMAIL, _rewrite_email)
_NUMBER_FORMATS = (
    _PiiFormat(
        "iban",
        _build_number_pattern(formats.IBAN, formats.IBAN_OF_ANY_LENGTH),
        _rewrite_iban,
    ),
    _PiiFormat(
        "phone",
        _build_number_pattern(formats.NORTH_AMERICAN_PHONE),
        _rewrite_north_american_phone,
    ),
    _PiiFormat(
        "phone",
        _build_number_pattern(
            formats.INTERNATIONAL_PHONE, formats.GENERIC_INTERNATIONAL_PHONE
        ),
        _rewrite_international_phone,
    ),
    _PiiFormat("card", _build_number_pattern(formats.CARD), _rewrite_card_number),
    _PiiFormat("ssn", _build_number_pattern(formats.SOCIAL_SECURITY), _rewrite_ssn),
    _PiiFormat("ip", _build_number_pattern(formats.IP_ADDRESS), _rewrite_ip_address),
    _PiiFormat("date", _build_number_pattern(formats.DATE), _rewrite_date),
)
# Zero-width match at the start of any PII format; the lookahead captures enough text to parse it.
_PII_START_PATTERN = (
    f"(?:(?<!{formats.EMAIL_LOCAL_CHAR})(?={formats.EMAIL})"
    rf"|(?=[0-9(+]|[A-Z](?:[A-Z]|[a-z]{{2,8}} )\d){formats.LEFT_BOUNDARY}"
    f"(?={'|'.join(fmt.pattern for fmt in _NUMBER_FORMATS)}))"
    f"(?=({formats.EMAIL}|(?s:.){{1,{_MAX_NUMBER_LENGTH}}}))"
)
