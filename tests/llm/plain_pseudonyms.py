"""Pure-Python reference implementation of pseudonymization, processing one value at a time."""

from __future__ import annotations

import hashlib
import re
import string
import struct
from datetime import datetime, timedelta
from functools import partial

import xxhash

from mailwright.llm import value_formats as formats

_BASE_DATE = datetime(1900, 1, 1)
_DATE_FIELDS = dict(yyyy="%Y", MMMM="%B", MMM="%b", MM="%m", M="%-m", dd="%d", d="%-d")


def passes_luhn(number: str) -> bool:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(number: str) -> bool:
    rearranged = (number[4:] + number[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1


def feistel(key: str, values: list, alphabets: list) -> list:
    """Encrypt each value within its own alphabet. Raise ValueError if a value is not in it."""
    radices = [len(alphabet) for alphabet in alphabets]
    state = [
        alphabet.index(value) for value, alphabet in zip(values, alphabets, strict=True)
    ]
    for round_index in range(10):
        message = ":".join(
            map(str, [key, round_index, *radices, *state[1 - round_index % 2 :: 2]])
        )
        seed = xxhash.xxh64_intdigest(
            hashlib.sha256(message.encode()).hexdigest().encode(), 42
        )
        for pos in range(round_index % 2, len(state), 2):
            shift = int.from_bytes(
                xxhash.xxh64_digest(struct.pack("<i", pos), seed), signed=True
            )
            state[pos] = (state[pos] + shift) % radices[pos]
    return [alphabet[index] for index, alphabet in zip(state, alphabets, strict=True)]


def _permute_chars(
    value: str, positions: list[int], permute, alphabets: list[str] | None = None
) -> str:
    permuted = permute(
        [value[pos] for pos in positions], alphabets or [string.digits] * len(positions)
    )
    replacements = dict(zip(positions, permuted, strict=True))
    return "".join(replacements.get(pos, char) for pos, char in enumerate(value))


def _digit_positions(value: str) -> list[int]:
    return [
        pos for pos, char in enumerate(value.replace("(0)", "( )")) if char.isdigit()
    ]


def _pseudonymize_email(value, permute):
    alphabets = (string.digits, string.ascii_uppercase, string.ascii_lowercase)
    alphabet_by_pos = {
        pos: alphabet
        for pos, char in enumerate(value.rpartition(".")[0])
        for alphabet in alphabets
        if char in alphabet
    }
    return _permute_chars(
        value, list(alphabet_by_pos), permute, list(alphabet_by_pos.values())
    )


def _pseudonymize_iban(value, permute):
    permuted = _permute_chars(value, _digit_positions(value)[2:], permute)
    candidates = (
        f"{permuted[:2]}{check_digits:02d}{permuted[4:]}"
        for check_digits in range(2, 99)
    )
    return is_iban(value) and next(filter(is_iban, candidates))


def _pseudonymize_north_american_phone(value, permute):
    positions = _digit_positions(value)[-10:]
    alphabets = [string.digits] * 10
    for group_start in (0, 3):
        is_mistyped = value[0] == "+" and value[positions[group_start]] in "01"
        alphabets[group_start] = "01" if is_mistyped else "23456789"
    return _permute_chars(value, positions, permute, alphabets)


def _pseudonymize_international_phone(value, permute):
    return _permute_chars(value, _digit_positions(value)[3:], permute)


def _pseudonymize_card(value, permute):
    permuted = _permute_chars(value, _digit_positions(value)[2:-1], permute)
    return passes_luhn(value) and next(
        filter(passes_luhn, (permuted[:-1] + d for d in string.digits))
    )


def _pseudonymize_ssn(value, permute):
    ranges = [[*range(1, 666), 899, *range(667, 899)], range(1, 100), range(1, 10_000)]
    return "{:03d}-{:02d}-{:04d}".format(
        *permute(list(map(int, value.split("-"))), ranges)
    )


def _pseudonymize_ip_address(value, permute):
    octets = value.split(".")
    same_length_octets = [
        [str(n) for n in range(256) if len(str(n)) == len(octet)] for octet in octets
    ]
    return ".".join(permute(octets, same_length_octets))


def _pseudonymize_date(value, permute):
    layout = next(
        layout
        for layout, pattern in formats.DATE_LAYOUTS.items()
        if re.fullmatch(pattern, value)
    )
    date_format = re.sub("y+|M+|d+", lambda match: _DATE_FIELDS[match[0]], layout)
    day_offset = (
        datetime.strptime(value, date_format.replace("%-", "%")) - _BASE_DATE
    ).days
    high, low = permute(divmod(day_offset, 4297), [range(17), range(4297)])
    return f"{_BASE_DATE + timedelta(high * 4297 + low):{date_format}}"


_NUMBER_FORMATS = [
    ("iban", f"{formats.IBAN}|{formats.IBAN_OF_ANY_LENGTH}", _pseudonymize_iban),
    ("phone", formats.NORTH_AMERICAN_PHONE, _pseudonymize_north_american_phone),
    ("phone", formats.INTERNATIONAL_PHONE, _pseudonymize_international_phone),
    ("phone", formats.GENERIC_INTERNATIONAL_PHONE, _pseudonymize_international_phone),
    ("card", formats.CARD, _pseudonymize_card),
    ("ssn", formats.SOCIAL_SECURITY, _pseudonymize_ssn),
    ("ip", formats.IP_ADDRESS, _pseudonymize_ip_address),
    ("date", formats.DATE, _pseudonymize_date),
]
_NUMBER_RULES = [
    (pii_type, f"{formats.LEFT_BOUNDARY}(?:{pattern}){formats.RIGHT_BOUNDARY}", f)
    for pii_type, pattern, f in _NUMBER_FORMATS
]
# An email match starts where a run of local-part characters starts, or where a number pattern matches.
_ANY_NUMBER_PATTERN = "|".join(pattern for _, pattern, _ in _NUMBER_RULES)
_EMAIL_RULE = (
    "email",
    f"(?:(?<!{formats.EMAIL_LOCAL_CHAR})|(?={_ANY_NUMBER_PATTERN})){formats.EMAIL}",
    _pseudonymize_email,
)
_SCANNERS = [
    (pii_type, re.compile(pattern, re.ASCII), f)
    for pii_type, pattern, f in (_EMAIL_RULE, *_NUMBER_RULES)
]


def reference_pseudonymize(text: str, key: str) -> tuple[str, int]:
    """Try every rule at each unconsumed position; return the new text and the replacement count."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    output = ""
    pos = 0
    count = 0
    while pos < len(text):
        for pii_type, regex, pseudonymize in _SCANNERS:
            match = regex.match(text, pos)
            try:
                replacement = match and pseudonymize(
                    match[0], partial(feistel, f"{digest}:{pii_type}")
                )
            except ValueError:
                replacement = None
            if replacement:
                output = output + replacement
                pos = match.end()
                count = count + 1
                break
        else:
            output, pos = output + text[pos], pos + 1
    return output, count
