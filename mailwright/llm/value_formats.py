"""Regular expressions and country-specific lengths for detecting personal data (PII)."""

from __future__ import annotations

# A number must not be part of a word or of a longer dotted number.
LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<![0-9]\.)"
RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9]|\.[0-9])|(?=T[0-9]{2}:))"

EMAIL_LOCAL_CHAR = r"[A-Za-z0-9À-ɏ._%+-]"
EMAIL = (
    rf"{EMAIL_LOCAL_CHAR}{{1,64}}+@(?:[A-Za-z0-9-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}"
)
SOCIAL_SECURITY = r"\d{3}-\d{2}-\d{4}"
IP_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"

# Card issuer prefixes are 22 to 27, or 3 to 6.
CARD = r"(?:2[2-7]|[3-6]\d)\d\d(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"

# Country codes keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN = r"(?=[A-Z]{2}\d\d)(?:%s)" % "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
IBAN_OF_ANY_LENGTH = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"

NORTH_AMERICAN_PHONE = (
    r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
)

# Country calling codes keyed by the usual maximum number of digits after the code.
CALLING_CODES = {
    8: "45 47 65 852",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 61 66 351 353 380 420 421 966 971 972",
    10: "7 20 30 39 44 52 57 60 63 64 81 82 84 90 91 92 98 234 358 880",
    11: "43 49 54 55 62 86",
}
_TRUNK_ZERO = r"(?: ?\(0\))?+"
_NEXT_DIGIT = r"(?:[ .()-]{0,2}\d)"
INTERNATIONAL_PHONE = r"\+(?:%s)(?![-/:]\d)" % "|".join(
    rf"(?:{codes.replace(' ', '|')}){_TRUNK_ZERO}{_NEXT_DIGIT}{{6,{max_digits}}}"
    for max_digits, codes in CALLING_CODES.items()
)
# For other numbers, a match continues past a space only while it has fewer than eleven digits.
GENERIC_INTERNATIONAL_PHONE = rf"\+[2-9]{_NEXT_DIGIT}{{7,10}}(?:[.-]?\d){{0,4}}"

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# Order matters: the first matching date format is used.
DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "MMMM dd, yyyy": rf"{_MONTH} 0\d, \d{{4}}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, \d{{4}}",
    "MMM d, yyyy": rf"{_SHORT_MONTH} \d\d?, \d{{4}}",
    "dd MMMM yyyy": rf"0\d {_MONTH} \d{{4}}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} \d{{4}}",
    "d MMM yyyy": rf"\d\d? {_SHORT_MONTH} \d{{4}}",
}
DATE = r"(?=\d|[A-S][a-z]{2,8} \d)(?:%s)" % "|".join(DATE_LAYOUTS.values())
