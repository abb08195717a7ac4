"""Java regex patterns, honorifics and alphabets for PII detection and pseudonymisation."""

from __future__ import annotations

from collections.abc import Iterable

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"

# Entity types detectable by format alone. If several patterns match, the first takes precedence.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\d_][\p{L}\d._%+-]{0,127}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"[0-9A-Fa-f]{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d(?:[ -]?\d){7,13}(?!\.\d)"
    ),
}
COUNTRY_CODE = r"^\+(?:[17]|\d{2,3}(?=\D)|\d\d)"

CAPITALISED = r"(?:[OD]['’])?\p{Lu}\p{L}{0,40}\p{Ll}"
_NAME = f"{CAPITALISED}(?:-{CAPITALISED})?"

# Honorifics indicate that a name follows. They are not replaced.
TITLES = "Mr Mrs Ms Miss Mx Dr Prof Herr Frau Mme Mlle Sr Sra".split()

# Gendered surname suffixes. The suffix is preserved and only the stem is replaced.
SURNAME_ENDINGS = (
    "ová ova ov ska ski dóttir sson ова ов ева ев ина ин ская ский όπουλος οπούλου ος ου ης η"
).split()

# Maps each lowercase character class to its replacement characters.
ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρστφ",
    r"\p{IsArabic}": "بتجدرسعفلمن",
    r"\p{IsHebrew}": "בגדהלמנסרשת",
    r"\p{IsHan}": "山川林森木田石竹花草云雨",
    r"\p{L}": "bcdfghklmnprstvz",
}


def whole_word_pattern(patterns: Iterable[str]) -> str:
    """Build a regex matching any of ``patterns``, except as part of a longer word or number."""
    return rf"(?:(?<![\p{{L}}\d])|(?=[+(]))(?:{'|'.join(patterns)})(?![\p{{L}}\d])"


def titled_name_pattern() -> str:
    """Build a regex matching one to three titles followed by one or two capitalised words."""
    return (
        rf"(?=\p{{Lu}})(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}(?:{CAPITALISED} )?{_NAME}"
    )


def candidate_name_pattern() -> str:
    """Build a regex for two capitalised words with an optional middle initial.

    The name is captured in group 1 inside a lookahead, so candidates may overlap.
    """
    full_name = rf"{_NAME} (?:\p{{Lu}}\. )?{_NAME}"
    return rf"(?=\p{{Lu}})(?<![\p{{L}}\d])(?=({full_name})(?![\p{{L}}\d]))"
