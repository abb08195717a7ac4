"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

import hashlib
import hmac
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from milepost.llm import surrogates
from milepost.llm.given_names import GIVEN_NAMES
from tests.llm.support import documents
from tests.support import create_df, collect_sorted_rows

TEXTS = {
    "email": "jo.ann7@mail.example.org, JO.ANN7@MAIL.EXAMPLE.ORG, иван@почта.рф",
    "phone": "+1 (415) 555-0132, 415.555.0132, +49 30 5550 1234",
    "card": "4111 1111 1111 1111, 4111111111111111, 4111111111111112, 078-05-1120",
    "ip": "192.0.2.1, 192.0.2.2, 2001:db8::17",
    "latin": "Mary Quill met Dr. Zeb Ortho-Vane. "
    "Then Quill and Ms. Quill, or Mary, saw John Quill.",
    "cyrillic": "Анна Иванова, Иван Иванов",
    "elsewhere": "Mail jo.ann7@mail.example.org!",
    "clean": "Mary had 3 lambs in 2024, version 1.2.3.4.5, at 12:30:45. Quill pens cost 1234567.",
}


def run_pii_replacement(spark, key):
    result = surrogates.replace_entities(documents(spark, list(TEXTS.values())), key)
    return dict(zip(TEXTS, (text for _, text, _ in collect_sorted_rows(result))))


@pytest.fixture(scope="module")
def new(spark):
    return run_pii_replacement(spark, "first key")


def mask_alphanumerics(text):
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", text))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(number[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


@pytest.mark.parametrize("kind", ["email", "phone", "card"])
def test_replaces_values_and_preserves_format(new, kind):
    assert mask_alphanumerics(new[kind]) == mask_alphanumerics(TEXTS[kind])
    assert not set(new[kind].split(", ")) & set(TEXTS[kind].split(", "))


def test_email_surrogate_is_consistent_and_preserves_case_and_script(new):
    lower, upper, cyrillic = new["email"].split(", ")
    assert upper == lower.upper() != lower
    assert new["elsewhere"] == f"Mail {lower}!"
    assert re.fullmatch(r"[а-я]+@[а-я]+\.рф", cyrillic)


def test_phone_surrogate_matches_across_formats_and_preserves_country_code(new):
    international, national, german = new["phone"].split(", ")
    assert extract_digits(international) == "1" + extract_digits(national)
    assert german.startswith("+49 ")


def test_card_surrogate_preserves_network_and_luhn_validity(new):
    spaced, plain, invalid, _ = new["card"].split(", ")
    assert extract_digits(spaced) == plain != invalid
    assert (plain[0], passes_luhn(plain), passes_luhn(invalid)) == ("4", True, False)


def test_ip_surrogates_are_valid_addresses(new):
    addresses = [ipaddress.ip_address(text) for text in new["ip"].split(", ")]
    assert [address.version for address in addresses] == [4, 4, 6]
    assert len({*map(str, addresses), *TEXTS["ip"].split(", ")}) == 6


def test_name_surrogates_preserve_gender_and_match_across_mentions(new):
    pattern = r"(\w+) (\w+) met Dr\. (\w+) (\w+)-(\w+)\. Then \2 and Ms\. \2, or \1, saw (\w+) \2\."
    names = re.fullmatch(pattern, new["latin"]).groups()
    assert (
        names[0] in GIVEN_NAMES["latin", "female"]
        and names[-1] in GIVEN_NAMES["latin", "male"]
    )
    assert len({*names, "Mary", "Quill", "Zeb", "Ortho", "Vane", "John"}) == 12
    assert all(name.istitle() for name in names)


def test_detects_people_by_common_given_name_and_preserves_gender(spark):
    text = (
        "Thanks Jennifer Smith, Dr. Ahmed Quill, Priya K. Vane and Hans Jürgen Ortho."
    )
    replaced = surrogates.replace_entities(documents(spark, [text]), "key").first().text
    pattern = (
        r"Thanks (\w+) (\w+), Dr\. (\w+) (\w+), (\w+) K\. (\w+) and (\w+) (\w+) (\w+)\."
    )
    names, originals = (
        re.fullmatch(pattern, sentence).groups() for sentence in (replaced, text)
    )
    assert all(name != original for name, original in zip(names, originals))
    assert {names[0], names[4]} <= set(GIVEN_NAMES["latin", "female"])
    assert {names[2], names[6], names[7]} <= set(GIVEN_NAMES["latin", "male"])


def test_surrogate_does_not_collide_with_standalone_given_name(spark):
    docs = documents(spark, ["Mary Quill thanked Sarah."])
    result = surrogates.replace_entities(
        docs, "key", {("latin", "female"): ["Mary", "Sarah"]}
    )
    assert re.fullmatch(r"Sarah \w+ thanked Mary\.", result.first().text)


def test_shared_surname_preserves_script_and_gendered_suffixes(new):
    female, stem, male = re.fullmatch(
        r"(\w+) ([А-Я][а-я]+)ова, (\w+) \2ов", new["cyrillic"]
    ).groups()
    assert (
        female in GIVEN_NAMES["cyrillic", "female"]
        and male in GIVEN_NAMES["cyrillic", "male"]
    )
    assert stem != "Иван"


def test_text_without_pii_is_unchanged(new):
    assert new["clean"] == TEXTS["clean"]


def test_surrogates_are_deterministic_per_key(spark, new):
    assert run_pii_replacement(spark, "first key") == new
    rekeyed = run_pii_replacement(spark, "second key")
    assert [kind for kind in TEXTS if rekeyed[kind] == new[kind]] == ["clean"]


def test_seed_matches_stdlib_hmac(spark):
    seed = spark.range(1).select(surrogates._hmac("key", F.lit("é"))).first()[0]
    assert (
        seed
        == hmac.new(hashlib.sha256(b"key").digest(), "é".encode(), "sha256").hexdigest()
    )


def test_surrogates_stay_unique_when_format_space_is_exhausted(spark):
    """The input uses 50 of the 80 possible consonant-vowel stems."""
    values = [consonant + vowel for consonant in "bcdfghklmn" for vowel in "aeiou"]
    mentions = create_df(
        spark, [("surname", value) for value in values], "kind string, value string"
    )
    assigned = surrogates.assign_surrogates(mentions, "key").collect()
    assert sorted(row.value for row in assigned) == values
    assert len({*values, *(row.surrogate for row in assigned)}) == 100
    assert 25 <= sum(len(row.surrogate) == 2 for row in assigned) <= 30
