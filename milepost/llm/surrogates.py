"""Pseudonymize PII with keyed, format-preserving surrogates, using only built-in Spark functions.

Email and IP addresses and card, national id and phone numbers are detected by regex. A person is
detected by a title or a known given name, and each word of the name is then replaced everywhere in
that document. See ``entities`` for the patterns.

- **Format.** A surrogate preserves the layout, length, case and script of the original, as well as
  a phone number's country code, a card's first digit and checksum, and a name's gender.
- **Coreference.** Mentions are normalized to one value regardless of case and separators, and each
  value maps to one surrogate across the corpus.
- **Uniqueness.** A surrogate that collides with a real value or another surrogate is regenerated.
  Given names are permuted within their lists instead. In a document that names a person, every
  listed name is replaced, so a surrogate cannot collide with a name mentioned in passing.

Surrogates are derived from an HMAC of the value, so the same key reproduces them across runs,
barring collisions. The key can be recovered from query plans, so treat event logs as secrets too.
"""

from __future__ import annotations

import hashlib
import hmac
import json
from collections.abc import Iterable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import entities
from milepost.llm.frames import restore_columns, set_aside
from milepost.llm.given_names import GIVEN_NAMES, GivenNames
from milepost.operators.joins import union_all
from milepost.sources.scratch import counted, release_staged, stage

_NUMERIC_KINDS = ["card", "national_id", "phone"]

# Number of candidates generated per retry for a value whose surrogate collided.
_MAX_RETRIES = 16

# After this many attempts a format is considered exhausted, and surrogates grow to stay unique.
_SAME_FORMAT_ATTEMPTS = 6


def replace_entities(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the replacement count as ``n_replaced``.

    Texts without PII, including empty and null ones, pass through unchanged and are never shuffled.
    No input column is used as a row key, so ids may be null or duplicated.
    """
    name_mapping = _permute_names(given_names, key)
    untitled_names = _find_untitled_names(list(name_mapping))
    entity_pattern = entities.whole_word_pattern(
        [*entities.ENTITY_PATTERNS.values(), entities.titled_name_pattern()]
    )
    has_entity = F.coalesce(
        F.col("text").rlike(entity_pattern) | (F.size(untitled_names) > 0), F.lit(False)
    )
    rows = set_aside(docs, "text")
    pii_docs = stage(
        rows.filter(has_entity).withColumn("row", F.monotonically_increasing_id())
    )

    segments = stage(
        _split_at_mentions(
            pii_docs,
            untitled_names,
            _build_name_lookup(docs.sparkSession, name_mapping),
        )
    )
    needs_surrogate = ~F.col("kind").isin("word", "given")
    surrogates = assign_surrogates(segments.filter(needs_surrogate), key)
    mapped_or_original = F.coalesce("stand_in", "mention")
    replaced_dfs = [
        segments.filter(needs_surrogate)
        .join(surrogates, ["kind", "value"])
        .withColumn("new", _format_surrogate()),
        segments.filter(~needs_surrogate).withColumn("new", mapped_or_original),
    ]
    segment = F.struct("place", F.concat("gap", "new").alias("text"))
    rewritten_docs = (
        union_all(replaced_dfs)
        .groupBy("row")
        .agg(
            F.array_join(F.sort_array(F.collect_list(segment))["text"], "").alias(
                "text"
            ),
            F.count_if(F.col("kind") != "word").alias("n_replaced"),
        )
        .join(pii_docs.drop("text"), "row")
    )
    unchanged_docs = rows.filter(~has_entity).withColumn("n_replaced", F.lit(0))
    return restore_columns(
        union_all([unchanged_docs, rewritten_docs]), docs, "n_replaced"
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign each ``kind`` and ``value`` a ``surrogate`` that collides with no value or other surrogate."""
    values, n_pending = counted(mentions.select("kind", "value").distinct(), keep=stage)
    pending, assigned_dfs = values, []
    for attempt in count():
        reserved = union_all(
            [values.withColumnRenamed("value", "surrogate"), *assigned_dfs]
        )
        candidate_ids = F.sequence(F.lit(1), F.lit(_MAX_RETRIES if attempt else 1))
        hmac_message = F.concat_ws(":", "kind", F.lit(attempt), "draw", "value")
        assigned = stage(
            pending.withColumn("draw", F.explode(candidate_ids))
            .withColumn("seed", _hmac(key, hmac_message))
            .withColumn(
                "surrogate",
                _generate_candidate(growth=max(attempt + 1 - _SAME_FORMAT_ATTEMPTS, 0)),
            )
            .join(
                reserved.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti"
            )
            .groupBy("kind", "value")
            .agg(F.min_by("surrogate", "draw").alias("surrogate"))
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        assigned_dfs.append(assigned)
        prev_pending = pending
        pending, n_pending = counted(
            prev_pending.join(assigned, ["kind", "value"], "left_anti"), stage
        )
        if prev_pending is not values:
            release_staged(prev_pending)
        if not n_pending:
            release_staged(values, pending)
            return union_all(assigned_dfs)


def _find_untitled_names(given_names: list[str]) -> Column:
    """Extract each known given name with the name that follows it, using one set lookup per candidate."""
    pairs = F.regexp_extract_all("text", F.lit(entities.candidate_name_pattern()), 1)
    return F.filter(
        pairs, lambda pair: F.substring_index(pair, " ", 1).isin(given_names)
    )


def _build_name_lookup(spark: SparkSession, name_mapping: dict[str, str]) -> DataFrame:
    """Build a lookup table from each given name (``mention``) to its replacement (``stand_in``)."""
    pairs = F.from_json(
        F.lit(json.dumps(list(name_mapping.items()))), "array<array<string>>"
    )
    rows = spark.range(0, 1, numPartitions=1).select(F.explode(pairs).alias("pair"))
    return rows.selectExpr("pair[0] AS mention", "pair[1] AS stand_in")


def _split_at_mentions(
    pii_docs: DataFrame, untitled_names: Column, name_lookup: DataFrame
) -> DataFrame:
    """Split each text into segments: a ``gap`` followed by a ``mention``, which may be a non-PII word."""
    entity_patterns = list(entities.ENTITY_PATTERNS.values())
    titled_names = F.regexp_extract_all(
        "text", F.lit(entities.whole_word_pattern([entities.titled_name_pattern()])), 0
    )
    full_names = F.concat(titled_names, untitled_names)
    name_words = F.regexp_extract_all(
        F.array_join(full_names, " "), F.lit(entities.CAPITALISED), 0
    )
    docs_with_names = pii_docs.select(
        "row", "text", F.array_except(name_words, F.lit(entities.TITLES)).alias("names")
    )

    def split_text(patterns: list[str]) -> Column:
        pattern = entities.whole_word_pattern(patterns)
        mentions = F.array_append(F.regexp_extract_all("text", F.lit(pattern), 0), "")
        return F.arrays_zip(
            F.split("text", pattern).alias("gap"), mentions.alias("mention")
        )

    segments = F.when(
        F.size("names") > 0, split_text([*entity_patterns, entities.CAPITALISED])
    ).otherwise(split_text(entity_patterns))
    names = docs_with_names.select(
        "row", F.explode("names").alias("mention"), F.lit(True).alias("is_name")
    )
    mention = F.col("mention")
    kind = _case_when(
        [
            *(
                (mention.rlike(f"^(?:{pattern})$"), kind)
                for kind, pattern in entities.ENTITY_PATTERNS.items()
            ),
            (F.isnotnull("stand_in"), "given"),
            (F.col("is_name"), "surname"),
        ],
        "word",
    )
    return (
        docs_with_names.select("row", F.posexplode(segments).alias("place", "part"))
        .select("row", "place", "part.*")
        .join(names, ["row", "mention"], "left")
        .join(F.broadcast(name_lookup), "mention", "left")
        .select("row", "place", "gap", "mention", "stand_in", kind.alias("kind"))
        .withColumn("value", _value())
    )


def _value() -> Column:
    """Normalize a mention to its entity's canonical value, which is used to look up the surrogate."""
    kind = F.col("kind")
    return _case_when(
        [
            (
                kind.isin(_NUMERIC_KINDS),
                F.regexp_replace(_strip_country_code(), r"\D", ""),
            ),
            (kind == "surname", F.lower(_surname_part(1))),
        ],
        F.lower("mention"),
    )


def _format_surrogate() -> Column:
    """Format the surrogate to match the mention's layout and case."""
    kind = F.col("kind")
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    formatted_digits = F.zip_with(
        F.split(_strip_country_code(), r"\d"),
        F.split(surrogate, ""),
        lambda separator, digit: F.concat_ws("", separator, digit),
    )
    cased_chars = F.zip_with(
        F.split(mention, ""),
        F.split(surrogate, ""),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    country_code = F.regexp_extract(mention, entities.COUNTRY_CODE, 0)
    return _case_when(
        [
            (
                kind.isin(_NUMERIC_KINDS),
                F.concat(country_code, F.array_join(formatted_digits, "")),
            ),
            (
                kind == "surname",
                F.concat(F.array_join(cased_chars, ""), _surname_part(2)),
            ),
        ],
        F.array_join(cased_chars, ""),
    )


def _generate_candidate(growth: int) -> Column:
    """Generate a value in the same format from the row's ``seed``, longer by ``growth`` characters."""
    kind, value = F.col("kind"), F.col("value")
    first = F.left(value, F.lit(1))
    rest = F.substr(value, F.lit(2))
    number = F.concat(first, _scramble_characters(F.concat(rest, F.lit("0" * growth))))
    payload = F.left(number, F.length(number) - 1)
    check_digit = F.pmod(
        _luhn_sum(value) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    padded = F.concat(F.lit(("ta" * growth)[:growth]), value)
    tld = F.regexp_extract(value, r"\.[^.]*$", 0)
    address = _scramble_characters(F.left(padded, F.length(padded) - F.length(tld)))
    octets = [
        1 + _seeded_random_index(F.lit(0), 223),
        *(_seeded_random_index(F.lit(i), 256) for i in (1, 2, 3)),
    ]
    hextets = [F.substring("seed", 1 + 4 * i, 4) for i in range(6)]
    return _case_when(
        [
            (kind == "card", F.concat(payload, check_digit.cast("string"))),
            (kind.isin(_NUMERIC_KINDS), number),
            (kind == "email", F.concat(address, tld)),
            ((kind == "ipv4") & F.lit(growth == 0), F.concat_ws(".", *octets)),
            # Use the IPv6 prefix reserved for documentation.
            (kind.isin("ipv4", "ipv6"), F.concat_ws(":", F.lit("2001:db8"), *hextets)),
        ],
        _scramble_characters(padded),
    )


def _scramble_characters(value: Column) -> Column:
    """Replace each letter and digit with one from the same character class."""

    def replace_character(character: Column, position: Column) -> Column:
        classes = entities.ALPHABETS.items()
        alphabet = _case_when(
            ((character.rlike(pattern), chars) for pattern, chars in classes), character
        )
        return F.substr(
            alphabet, 1 + _seeded_random_index(position, F.length(alphabet)), F.lit(1)
        )

    return F.array_join(F.transform(F.split(value, ""), replace_character), "")


def _seeded_random_index(position: Column, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", position), F.lit(n_choices)).cast("int")


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(number), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def _strip_country_code() -> Column:
    return F.regexp_replace("mention", entities.COUNTRY_CODE, "")


def _surname_part(group_index: int) -> Column:
    """Extract the surname's stem (group 1) or optional suffix (group 2)."""
    return F.regexp_extract(
        "mention", f"^(.{{2,}}?)({'|'.join(entities.SURNAME_ENDINGS)})?$", group_index
    )


def _hmac(key: str, message: Column) -> Column:
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def _permute_names(given_names: entities.GivenNames, key: str) -> dict[str, str]:
    """Sort each list by HMAC and map every name to the next, wrapping around at the end."""
    all_names = [name for names in given_names.values() for name in names]
    if len(set(all_names)) < len(all_names) or any(
        len(names) < 2 for names in given_names.values()
    ):
        raise ValueError(
            "each list needs two given names or more, and no name may be listed twice"
        )
    name_mapping = {}
    for names in given_names.values():
        sorted_names = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        name_mapping.update(zip(sorted_names, sorted_names[1:] + sorted_names[:1]))
    return name_mapping


def _case_when(
    cases: Iterable[tuple[Column, Column | str]], default: Column | str
) -> Column:
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first)).otherwise(
        default
    )
