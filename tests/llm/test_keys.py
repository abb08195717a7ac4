import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.keys import CHUNK_SIZE, KeyIndex, numbered, stable_argsort
from milepost.llm.pair_counts import Pairs
from milepost.llm.words import hash_words

SIZES = [0, 1, 100, 2 * CHUNK_SIZE + 1]


def random_keys(size):
    return np.random.default_rng(size).integers(-(1 << 63), 1 << 63, size)


@pytest.mark.parametrize("size", SIZES)
def test_key_index_finds_exactly_the_indexed_keys(size):
    keys = random_keys(size)
    index = KeyIndex(keys)
    assert index.find(keys).tolist() == list(range(size))
    assert set(index.find(np.append(keys + 1, 0))) == {-1}


@pytest.mark.parametrize("size", SIZES)
def test_factorization_assigns_one_code_per_distinct_key(size):
    keys = np.tile(random_keys(size), 3)
    codes, unique_indices = numbered(keys)
    assert len(unique_indices) == size and np.array_equal(
        keys[unique_indices][codes], keys
    )


@pytest.mark.parametrize("step", [1, 1 << 20, 1 << 58])
def test_stable_argsort_preserves_order_of_equal_labels(step):
    labels = random_keys(1000) % 30 * step
    assert stable_argsort(labels).tolist() == sorted(
        range(1000), key=labels.__getitem__
    )


@pytest.mark.parametrize("size", SIZES)
def test_aggregated_pair_counts_serialization_round_trip(size):
    rng = np.random.default_rng(0)
    symbols = rng.choice([*random_keys(20), -1, 0, 1, 1 << 16], size)
    pairs = Pairs(symbols, rng.integers(9, size=size), np.ones(size, np.int64))
    expected_counts = Counter(zip(pairs.symbol, pairs.node))
    deserialized = Pairs.of_cell(pairs.summed().cell(0))
    assert sorted(zip(*deserialized)) == sorted(
        (*pair, count) for pair, count in expected_counts.items()
    )


def test_word_hash_uses_all_word_bytes_and_ignores_surrounding_text():
    words = [
        "a" * size + suffix
        for size in range(80)
        for suffix in ("b", "\0", "é", "b" + "a" * 70)
    ]
    texts = [
        " ".join(words),
        None,
        "",
        " \t\n\v\f\r".join(reversed(words)),
        "\x08\x0e\x1f\xa0",
    ]
    tokenized_texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    hashes, offsets = hash_words(pa.array(texts))
    all_words = [word for text_words in tokenized_texts for word in text_words]
    assert np.diff(offsets).tolist() == list(map(len, tokenized_texts))
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))
