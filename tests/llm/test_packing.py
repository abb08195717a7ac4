import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm import packing, tokens
from tests.llm.support import documents, prose, get_tokenizer_path
from tests.support import create_df


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def compute_placement_cost(target_id, length):
        gap_counts = Counter(
            gap - length * (sequence_id == target_id)
            for sequence_id, gap in gaps.items()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    gaps = {}
    for length, assigned_id, offset in zip(
        lengths, *packing.place_by_sum_of_squares(lengths, 12)
    ):
        costs = {
            sequence_id: compute_placement_cost(sequence_id, length)
            for sequence_id in gaps
            if gaps[sequence_id] >= length
        }
        assert (
            costs[assigned_id] == min(costs.values())
            if costs
            else assigned_id not in gaps
        )
        assert offset == 12 - gaps.get(assigned_id, 12)
        gaps[assigned_id] = 12 - offset - length


def test_packing_overhead_is_about_one_sequence_per_shard(spark):
    rng = random.Random(0)
    lengths = [min(math.ceil(rng.lognormvariate(4, 1)), 256) for _ in range(6000)] + [
        50
    ] * 3000
    pieces_df = create_df(
        spark, [(length, "old") for length in lengths], "length bigint, offset string"
    )
    packed_df = packing.pack_pieces(pieces_df, 256, shard_pieces=1000)
    sequence_lengths = [
        row[1] for row in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert packed_df.columns == ["length", "sequence_id", "offset"]
    assert sum(sequence_lengths) == sum(lengths) and max(sequence_lengths) == 256
    assert len(sequence_lengths) <= sum(lengths) / 256 + 2 * 9


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError):
        packing.pack_pieces(create_df(spark, [(3,), (length,)], "length bigint"), 8)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_assembled_sequences_preserve_document_token_ids(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [
        None,
        "a " * 31,
        "a " * 32,
        *(prose(rng, rng.randrange(40)) for _ in range(50)),
    ]
    pieces_df = tokens.tokenize_into_pieces(
        documents(spark, texts), get_tokenizer_path(name), 32, end_id=7
    )
    actual = []
    for row in packing.assemble_sequences(packing.pack_pieces(pieces_df, 32)).collect():
        pieces = np.split(np.frombuffer(row.ids, tokens.ID_TYPE), row.offsets[1:])
        actual += [
            (doc_id, piece.tolist()) for doc_id, piece in zip(row.doc_ids, pieces)
        ]
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    expected = [
        (doc_id, token_ids[start:][:32])
        for doc_id, token_ids in enumerate(encoded)
        for start in range(0, len(token_ids), 32)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return tokenizer, tokens._CachingEncoder(tokenizer.to_str())


@settings(deadline=None)
@given(st.lists(st.text(" \n\v\x1c\x85\u00a0\u0301'sAΣİ9.😀") | st.text(), min_size=1))
def test_caching_encoder_matches_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected
