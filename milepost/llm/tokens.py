"""Encode documents with a pretrained tokenizer and split the token ids into pieces."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from milepost.llm.frames import BroadcastValue, map_batches, text_slices
from milepost.llm.words import concat_ranges, split_words

# Token ids are stored as little-endian uint32, the format that training code memory-maps.
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 48 << 20
_TEXTS_PER_CALL = 4096
_WORDS_PER_TEXT = 1024
_SEPARATOR = "\x01"
_ID_LIST = pa.list_(pa.uint32())

# A word of Latin letters followed by this punctuation is cached as two entries: the letters, with
# A-Z lowercased, and the punctuation.
_PUNCTUATION = ".,;:!?#*$%&"
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"

# Caching is considered safe if this text encodes to the same ids with and without the cache.
_PROBE_TEXT = f" It's  A\ttest,\r\n\n12 34\v(of)\fe \u0301 ΟΔΟΣ 's Unhappiness{_PUNCTUATION} Café. U.S.  "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | os.PathLike, max_tokens: int, end_id: int
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and split into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as bytes. A null or empty text yields one piece containing only ``end_id``.
    ``doc_id`` is not used as a key, so it may be null or duplicated. Other columns are ignored.
    """
    tokenizer_json = BroadcastValue(
        docs.sparkSession, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches):
        encoder = _CachingEncoder(tokenizer_json.get())
        for batch in batches:
            for rows in text_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
                offsets = offsets + np.arange(len(offsets))
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids, offsets, max_tokens
                )

    docs = docs.select("doc_id", "text")
    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id_type}, piece int, start bigint, length bigint, ids binary"
    return map_batches(docs, tokenize_batches, schema)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-np.diff(offsets) // max_tokens)
    doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_offsets = np.append(
        offsets[doc_indices] + piece_indices * max_tokens, len(ids)
    )
    buffers = [None, pa.py_buffer(piece_offsets * ID_TYPE.itemsize), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": np.diff(piece_offsets),
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_indices), buffers
            ).cast(pa.binary()),
        }
    )


class _CachingEncoder:
    """Encoder that caches token ids per word if the tokenizer ignores whitespace and case."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._works_by_word = np.array_equal(
            self._by_word(probe)[0], self._ids_of(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._works_by_word:
            return self._by_word(texts)
        ids = self._ids_of(texts.fill_null(""))
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        vocabulary = words.vocabulary
        is_plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD)
        stems = pc.if_else(
            is_plain,
            pc.ascii_lower(pc.ascii_rtrim(vocabulary, _PUNCTUATION)),
            vocabulary,
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(vocabulary, _LETTERS), "")
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        part_ids = self._remembered(parts.dictionary).take(interleaved_indices)
        word_ids = pa.ListArray.from_arrays(part_ids.offsets[::2], part_ids.values)
        ids = word_ids.take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _remembered(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._ids_of_words(cache_misses)])
        return self._ids.take(cache_indices)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode each batch of words as a single text, then split the ids on the separator token."""
        separator_ids = self._ids_of(pa.array([_SEPARATOR]))[0].as_py()
        parts = [pa.array([], _ID_LIST)]
        for start in range(0, len(words), _WORDS_PER_TEXT):
            batch = words.slice(start, _WORDS_PER_TEXT)
            text = f" {_SEPARATOR} ".join([*batch.to_numpy(zero_copy_only=False), ""])
            ids = self._ids_of(pa.array([text])).flatten().to_numpy()
            word_ends = (
                np.flatnonzero(ids == separator_ids[0])
                if len(separator_ids) == 1
                else []
            )
            if len(word_ends) == len(batch):
                offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(
                    np.int32
                )
                parts.append(
                    pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))
                )
            else:
                parts.append(self._ids_of(batch))
        return pa.concat_arrays(parts)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], _ID_LIST)

    def _ids_of(self, texts: pa.Array) -> pa.Array:
        parts = [pa.array([], _ID_LIST)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts.slice(start, _TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(pa.array([encoding.ids for encoding in encodings], _ID_LIST))
        return pa.concat_arrays(parts)
