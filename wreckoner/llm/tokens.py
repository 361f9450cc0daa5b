"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import re
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from wreckoner.llm.batches import (
    sizes_to_offsets,
    pack_binary,
    positions_in_segments,
    release_memory,
    iter_text_slices,
)
from wreckoner.llm.vocabularies import broadcast_vocabulary
from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Tokenizers that keep only the matches of this pattern never merge across whitespace, and they
# split a run of letters from its trailing punctuation.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PUNCTUATION = '.,;:!?)"#$%&*'
# Latin, Greek and Cyrillic letters, none of which combines with the preceding character.
_LETTERS = [
    letter
    for letter in map(chr, chain(range(0x41, 0x250), range(0x386, 0x482)))
    if letter.isalpha()
]


def token_pieces(
    docs: DataFrame,
    max_length: int,
    vocabulary: str = "word_bpe_49k.json",
    eos_token_id: int = 1,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split every ``max_length`` tokens.

    Returns doc_id, piece (zero-based), start (token offset within the document), length, and ids
    packed as little-endian uint32. A null or empty text yields one piece containing only
    ``eos_token_id``. Rows are tokenized independently, even if their IDs are duplicated or null.
    """
    vocabulary_bc = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def tokenize_batch(
        encoder: BatchEncoder, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        row_offset = 0
        for ids, offsets in encoder.encode(batch["text"]):
            doc_ids = batch["doc_id"][row_offset : row_offset + len(offsets) - 1]
            row_offset += len(doc_ids)
            ids_with_eos = np.insert(ids.astype("<u4"), offsets[1:], eos_token_id)
            yield _split_into_pieces(
                doc_ids, ids_with_eos, np.diff(offsets) + 1, max_length
            )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(vocabulary_bc.value.decode())
        for batch in batches:
            yield from tokenize_batch(encoder, batch)
            release_memory()
        del encoder
        release_memory()

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


class BatchEncoder:
    """Tokenizer wrapper that returns the same IDs but encodes each distinct word once per batch.

    Alphabetic words, with or without trailing punctuation, also bypass the tokenizer's slow offset
    tracking and go directly to its model. Tokenizers that are not known to encode words
    independently receive whole texts instead.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = json.dumps(_WORD_SPLIT_PATTERN) in tokenizer_json
        if self._wordwise:
            pre_tokenized = {ord(letter): self._split(letter) for letter in _LETTERS}
            self._spelling = {
                code_point: parts[0]
                for code_point, parts in pre_tokenized.items()
                if len(parts) == 1
            }
            self._letters = "".join(map(chr, self._spelling))
            self._plain_word = f"^[{self._letters}]+[{re.escape(_PUNCTUATION)}]*$"

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token IDs and per-text offsets for each slice of ``texts``."""
        if not self._wordwise:
            for text_slice in iter_text_slices(texts):
                ids = self._through_tokenizer(text_slice)
                yield ids.values.to_numpy(), ids.offsets.to_numpy()
            return
        offsets_by_slice, dict_encoded = [], []
        for words in map(pc.ascii_split_whitespace, iter_text_slices(texts)):
            offsets_by_slice.append(words.offsets.to_numpy())
            dict_encoded.append(words.values.dictionary_encode())
        dict_encoded = pa.concat_arrays(dict_encoded)
        release_memory()
        ids_by_word = self._encode_words(dict_encoded.dictionary)
        word_offset = 0
        for offsets in offsets_by_slice:
            ids = ids_by_word.take(
                dict_encoded.indices[word_offset : word_offset + offsets[-1]]
            )
            word_offset += int(offsets[-1])
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain_word = pc.match_substring_regex(words, self._plain_word)
        stems = pc.if_else(is_plain_word, pc.ascii_rtrim(words, _PUNCTUATION), "")
        remainders = pc.if_else(
            is_plain_word, pc.utf8_ltrim(words, self._letters), words
        ).dictionary_encode()
        if self._spelling[ord("A")] == "a":
            stems = pc.ascii_lower(stems)
        stems = stems.dictionary_encode()
        encoded_parts = [
            self._through_model(stems.dictionary),
            self._through_tokenizer(remainders.dictionary),
        ]
        index_pairs = np.column_stack(
            [stems.indices, remainders.indices.to_numpy() + len(encoded_parts[0])]
        )
        ids = pa.concat_arrays(encoded_parts).take(index_pairs.ravel())
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _through_model(self, stems: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        encoded = [
            pa.array(
                [
                    [token.id for token in tokenize(stem.translate(translation_table))]
                    for stem in batch
                ],
                _TOKEN_IDS_TYPE,
            )
            for batch in _iter_text_batches(stems)
        ]
        return pa.chunked_array(encoded, _TOKEN_IDS_TYPE).combine_chunks()

    def _through_tokenizer(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        encoded = [
            pa.array(
                [encode(text, add_special_tokens=False).ids for text in batch],
                _TOKEN_IDS_TYPE,
            )
            for batch in _iter_text_batches(texts)
        ]
        return pa.chunked_array(encoded, _TOKEN_IDS_TYPE).combine_chunks()

    def _split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the strings the tokenizer's model receives."""
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def _iter_text_batches(texts: pa.Array) -> Iterator[tuple[str, ...]]:
    for text_slice in iter_text_slices(texts):
        yield from batched(text_slice.to_pylist(), 1_000)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths.astype(np.int64) // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = positions_in_segments(n_pieces)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids": pack_binary(ids, sizes_to_offsets(piece_lengths)),
        }
    )
