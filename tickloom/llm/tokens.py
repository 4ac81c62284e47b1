"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    CHUNK_BYTES,
    make_batch_builder,
    batch_by_size,
    broadcast_model,
    iter_chunks,
    iter_rows,
    to_utf8,
)

# Token ids are stored as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Token cache limits per Python worker: maximum number of words and maximum word length in bytes.
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 600_000, 32

# Latin, Greek and Cyrillic, whose letters never combine with each other when normalised.
_ALPHABET_CODE_POINTS = range(0x500)
_TRAILING_PUNCTUATION = b'.,;:!?")#$%&*'

# Used to check whether a tokenizer ignores whitespace and splits words before punctuation.
_PROBE_TEXT = " Two  words,\tit's\n\n12 3 's (é)\r\v\fUnLikely... end. "


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_whole(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_token_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter to its normalized, pre-tokenized form, skipping letters that split a word."""
    letter_mapping = {}
    if tokenizer.normalizer and tokenizer.pre_tokenizer:
        for letter in filter(str.isalpha, map(chr, _ALPHABET_CODE_POINTS)):
            normalized = tokenizer.normalizer.normalize_str(f"a{letter}a")
            match tokenizer.pre_tokenizer.pre_tokenize_str(normalized):
                case [(word, _)] if word[0] == word[-1] == "a":
                    letter_mapping[letter] = word[1:-1]
    return letter_mapping


class _WordTokenCache(dict):
    """A lazily populated cache of token ids by word.

    Words made only of known letters go directly to the tokenizer's model, at a third of the cost.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        letter_mapping = _build_letter_mapping(tokenizer)
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._letters = frozenset(letter_mapping)
        self._spellings = str.maketrans(letter_mapping)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_TRAILING_PUNCTUATION)
        should_cache = len(word) <= _REMEMBERED_BYTES
        letters = stem.decode(errors="replace")
        if not letters or not self._letters.issuperset(letters):
            ids = _encode_whole(self._tokenizer, word)
        elif stem == word:
            tokens = self._model.tokenize(letters.translate(self._spellings))
            ids = _pack_token_ids([token.id for token in tokens])
        else:
            should_cache &= stem in self
            ids = self[stem] + self[word[len(stem) :]]
        if should_cache and len(self) < _REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


class Encoder:
    """A ``tokenizers`` wrapper that caches token ids per word when that gives identical output.

    Encoding costs far more than a cache lookup, and most words in any text are common ones.
    Whitespace-sensitive tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._words = _WordTokenCache(tokenizer)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            [
                _PROBE_TEXT,
                *added_tokens,
                *(f"a{chr(mark)}" for mark in _TRAILING_PUNCTUATION),
            ]
        ).encode()
        self._by_word = self._words.encode(probe) == _encode_whole(tokenizer, probe)

    def encode(self, text: bytes) -> bytes:
        """Encode text as packed token ids, without adding special tokens."""
        if self._by_word:
            return b"".join(map(self._words.encode, iter_chunks(text)))
        return _encode_whole(self._tokenizer, text)


def tokenize_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each row's text, append ``end_id`` and split into pieces of up to ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. Null or empty text yields only ``end_id``. Every row produces its own pieces,
    regardless of its id. The tokenizer file is only needed on the driver.
    """
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    broadcast_encoder = broadcast_model(documents.sparkSession, encoder)
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")
    to_batch = make_batch_builder(PIECE_SCHEMA)

    def iter_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text in iter_rows(batches):
            ids = broadcast_encoder.value.encode(text) + end_id_bytes
            for piece_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, max_tokens)
            ):
                piece_ids = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
                yield doc_id, piece_index, start, len(piece_ids) // ID_BYTES, piece_ids

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            to_batch,
            batch_by_size(iter_pieces(batches), lambda row: len(row[-1]), CHUNK_BYTES),
        )

    return documents.select("doc_id", to_utf8("text")).mapInArrow(
        encode_batches, PIECE_SCHEMA
    )
