"""Executor-side text tokenization using the ``tokenizers`` library."""

import codecs
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.llm.arrays import (
    byte_sizes,
    unflatten_bytes,
    flatten_bytes,
    slice_by_size,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# UTF-8 lead bytes of ASCII control characters, the space, and all non-ASCII whitespace.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
WORD_END_BYTES = b".,;:!?\n"
IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# A byte-level vocabulary maps printable bytes to themselves and the rest, in order, to code points from U+0100.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
MAX_CACHE_BYTES = 8 << 20
BYTES_PER_CALL = 64 << 10


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition on the driver, from ``$TOKENIZER_DIR`` by default."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Batch encoder that produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer always starts a new token at a space before a visible character, and at punctuation after a
    letter. Texts are split at these boundaries, and each distinct chunk is encoded once. Single-word chunks skip
    pre-tokenization and go straight to the tokenizer's model. With any other tokenizer, each text is one chunk.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._chunks = self._ids = pa.array([], pa.binary())

        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved_bytes = set("".join(token.content for token in added_tokens).encode())
        self._splits_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and (
                pre_tokenizer.use_regex,
                pre_tokenizer.add_prefix_space,
                self._tokenizer.normalizer,
            )
            == (True, False, None)
            and reserved_bytes.isdisjoint(b" " + WORD_END_BYTES)
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or token.content.isalpha()
                for token in added_tokens
            )
        )
        self._is_visible = ~np.isin(
            np.arange(256),
            [
                *WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ],
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's token ids, packed as bytes. Nulls are treated as empty strings."""
        data, offsets = flatten_bytes(texts)
        boundaries = (
            self._cuts(data, offsets) if self._splits_words else np.unique(offsets)
        )
        num_cached = len(self._chunks)
        encoded = pa.concat_arrays(
            [self._chunks, unflatten_bytes(data, boundaries)]
        ).dictionary_encode()
        new_chunks = encoded.dictionary[num_cached:]
        batch_slices = slice_by_size(byte_sizes(new_chunks), BYTES_PER_CALL)
        ids = pa.concat_arrays(
            [self._ids, *(self._encode(new_chunks[rows]) for rows in batch_slices)]
        )
        # Cache the chunks seen first, since they tend to be the most frequent.
        num_to_cache = np.searchsorted(
            np.cumsum(byte_sizes(encoded.dictionary)), MAX_CACHE_BYTES
        )
        self._chunks, self._ids = encoded.dictionary[:num_to_cache], ids[:num_to_cache]
        ids, id_offsets = flatten_bytes(ids.take(encoded.indices[num_cached:]))
        return unflatten_bytes(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[self._is_visible[data[spaces + 1]]]] = True
        # Don't split at a trailing space: the byte after it belongs to the next text.
        is_boundary[offsets - 1] = False
        for delimiter in WORD_END_BYTES:
            preceding = np.flatnonzero(data[1:] == delimiter)
            is_boundary[preceding[IS_ASCII_LETTER[data[preceding]]] + 1] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        is_word = pc.match_substring_regex(
            chunks.view(pa.string()), r"^ ?\pL+$"
        ).to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode_batch_fast
        ids_per_chunk = [
            (
                [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(chunk, "strict", BYTE_TO_UNICODE)[0]
                    )
                ]
                if is_single_word
                else encode([chunk.decode(errors="replace")], add_special_tokens=False)[
                    0
                ].ids
            )
            for chunk, is_single_word in zip(
                chunks.to_numpy(zero_copy_only=False), is_word & self._splits_words
            )
        ]
        ids = pa.array(ids_per_chunk, pa.list_(pa.uint32()))
        return unflatten_bytes(
            ids.values.to_numpy().astype(ID_TYPE),
            ids.offsets.to_numpy() * ID_TYPE.itemsize,
        )
