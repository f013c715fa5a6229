"""Encode texts as arrays of word hashes, and a corpus as blocks of these arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rollbook.llm.arrays import (
    to_list_array,
    byte_sizes,
    lengths_to_offsets,
    compress_array,
    slice_by_size,
    decompress_array,
)
from rollbook.llm.frames import LARGE_VALUE_PARQUET_OPTIONS
from rollbook.operators.sizing import repartition_if_small
from rollbook.sources.scratch import stage

# About a million words of prose, which keeps each array in a task at a few megabytes.
BLOCK_BYTES = 6 << 20
# Words never contain whitespace, so these sentinel tokens cannot collide with one.
START, END = b"\t", b"\n"
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = hashes * GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


@dataclass(frozen=True)
class Words:
    """The concatenated tokens of a batch of texts: each text's words, split on ASCII whitespace, plus an end token.

    ``codes`` holds each token's index into ``vocabulary``, and ``lengths`` holds each text's token count.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Nulls are treated as empty strings."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        fragments = split.flatten()
        is_word = byte_sizes(fragments) > 0
        encoded = fragments.dictionary_encode()
        terms = [
            *encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            END,
        ]
        offsets = lengths_to_offsets(is_word)[split.offsets.to_numpy()]
        return cls(
            np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms)),
            np.insert(encoded.indices.to_numpy()[is_word], offsets[1:], len(terms) - 1),
            np.diff(offsets) + 1,
        )

    @classmethod
    def of_block(cls, block: pa.Table) -> "Words":
        """Deserialize one row produced by ``build_word_blocks``."""
        dtypes = {"vocabulary": np.uint64, "codes": np.int32, "lengths": np.int64}
        return cls(
            **{
                name: decompress_array(block[name][0].as_py(), dtype)
                for name, dtype in dtypes.items()
            }
        )

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first token."""
        return lengths_to_offsets(self.lengths)[:-1]

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def ngrams(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` tokens ending at each token. Texts are left-padded with start tokens."""
        tokens = self.vocabulary[self.codes]
        starts = self.starts
        hashes = tokens
        for _ in range(length - 1):
            contexts = np.roll(hashes, 1)
            contexts[starts] = xxhash.xxh3_64_intdigest(START)
            hashes = mix_hashes(contexts) + tokens
        return hashes


def build_word_blocks(
    texts: DataFrame, normalizer: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split the ``text`` column into words once, and stage the result as one row per block of whole texts.

    ``normalizer`` names the Arrow compute function applied before splitting, such as ``ascii_lower``. Each block has
    a unique id, ``block``, and carries its texts' ``about`` values as an array.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for rows in slice_by_size(byte_sizes(batch["text"]), block_bytes):
                words = Words.of(pc.call_function(normalizer, [batch["text"][rows]]))
                metadata = to_list_array(
                    batch["about"][rows], np.array([0, len(words.lengths)])
                )
                compressed = {
                    name: [compress_array(values)]
                    for name, values in vars(words).items()
                }
                yield pa.record_batch(
                    {"block": [next(block_ids)], "about": metadata, **compressed}
                )

    metadata_type = dict(texts.dtypes)["about"]
    schema = f"block long, about array<{metadata_type}>, vocabulary binary, codes binary, lengths binary"
    return stage(
        repartition_if_small(texts).mapInArrow(tokenize_partition, schema),
        options=LARGE_VALUE_PARQUET_OPTIONS,
    )
