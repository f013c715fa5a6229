"""Feature extraction for the two document views used by the quality classifiers.

The content view holds relative frequencies of words and character classes, and excludes document size and source.
The page view holds crawl information (metadata columns, sizes and line layout), and excludes the words themselves.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from rollbook.llm.arrays import flatten_bytes, run_lengths, run_starts
from rollbook.llm.words import Words

# Bytes not listed here fall into an additional symbol class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,",
    bytes(range(0x80, 0x100)),
)
WORD_BUCKETS = 128
REPETITION_NGRAM_SIZES = (1, 3)
METADATA_BUCKETS = 64
# Bits of an n-gram hash that are kept when it is packed with its text index into a sort key.
NGRAM_HASH_BITS = 40
NUM_LAYOUT_FEATURES = 4
VIEW_DIMENSIONS = {
    "content": WORD_BUCKETS
    + (len(BYTE_CLASSES) + 1) ** 2
    + 2 * len(REPETITION_NGRAM_SIZES),
    "page": METADATA_BUCKETS + NUM_LAYOUT_FEATURES * (NUM_LAYOUT_FEATURES + 3) // 2,
}


def content_view(texts: pa.Array) -> np.ndarray:
    """Build features from hashed word frequencies, byte-class bigram frequencies and repetition ratios."""
    words = Words.of(texts)
    buckets = (words.vocabulary % np.uint64(WORD_BUCKETS)).astype(np.int32)[words.codes]
    word_counts = np.bincount(
        words.texts * WORD_BUCKETS + buckets, minlength=len(texts) * WORD_BUCKETS
    )
    counts = [
        word_counts.reshape(len(texts), WORD_BUCKETS),
        _count_byte_class_bigrams(texts),
    ]
    frequencies = [
        np.sqrt(count / np.maximum(count.sum(axis=1, keepdims=True), 1))
        for count in counts
    ]
    return np.hstack(
        [*frequencies, *(_repetition_ratios(words, n) for n in REPETITION_NGRAM_SIZES)]
    ).astype(np.float16)


def page_view(texts: pa.Array, metadata: pa.ListArray) -> np.ndarray:
    """Build indicators for the hashes in ``metadata``, plus size and layout features and their pairwise products."""
    indicators = np.zeros((len(texts), METADATA_BUCKETS))
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(metadata).to_numpy())
    indicators[rows, metadata.flatten().to_numpy() % METADATA_BUCKETS] = 1

    data, offsets = flatten_bytes(texts)
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_size = np.array(
        [len(compress(page)) for page in np.split(data, offsets[1:-1])]
    )
    num_lines, num_words = (
        np.diff(np.searchsorted(np.flatnonzero(data == byte), offsets)) + 1
        for byte in b"\n "
    )
    size = np.diff(offsets) + 1
    layout = np.log(
        np.column_stack(
            [size / 1024, num_lines, size / num_words, compressed_size / size]
        )
    )
    first, second = np.triu_indices(layout.shape[1])
    return np.hstack([indicators, layout, layout[:, first] * layout[:, second]]).astype(
        np.float16
    )


def _count_byte_class_bigrams(texts: pa.Array) -> np.ndarray:
    num_classes = len(BYTE_CLASSES) + 1
    byte_to_class = {
        byte: class_id
        for class_id, members in enumerate(BYTE_CLASSES, 1)
        for byte in members
    }
    table = bytes(byte_to_class.get(byte, 0) for byte in range(256))
    data, offsets = flatten_bytes(texts)
    encoded_texts = np.split(
        np.frombuffer(data.tobytes().translate(table), np.uint8), offsets[1:-1]
    )
    return np.array(
        [
            np.bincount(
                text[:-1] * num_classes + text[1:], minlength=num_classes * num_classes
            )
            for text in encoded_texts
        ]
    )


def _repetition_ratios(words: Words, ngram_size: int) -> np.ndarray:
    """Return the fractions of each text's n-grams that repeat any earlier one and that repeat the most frequent one."""
    ngrams = words.ngrams(ngram_size) >> np.uint64(64 - NGRAM_HASH_BITS)
    starts = run_starts(
        np.sort(words.texts.astype(np.uint64) << np.uint64(NGRAM_HASH_BITS) | ngrams)
    )
    repeats = run_lengths(starts, len(ngrams)) - 1
    text_offsets = np.searchsorted(starts, words.starts)
    counts = np.column_stack(
        [
            np.add.reduceat(repeats, text_offsets),
            np.maximum.reduceat(repeats, text_offsets),
        ]
    )
    return counts / words.lengths[:, None]
