"""Test word hashing and corpus-wide counts against plain Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings, strategies

from rollbook.llm.arrays import (
    compress_array,
    slice_by_size,
    sort_hashes,
    decompress_array,
)
from rollbook.llm.counting import aggregate_corpus_counts, decode_totals
from rollbook.llm.words import Words, build_word_blocks
from tests.llm.support import make_df, generate_text, split_words

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(
    strategies.lists(strategies.none() | strategies.text("ab é\t\n\v\x1c "), min_size=1)
)
def test_ngram_hashes_match_iff_ngrams_match(texts):
    padded = [["<", "<", *split_words(text), ">"] for text in texts]
    trigrams = [
        tuple(tokens[i : i + 3]) for tokens in padded for i in range(len(tokens) - 2)
    ]
    hashes = Words.of(pa.array(["cut off", *texts])[1:]).ngrams(3).tolist()
    assert len(hashes) == len(trigrams) and len(set(zip(hashes, trigrams))) == len(
        set(hashes)
    ) == len(set(trigrams))


@HYPOTHESIS_SETTINGS
@given(strategies.lists(strategies.integers(0, 9) | strategies.integers(0, 2**64 - 1)))
def test_hash_sort_is_stable_and_compression_round_trips(numbers):
    hashes = np.array(numbers, np.uint64)
    sorted_hashes, original_indices = sort_hashes(hashes)
    assert list(zip(sorted_hashes.tolist(), original_indices.tolist())) == sorted(
        zip(numbers, range(len(numbers)))
    )
    assert decompress_array(compress_array(hashes), np.uint64).tolist() == numbers


@HYPOTHESIS_SETTINGS
@given(strategies.lists(strategies.integers(0, 50)))
def test_slices_cover_all_rows_and_respect_target_size(sizes):
    chunks = [sizes[row_slice] for row_slice in slice_by_size(np.array(sizes), 20)]
    assert sum(chunks, []) == sizes and all(sum(chunk[:-1]) <= 20 for chunk in chunks)


@pytest.mark.parametrize("fan_out", [3, 512])
def test_blocks_receive_corpus_counts_regardless_of_fan_out(spark, chance, fan_out):
    def count_unigrams(block):
        return np.unique(Words.of_block(block).ngrams(1), return_counts=True)

    rows = [(n, "the " * 10 + generate_text(chance, 20, 300)) for n in range(100)]
    blocks_df = build_word_blocks(
        make_df(spark, rows, "about long, text string"), "ascii_lower", block_bytes=700
    )
    corpus_counts = aggregate_corpus_counts(
        blocks_df, count_unigrams, fan_out
    ).toArrow()
    blocks_table = blocks_df.toArrow()
    blocks = [blocks_table.slice(i, 1) for i in range(blocks_table.num_rows)]
    expected = Counter(
        word for block in blocks for word in Words.of_block(block).ngrams(1)
    )
    assert len(blocks) > 9
    for block in blocks:
        totals = decode_totals(
            corpus_counts.filter(pc.equal(corpus_counts["sender"], block["block"][0]))
        )
        assert totals.tolist() == [expected[word] for word in count_unigrams(block)[0]]
    assert [
        pc.sum(corpus_counts[name]).as_py() for name in ("counted", "counted_keys")
    ] == [3100, len(expected)]
