"""Weighted MinHash sketches of TF-IDF-weighted word shingles, using improved consistent weighted sampling.

Two texts draw the same sample with a probability equal to their weighted Jaccard similarity: the sum over shingles of
the smaller weight, divided by the sum of the larger (Ioffe, "Improved consistent sampling, weighted minhash and L1
sketching").
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.llm.arrays import lengths_to_offsets, run_lengths, run_starts, sort_hashes
from rollbook.llm.counting import aggregate_corpus_counts, decode_totals
from rollbook.llm.frames import DOCUMENT_KEY, LARGE_VALUE_PARQUET_OPTIONS, workspace
from rollbook.llm.words import BLOCK_BYTES, Words, mix_hashes, build_word_blocks

# A sample needs five uniform variates per shingle: two for each of its gamma variables and one for its offset.
UNIFORMS_PER_SAMPLE = 5
# Number of shingles sampled at a time, chosen to keep the working arrays in the CPU cache.
TILE_SIZE = 256
ROUNDING_TOLERANCE = 1e-9
SKETCH_TYPE = pa.struct(
    {
        "node": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "total": pa.float64(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, weighting and LSH parameters for near-duplicate detection.

    A shingle's weight is its term frequency times its IDF (``rarity``). Without smoothing, a text's duplicates would
    down-weight their shared content like boilerplate, and each edit would count for more the more often the text was
    copied. So a fixed fraction of the corpus size, ``smoothing``, is added to every document frequency.

    A pair of similarity s shares no band with probability (1 - s^rows)^bands: by default 3 in a million at the
    threshold, and far less above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    smoothing: float = 0.01
    bands: int = 24
    rows: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and shingle_words, bands and rows must be positive"
            )

    def rarity(self, doc_freqs: np.ndarray, corpus_size: int) -> np.ndarray:
        """Return the smoothed inverse document frequency (IDF) for each document frequency."""
        pseudocount = 1 + self.smoothing * corpus_size
        return 1 + np.log((corpus_size + pseudocount) / (doc_freqs + pseudocount))


class WeightedSampler:
    """Consistent weighted sampler whose random values depend only on the seed, the sample index and the shingle."""

    def __init__(self, num_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        self._salts = rng.integers(
            1 << 63, size=(UNIFORMS_PER_SAMPLE, 1, 1), dtype=np.uint64
        )
        self._multipliers = rng.integers(
            1 << 32, size=(UNIFORMS_PER_SAMPLE, num_samples, 1), dtype=np.uint32
        ) | np.uint32(1)

    def draw(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected shingle with its quantized weight."""
        tiles = (
            slice(start, start + TILE_SIZE)
            for start in range(0, len(shingles), TILE_SIZE)
        )
        ranks, samples = map(
            np.array,
            zip(*(self._best(shingles[tile], weights[tile]) for tile in tiles)),
        )
        return samples[ranks.argmin(axis=0), np.arange(ranks.shape[1])]

    def _best(
        self, shingles: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        seeds = mix_hashes(mix_hashes(shingles + self._salts)).astype(
            np.uint32
        ) | np.uint32(1)
        # Odd integers scaled by slightly less than 2^-32 lie strictly between 0 and 1, even after rounding.
        uniform = (seeds * self._multipliers).astype(np.float32)
        uniform *= np.float32((1 - 2**-23) / 2**32)
        width = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        offset = uniform[4]
        steps = np.floor(np.log(weights).astype(np.float32) / width + offset)
        ranks = np.log(scale) - width * (steps - offset + 1)
        best = np.arange(len(ranks)), ranks.argmin(axis=1)
        return ranks[best], shingles[best[1]] + steps[best].astype(np.int64).view(
            np.uint64
        )


def sketch_documents(
    documents: DataFrame, config: SimilarityConfig, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one staged row per document with its ``key`` and, if it could have a near duplicate, its sketch.

    Shingles unique to a document lower its similarity to every other, so it cannot match if they make up more than
    1 - threshold of its ``total`` weight. The remaining documents get their LSH ``bands``, their shared ``shingles``
    with their ``weights``, and a ``node`` id. Identical texts share that id, and the least unique texts sort first.
    """
    texts = documents.selectExpr(
        f"{DOCUMENT_KEY} AS about", "make_valid_utf8(text) AS text"
    )
    with workspace(documents.sparkSession) as stage_result:
        blocks = build_word_blocks(texts, "utf8_lower", block_bytes)
        corpus_size = blocks.selectExpr("coalesce(sum(size(about)), 0)").first()[0]
        frequencies = aggregate_corpus_counts(
            blocks, partial(_count_document_frequencies, config.shingle_words)
        )

        def sketch(block: pa.Table, corpus_counts: pa.Table) -> pa.Table:
            return _sketch_block(block, corpus_counts, corpus_size, config)

        schema = f"key {texts.dtypes[0][1]}, {from_arrow_type(SKETCH_TYPE).toDDL()}"
        cogrouped = blocks.groupBy("block").cogroup(frequencies.groupBy("sender"))
        return stage_result(
            cogrouped.applyInArrow(sketch, schema), options=LARGE_VALUE_PARQUET_OPTIONS
        )


def _build_postings(
    words: Words, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct (shingle, text index) pairs in sorted order, with their term frequencies."""
    text_ids = words.texts
    position = np.arange(len(text_ids)) - words.starts[text_ids]
    last = words.lengths[text_ids] - 1
    # A text shorter than the shingle length gets a single shingle that ends at its end token.
    is_shingle = np.where(
        last < length, position == last, (position >= length - 1) & (position < last)
    )
    shingles, order = sort_hashes(words.ngrams(length)[is_shingle])
    text_ids = text_ids[is_shingle][order]
    starts = run_starts(shingles, text_ids)
    return shingles[starts], text_ids[starts], run_lengths(starts, len(shingles))


def _count_document_frequencies(
    length: int, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct shingles and their document frequencies within the block."""
    shingles, _, _ = _build_postings(Words.of_block(block), length)
    starts = run_starts(shingles)
    return shingles[starts], run_lengths(starts, len(shingles))


def _sketch_block(
    block: pa.Table, corpus_counts: pa.Table, corpus_size: int, config: SimilarityConfig
) -> pa.Table:
    shingles, text_ids, term_freqs = _build_postings(
        Words.of_block(block), config.shingle_words
    )
    doc_freqs = np.repeat(
        decode_totals(corpus_counts), run_lengths(run_starts(shingles), len(shingles))
    )
    weights = term_freqs * config.rarity(doc_freqs, corpus_size)
    totals = np.bincount(text_ids, weights)
    unique_fraction = np.bincount(text_ids, weights * (doc_freqs == 1)) / totals
    may_match = 1 - unique_fraction >= config.threshold - ROUNDING_TOLERANCE

    postings = np.flatnonzero(may_match[text_ids])
    postings = postings[np.argsort(text_ids[postings], kind="stable")]
    offsets = lengths_to_offsets(np.bincount(text_ids[postings], minlength=len(totals)))
    sampler = WeightedSampler(config.bands * config.rows, config.seed)
    sketches = [{}] * len(totals)
    for text_id in np.flatnonzero(may_match):
        text_postings = postings[offsets[text_id] : offsets[text_id + 1]]
        shared_postings = text_postings[doc_freqs[text_postings] > 1]
        digest = xxhash.xxh3_128_digest(
            shingles[text_postings].tobytes() + term_freqs[text_postings].tobytes()
        )
        sketches[text_id] = {
            "node": round(unique_fraction[text_id] * 0xFFFF).to_bytes(2) + digest,
            "bands": _hash_bands(
                sampler.draw(shingles[text_postings], weights[text_postings]), config
            ),
            "shingles": shingles[shared_postings].tobytes(),
            "weights": weights[shared_postings].tobytes(),
            "total": totals[text_id],
        }
    return pa.Table.from_struct_array(pa.array(sketches, SKETCH_TYPE)).add_column(
        0, "key", block["about"][0].values
    )


def _hash_bands(samples: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    hashes = np.arange(config.bands, dtype=np.uint64)
    for row in samples.reshape(config.rows, config.bands):
        hashes = mix_hashes(hashes) + row
    return hashes.view(np.int64)
