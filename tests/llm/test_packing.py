"""Test that sequence packing preserves token IDs exactly and produces an optimal plan."""

import os
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from rollbook.llm.cutting_stock import solve_knapsack, generate_columns, plan_placements
from rollbook.llm.packing import assemble_sequences, pack_documents
from rollbook.llm.queries import packed_pieces
from rollbook.llm.tokenizing import ID_TYPE, Encoder, read_tokenizer
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.expected import group_rows
from tests.support.tables import collect_rows

FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\x1f",
    "\x85",
    " ",
    " ",
    "　",
    "a",
    "é",
    "1",
    "'s",
    "<",
    "😀",
]
TEXTS = strategies.lists(
    strategies.sampled_from([*FRAGMENTS, *".,'", "<|endoftext|>"])
).map("".join)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def group_contiguous_pieces(pieces, group_col, offset_col):
    """Group pieces by ``group_col``, asserting that each group is contiguous from offset 0."""
    groups = group_rows(
        sorted(pieces, key=lambda piece: piece[offset_col]),
        lambda piece: piece[group_col],
    )
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *np.cumsum([piece["length"] for piece in group])[:-1],
        ]
    return groups


def get_sequence_lengths(pieces):
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    return [
        sum(piece["length"] for piece in sequences[sequence_id])
        for sequence_id in range(len(sequences))
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(strategies.lists(TEXTS))
def test_chunked_encoding_matches_tokenizer(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == [
        ids_of(text) for text in texts
    ]


def test_encoding_matches_tokenizer_for_unicode_letters(encoder, ids_of):
    letters = [
        chr(code_point) for code_point in range(0x32000) if chr(code_point).isalpha()
    ]
    text = " ".join("t".join(letters[i : i + 50]) for i in range(0, len(letters), 50))
    assert np.frombuffer(
        encoder.encode(pa.array([text]))[0].as_py(), ID_TYPE
    ).tolist() == ids_of(text)


def test_other_tokenizers_encode_without_chunking():
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    texts = ["Word", "", "Two  Words, then\nmore."]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoded = Encoder(tokenizer_json).encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == [
        encoding.ids for encoding in expected
    ]


def test_edge_case_rows_round_trip(spark, chance, ids_of):
    rows = (
        make_edge_case_rows()
        + [(n, generate_text(chance, chance.randrange(70))) for n in range(300)]
        + [(1, "a" + " a" * 62)] * 150
    )
    packed_df = pack_documents(documents(spark, rows), sequence_length=64)
    pieces = collect_rows(packed_df)
    rebuilt = Counter(
        (
            group[0]["doc_id"],
            group[-1]["doc_tokens"] - 1,
            b"".join(piece["ids"] for piece in group),
        )
        for group in group_contiguous_pieces(pieces, "row_id", "start").values()
    )
    encoded = [(row[0], ids_of(row[1])) for row in rows]
    assert rebuilt == Counter(
        (doc_id, len(ids), np.array([*ids, 0], ID_TYPE).tobytes())
        for doc_id, ids in encoded
    )
    assert set(get_sequence_lengths(pieces)[:-1]) <= {63, 64}

    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    for row in collect_rows(assemble_sequences(packed_df, 64, pad_id=7)):
        group = sequences.pop(row["sequence_id"])
        assert row["ids"] == b"".join(piece["ids"] for piece in group) + b"\7\0\0\0" * (
            64 - sum(row["lengths"])
        )
    assert not sequences


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_knapsack_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    sizes = np.array([2, 3, 7, 11])
    patterns = np.array(
        [counts for counts in product(range(12), repeat=4) if sizes @ counts <= 23]
    )
    for values in rng.normal(1, 1, (50, 4)) * sizes:
        pattern = solve_knapsack(sizes, values, 23)
        assert sizes @ pattern <= 23 and values @ pattern == pytest.approx(
            (patterns @ values).max()
        )


def test_column_generation_solves_textbook_example():
    # Paper-roll cutting-stock example from Chvátal's "Linear Programming"; the LP relaxation optimum is 452.25.
    demands = np.array([211, 395, 610, 97])
    patterns, pattern_counts = generate_columns(
        np.array([14, 31, 36, 45]), demands, 100
    )
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demands)


@pytest.mark.parametrize(
    ("counts", "cut"),
    [
        ({60: 10**10, 40: 10**10, 30: 2 * 10**10, 20: 2 * 10**10}, 0),
        ({60: 1000, 100: 5}, 1000),
    ],
)
def test_splits_pieces_only_when_no_pattern_fills_sequence(counts, cut):
    plan = plan_placements(
        np.array([counts.get(length, 0) for length in range(101)]), 0.03, 100
    )
    end = max(run.position + (run.pieces - 1) * run.stride + run.length for run in plan)
    assert end == sum(length * num_pieces for length, num_pieces in counts.items())
    assert sum(run.pieces for run in plan if run.stride != 100) == pytest.approx(
        cut, abs=1e-6 * sum(counts.values())
    )


def test_query_packs_with_low_padding(spark, sample_database, ids_of):
    pieces = collect_rows(packed_pieces(spark, sample_database))
    assert list(pieces[0]) == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert (
        max(get_sequence_lengths(pieces)) == 1024
        and np.mean(get_sequence_lengths(pieces)) > 0.99 * 1024
    )
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for document in pq.read_table(f"{sample_database}/documents.parquet").to_pylist():
        doc_pieces, ids = pieces_by_doc[document["doc_id"]], np.array(
            [*ids_of(document["text"]), 0], ID_TYPE
        )
        parts = np.split(ids, [piece["start"] for piece in doc_pieces[1:]])
        assert [(p["length"], p["ids_crc32"]) for p in doc_pieces] == [
            (len(part), zlib.crc32(part)) for part in parts
        ]
