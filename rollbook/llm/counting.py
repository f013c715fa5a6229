"""Compute corpus-wide counts of hashed keys and return them to the blocks that contain those keys.

Exploding a corpus into one row per n-gram, counting and joining back would shuffle many times its size. Instead, each
block (the sender) partitions its distinct keys by range and sends them once, compressed, to the reducer for that range
(the owner). The owner sums the counts and responds in request order, so responses carry no keys and tokens never leave
their block.

Each owner has a bounded fan-in. When there are more blocks than that, owners forward their partial sums to the owners
of narrower ranges, as in a butterfly all-reduce (Zhao and Canny, "Kylix"). Even the hottest key therefore costs an
owner only one entry per sender, and each group stays about the size of a block regardless of corpus size.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.arrays import (
    lengths_to_offsets,
    compress_array,
    run_lengths,
    run_starts,
    sort_hashes,
    decompress_array,
)
from rollbook.llm.frames import LARGE_VALUE_PARQUET_OPTIONS, workspace
from rollbook.sources.scratch import stage

FAN_OUT = 512
REQUEST_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "owner": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
SUMMARY_FIELDS = {"counted": pa.int64(), "counted_keys": pa.int64()}
RESPONSE_SCHEMA = pa.schema(
    {"sender": pa.int64(), "owner": pa.int64(), "totals": pa.binary(), **SUMMARY_FIELDS}
)

BlockCounter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def aggregate_corpus_counts(
    blocks: DataFrame, count_block: BlockCounter, fan_out: int = FAN_OUT
) -> DataFrame:
    """Sum key counts over all ``blocks``. ``count_block`` returns a block's distinct hashes, ascending, and counts.

    To get a block's totals, pass the rows of the staged result whose ``sender`` is that block's number to
    ``decode_totals``. Summed over all rows, ``counted`` gives the total count and ``counted_keys`` gives the number of
    distinct keys with a positive count.
    """
    block_count = max(blocks.count(), 1)
    levels = max(math.ceil(math.log(block_count, fan_out)), 1)
    radix = math.ceil(block_count ** (1 / levels))

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = pa.table(batch.slice(row, 1))
                sender = block["block"][0].as_py()
                address = block["address"][0].as_py()
                yield from _requests(
                    sender, address, radix, *count_block(block)
                ).to_batches()

    addressed_blocks = blocks.withColumn(
        "address", pmod(xxhash64("block"), radix**levels)
    )
    requests = addressed_blocks.mapInArrow(
        emit_requests, from_arrow_schema(REQUEST_SCHEMA)
    )
    staged_requests = []
    with workspace(blocks.sparkSession) as stage_result:
        for level in range(2, levels + 1):
            staged_requests.append(stage(requests, options=LARGE_VALUE_PARQUET_OPTIONS))
            requests = _forward_requests(staged_requests[-1], radix**level)
        responses = requests.groupBy("owner").applyInArrow(
            _build_responses, from_arrow_schema(RESPONSE_SCHEMA)
        )
        for pending in reversed(staged_requests):
            responses = (
                pending.groupBy("owner")
                .cogroup(responses.groupBy("sender"))
                .applyInArrow(_relay_responses, responses.schema)
            )
        return stage_result(responses, options=LARGE_VALUE_PARQUET_OPTIONS)


def decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode one sender's responses into the corpus-wide count of each of its keys, in ascending key order."""
    return np.concatenate(
        [
            decompress_array(payload, np.int64)
            for payload in answers.sort_by("owner")["totals"].to_pylist()
        ]
    )


def _requests(
    sender: int, address: int, num_ranges: int, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one request per key range. Senders with the same ``address // num_ranges`` share owners."""
    key_range = (keys >> np.uint64(1)) // np.uint64((1 << 63) // num_ranges + 1)
    starts = run_starts(key_range)
    columns = {
        "sender": np.full(len(starts), sender),
        "owner": address // num_ranges * num_ranges
        + key_range[starts].astype(np.int64),
        "keys": [
            compress_array(np.diff(part, prepend=np.uint64(0)))
            for part in np.split(keys, starts[1:])
        ],
        "counts": [
            compress_array(part)
            for part in np.split(counts.astype(np.int64, copy=False), starts[1:])
        ],
    }
    return pa.table(columns, REQUEST_SCHEMA)


class _MergedRequests:
    """One owner's requests, merged into distinct ``keys`` and their summed ``counts``."""

    def __init__(self, requests: pa.Table):
        self._requests = requests
        request_keys = [
            np.cumsum(decompress_array(payload, np.uint64))
            for payload in requests["keys"].to_pylist()
        ]
        counts = np.concatenate(
            [
                decompress_array(payload, np.int64)
                for payload in requests["counts"].to_pylist()
            ]
        )
        self._cuts = lengths_to_offsets([len(keys) for keys in request_keys])[1:-1]
        sorted_keys, self._order = sort_hashes(np.concatenate(request_keys))
        self._starts = run_starts(sorted_keys)
        self.keys, self.counts = sorted_keys[self._starts], np.add.reduceat(
            counts[self._order], self._starts
        )

    def answer(self, totals: np.ndarray, **summary: int) -> pa.Table:
        totals_in_request_order = np.empty(len(self._order), np.int64)
        totals_in_request_order[self._order] = np.repeat(
            totals, run_lengths(self._starts, len(self._order))
        )
        columns = {
            "sender": self._requests["sender"],
            "owner": self._requests["owner"],
            "totals": [
                compress_array(part)
                for part in np.split(totals_in_request_order, self._cuts)
            ],
            **{
                name: [value] + [0] * len(self._cuts) for name, value in summary.items()
            },
        }
        return pa.table(columns, RESPONSE_SCHEMA)


def _forward_requests(requests: DataFrame, num_ranges: int) -> DataFrame:
    def merge_and_forward(owner_requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(owner_requests)
        owner = owner_requests["owner"][0].as_py()
        return _requests(owner, owner, num_ranges, merged.keys, merged.counts)

    return requests.groupBy("owner").applyInArrow(merge_and_forward, requests.schema)


def _build_responses(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    return merged.answer(
        merged.counts,
        counted=merged.counts.sum(),
        counted_keys=np.count_nonzero(merged.counts),
    )


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _MergedRequests(requests).answer(
        decode_totals(answers),
        **{name: pc.sum(answers[name]).as_py() for name in SUMMARY_FIELDS}
    )
