"""Pack tokenised documents into training sequences, using the patterns of a cutting-stock plan."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id

from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.llm.arrays import (
    byte_sizes,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_size,
)
from rollbook.llm.cutting_stock import Placement, plan_placements
from rollbook.llm.frames import LARGE_VALUE_PARQUET_OPTIONS
from rollbook.llm.tokenizing import ID_TYPE, Encoder, read_tokenizer
from rollbook.operators.sizing import repartition_if_small
from rollbook.sources.scratch import stage

SLICE_BYTES = 6 << 20
ID_BYTES = ID_TYPE.itemsize


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    sequence_length: int = 1024,
    eos_id: int = 0,
    max_padding: float = 0.03,
    length_classes: int = 128,
) -> DataFrame:
    """Tokenise ``documents`` (``doc_id``, ``text``), append ``eos_id`` to each, and pack them into sequences.

    A document is split into full-length pieces and one shorter remainder. The histogram of piece lengths is solved as
    a cutting-stock problem with ``length_classes`` sizes, and each piece is assigned to the rounded patterns by its
    rank among pieces of the same length. Pieces for which no pattern pads at most ``max_padding`` of a sequence are
    concatenated and split at sequence boundaries, so only the last sequence can exceed that padding.

    Returns a row per piece: ``doc_id``, ``row_id`` (which distinguishes duplicate rows), ``start`` and ``length`` in
    the document, ``doc_tokens``, the ``ids`` as little-endian unsigned 32-bit integers, ``sequence_id`` and
    ``offset``, both contiguous from 0. ``tokenizer`` is a path as for ``read_tokenizer``.

    A null or empty text yields only the EOS token, and long texts are not truncated. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1 or length_classes < 1:
        raise ValueError("sequence_length and length_classes must be positive")
    pieces = _tokenize_into_pieces(
        documents, read_tokenizer(tokenizer), sequence_length, eos_id
    )
    counts = stage(pieces.groupBy("length", "part").count())
    histogram = np.zeros(sequence_length + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    placements = np.array(
        plan_placements(histogram, max_padding, length_classes), np.int64
    )
    plan = pa.table(
        list(placements.reshape(-1, len(Placement._fields)).T), list(Placement._fields)
    )

    # The plan is safe to broadcast: with a few rows per pattern and per length, it is bounded by the sequence length.
    placed = _rank_within_length(pieces, counts, sequence_length)
    placed = placed.join(
        broadcast(documents.sparkSession.createDataFrame(plan)), "length"
    )
    placed = placed.filter("rank >= first_rank AND rank < first_rank + pieces")
    return _split_at_sequence_boundaries(
        with_exprs(placed, position="position + (rank - first_rank) * stride"),
        sequence_length,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's padded ``ids``, with its pieces' ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    sequences = pieces.groupBy("sequence_id").agg(
        *named_exprs(pieces=sorted_pieces_expr)
    )
    concat_expr = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    padded_expr = f"rpad({concat_expr}, {sequence_length * ID_BYTES}, X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}')"
    return sequences.select(
        "sequence_id",
        *named_exprs(ids=padded_expr, doc_ids="pieces.doc_id", lengths="pieces.length"),
    )


def _tokenize_into_pieces(
    documents: DataFrame, tokenizer: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise documents into staged pieces, numbered by ``serial`` within each length and partition (``part``)."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        running_counts = np.zeros(capacity + 1, np.int64)
        for rows in (
            batch[part]
            for batch in batches
            for part in slice_by_size(byte_sizes(batch["text"]), SLICE_BYTES)
        ):
            ids, offsets = flatten_bytes(encoder.encode(rows["text"]))
            ids = np.insert(ids.view(ID_TYPE), offsets[1:] // ID_BYTES, eos_id)
            token_counts = np.diff(offsets) // ID_BYTES + 1
            pieces_per_doc = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(rows.num_rows), pieces_per_doc)
            starts = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(pieces_per_doc)[doc_indices]
            ) * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)

            counts = np.bincount(lengths, minlength=capacity + 1)
            serials = (
                running_counts[lengths]
                + np.argsort(np.argsort(lengths, kind="stable"))
                - lengths_to_offsets(counts)[lengths]
            )
            running_counts += counts
            columns = {
                "doc_id": rows["doc_id"].take(doc_indices),
                "row_id": rows["row_id"].take(doc_indices),
                "doc_tokens": token_counts[doc_indices],
                "start": starts,
                "length": lengths,
                "ids": unflatten_bytes(ids, lengths_to_offsets(lengths) * ID_BYTES),
                "part": np.full(len(doc_indices), TaskContext.get().partitionId()),
                "serial": serials,
            }
            yield pa.record_batch(columns)

    texts = repartition_if_small(documents.select("doc_id", "text")).withColumn(
        "row_id", monotonically_increasing_id()
    )
    schema = f"doc_id {texts.dtypes[0][1]}, row_id long, doc_tokens long, start long, length long, ids binary, "
    pieces = texts.mapInArrow(tokenize_partition, schema + "part long, serial long")
    return stage(
        pieces,
        options={
            **LARGE_VALUE_PARQUET_OPTIONS,
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": "1",
        },
    )


def _rank_within_length(
    pieces: DataFrame, counts: DataFrame, capacity: int
) -> DataFrame:
    """Add each piece's ``rank`` among those of its length, using cumulative partition counts instead of a sort."""
    offset_expr = "sum(count) OVER (PARTITION BY length ORDER BY part) - count AS ahead"
    partition_offsets = counts.selectExpr("length", "part", offset_expr)
    is_full = col("length") == capacity
    # Full pieces need only one count per partition, so most tokens of long documents are never shuffled. The counts
    # for all lengths are too many to broadcast, however well they compress.
    full_pieces = pieces.filter(is_full).join(
        broadcast(partition_offsets.filter(is_full)), ["length", "part"]
    )
    short_pieces = pieces.filter(~is_full).join(
        partition_offsets.hint("shuffle_hash"), ["length", "part"]
    )
    return with_exprs(full_pieces.union(short_pieces), rank="ahead + serial")


def _split_at_sequence_boundaries(placed: DataFrame, capacity: int) -> DataFrame:
    """Convert positions to sequence ids and offsets, splitting pieces that cross a sequence boundary in two."""
    head_length = f"least(length, {capacity} - position % {capacity})"
    parts_expr = f"array(struct(0L AS skipped, {head_length} AS size), struct({head_length} AS skipped, length - {head_length} AS size))"
    output_columns = named_exprs(
        start="start + skipped",
        length="size",
        doc_tokens="doc_tokens",
        ids=f"substring(ids, int(skipped) * {ID_BYTES} + 1, int(size) * {ID_BYTES})",
        sequence_id=f"(position + skipped) DIV {capacity}",
        offset=f"(position + skipped) % {capacity}",
    )
    return (
        placed.selectExpr("*", f"inline({parts_expr})")
        .filter("size > 0")
        .select("doc_id", "row_id", *output_columns)
    )
