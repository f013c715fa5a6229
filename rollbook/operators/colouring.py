"""Greedy graph colouring, where items that share a holder are adjacent and must get different colours."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.operators.groups import with_group_aggregates
from rollbook.sources.scratch import stage

WORD_BITS = 64
BLOCK_WORDS = 16
# Target number of items per salt bucket (tile) when joining a holder's items to its masks.
TILE_ITEMS = 256


def build_adjacency_masks(holder_items: DataFrame) -> DataFrame:
    """Build bitmasks of the items that share a holder with each item, including the item itself.

    ``holder_items`` has the columns ``holder`` and ``item`` (an integer ID). Bit ``b`` of a row's ``mask`` represents
    item ``WORD_BITS * word + b``. Per-holder masks are ORed together, so item pairs are never materialised. Giving
    related items consecutive IDs keeps the number of masks low.
    """
    return (
        _join_salted_masks(holder_items)
        .groupBy("item", "word")
        .agg(*named_exprs(mask="bit_or(mask)"))
    )


def _join_salted_masks(holder_items: DataFrame) -> DataFrame:
    """Join each item to every mask of its holder, salting the join key for holders with many items."""
    with_tile_counts = stage(
        with_group_aggregates(
            holder_items, ["holder"], "item", tiles=f"ceil(count(*) / {TILE_ITEMS})"
        )
    )
    masks = with_tile_counts.groupBy(
        "holder", "tiles", *named_exprs(word=f"item DIV {WORD_BITS}")
    ).agg(*named_exprs(mask=f"bit_or(shiftleft(1L, int(item % {WORD_BITS})))"))
    salted_items = with_tile_counts.selectExpr(
        "holder", "item", "pmod(xxhash64(item), tiles) AS tile"
    )
    replicated_masks = masks.selectExpr(
        "holder", "word", "mask", "explode(sequence(0L, tiles - 1)) AS tile"
    )
    # The join's output is far larger than its input, so fix the partition count to stop AQE from coalescing.
    num_partitions = int(
        holder_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return salted_items.repartition(num_partitions, "holder", "tile").join(
        replicated_masks.hint("merge"), ["holder", "tile"]
    )


def block_order_expr(block: str) -> str:
    """Return a SQL sort key that puts block 0 first and the other blocks in a deterministic pseudo-random order."""
    return f"struct({block} > 0 AS waits, xxhash64({block}) AS draw, {block} AS number)"


def assign_greedy_colours(
    adjacency_masks: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Assign each ``item`` the lowest ``colour``, starting at 1, that no preceding neighbour uses.

    Items are split into blocks of consecutive IDs. Blocks are ordered by ``block_order_expr``, and items within a
    block by ID. Each iteration processes the blocks in parallel and colours every item that does not depend on an
    uncoloured item in another block. Because the block order is pseudo-random, even a chain through all blocks needs
    only a few iterations.
    """

    def colour_block(
        masks_pdf: pd.DataFrame, coloured_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        masks_pdf = masks_pdf.sort_values("item")
        words, word_indices = np.unique(
            masks_pdf["word"].to_numpy(), return_inverse=True
        )
        bits = np.unpackbits(
            masks_pdf["mask"].to_numpy("<i8").copy().view(np.uint8), bitorder="little"
        )
        bits = bits.reshape(-1, WORD_BITS).astype(bool)
        colours = np.zeros((len(words), WORD_BITS), np.int32)

        def colour_index(item):
            return np.searchsorted(words, item // WORD_BITS), item % WORD_BITS

        colours[colour_index(coloured_pdf["item"].to_numpy(np.int64))] = coloured_pdf[
            "colour"
        ].to_numpy(np.int32)
        items, starts = np.unique(masks_pdf["item"].to_numpy(), return_index=True)
        for item, start, end in zip(items, starts, [*starts[1:], len(masks_pdf)]):
            neighbour_colours = colours[word_indices[start:end]][bits[start:end]]
            if neighbour_colours.all():
                colours[colour_index(item)] = np.setdiff1d(
                    np.arange(1, len(neighbour_colours) + 2), neighbour_colours
                )[0]
        return pd.DataFrame({"item": items, "colour": colours[colour_index(items)]})

    block_expr = f"item DIV {WORD_BITS * block_words}"
    item_order = block_order_expr(block_expr)
    word_order = block_order_expr(f"word DIV {block_words}")
    predecessors = adjacency_masks.where(
        f"{word_order} < {item_order} OR ({word_order} = {item_order} AND word <= item DIV {WORD_BITS})"
    )
    predecessor_mask = f"IF(word = item DIV {WORD_BITS}, mask & ~shiftleft(-1L, int(item % {WORD_BITS})), mask)"
    masks = with_exprs(predecessors, mask=predecessor_mask, block=block_expr)
    # Colour 0 marks items that have not been coloured yet.
    pending_masks = masks
    coloured = adjacency_masks.sparkSession.range(0).selectExpr(
        "id AS item", "0 AS colour"
    )
    while True:
        required_words = pending_masks.selectExpr(
            "block AS needed_by", "word"
        ).distinct()
        known_colours = (
            with_exprs(coloured, word=f"item DIV {WORD_BITS}")
            .join(required_words, "word")
            .toDF("w", "item", "colour", "needed_by")
        )
        blocks = pending_masks.groupBy("block").cogroup(
            known_colours.groupBy("needed_by")
        )
        assignments = stage(
            blocks.applyInPandas(colour_block, "item bigint, colour int")
        )
        coloured = coloured.union(assignments.where("colour > 0"))
        uncoloured = assignments.where("colour = 0")
        if uncoloured.isEmpty():
            return coloured
        pending_masks = masks.join(uncoloured, "item", "left_semi")
