"""Similarity join on character trigrams using MinHash locality-sensitive hashing (LSH)."""

from fractions import Fraction
from math import ceil, log

from pyspark.sql import DataFrame

from rollbook.functions.sql import named_exprs, struct_of, with_exprs
from rollbook.operators.groups import with_group_aggregates
from rollbook.operators.sizing import repartition_if_small
from rollbook.sources.scratch import stage

HASHES_PER_BAND = 5
# False negative rate for a pair exactly at the threshold. It drops sharply for more similar pairs.
MISS_RATE = 0.005
# Buckets with more texts than this are split before pairwise comparison.
LARGE_BUCKET_THRESHOLD = 32
# Maximum rows from one side of a join that a task processes for a single bucket or text.
TILE_ROWS = 256
BUCKET_ENTRY_COLUMNS = ("text", "length", "bitmap")


def trigrams(text: str) -> str:
    """Return SQL for the sorted, distinct trigrams of a text with at least three code points."""
    return (
        f"sort_array(array_distinct(regexp_extract_all({text}, '(?s)(?=(...)).', 1)))"
    )


def find_similar_pairs(
    items: DataFrame, threshold: float, split_threshold: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return pairs ``id_a < id_b`` whose sorted ``grams`` have a Jaccard ``similarity`` of at least ``threshold``.

    Items with identical grams are deduplicated for the search and always match. Other candidates come from MinHash
    bands and are verified exactly, so there are no false positives and the false negative rate is at most about
    ``MISS_RATE``.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    share = Fraction(str(threshold))
    keyed_items = stage(with_exprs(items, text="unhex(md5(to_json(grams)))"))
    texts = stage(
        keyed_items.groupBy("text", "grams").agg(*named_exprs(copies="count(*)"))
    )
    buckets = _split_large_buckets(
        _build_lsh_buckets(texts, threshold), texts, share, split_threshold
    )
    candidates = _bucket_mates(buckets, share)

    def suffix_text_columns(suffix: str) -> DataFrame:
        return texts.toDF(*(f"{name}_{suffix}" for name in texts.columns))

    scored = with_exprs(
        candidates.join(suffix_text_columns("a"), "text_a").join(
            suffix_text_columns("b"), "text_b"
        ),
        shared="size(array_intersect(grams_a, grams_b))",
    )
    scored = with_exprs(scored, either="size(grams_a) + size(grams_b) - shared")
    similar = scored.filter(
        f"shared * {share.denominator}L >= either * {share.numerator}L"
    )
    matches = similar.selectExpr(
        "text_a", "text_b", "copies_a", "shared / either AS similarity"
    )
    return _expand_to_item_pairs(
        matches.union(
            texts.filter("copies > 1").selectExpr("text", "text", "copies", "1D")
        ),
        keyed_items,
    )


def _with_bucket_size(buckets: DataFrame) -> DataFrame:
    """Add each bucket's text count as ``size`` and drop buckets with fewer than two texts."""
    return with_group_aggregates(
        buckets, ["bucket"], "text", having="size > 1", size="count(*)"
    )


def _build_lsh_buckets(texts: DataFrame, threshold: float) -> DataFrame:
    """Build an entry per text and band with its gram count (``length``), gram ``bitmap`` and maximum overlap."""
    num_bands = ceil(log(MISS_RATE) / log(1 - threshold**HASHES_PER_BAND))
    hashed = with_exprs(
        repartition_if_small(texts, "text"),
        hashes="transform(grams, gram -> xxhash64(gram))",
    )
    bitmap = "aggregate(hashes, 0L, (bits, h) -> bits | shiftleft(1L, int(h & 63)))"
    hashed = with_exprs(
        hashed, length="size(grams)", bitmap=bitmap, sharable="size(grams)"
    )
    min_hashes = [
        f"array_min(transform(hashes, h -> xxhash64(h, seed + {offset})))"
        for offset in range(HASHES_PER_BAND)
    ]
    banded = with_exprs(
        hashed,
        seed=f"explode(sequence(0, {num_bands * HASHES_PER_BAND - 1}, {HASHES_PER_BAND}))",
    )
    entries = banded.selectExpr(
        *BUCKET_ENTRY_COLUMNS,
        "sharable",
        f"xxhash64({', '.join(min_hashes)}) AS bucket",
    )
    return stage(_with_bucket_size(stage(entries)))


def _split_large_buckets(
    buckets: DataFrame, texts: DataFrame, share: Fraction, split_threshold: int
) -> DataFrame:
    """Split skewed buckets, such as those caused by a common surname, by their texts' rarest grams.

    This prefix filter is lossless: two texts that meet the similarity threshold ``share`` must have a gram in common
    among the rarest ``1 - share`` of their grams (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity
    joins in data cleaning").
    """
    large_buckets = buckets.filter(f"size > {split_threshold}")
    if large_buckets.isEmpty():
        return buckets
    grams = texts.join(large_buckets, "text", "left_semi").selectExpr(
        "text", "explode(grams) AS gram"
    )
    grams_with_counts = grams.join(grams.groupBy("gram").count(), "gram")
    by_rarity = grams_with_counts.groupBy("text").agg(
        *named_exprs(grams="sort_array(collect_list(struct(count, gram))).gram")
    )
    prefix_length = f"int(1 + (size(grams) * {share.denominator - share.numerator}L) DIV {share.denominator})"
    prefix_grams = large_buckets.join(by_rarity, "text").selectExpr(
        *BUCKET_ENTRY_COLUMNS, "bucket", f"posexplode(slice(grams, 1, {prefix_length}))"
    )
    # Positional filter: grams that precede a pair's rarest common gram cannot contribute to its overlap.
    entries = prefix_grams.selectExpr(
        *BUCKET_ENTRY_COLUMNS,
        "length - pos AS sharable",
        "xxhash64(bucket, col) AS bucket",
    )
    sub_buckets = _with_bucket_size(stage(entries))
    return buckets.filter(f"size <= {split_threshold}").unionByName(sub_buckets)


def _tile_count_expr(size: str) -> str:
    return f"(1 + ({size} - 1) DIV {TILE_ROWS})"


def _bucket_mates(buckets: DataFrame, share: Fraction) -> DataFrame:
    """Return distinct candidate pairs of texts in the same bucket that could meet the similarity threshold ``share``.

    Large buckets are salted across several join keys. Length, position and bitmap filters bound each pair's overlap,
    which prunes most pairs without losing matches (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
    duplicate detection").
    """
    entry = struct_of([*BUCKET_ENTRY_COLUMNS, "sharable"])
    left = buckets.selectExpr(
        "bucket",
        f"{entry} AS a",
        f"pmod(xxhash64(text), {_tile_count_expr('size')}) AS tile",
    )
    right = buckets.selectExpr(
        "bucket",
        f"{entry} AS b",
        f"explode(sequence(0L, {_tile_count_expr('size')} - 1)) AS tile",
    )
    max_overlap = "least(a.sharable, b.sharable, (a.length + b.length - bit_count(a.bitmap ^ b.bitmap)) DIV 2)"
    can_meet_threshold = f"{max_overlap} * {share.denominator + share.numerator}L >= (a.length + b.length) * {share.numerator}L"
    pairs = left.join(right, ["bucket", "tile"]).filter(
        f"a.text < b.text AND {can_meet_threshold}"
    )
    return pairs.selectExpr("a.text AS text_a", "b.text AS text_b").distinct()


def _expand_to_item_pairs(matches: DataFrame, named: DataFrame) -> DataFrame:
    """Expand matching text pairs into item pairs, salting the join key for texts with many duplicates."""
    matches = stage(matches)
    tiled = with_exprs(
        matches, tile=f"explode(sequence(0L, {_tile_count_expr('copies_a')} - 1))"
    )
    right = tiled.join(named.selectExpr("text AS text_b", "id AS b"), "text_b").drop(
        "copies_a"
    )
    copy_counts = matches.select("text_a", "copies_a").distinct()
    items_with_counts = named.selectExpr("text AS text_a", "id AS a").join(
        copy_counts, "text_a"
    )
    left = with_exprs(
        items_with_counts, tile=f"pmod(xxhash64(a), {_tile_count_expr('copies_a')})"
    )
    pairs = left.join(right, ["text_a", "tile"]).filter("text_a != text_b OR a < b")
    return pairs.selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity"
    )
