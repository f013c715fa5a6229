"""Set-based keyed merges that give the same result as applying records sequentially.

Under a single conflict rule, only two records per key matter: the first, which may insert the row, and the
highest-ranked, which may update it. Both are partially aggregated before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, expr

from rollbook.functions.sql import (
    descending_sort_key,
    named_exprs,
    quoted,
    struct_of,
    unique_column_name,
    with_exprs,
)
from rollbook.operators.sizing import fits_one_task, limit

ARRIVAL_ORDER = ("request_id", "position")
# These settings give the Bloom filter a false positive rate of about 1 in 200.
ENTRIES_PER_WORD, BITS_PER_ENTRY = 4, 4
MIN_BLOOM_FILTER_WORDS = 16


@dataclass(frozen=True)
class ConflictRule:
    """Defines when an incoming record overwrites the existing row with the same key.

    ``guards`` maps precedence columns to the SQL expressions used to compare them, most significant first. The higher
    value wins, and the row is unchanged if the first guard is null on either side. Without guards, every record ties
    with the row. ``keeps`` lists insert-only columns, and ``locks`` maps columns to a flag column that blocks updates
    while it is 1. ``admits`` is the predicate a record must satisfy to insert a row; it may only reject records that
    would lose to every accepted record.
    """

    guards: Mapping[str, str] = field(default_factory=dict)
    ties_overwrite: bool = True
    keeps: tuple[str, ...] = ()
    locks: Mapping[str, str] = field(default_factory=dict)
    admits: str = "true"


class AffectedRowSplit(NamedTuple):
    """Stored rows split into those a write may affect (``addressed``) and the unaffected rest (``others``)."""

    addressed: DataFrame
    others: DataFrame


def upsert(
    stored: DataFrame,
    records: DataFrame,
    key_cols: Sequence[str],
    rule: ConflictRule,
    arrival: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Upsert ``records`` into ``stored`` in ``arrival`` order, preserving columns missing from ``records``."""
    return rewrite_affected_rows(
        stored,
        records,
        key_cols,
        lambda df: _merge(df, records, key_cols, rule, arrival),
    )


def _merge(
    stored: DataFrame,
    records: DataFrame,
    key_cols: Sequence[str],
    rule: ConflictRule,
    arrival: Sequence[str],
) -> DataFrame:
    record_types = dict(records.dtypes)
    value_cols = [
        name for name in stored.columns if name in record_types and name not in key_cols
    ]
    stored_only_cols = [
        quoted(name) for name in stored.columns if name not in record_types
    ]
    guards = list(rule.guards.values()) or ["0"]
    row_struct = struct_of(
        [*value_cols, f"IF({guards[0]} IS NULL, NULL, {struct_of(guards)}) AS _rank"]
    )
    tiebreakers = (
        arrival
        if rule.ties_overwrite
        else [descending_sort_key(name, record_types[name]) for name in arrival]
    )
    aggregated = records.groupBy(*key_cols).agg(
        *named_exprs(
            _first=f"min_by({row_struct}, IF({rule.admits}, {struct_of(arrival)}, NULL))",
            _best=f"max_by({row_struct}, {struct_of([*guards, *tiebreakers])})",
        )
    )
    joined = stored.selectExpr(
        *key_cols, *stored_only_cols, f"{row_struct} AS _stored"
    ).join(aggregated, list(key_cols), "full")
    with_base = with_exprs(joined, _base="coalesce(_stored, _first)").filter(
        "_base IS NOT NULL"
    )
    resolved = with_exprs(
        with_base,
        _wins=f"_best._rank {'>=' if rule.ties_overwrite else '>'} _base._rank",
    )

    def merged_column_expr(name: str) -> str:
        if name not in value_cols:
            return quoted(name)
        if name in rule.keeps:
            return f"_base.{name} AS {name}"
        is_unlocked = (
            f"NOT _base.{rule.locks[name]} <=> 1" if name in rule.locks else "true"
        )
        return f"IF(_wins AND {is_unlocked}, _best.{name}, _base.{name}) AS {name}"

    return resolved.selectExpr(*map(merged_column_expr, stored.columns))


def without(
    df: DataFrame, excluded_keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Anti-join ``df`` with ``excluded_keys``, preserving column order."""
    return df.join(excluded_keys, list(key_cols), "left_anti").selectExpr(
        *map(quoted, df.columns)
    )


def _split_by_broadcast_keys(
    stored: DataFrame, writes: DataFrame, key_cols: Sequence[str]
) -> AffectedRowSplit | None:
    """Split a table by a batch's key hashes. Return ``None`` if the table is small or they cannot be broadcast."""
    if fits_one_task(stored):
        return None
    if writes.count() > limit(stored.sparkSession, "broadcastKeys.maxRows"):
        # Keys that differ only in their first column tend to be written together, e.g. the marks for one lesson.
        return _split_by_bloom_filter(stored, writes, key_cols[1:] or key_cols)
    key_hash = f"xxhash64({', '.join(key_cols)})"
    hash_col = unique_column_name(stored, "_addressed")
    hashes = broadcast(writes.selectExpr(f"{key_hash} AS {hash_col}"))
    is_affected = expr(f"{key_hash} = {hash_col}")
    return AffectedRowSplit(
        stored.join(hashes, is_affected, "left_semi"),
        stored.join(hashes, is_affected, "left_anti"),
    )


def _split_by_bloom_filter(
    stored: DataFrame, writes: DataFrame, columns: Sequence[str]
) -> AffectedRowSplit | None:
    """Split a table by a Bloom filter on a batch's ``columns``. Return ``None`` if it is too large to broadcast.

    The filter is a table of 64-bit words. It has no false negatives but may give a few false positives.
    """
    hash_col, word_col, bits_col = (
        unique_column_name(stored, name) for name in ("_hashed", "_word", "_bits")
    )
    hash_exprs = {hash_col: f"xxhash64({', '.join(columns)})"}
    hashes = writes.select(*named_exprs(**hash_exprs))
    num_words = max(
        MIN_BLOOM_FILTER_WORDS,
        hashes.select(approx_count_distinct(hash_col)).first()[0] // ENTRIES_PER_WORD,
    )
    if num_words > limit(stored.sparkSession, "broadcastKeys.maxRows"):
        return None
    word_index = f"pmod({hash_col}, {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {58 - 6 * i}) & 63))"
        for i in range(BITS_PER_ENTRY)
    )
    bloom = hashes.groupBy(*named_exprs(**{word_col: word_index})).agg(
        *named_exprs(**{bits_col: f"bit_or({mask})"})
    )
    probed = with_exprs(stored, **hash_exprs).join(
        broadcast(bloom), expr(f"{word_index} = {word_col}"), "left"
    )
    is_affected = expr(f"(({mask}) & ~{bits_col}) <=> 0")
    return AffectedRowSplit(
        *(
            probed.filter(condition).drop(hash_col, word_col, bits_col)
            for condition in (is_affected, ~is_affected)
        )
    )


def rewrite_affected_rows(
    stored: DataFrame,
    writes: DataFrame,
    key_cols: Sequence[str],
    rewrite: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the equivalent of ``rewrite(stored)``. ``rewrite`` must only change rows affected by ``writes``.

    Where possible, unaffected rows bypass ``rewrite`` to avoid shuffling a large table for a single batch.
    """
    split = _split_by_broadcast_keys(stored, writes, key_cols)
    return (
        rewrite(stored)
        if split is None
        else split.others.unionByName(rewrite(split.addressed))
    )


def split_affected_rows(
    stored: DataFrame, writes: DataFrame, key_cols: Sequence[str]
) -> AffectedRowSplit:
    """Split ``stored`` by the keys in ``writes``, avoiding a shuffle where possible."""
    if split := _split_by_broadcast_keys(stored, writes, key_cols):
        return split
    write_keys = writes.select(*key_cols).distinct()
    return AffectedRowSplit(
        stored.join(write_keys, list(key_cols), "left_semi"),
        without(stored, write_keys, key_cols),
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to the SQL expressions in ``order_by``."""
    row_struct = struct_of(name for name in df.columns if name not in key_cols)
    return (
        df.groupBy(*key_cols)
        .agg(*named_exprs(_first=f"min_by({row_struct}, {struct_of(order_by)})"))
        .select(*key_cols, "_first.*")
    )


def insert_missing(
    stored: DataFrame, candidates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Append candidates whose key is not in ``stored``, flagged by ``added``. Candidates must be unique by key."""
    new_rows = with_exprs(
        candidates.join(stored.select(*key_cols), list(key_cols), "left_anti"),
        added="true",
    )
    return with_exprs(stored, added="false").unionByName(
        new_rows, allowMissingColumns=True
    )
