"""Replay order-dependent writes to compute final rows and their intermediate versions.

*Records* are full-row upserts subject to the table's conflict rule. *Edits* are unconditional partial updates of the
columns listed in their ``sets`` array; their other columns are only used on insert. *Deletes* have only key and
arrival columns. An edit or delete can lower or clear a guard, so the highest-ranked record alone does not determine
the result. Each step is still a running maximum, which ``Ordering`` distributes across tasks for hot keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from rollbook.functions.sql import named_exprs, struct_of, with_exprs
from rollbook.operators.merge import (
    ARRIVAL_ORDER,
    ConflictRule,
    AffectedRowSplit,
    rewrite_affected_rows,
    split_affected_rows,
    upsert,
)
from rollbook.operators.ordering import Ordering, RunningAggregate

STORED, RECORD, EDIT, DELETE = range(4)
IS_RECORD, IS_EDIT, IS_DELETE = (f"_kind = {kind}" for kind in (RECORD, EDIT, DELETE))


def union_writes(
    stored: DataFrame | None,
    records: DataFrame | None,
    edits: DataFrame | None,
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Union the given writes, tagged by ``_kind``. Stored rows have null arrival columns, so they sort first."""
    writes_by_kind = {
        STORED: stored,
        RECORD: records,
        EDIT: edits,
        DELETE: None if deletes is None else as_edits(deletes, []),
    }
    tagged_writes = [
        with_exprs(df, _kind=str(kind))
        for kind, df in writes_by_kind.items()
        if df is not None
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_writes,
    )


def preserve_missing_columns(
    rule: ConflictRule, stored: DataFrame, records: DataFrame | None
) -> ConflictRule:
    """Extend ``rule`` so that stored columns missing from ``records`` are not overwritten."""
    if records is None:
        return ConflictRule()
    record_cols = set(records.columns)
    return replace(
        rule,
        keeps=(
            *rule.keeps,
            *(name for name in stored.columns if name not in record_cols),
        ),
    )


@dataclass(frozen=True)
class WriteLog:
    """A log of writes, each flagged with whether it creates its row (``inserts``) and takes effect (``applies``).

    Columns not needed for conflict resolution can be held separately in ``payloads`` to keep them out of the sorts.
    """

    rows: DataFrame
    ordering: Ordering
    rule: ConflictRule
    has_edits: bool
    payloads: DataFrame | None = None

    @classmethod
    def judge(
        cls, writes: DataFrame, ordering: Ordering, rule: ConflictRule
    ) -> "WriteLog":
        """Resolve conflicts as if each key's writes were applied sequentially."""
        has_edits = "sets" in writes.columns
        compare = _compare_between_edits if has_edits else _compare_with_best
        compared = compare(ordering.sliced(writes), ordering, rule)
        wins_conflict = "_won OR _tied" if rule.ties_overwrite else "_won"
        log = cls(
            with_exprs(
                compared, applies=f"inserts OR NOT {IS_RECORD} OR {wins_conflict}"
            ),
            ordering,
            rule,
            has_edits,
        )
        return log.with_previous(*rule.locks.values()) if rule.locks else log

    def writes_to(self, column: str) -> str:
        """Return a SQL predicate for whether a write sets ``column``."""
        sets_column = "false" if column in self.rule.keeps else "applies"
        if column in self.rule.locks:
            sets_column += f" AND NOT previous_{self.rule.locks[column]} <=> 1"
        if self.has_edits:
            sets_column = f"{IS_DELETE} OR IF({IS_EDIT}, array_contains(sets, '{column}'), {sets_column})"
        return f"(inserts OR {sets_column})"

    def with_previous(self, *columns: str) -> "WriteLog":
        """Add ``previous_<column>``, the column's value immediately before each write."""
        previous_aggs = {
            f"previous_{name}": self.ordering.latest(name, self.writes_to(name))
            for name in columns
        }
        rows = self.ordering.before(self.rows, **previous_aggs)
        return replace(
            self,
            rows=with_exprs(rows, **{name: f"{name}.value" for name in previous_aggs}),
        )

    def since_last_delete(self) -> "WriteLog":
        """Drop each key's last delete and all earlier writes, since they cannot affect the final row."""
        flagged = self.ordering.after(
            self.rows, _is_deleted_later=RunningAggregate("max", IS_DELETE)
        )
        return replace(
            self,
            rows=flagged.filter(f"NOT {IS_DELETE} AND _is_deleted_later IS NOT TRUE"),
        )

    def revisions(self, *columns: str) -> DataFrame:
        """Return the applied writes, with new values in ``columns`` and old values in ``previous_<column>``."""
        applied = (
            replace(self, rows=self.rows.filter("applies")).with_previous(*columns).rows
        )
        return with_exprs(
            applied,
            **{
                name: f"IF({self.writes_to(name)}, {name}, previous_{name})"
                for name in columns
            },
        )

    def final_rows(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per key with the last value written to each column. The log must not contain deletes."""
        key_cols = self.ordering.keys
        # The order is compared once per column, and a sequence number is much cheaper than the arrival columns.
        numbered = self.ordering.before(
            self.rows.filter("applies"), _earlier=RunningAggregate("sum", "1")
        )
        if self.payloads is not None:
            numbered = with_exprs(numbered, _write=_write_id_expr(self.ordering)).join(
                self.payloads, "_write"
            )
        latest_exprs = {
            c: f"max_by({c}, IF({self.writes_to(c)}, nvl(_earlier, 0), NULL))"
            for c in columns
            if c not in key_cols
        }
        return numbered.groupBy(*key_cols).agg(*named_exprs(**latest_exprs))


def _write_id_expr(ordering: Ordering) -> str:
    """Return SQL that uniquely identifies a write. The struct makes joins null-safe for stored rows' null arrival."""
    return struct_of([*ordering.keys, *ordering.order])


def _compare_with_best(
    writes: DataFrame, ordering: Ordering, rule: ConflictRule
) -> DataFrame:
    """Add ``inserts``, ``_won`` and ``_tied``. Without edits, a row has the guards of its top-ranked write so far."""
    guards = list(rule.guards.values()) or ["0"]
    may_insert = f"(NOT {IS_RECORD} OR {rule.admits})"
    rank = struct_of(guards)
    insert_candidate = f"IF({may_insert}, struct({', '.join(ordering.order)}, {guards[0]} IS NULL AS is_frozen), NULL)"
    is_comparable = f"NOT _opening.is_frozen AND {guards[0]} IS NOT NULL"
    return with_exprs(
        ordering.before(
            writes,
            _opening=RunningAggregate("min", insert_candidate),
            _best=RunningAggregate("max", rank),
        ),
        inserts=f"{may_insert} AND _opening IS NULL",
        _won=f"({is_comparable} AND {rank} > _best) IS TRUE",
        _tied=f"({is_comparable} AND {rank} = _best) IS TRUE",
    )


def _compare_between_edits(
    writes: DataFrame, ordering: Ordering, rule: ConflictRule
) -> DataFrame:
    """Add ``inserts``, ``_won`` and ``_tied``, comparing guards in priority order for the records still tied.

    A guard's current value is its maximum since it was last reset by an insert, an edit or a record that won on a
    more significant guard. A guard reset to null stays null until the next reset.
    """
    may_insert = f"IF({IS_RECORD}, {rule.admits}, NOT {IS_DELETE})"
    arrival_struct = struct_of(ordering.order)
    rows = with_exprs(
        ordering.before(
            writes, _exists=ordering.latest(may_insert, f"{may_insert} OR {IS_DELETE}")
        ),
        inserts=f"{may_insert} AND _exists.value IS NOT TRUE",
        _won="false",
        _tied=f"{IS_RECORD} AND _exists.value IS TRUE",
    )
    for column, guard in rule.guards.items():
        resets_guard = f"(inserts OR _won OR array_contains(sets, '{column}') IS TRUE)"
        rows = ordering.before(
            rows,
            _since=RunningAggregate(
                "max", f"IF({resets_guard}, {arrival_struct}, NULL)"
            ),
        )
        candidate = f"struct(IF({resets_guard}, {arrival_struct}, _since), {resets_guard} AND {guard} IS NULL, {guard} AS value)"
        rows = with_exprs(
            ordering.before(
                rows,
                _held=RunningAggregate(
                    "max", f"IF({resets_guard} OR _tied, {candidate}, NULL)"
                ),
            ),
            _won=f"_won OR (_tied AND {guard} > _held.value) IS TRUE",
            _tied=f"(_tied AND {guard} = _held.value) IS TRUE",
        )
    return rows


def resolve_write_conflicts(
    stored: DataFrame,
    key_cols: Sequence[str],
    rule: ConflictRule,
    records: DataFrame | None = None,
    edits: DataFrame | None = None,
    deletes: DataFrame | None = None,
    arrival: Sequence[str] = ARRIVAL_ORDER,
    narrow: bool = False,
) -> tuple[WriteLog, AffectedRowSplit]:
    """Return the resolved write log for the affected rows, and ``stored`` split into affected and unaffected rows.

    With ``narrow``, the log has only the columns the rule needs, and ``final_rows`` joins the others back.
    """
    incoming = union_writes(None, records, edits, deletes)
    split = split_affected_rows(stored, incoming, key_cols)
    ordering = Ordering.of(incoming, key_cols, arrival)
    writes = union_writes(split.addressed, records, edits, deletes)
    rule_cols = {*key_cols, *rule.guards, *rule.locks, *rule.locks.values()}
    payload_cols = [name for name in stored.columns if narrow and name not in rule_cols]
    log = WriteLog.judge(
        writes.drop(*payload_cols),
        ordering,
        preserve_missing_columns(rule, stored, records),
    )
    if payload_cols:
        log = replace(
            log,
            payloads=writes.selectExpr(
                f"{_write_id_expr(ordering)} AS _write", *payload_cols
            ),
        )
    return log, split


def apply_edits(
    stored: DataFrame,
    edits: DataFrame,
    key_cols: Sequence[str],
    arrival: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Apply ``edits`` to ``stored``. Edits are unconditional, so one aggregation finds each column's latest value."""
    value_cols = [name for name in stored.columns if name not in key_cols]
    arrival_struct = struct_of(arrival)
    latest_exprs = {
        f"_set_{c}": f"max_by(struct({c}), IF(array_contains(sets, '{c}'), {arrival_struct}, NULL))"
        for c in value_cols
    }
    aligned_edits = edits.unionByName(stored.limit(0), allowMissingColumns=True)
    aggregated = aligned_edits.groupBy(*key_cols).agg(
        *named_exprs(
            _first=f"min_by({struct_of(value_cols)}, {arrival_struct})", **latest_exprs
        )
    )
    output_exprs = [
        c if c in key_cols else f"IF(_set_{c} IS NULL, _base.{c}, _set_{c}.{c}) AS {c}"
        for c in stored.columns
    ]

    def merge_edits(df: DataFrame) -> DataFrame:
        joined = df.selectExpr(*key_cols, f"{struct_of(value_cols)} AS _stored").join(
            aggregated, list(key_cols), "full"
        )
        return with_exprs(joined, _base="coalesce(_stored, _first)").selectExpr(
            *output_exprs
        )

    return rewrite_affected_rows(stored, edits, key_cols, merge_edits)


def as_edits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert records to edits that set ``columns``. With no columns, the edits only insert missing rows."""
    column_literals = ", ".join(f"'{name}'" for name in columns)
    return with_exprs(records, sets=f"CAST(array({column_literals}) AS array<string>)")


def replay_writes(
    stored: DataFrame,
    records: DataFrame,
    edits: DataFrame | None,
    key_cols: Sequence[str],
    rule: ConflictRule,
    arrival: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Apply records and edits to ``stored`` in ``arrival`` order, using the cheapest plan that gives exact results."""
    if edits is None:
        return upsert(stored, records, key_cols, rule, arrival)
    if rule == ConflictRule(keeps=rule.keeps):
        preserved_cols = {
            *key_cols,
            *preserve_missing_columns(rule, stored, records).keeps,
        }
        record_edits = as_edits(
            records, [name for name in stored.columns if name not in preserved_cols]
        )
        return apply_edits(
            stored,
            record_edits.unionByName(edits, allowMissingColumns=True),
            key_cols,
            arrival,
        )
    log, split = resolve_write_conflicts(
        stored, key_cols, rule, records, edits, arrival=arrival, narrow=True
    )
    return split.others.unionByName(log.final_rows(stored.columns))
