"""Build row version history (SCD Type 2) from a request log, with a validity interval for each version."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.sql import with_exprs
from rollbook.operators.merge import ARRIVAL_ORDER, ConflictRule, split_affected_rows
from rollbook.operators.ordering import Ordering, RunningAggregate, aggregate_as_of
from rollbook.operators.replay import WriteLog, preserve_missing_columns, union_writes
from rollbook.sources.scratch import stage


class DeleteRequests(NamedTuple):
    """Requests that delete the rows matching on ``scope``, a mapping of request columns to SQL over a row."""

    requests: DataFrame
    scope: Mapping[str, str]


def unmodified_row_history(
    stored: DataFrame, deletes: DeleteRequests | None = None
) -> DataFrame:
    """Return ``build_row_history`` output for rows with no writes: one version each, valid until first deleted."""
    versions = with_exprs(stored, request_id="CAST(NULL AS bigint)")
    if deletes is None:
        return with_exprs(versions, valid_to="request_id")
    first_deletes = deletes.requests.groupBy(*deletes.scope).agg(
        F.min("request_id").alias("valid_to")
    )
    with_valid_to = with_exprs(versions, **deletes.scope).join(
        first_deletes, list(deletes.scope), "left"
    )
    return with_valid_to.select(*versions.columns, "valid_to")


def build_row_history(
    stored: DataFrame,
    key_cols: Sequence[str],
    rule: ConflictRule,
    records: DataFrame | None,
    edits: DataFrame | None = None,
    deletes: DeleteRequests | None = None,
    arrival: Sequence[str] = ARRIVAL_ORDER,
    amend: Callable[[WriteLog], WriteLog] = lambda log: log,
) -> DataFrame:
    """Return every row version that was visible between requests, with the columns of ``stored``.

    A version is valid from ``request_id`` (null for a stored row) until ``valid_to`` (null if still current). Writes
    are partitioned by key and by the next matching delete, and each partition is replayed independently. Only rows
    affected by a write are replayed. ``amend`` can modify the writes' values after conflict resolution.
    """
    affected, unaffected = split_affected_rows(
        stored, union_writes(None, records, edits), key_cols
    )
    writes = union_writes(affected, records, edits)
    writes = writes.drop(
        *(
            set(writes.columns)
            - {*stored.columns, *arrival, "request_id", "sets", "_kind"}
        )
    )
    if deletes is None:
        writes = with_exprs(writes, _wiped_by="CAST(NULL AS bigint)")
    else:
        scoped_writes = with_exprs(writes, **deletes.scope)
        next_delete = {"_wiped_by": RunningAggregate("min", "request_id")}
        scope_cols = list(deletes.scope)
        writes = stage(
            aggregate_as_of(
                scoped_writes,
                deletes.requests,
                scope_cols,
                "request_id",
                "request_id",
                next_delete,
                forward=True,
            )
        )
    ordering = Ordering.of(writes, [*key_cols, "_wiped_by"], arrival)
    log = amend(
        WriteLog.judge(
            writes, ordering, preserve_missing_columns(rule, stored, records)
        )
    )
    revisions = log.revisions(
        *(name for name in stored.columns if name not in key_cols)
    )
    versions = ordering.after(
        revisions, _replaced_by=RunningAggregate("min", "request_id")
    )
    versions = versions.selectExpr(
        *stored.columns, "request_id", "coalesce(_replaced_by, _wiped_by) AS valid_to"
    )
    return versions.filter("(valid_to = request_id) IS NOT TRUE").unionByName(
        unmodified_row_history(unaffected, deletes)
    )
