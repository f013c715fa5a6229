"""Audit outputs of a sync: receipts, quarantined input and notifications.

These functions operate on *validated requests*: one row per request with a ``status``, a ``rows_processed`` count and
a ``reason`` that is null unless the request was rejected.
"""

from pyspark.sql import DataFrame

RECEIPTS = "receipts"
QUARANTINED_REQUESTS = "quarantined_requests"
QUARANTINED_SHEETS = "quarantined_sheets"
SHEET_RECEIPTS = "sheet_receipts"
EVENTS = "events"

REQUEST_COLUMNS = ("request_id", "received_at", "client_id", "route", "table_name")
IS_APPLIED = "status IN ('success', 'accepted')"


def judged(
    requests: DataFrame, status: str, rows_processed: str, *payload_exprs: str
) -> DataFrame:
    """Project requests with a ``reason`` column to the validated schema. Only rejected requests keep their body."""
    return requests.selectExpr(
        *REQUEST_COLUMNS,
        f"{status} AS status",
        "reason",
        f"CAST(IF(reason IS NULL, {rows_processed}, 0) AS bigint) AS rows_processed",
        "IF(reason IS NULL, NULL, body) AS body",
        *payload_exprs,
    )


def receipts(requests: DataFrame) -> DataFrame:
    """Return the client-facing receipt for each request."""
    return requests.selectExpr(*REQUEST_COLUMNS, "status", "rows_processed")


def get_quarantined_requests(requests: DataFrame) -> DataFrame:
    """Return rejected requests with their reason and body so they can be fixed and resent."""
    return requests.filter("reason IS NOT NULL").selectExpr(
        *REQUEST_COLUMNS, "status", "reason", "body"
    )


def build_table_update_events(requests: DataFrame) -> DataFrame:
    """Build one event per applied request to notify other clients to pull."""
    return requests.filter(IS_APPLIED).selectExpr(
        "'request' AS origin",
        "request_id AS origin_id",
        "'table_updated' AS event",
        "table_name",
        "received_at AS event_time",
    )


def build_audit_logs(requests: DataFrame, notify: bool = False) -> dict[str, DataFrame]:
    """Build the audit logs to publish for validated requests, keyed by dataset name."""
    logs = {
        RECEIPTS: receipts(requests),
        QUARANTINED_REQUESTS: get_quarantined_requests(requests),
    }
    if notify:
        logs[EVENTS] = build_table_update_events(requests)
    # Rebalance to avoid many small files, since logs are much narrower than their source requests.
    return {name: df.hint("rebalance") for name, df in logs.items()}


def union_validated_requests(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union validated requests from multiple routes, dropping their payload columns."""
    columns = (*REQUEST_COLUMNS, "status", "reason", "rows_processed", "body")
    combined = first.selectExpr(*columns)
    for requests in others:
        combined = combined.union(requests.selectExpr(*columns))
    return combined
