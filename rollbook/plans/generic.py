"""Generic pushes: partial upserts to any keyed table, with last-write-wins conflict resolution.

Table metadata is embedded in the plan as one literal, so a single pass over the log validates pushes for all tables.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame

from rollbook.functions.json_values import JsonField, parse_json_object_array
from rollbook.functions.sql import literal, with_exprs
from rollbook.plans.audit import judged
from rollbook.plans.pushes import NOT_AN_ARRAY
from rollbook.sources.catalog import (
    COLLEGE_TABLES,
    SYNC_EXCLUDED_TABLES,
    STUDENTS,
    Table,
)

ROUTE = "push_generic"
# Columns that every push to a table updates, even if its records omit them.
ALWAYS_UPDATED_COLUMNS = {STUDENTS.name: ["academic_status"]}
TABLE_METADATA_SCHEMA = "struct<types:map<string,string>,added_by:map<string,bigint>,not_null:array<string>,always:array<string>>"

# Maps table name -> column name -> ID of the request whose manifest added the column.
AddedBy = Mapping[str, Mapping[str, int]]


def _build_table_metadata_sql(tables: Mapping[str, Table], added_by: AddedBy) -> str:
    metadata = {
        name: {
            "types": dict(table.columns),
            "added_by": added_by.get(name, {}),
            "not_null": table.not_null,
            "always": ALWAYS_UPDATED_COLUMNS.get(name, []),
        }
        for name, table in tables.items()
    }
    return f"from_json({literal(json.dumps(metadata))}, 'map<string,{TABLE_METADATA_SCHEMA}>')"


def read_generic_pushes(
    requests: DataFrame,
    tables: Mapping[str, Table] = COLLEGE_TABLES,
    added_by: AddedBy | None = None,
) -> DataFrame:
    """Parse and validate generic pushes. Accepted pushes include ``push_columns`` and their ``records`` as string maps.

    A column listed in ``added_by`` is only visible to requests that follow its manifest.
    """
    pushes = requests.filter(f"route = '{ROUTE}'")
    pushes = with_exprs(
        pushes,
        objects=parse_json_object_array("body"),
        layout=f"{_build_table_metadata_sql(tables, added_by or {})}[table_name]",
    )
    column_exists = "(layout.added_by[name] >= request_id) IS NOT TRUE"
    is_set = "array_contains(layout.always, name) OR exists(objects, record -> record.json[name] IS NOT NULL)"
    push_columns = f"sort_array(filter(map_keys(layout.types), name -> {column_exists} AND ({is_set})))"
    pushes = with_exprs(pushes, named=push_columns)

    field = JsonField("record", "name")
    required_error = f"get(filter(layout.not_null, name -> {field.text} IS NULL), 0) || ' is required'"
    type_error = f"get(filter(named, name -> {field.misfits('layout.types[name]')}), 0) || ' does not fit its column'"
    record_errors = f"transform(objects, (record, i) -> concat('record ', i, ': ', coalesce({required_error}, {type_error})))"
    pushes = with_exprs(pushes, fault=f"get(array_compact({record_errors}), 0)")

    excluded_tables = ", ".join(map(literal, sorted(SYNC_EXCLUDED_TABLES)))
    has_key = f"size(layout.not_null) > 0 AND forall(layout.not_null, name -> {column_exists})"
    validation_rules = [
        (
            f"table_name IN ({excluded_tables})",
            "invalid_table",
            "'table is never synced'",
        ),
        (
            f"exists(map_keys(layout.types), name -> {column_exists}) IS NOT TRUE",
            "invalid_table",
            "'unknown table'",
        ),
        (f"NOT ({has_key})", "invalid_table", "'table has no key'"),
        ("objects IS NULL", "malformed", f"'{NOT_AN_ARRAY}'"),
        ("size(objects) = 0", "no_data", "NULL"),
        (
            "size(named) = 0",
            "no_valid_columns",
            "'no record names a column of the table'",
        ),
        ("fault IS NOT NULL", "rejected", "fault"),
    ]
    status_cases = " ".join(
        f"WHEN {condition} THEN '{status}'" for condition, status, _ in validation_rules
    )
    reason_cases = " ".join(
        f"WHEN {condition} THEN {reason}" for condition, _, reason in validation_rules
    )
    pushes = with_exprs(
        pushes,
        status=f"CASE {status_cases} ELSE 'accepted' END",
        reason=f"CASE {reason_cases} END",
    )
    return judged(
        pushes,
        "status",
        "size(objects)",
        "IF(status = 'accepted', named, NULL) AS push_columns",
        "IF(status = 'accepted', objects.text, NULL) AS records",
    )


def build_generic_edits(
    pushes: DataFrame, table: Table, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert the accepted records for ``table`` to typed edits, renaming columns according to ``aliases``.

    An edit sets every column present in any record of its push, so a record that omits one of those columns clears it.
    """
    output_names = {
        column: (aliases or {}).get(column, column) for column in table.columns
    }
    is_set = {
        column: f"array_contains(push_columns, {literal(column)})"
        for column in table.columns
    }
    updated_columns = ", ".join(
        f"IF({is_set[column]}, '{name}', NULL)" for column, name in output_names.items()
    )
    value_exprs = [
        f"IF({is_set[column]}, CAST(record[{literal(column)}] AS {data_type}), {table.default(column, 'received_at')})"
        f" AS {output_names[column]}"
        for column, data_type in table.columns.items()
    ]
    accepted = pushes.filter(
        f"table_name = {literal(table.name)} AND status = 'accepted'"
    )
    records = accepted.selectExpr("*", "posexplode(records) AS (position, record)")
    return records.selectExpr(
        "request_id",
        "received_at",
        "position",
        f"array_compact(array({updated_columns})) AS sets",
        *value_exprs,
    )
