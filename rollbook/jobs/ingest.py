"""Ingest pushed JSON as typed rows, before any table-specific rules are applied."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.json_values import parse_json_object_array
from rollbook.functions.sql import literal, with_exprs
from rollbook.operators.sizing import repartition_if_small
from rollbook.plans.audit import (
    QUARANTINED_REQUESTS,
    REQUEST_COLUMNS,
    get_quarantined_requests,
)
from rollbook.plans.pushes import NOT_AN_ARRAY, get_record_field
from rollbook.sources.catalog import COLLEGE_TABLES
from rollbook.sources.database import open_database
from rollbook.sources.releases import publish
from rollbook.sources.scratch import stage

# Fields extracted from every record, regardless of its table.
COMMON_FIELDS = ("sbrn", "version", "last_updated")


def ingest_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each college table's pushed records as ``<table>_records``, cast to its schema but not cleaned.

    Values that are invalid for their column type become null, and malformed bodies are quarantined. The result has one
    row per record across all tables, with its position in the log, its field names and its explicitly null fields.
    """
    database = open_database(spark, source)
    staged_df = stage(
        _parse_pushed_records(database.requests("push", "push_generic")),
        partition_by="folder",
    )
    writes = {
        f"{name}_records": staged_df.filter(f"folder = '{name}'").selectExpr(
            "request_id", "position", *table.columns
        )
        for name, table in COLLEGE_TABLES.items()
    }
    malformed_df = with_exprs(staged_df.filter("folder IS NULL"), status="'malformed'")
    publish(
        database,
        output,
        {**writes, QUARANTINED_REQUESTS: get_quarantined_requests(malformed_df)},
    )
    records = staged_df.filter("position IS NOT NULL")
    return records.select(
        "request_id",
        "position",
        "table_name",
        "field_names",
        "null_fields",
        *COMMON_FIELDS,
    )


def _parse_pushed_records(pushes: DataFrame) -> DataFrame:
    """Parse pushes into one row per record or malformed body, using a superset schema to cast all tables in one pass.

    Columns with the same name have the same type in every table.
    """

    def build_table_filter(table_names: list[str]) -> str:
        return f"table_name IN ({', '.join(map(literal, table_names))})"

    def build_cast_expr(column: str, data_type: str) -> str:
        matching_tables = [
            name for name, table in COLLEGE_TABLES.items() if column in table.columns
        ]
        return f"IF({column in COMMON_FIELDS or build_table_filter(matching_tables)}, {get_record_field(column).typed(data_type)}, NULL) AS {column}"

    parsed_df = with_exprs(
        repartition_if_small(pushes, "request_id"),
        objects=parse_json_object_array("body"),
    )
    df = with_exprs(
        parsed_df,
        reason=f"nvl2(objects, NULL, '{NOT_AN_ARRAY}')",
        body="nvl2(objects, NULL, body)",
    )
    df = df.selectExpr(
        *REQUEST_COLUMNS,
        "reason",
        "body",
        "posexplode_outer(objects) AS (position, record)",
    )
    column_types = {
        column: data_type
        for table in COLLEGE_TABLES.values()
        for column, data_type in table.columns.items()
    }
    return df.filter("position IS NOT NULL OR reason IS NOT NULL").selectExpr(
        "* EXCEPT (record)",
        "sort_array(map_keys(record.text)) AS field_names",
        "sort_array(map_keys(map_filter(record.text, (name, value) -> value IS NULL))) AS null_fields",
        *(build_cast_expr(*column) for column in column_types.items()),
        f"IF(reason IS NULL AND {build_table_filter(list(COLLEGE_TABLES))}, table_name, NULL) AS folder",
    )
