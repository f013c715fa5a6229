"""Rules for exam results, which arrive as single-table pushes or bundles. Merges are last-write-wins by arrival."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from rollbook.functions.json_values import JsonField, parse_json_object
from rollbook.functions.sql import named_exprs, let, with_exprs
from rollbook.functions.text import normalize_status
from rollbook.operators.merge import ConflictRule
from rollbook.operators.replay import as_edits
from rollbook.plans.audit import judged
from rollbook.plans.pushes import PushRoute, default_if_absent, null_if_not_numeric
from rollbook.sources.catalog import RESULT_SUBJECTS, RESULTS_SEMESTER, Table

# Marks and totals, which desktops often fill with text.
NUMERIC_FIELDS = {
    RESULT_SUBJECTS.name: ("marks_obtained", "max_marks"),
    RESULTS_SEMESTER.name: ("total_marks", "percentage", "sgpa"),
}
COMBINED_RESULT_COLUMNS = (
    *(
        "table_name",
        "sbrn",
        "semester",
        "subject_id",
        "attempt",
        "id",
        "marks_obtained",
        "max_marks",
        "grade",
    ),
    *(
        "status",
        "total_marks",
        "percentage",
        "result_status",
        "sgpa",
        "created_at",
        "last_updated",
        "version",
    ),
)


def _get_insert_only_columns(table: Table) -> tuple[str, ...]:
    return tuple(name for name in ("id", "created_at") if name in table.columns)


def _build_push_route(table: Table) -> PushRoute:
    cleaning_rules = {
        name: null_if_not_numeric(name) for name in NUMERIC_FIELDS[table.name]
    }
    return PushRoute(
        table,
        ConflictRule(keeps=(*_get_insert_only_columns(table), "version")),
        cleaning_rules,
        ignores=("version",),
    )


def _build_bundle_route(table: Table) -> PushRoute:
    cleaning_rules = {"version": default_if_absent(table, "version")}
    return PushRoute(
        table,
        ConflictRule(keeps=_get_insert_only_columns(table)),
        cleaning_rules,
        ignores=_get_insert_only_columns(table),
    )


RESULT_PUSHES = {
    table.name: _build_push_route(table)
    for table in (RESULT_SUBJECTS, RESULTS_SEMESTER)
}
BUNDLE_ROUTES = {
    table.name: _build_bundle_route(table)
    for table in (RESULT_SUBJECTS, RESULTS_SEMESTER)
}


def read_bundles(requests: DataFrame) -> DataFrame:
    """Return bundles as validated requests, with a records column per result table and the ``skipped`` table names.

    Both tables' records are validated in the same row, so an error in either rejects the whole bundle.
    """
    bundles = with_exprs(
        requests.filter("route = 'push_bundle'"), bundle=parse_json_object("body")
    )
    for name, route in BUNDLE_ROUTES.items():
        json_field = JsonField("bundle", f"'{name}'")
        records_json = f"CASE WHEN {json_field.is_absent} THEN '[]' WHEN NOT {json_field.is_string} THEN {json_field.text} END"
        bundles = with_exprs(
            bundles, **{name: let("part", records_json, route.parse("part"))}
        )
    error_exprs = ", ".join(
        f"'{name}: ' || {name}.verdict.reason" for name in BUNDLE_ROUTES
    )
    known_tables = ", ".join(f"'{name}'" for name in BUNDLE_ROUTES)
    return judged(
        with_exprs(
            bundles,
            reason=f"IF(bundle IS NULL, 'body is not a JSON object', coalesce({error_exprs}))",
        ),
        "IF(reason IS NULL, 'success', 'rejected')",
        " + ".join(f"size({name}.records)" for name in BUNDLE_ROUTES),
        *(
            f"IF(reason IS NULL, {name}.records, NULL) AS {name}"
            for name in BUNDLE_ROUTES
        ),
        f"array_except(map_keys(bundle.json), array({known_tables})) AS skipped",
    )


def skipped_tables(bundles: DataFrame) -> DataFrame:
    """Return the keys of each bundle that were skipped because they do not match a result table."""
    return bundles.selectExpr("request_id", "explode(skipped) AS table_name")


def build_bundle_edits(bundles: DataFrame, table_name: str) -> DataFrame:
    """Convert one table's bundled records to edits for replay alongside pushes, which set fewer columns."""
    route = BUNDLE_ROUTES[table_name]
    return as_edits(
        route.records(bundles, table_name),
        [c for c in route.table.columns if c not in route.ignores],
    )


def union_result_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the two result tables, keyed by name in ``tables``. Semester totals get an empty ``subject_id``."""
    papers = with_exprs(
        tables[RESULT_SUBJECTS.name], table_name=f"'{RESULT_SUBJECTS.name}'"
    )
    totals = with_exprs(
        tables[RESULTS_SEMESTER.name],
        table_name=f"'{RESULTS_SEMESTER.name}'",
        subject_id="''",
    )
    return papers.unionByName(totals, allowMissingColumns=True).selectExpr(
        *COMBINED_RESULT_COLUMNS
    )


def get_uncleared_papers(result_subjects: DataFrame) -> DataFrame:
    """Return one row per student and paper whose latest attempt has status ``FAIL`` or ``ABSENT``."""
    papers = result_subjects.groupBy("sbrn", "semester", "subject_id").agg(
        max_by(normalize_status("status"), "attempt").alias("status"),
        *named_exprs(
            last_attempt="max(attempt)",
            attempts="count(*)",
            best_marks="max(nanvl(marks_obtained, NULL))",
        ),
    )
    return papers.filter("status IN ('FAIL', 'ABSENT')")
