"""Parse and clean pushes to table-specific routes, accepting or rejecting each push atomically.

Each push remains a single row, with its records in an array, until it is validated. This avoids a shuffle and
ensures that no record is accepted when a later record in the same push is invalid.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from rollbook.functions.json_values import JsonField, parse_json_object_array
from rollbook.functions.sql import let, with_exprs
from rollbook.operators.merge import ConflictRule, upsert
from rollbook.operators.sizing import repartition_if_small
from rollbook.plans.audit import judged
from rollbook.sources.catalog import Table

NOT_AN_ARRAY = "body is not a JSON array of objects"
PUSH_STATUS = """CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN submitted = 0 THEN 'no_data'
                      WHEN kept = 0 THEN 'no_valid_records' ELSE 'success' END"""


def get_record_field(column: str) -> JsonField:
    """Return an accessor for a field of the JSON record being parsed."""
    return JsonField("record", f"'{column}'")


@dataclass(frozen=True)
class CleaningRule:
    """SQL for a column's cleaned value. A non-null input that becomes null rejects the push unless ``forgiven``."""

    value: str
    forgiven: str = "false"


def default_if_absent(table: Table, column: str) -> CleaningRule:
    """Build a rule that fills a missing field with the column default and preserves explicit nulls."""
    json_field = get_record_field(column)
    default = table.default(column, "received_at")
    return CleaningRule(
        f"IF({json_field.is_absent}, {default}, {json_field.typed(table.columns[column])})"
    )


def received_at_if_blank(column: str) -> CleaningRule:
    """Build a rule that replaces a missing, null or empty timestamp with the push's ``received_at``."""
    json_field = get_record_field(column)
    return CleaningRule(
        f"IF(coalesce({json_field.text}, '') = '', received_at, {json_field.typed('timestamp_ntz')})"
    )


def null_if_not_numeric(column: str) -> CleaningRule:
    """Build a rule that converts non-numeric values, such as ``AB`` for an absentee, to null."""
    return CleaningRule(get_record_field(column).typed("double"), forgiven="true")


@dataclass(frozen=True)
class PushRoute:
    """Parsing, validation and merge configuration for one push route.

    ``ignores`` lists columns that take their default regardless of the input. With ``names_all``, a record must
    include every column. Records matching ``skips`` are dropped without rejecting their push. ``is_busy`` marks a
    route with such a large share of the log that even a small log is worth repartitioning across all cores.
    """

    table: Table
    rule: ConflictRule
    repairs: Mapping[str, CleaningRule] = field(default_factory=dict)
    ignores: tuple[str, ...] = ()
    names_all: bool = False
    skips: str = "false"
    notifies: bool = False
    is_busy: bool = False

    @property
    def condition(self) -> str:
        """SQL predicate that selects this route's requests from the log."""
        return f"route = 'push' AND table_name = '{self.table.name}'"

    def read(self, requests: DataFrame) -> DataFrame:
        """Return this route's pushes as validated requests, with cleaned ``records`` for the accepted ones."""
        pushes = requests.filter(self.condition)
        pushes = with_exprs(
            repartition_if_small(pushes, "request_id") if self.is_busy else pushes,
            parsed=self.parse("body"),
        )
        payload = "IF(reason IS NULL, parsed.records, NULL) AS records"
        return judged(
            pushes.selectExpr("*", "parsed.verdict.*"), PUSH_STATUS, "kept", payload
        )

    def parse(self, body: str) -> str:
        """Build SQL for a body's cleaned ``records`` and ``verdict`` (submitted and kept counts, and first error)."""
        types = {
            name: data_type
            for name, data_type in self.table.columns.items()
            if name not in self.ignores
        }
        cleaning_rules = {
            name: self.repairs.get(name)
            or CleaningRule(get_record_field(name).typed(types[name]))
            for name in types
        }
        values = ", ".join(
            f"'{name}', {rule.value}" for name, rule in cleaning_rules.items()
        )
        checks = " ".join(
            check
            for name, rule in cleaning_rules.items()
            for check in self._checks(name, rule)
        )
        row_with_error = f"named_struct('row', cleaned, 'fault', concat('record ', i, ': ', CASE {checks} END))"
        record_expr = let(
            "cleaned", f"named_struct('position', i, {values})", row_with_error
        )
        array_expr = f"transform({parse_json_object_array(body, types)}, (record, i) -> IF({self.skips}, NULL, {record_expr}))"
        result_expr = f"""named_struct('records', array_compact(checked.row), 'verdict', named_struct(
            'submitted', size(checked),
            'kept', size(array_compact(checked)),
            'reason', IF(checked IS NULL, '{NOT_AN_ARRAY}', get(array_compact(checked.fault), 0))))"""
        return let("checked", array_expr, result_expr)

    def _checks(self, name: str, cleaning_rule: CleaningRule) -> list[str]:
        json_field = get_record_field(name)
        is_null = f"cleaned.{name} IS NULL"
        error_conditions = {
            f"does not fit {self.table.columns[name]}": f"{json_field.text} IS NOT NULL AND NOT ({cleaning_rule.forgiven})"
        }
        if name in self.table.not_null:
            error_conditions["is required"] = "true"
        elif self.names_all:
            error_conditions["is not named"] = json_field.is_absent
        return [
            f"WHEN {is_null} AND {condition} THEN '{name} {message}'"
            for message, condition in error_conditions.items()
        ]

    def records(self, pushes: DataFrame, column: str = "records") -> DataFrame:
        """Explode accepted records into rows with request metadata, ``position`` and every table column."""
        exploded = pushes.selectExpr(
            "request_id", "received_at", "client_id", f"inline_outer({column})"
        )
        defaults = [
            f"{self.table.default(name, 'received_at')} AS {name}"
            for name in self.ignores
        ]
        # An inner explode would make Spark infer a filter on the array, which parses every body a second time.
        return exploded.filter("position IS NOT NULL").selectExpr("*", *defaults)

    def merge(self, target: DataFrame, pushes: DataFrame) -> DataFrame:
        """Upsert the records of accepted pushes into ``target``."""
        return upsert(target, self.records(pushes), self.table.key, self.rule)


def validate_pushes(requests: DataFrame, *routes: PushRoute) -> DataFrame:
    """Validate several routes' pushes in one pass over the log, returning the requests without their records."""
    pushes = repartition_if_small(
        requests.filter(" OR ".join(f"({route.condition})" for route in routes)),
        "request_id",
    )
    when_clauses = " ".join(
        f"WHEN '{route.table.name}' THEN {route.parse('body')}.verdict"
        for route in routes
    )
    parsed = with_exprs(pushes, verdict=f"CASE table_name {when_clauses} END")
    return judged(parsed.selectExpr("*", "verdict.*"), PUSH_STATUS, "kept")
