"""Verify a command's result against its reference SQL, brute-force implementation or property checks."""

from pathlib import Path

import rollbook
from rollbook import scheduled
from rollbook.cli import discover_commands
from tests.support.college import ReferenceDatabase
from tests.support.expected import EXPECTED
from tests.support.laws import PROPERTY_CHECKS
from tests.support.tables import assert_same_rows, read_database, collect_rows, run_sql

# All commands by name. Those that need a cursor or a date use their scheduled variant.
QUERIES = {
    name: getattr(scheduled, name, command)
    for name, command in discover_commands().items()
}
REFERENCE_SQL_PATHS = {
    path.stem: path
    for path in Path(rollbook.__file__).parent.rglob("*.sql")
    if path.stem in QUERIES
}


def verify(name, result_df, folder):
    """Assert that ``result_df`` is correct for command ``name`` on the database in ``folder``, and return its rows."""
    rows = collect_rows(result_df)
    if name in REFERENCE_SQL_PATHS:
        assert_same_rows(rows, run_sql(folder, REFERENCE_SQL_PATHS[name].read_text()))
    elif name in EXPECTED:
        assert_same_rows(rows, EXPECTED[name](ReferenceDatabase(read_database(folder))))
    else:
        PROPERTY_CHECKS[name](rows, ReferenceDatabase(read_database(folder)))
    return rows
