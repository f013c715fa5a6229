"""Test every command against its reference SQL, brute-force implementation or property checks."""

from unittest.mock import Mock

import pytest

from rollbook.operators.sizing import fits_one_task
from tests.support.expected import EXPECTED
from tests.support.laws import PROPERTY_CHECKS
from tests.support.tables import write_database
from tests.support.verify import QUERIES, REFERENCE_SQL_PATHS, verify

VERIFIED_COMMANDS = sorted({*REFERENCE_SQL_PATHS, *EXPECTED, *PROPERTY_CHECKS})


def test_only_commands_with_dedicated_tests_are_excluded():
    assert set(QUERIES) - set(VERIFIED_COMMANDS) == {
        "export_changes",
        "upgrade_student_table",
    }


@pytest.mark.parametrize("name", VERIFIED_COMMANDS)
def test_dirty_data_with_small_and_large_table_plans(
    spark, request, monkeypatch, dirty_database, name
):
    size_check_spies = {
        module: Mock(wraps=fits_one_task) for module in ("ordering", "merge")
    }
    for module, spy in size_check_spies.items():
        monkeypatch.setattr(f"rollbook.operators.{module}.fits_one_task", spy)
    assert verify(name, QUERIES[name](spark, dirty_database), dirty_database)
    if any(spy.called for spy in size_check_spies.values()):
        request.getfixturevalue("as_if_large")
        verify(name, QUERIES[name](spark, dirty_database), dirty_database)


@pytest.mark.parametrize("name", sorted({*REFERENCE_SQL_PATHS, *PROPERTY_CHECKS}))
def test_sample_data(spark, sample_database, name):
    assert verify(name, QUERIES[name](spark, sample_database), sample_database)


@pytest.mark.parametrize(
    "name",
    [
        "export_json",
        "apply_request_log",
        "sync_generic_tables",
        "sync_client_tables",
        "point_in_time_lookups",
        "poll_attendance_replica",
        "stream_changes",
        "duplicate_student_clusters",
        "resit_exam_sittings",
        "predict_strike_off",
        "forecast_class_turnout",
        "attendance_pattern_clusters",
    ],
)
def test_empty_tables(spark, tmp_path, name):
    source = write_database(tmp_path)
    verify(name, QUERIES[name](spark, source), source)
