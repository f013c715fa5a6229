"""Helpers to supply input to resumable jobs, inject failures and inspect their output."""

import os
from datetime import timedelta
from pathlib import Path

from rollbook.sources.releases import Release
from tests.support.tables import (
    BASE_TIMESTAMP,
    FILE_BACKED_TABLES,
    request,
    write_table,
)

STREAMED_TABLES = ("api_requests", "attendance_sheets")
CLASS = {"semester": "1st", "section": "a"}
MARK = {"sbrn": "1", "subject_id": "art", "subject": "art", **CLASS, "attended": 0}
SLOT = {"department": "CS", **CLASS, "day": "Tue", "period_no": 1, "subject_id": "art"}


class StreamingSource:
    """A source database whose requests and attendance sheets arrive one file at a time."""

    def __init__(self, folder, static_tables):
        self.folder, self.deliveries = str(folder), 0
        for name in FILE_BACKED_TABLES.keys() - STREAMED_TABLES:
            write_table(f"{folder}/{name}.parquet", name, static_tables.get(name, ()))

    def deliver(self, **tables):
        self.deliveries += 1
        for name, rows in tables.items():
            # Write to a hidden path so a running stream ignores the file until it is complete and renamed.
            temp_path = Path(f"{self.folder}/{name}.parquet/_arriving")
            write_table(temp_path, name, rows)
            os.utime(temp_path, (self.deliveries, self.deliveries))
            temp_path.rename(temp_path.with_name(f"{self.deliveries}.parquet"))


def inject_commit_failure(monkeypatch, fail_after_commit):
    original_commit = Release.commit

    def failing_commit(release, **progress):
        if fail_after_commit:
            original_commit(release, **progress)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(Release, "commit", failing_commit)


def make_attendance_push(request_id, *class_dates):
    mark = {
        **MARK,
        "attended": request_id,
        "last_updated": f"2024-03-0{request_id}T00:00:00",
    }
    return request(
        request_id,
        "push",
        "attendance_daily",
        [{**mark, "class_date": day} for day in class_dates],
    )


def sheet(sheet_id, class_date):
    """Build an attendance sheet for ``SLOT`` that marks the student in ``MARK`` as present."""
    header = {
        "sheet_id": sheet_id,
        "submitted_at": BASE_TIMESTAMP + timedelta(minutes=sheet_id),
        "department": "CS",
        **CLASS,
    }
    return {
        **header,
        "subject": "art",
        "date": class_date,
        "attendance": [{"sbrn": "1", "present": True}],
    }


def get_last_written_segments(output, *datasets):
    """Return the segment names written by the latest release, keyed by dataset. Unwritten datasets are omitted."""
    folders = [max(Path(output).glob("release-*")) / name for name in datasets]
    return {
        path.name: sorted(segment.name for segment in path.glob("segment=*"))
        for path in folders
        if path.exists()
    }
