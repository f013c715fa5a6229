"""Reference lookups for the app, evaluated per request against the current state of a ``ReferenceDatabase``."""

from collections import defaultdict
from itertools import islice

from tests.support.college import fold
from tests.support.reading import parse_date_input


def _lower(text):
    return None if text is None else text.lower()


def _filter_matching_rows(rows, params, columns, normalize=_lower):
    values = [normalize(params.get(column)) for column in columns]
    return (
        []
        if None in values
        else [
            row
            for row in rows
            if all(normalize(row[c]) == v for c, v in zip(columns, values))
        ]
    )


class ReferenceLookups:
    """Each lookup method takes the request parameters of the route with the same name and returns the result rows."""

    def __init__(self, database):
        self.college = database
        self.marks_by_month = defaultdict(list)
        self.indexed = 0

    def _rows(self, table_name):
        return self.college.tables[table_name].values()

    def _marks(self, year, month):
        marks = self.college.tables["attendance_daily"]
        for key in islice(marks, self.indexed, None):
            self.marks_by_month[key[-1].year, key[-1].month].append(key)
        self.indexed = len(marks)
        return map(marks.get, self.marks_by_month[year, month])

    def class_roster(self, params):
        filter_cols = ["department", "semester"] + ["section"] * (
            _lower(params.get("section")) != "all"
        )
        roster = [
            {
                column: student[column]
                for column in ("sbrn", "name", "department", "semester", "section")
            }
            for student in self._rows("students")
            if not student["status_locked"]
            and _lower(student["academic_status"]) in (None, "active")
            if all(
                (student[column] or "").lower() == _lower(params.get(column))
                for column in filter_cols
            )
        ]
        return [
            {**row, "position": n}
            for n, row in enumerate(sorted(roster, key=lambda row: row["sbrn"]), 1)
        ]

    def list_semesters(self, params):
        semesters = {
            student["semester"]
            for student in _filter_matching_rows(
                self._rows("students"), params, ["department"]
            )
        }
        ordered = sorted(semesters, key=lambda semester: (semester is None, semester))
        return [
            {"semester": semester, "position": n}
            for n, semester in enumerate(ordered, 1)
        ]

    def day_timetable(self, params):
        slots = _filter_matching_rows(
            self._rows("timetable_slots"), params, ["department", "semester", "day"]
        )
        return [
            {
                c: slot[c]
                for c in ("section", "period_no", "subject_id", "faculty_id", "room")
            }
            for slot in slots
        ]

    def subjects_by_date(self, params):
        day = parse_date_input(params.get("date"))
        slots_by_subject = defaultdict(list)
        if None in (
            day,
            params.get("department"),
            params.get("semester"),
        ) or not self.college.is_working(params, day):
            return
        day_params = {**params, "day": f"{day:%a}"}
        for slot in _filter_matching_rows(
            self._rows("timetable_slots"),
            day_params,
            ["department", "semester", "day"],
            fold,
        ):
            entries = _filter_matching_rows(
                self._rows("subjects"),
                slot,
                ["subject_id", "semester", "department"],
                fold,
            )
            for entry in entries or [{}]:
                slots_by_subject[
                    slot["subject_id"],
                    entry.get("subject_name"),
                    entry.get("type"),
                    slot["type"],
                ].append(slot)
        for (
            subject_id,
            name,
            catalog_type,
            slot_type,
        ), slots in slots_by_subject.items():
            yield {
                "subject_id": subject_id,
                "subject_name": subject_id if name is None else name,
                "type": slot_type if catalog_type is None else catalog_type,
                "sections": sorted({slot["section"] for slot in slots}),
                "first_period": min(slot["period_no"] for slot in slots),
            }

    def attendance_exists(self, params):
        day = parse_date_input(params.get("date"))
        filter_cols = ["subject", "semester", "section"]
        if None in (day, *map(params.get, filter_cols)):
            return [{"marks_exist": None}]
        day_marks = (
            mark
            for mark in self._marks(day.year, day.month)
            if mark["class_date"] == day
        )
        return [
            {"marks_exist": bool(_filter_matching_rows(day_marks, params, filter_cols))}
        ]

    def monthly_attendance(self, params):
        student_ids = {
            student["sbrn"]
            for student in _filter_matching_rows(
                self._rows("students"), params, ["department"]
            )
        }
        marks = (
            mark
            for mark in self._marks(params.get("year"), params.get("month"))
            if mark["sbrn"] in student_ids
        )
        output_cols = (
            "sbrn",
            "subject",
            "semester",
            "section",
            "class_date",
            "attended",
        )
        return [
            {c: mark[c] for c in output_cols}
            for mark in _filter_matching_rows(marks, params, ["subject", "semester"])
        ]
