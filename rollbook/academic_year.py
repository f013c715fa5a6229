"""Dates of the reporting academic year, used as report defaults and as arguments to scheduled runs."""

ACADEMIC_YEAR_START = "2023-09-01"
SPRING_TERM_START = "2024-01-01"
ACADEMIC_YEAR_END = "2024-04-30"

# Snapshot time of the stored tables, which is also the start of the request log.
SNAPSHOT_AT = "2024-03-01 00:00:00"
LAST_STORED_DAY = "2024-02-29"
LAST_STORED_MONTH = "2024-02-01"
CURRENT_WEEK = "2024-03-04"

# The cursor returned to desktop clients by the previous scheduled export.
LAST_EXPORT_CURSOR = "2024-02-15 12:00:00"
FORECAST_START = "2024-02-15"
