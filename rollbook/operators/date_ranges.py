"""Build date range predicates from requests so that Parquet scans can skip files."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

# 1900-01-01 and 2200-01-01 as days since the Unix epoch. A range that reaches either is unbounded on that side.
EARLIEST_DAY, LATEST_DAY = -25_567, 84_006
# The optimiser propagates the ranges across joins on the date column, so too many cost more than they save.
MAX_RANGES = 4


def within_requested_dates(
    column: str, requests: DataFrame, start_expr: str, end_expr: str
) -> Column:
    """Return a predicate of literal ranges on ``column`` that covers every requested date.

    ``start_expr`` and ``end_expr`` are SQL expressions over ``requests``, null if a request has no valid date. The
    distinct ranges are collected to the driver; clamping the dates bounds their number. If there are more than
    ``MAX_RANGES``, those separated by the smallest gaps are merged.
    """
    clamped_bounds = [
        f"greatest({EARLIEST_DAY}, least({LATEST_DAY}, unix_date({expr})))"
        for expr in (start_expr, end_expr)
    ]
    ranges = sorted(
        requests.filter(f"{start_expr} <= {end_expr}")
        .selectExpr(*clamped_bounds)
        .distinct()
        .collect()
    )
    if not ranges:
        return lit(False)
    gaps, max_end = [], ranges[0][1]
    for start, end in ranges:
        if start > max_end + 1:
            gaps.append((max_end, start))
        max_end = max(max_end, end)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    starts = [ranges[0][0], *(gap_end for _, gap_end in widest_gaps)]
    ends = [*(gap_start for gap_start, _ in widest_gaps), max_end]
    return reduce(
        or_, (_between(column, start, end) for start, end in zip(starts, ends))
    )


def _between(column: str, start_day: int, end_day: int) -> Column:
    lower_bound = (
        f"{column} >= date_from_unix_date({start_day})"
        if start_day > EARLIEST_DAY
        else "true"
    )
    upper_bound = (
        f"{column} <= date_from_unix_date({end_day})"
        if end_day < LATEST_DAY
        else "true"
    )
    return F.expr(f"{lower_bound} AND {upper_bound}")
