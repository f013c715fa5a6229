"""Range join between points and the integer intervals that contain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.sql import with_exprs


def interval_join(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], origin: int = 0
) -> DataFrame:
    """Join each ``point`` to the intervals with the same keys where ``first <= point <= last``.

    Joining on the keys alone would compare every point with every interval, and exploding intervals would blow up on
    a single very long one. Instead, each interval is assigned to the one or two bins it overlaps in a grid whose bin
    size is its length rounded up to a power of two. Each point probes one bin per grid used by its key. All grids are
    aligned to ``origin``, so an interval that starts there needs only one bin.
    """

    def bin_expr(column: str) -> str:
        return f"shiftright(bigint({column}) - ({origin}L), _grid)"

    with_grid = with_exprs(
        intervals, _grid="IF(last = first, 0, length(bin(bigint(last) - first)))"
    )
    binned_intervals = with_exprs(
        with_grid, _cell=f"explode(sequence({bin_expr('first')}, {bin_expr('last')}))"
    )
    probes = points.join(with_grid.select(*keys, "_grid").distinct(), list(keys))
    candidates = with_exprs(probes, _cell=bin_expr("point")).join(
        binned_intervals, [*keys, "_grid", "_cell"]
    )
    return candidates.filter("point BETWEEN first AND last").drop("_grid", "_cell")
