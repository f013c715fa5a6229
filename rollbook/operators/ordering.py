"""Skew-tolerant running aggregates over ordered groups.

A window function sends a whole group to one task, which fails on heavily skewed data. This module detects skewed
groups by sampling and range-partitions each into slices of consecutive rows. The window runs per slice, and the
other slices' contribution is joined from a table with one row per slice. Without skew, a plain window is used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rollbook.functions.sql import named_exprs, let, literal, struct_of, with_exprs
from rollbook.operators.sizing import fits_one_task, limit
from rollbook.sources.scratch import stage

SAMPLES_PER_SLICE = 20
SLICES_PER_SHUFFLE_PARTITION = 2
MAX_SLICES = 20_000
UNSLICED = -1
MICROSECOND_TIMESTAMP_OPTIONS = (
    "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)

# SQL templates that merge a slice's partial aggregate with that of the other slices. All of them ignore nulls.
COMBINE_TEMPLATES = {
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
    "sum": "coalesce({0} + {1}, {0}, {1})",
}


class RunningAggregate(NamedTuple):
    """A running ``max``, ``min`` or ``sum`` of a SQL expression."""

    function: str
    value: str


def _window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], direction: str
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    return (
        partition_clause
        + "ORDER BY "
        + ", ".join(f"{column} {direction}" for column in order_by)
    )


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``cuts`` is a SQL expression for the sorted array of slice boundaries in skewed groups, and ``cut_keys`` holds
    those groups' key hashes. The boundaries only affect how work is distributed, never the result.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: str = ""
    cut_count: int = 0
    cut_keys: tuple[int, ...] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ordering":
        """Sample ``rows`` to find slice boundaries for groups too large for one task. It should be cheap to reread."""
        ordering = cls(tuple(keys), tuple(order_by))
        if fits_one_task(rows):
            return ordering
        spark, row_count = rows.sparkSession, rows.count()
        num_slices = min(
            MAX_SLICES,
            SLICES_PER_SHUFFLE_PARTITION
            * int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        rows_per_slice = max(limit(spark, "slice.minRows"), row_count // num_slices)
        if row_count <= rows_per_slice:
            return ordering
        # Sampling a few rows per slice bounds the sample size and boundary count regardless of input size.
        step = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample = rows.selectExpr(f"{ordering._point} AS point").sample(
            step / rows_per_slice, seed=1
        )
        numbered = with_exprs(
            sample,
            number="row_number() OVER (PARTITION BY point.key ORDER BY point.at)",
        )
        boundaries = numbered.filter(f"number % {step} = 0")
        agg_exprs = [
            f"to_json(collect_list(point), {MICROSECOND_TIMESTAMP_OPTIONS})",
            "count(*)",
            "collect_set(hash(point.key))",
        ]
        boundaries_json, num_boundaries, key_hashes = boundaries.selectExpr(
            *agg_exprs
        ).first()
        boundaries_expr = f"from_json({literal(boundaries_json)}, 'array<{sample.dtypes[0][1]}>', {MICROSECOND_TIMESTAMP_OPTIONS})"
        return replace(
            ordering,
            cuts=f"sort_array({boundaries_expr})",
            cut_count=num_boundaries,
            cut_keys=tuple(key_hashes),
        )

    def before(self, rows: DataFrame, /, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the preceding rows in each row's group, or null if there are none."""
        return self._scan(rows, aggregates, "ASC")

    def after(self, rows: DataFrame, /, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the following rows in each row's group, or null if there are none."""
        return self._scan(rows, aggregates, "DESC")

    def latest(self, value_expr: str, condition: str) -> RunningAggregate:
        """Return an aggregate for the last row matching ``condition``, as a struct with ``value_expr`` in ``value``."""
        return RunningAggregate(
            "max",
            f"IF({condition}, struct({', '.join(self.order)}, {value_expr} AS value), NULL)",
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Assign slices and stage ``rows`` if needed, so that chained scans compute it once and share one shuffle."""
        return (
            stage(self._with_slice(rows))
            if self.cut_count and "_slice" not in rows.columns
            else rows
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        # Binary search counts the boundaries up to each row. Its group is sliced if an adjacent boundary has its key.
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(self.cut_count.bit_length()))
        )
        advance_expr = (
            f"IF(get({self.cuts}, passed + step - 1) <= _point, passed + step, passed)"
        )
        slice_id_expr = f"""CASE WHEN get({self.cuts}, passed - 1).key = _point.key THEN 2 * passed
                          WHEN get({self.cuts}, passed).key = _point.key THEN 2 * passed + 1 ELSE {UNSLICED} END"""
        search_expr = f"aggregate(array({steps}), 0, (passed, step) -> {advance_expr}, passed -> {slice_id_expr})"
        may_be_sliced = (
            f"hash({self._point}.key) IN ({', '.join(map(str, self.cut_keys))})"
        )
        return with_exprs(
            rows,
            _slice=f"IF({may_be_sliced}, {let('_point', self._point, search_expr)}, {UNSLICED})",
        )

    @property
    def _point(self) -> str:
        return f"named_struct('key', {struct_of(self.keys or ['0'])}, 'at', {struct_of(self.order)})"

    def _scan(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        direction: str,
    ) -> DataFrame:
        def window_exprs(
            exprs: Mapping[str, str],
            partition_by: Sequence[str],
            order_by: Sequence[str],
        ) -> dict[str, str]:
            window = f"({_window_spec(partition_by, order_by, direction)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            return {name: f"{expr} OVER {window}" for name, expr in exprs.items()}

        agg_exprs = {
            name: f"{function}({value})"
            for name, (function, value) in aggregates.items()
        }
        if not self.cut_count:
            return with_exprs(rows, **window_exprs(agg_exprs, self.keys, self.order))

        sliced = rows if "_slice" in rows.columns else self._with_slice(rows)
        slice_totals = (
            sliced.filter(f"_slice != {UNSLICED}")
            .groupBy(*self.keys, "_slice")
            .agg(*named_exprs(**agg_exprs))
        )
        prefix_exprs = {
            f"_outer_{name}": f"{function}({name})"
            for name, (function, _) in aggregates.items()
        }
        # At most two rows per boundary, so this is safe to broadcast. Staging stops chained scans doubling the plan.
        prefix_totals = stage(
            slice_totals.select(
                "_slice",
                *named_exprs(**window_exprs(prefix_exprs, self.keys, ["_slice"])),
            )
        )
        within_slice = with_exprs(
            sliced, **window_exprs(agg_exprs, [*self.keys, "_slice"], self.order)
        )
        joined = within_slice.join(broadcast(prefix_totals), "_slice", "left")
        combined_exprs = {
            name: COMBINE_TEMPLATES[function].format(name, f"_outer_{name}")
            for name, (function, _) in aggregates.items()
        }
        result = with_exprs(joined, **combined_exprs).drop(*prefix_exprs)
        return result if sliced is rows else result.drop("_slice")


def with_row_number(
    rows: DataFrame, output_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must have no ties, and ``rows`` is read more than once."""
    counted = Ordering.of(rows, keys, order_by).before(
        rows, **{output_col: RunningAggregate("sum", "1")}
    )
    return with_exprs(counted, **{output_col: f"1 + coalesce({output_col}, 0)"})


def with_rank(
    rows: DataFrame,
    output_col: str,
    keys: Sequence[str],
    value_col: str,
    highest_first: bool = False,
) -> DataFrame:
    """Add each row's rank within its group, with SQL ``rank()`` semantics. ``rows`` is read more than once.

    Tied values cannot be split across slices, so with skewed groups the rank comes from a running sum of the row
    counts per value.
    """
    ordering = Ordering.of(rows, keys, [value_col])
    if not ordering.cut_count:
        window = _window_spec(keys, [value_col], "DESC" if highest_first else "ASC")
        return with_exprs(
            rows, **{output_col: f"CAST(rank() OVER ({window}) AS bigint)"}
        )
    scan = ordering.after if highest_first else ordering.before
    cumulative_counts = scan(
        rows.groupBy(*keys, value_col).count(), better=RunningAggregate("sum", "count")
    )
    join_key = struct_of([*keys, value_col])
    ranks = cumulative_counts.selectExpr(
        f"{join_key} AS _tie", f"1 + coalesce(better, 0) AS {output_col}"
    )
    return with_exprs(rows, _tie=join_key).join(ranks, "_tie").drop("_tie")


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    aggregates: Mapping[str, RunningAggregate],
    forward: bool = False,
) -> DataFrame:
    """Add aggregates over the same key's events at or before each probe's time, or at or after it if ``forward``.

    Probes and events are unioned and sorted together, which avoids a range join.
    """
    value_exprs = {f"_event_{name}": value for name, (_, value) in aggregates.items()}
    # The hash breaks ties, so that many probes with the same time can be split across slices.
    probe_rows = with_exprs(
        probes, _time=probe_time, _side="-1" if forward else "1", _spread="xxhash64(*)"
    )
    event_rows = events.select(
        *keys, *named_exprs(_time=event_time, _side="0", **value_exprs)
    )
    timeline = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    ordering = Ordering.of(timeline, keys, ["_time", "_side", "_spread"])
    scan = ordering.after if forward else ordering.before
    aggregated = scan(
        timeline,
        **{
            name: RunningAggregate(function, f"_event_{name}")
            for name, (function, _) in aggregates.items()
        },
    )
    return aggregated.filter("_side != 0").drop(
        "_time", "_side", "_spread", *value_exprs
    )
