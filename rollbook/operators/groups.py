"""Add group-level aggregates to every row, using a salted join to handle skewed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.sql import named_exprs, with_exprs

# The salts used by a group are tracked as a bitmask in a single 64-bit long.
NUM_SALTS = 64


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    having: str = "true",
    **aggregates: str,
) -> DataFrame:
    """Add SQL aggregates over each row's group, keeping only the groups that satisfy ``having``.

    A window function would send a whole group to one task. Instead, this aggregates partially before the shuffle and
    salts the join back with the hash of ``salt_expr``. Aggregates are replicated only for the salts their group uses,
    so small groups add no overhead, and AQE can split a skewed salt further. ``rows`` is read twice. Rows with a
    null key are dropped, so wrap nullable keys in a struct.
    """
    salted = with_exprs(rows, _salt=f"pmod(hash({salt_expr}), {NUM_SALTS})")
    aggregated = (
        salted.groupBy(*keys)
        .agg(*named_exprs(_salts="bit_or(shiftleft(1L, _salt))", **aggregates))
        .filter(having)
    )
    used_salts = f"explode(filter(sequence(0, {NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1))"
    return salted.join(
        with_exprs(aggregated, _salt=used_salts).drop("_salts"), [*keys, "_salt"]
    ).drop("_salt")
