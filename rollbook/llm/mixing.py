"""Mix sources according to target weights using capped water-filling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, try_divide, when

from rollbook.functions.sql import named_exprs, literal, unique_column_name, with_exprs
from rollbook.llm.frames import WHITE_SPACE, left_join_lookup, workspace
from rollbook.operators.ordering import with_row_number
from rollbook.operators.sizing import broadcast_if_small
from rollbook.sources.scratch import stage

WORD_COUNT = f"bigint(coalesce(regexp_count(text, {literal(f'[^{WHITE_SPACE}]+')}), 0))"
# Wrapping the source in a struct makes the join key null-safe.
SOURCE_KEY = "named_struct('source', source)"
# Sampling hashes (the ``draw`` column) have 63 bits. The top 8 give the coarse bin and the top 16 the fine bin.
BIN_SHIFTS = (55, 47)


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``documents`` (``doc_id``, ``text``, ``source``) appears in the mixture.

    The budget is ``budget_share`` times the corpus word count, allocated to sources in proportion to ``weights``
    (``source``, ``weight``). Sources are capped at ``max_epochs``, and the excess is redistributed by weight until none
    exceeds the cap. Each document gets one copy per full epoch of its source. For the fractional epoch, documents get
    one extra copy in seeded random order until the source is as close to its target as that order allows, which is
    within half a document.

    Adds ``size`` (in words), ``source_size``, ``target`` (per source, in words) and ``copies``, replacing any input
    columns with those names. The result is independent of partitioning. Null and empty texts have size 0, and long
    texts are not truncated. A null source is treated as its own source. Sources with no words or no positive weight get
    no budget, and duplicate weight entries are summed. Rows with the same id (including null) and text are all counted,
    but are sampled together as one document. Empty input produces no rows.
    """
    joined_df, allocation_col = left_join_lookup(
        documents,
        SOURCE_KEY,
        _allocate_source_budgets(documents, weights, budget_share, max_epochs, seed),
    )
    source_exprs = {
        name: f"{allocation_col}.{name}" for name in ("source_size", "target")
    }
    return with_exprs(
        joined_df,
        size=WORD_COUNT,
        **source_exprs,
        copies=_copy_count_expr(allocation_col, seed),
    ).drop(allocation_col)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``documents`` according to its copy count in ``plan_mixture``, preserving the input schema."""
    joined_df, allocation_col = left_join_lookup(
        documents,
        SOURCE_KEY,
        _allocate_source_budgets(documents, weights, budget_share, max_epochs, seed),
    )
    copy_col = unique_column_name(joined_df, "copy")
    return joined_df.withColumn(
        copy_col,
        expr(f"explode(array_repeat(0, {_copy_count_expr(allocation_col, seed)}))"),
    ).drop(allocation_col, copy_col)


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in ``documents``, in code point order, nulls last."""
    sources = with_exprs(
        stage(documents.select("source").distinct()), unnamed="source IS NULL"
    )
    weight = lit([float(weight) for weight in cycle])[
        ((col("position") - 1) % len(cycle)).cast("int")
    ]
    return with_row_number(sources, "position", [], ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column computed from ``source_size`` and ``weight``. Scans ``sources`` once per iteration.

    The water level is the number of words per unit of weight. Each iteration clamps the sources that have reached their
    cap and redistributes the remaining budget among the others, so the level never decreases. If every source is
    capped, the mixture stays under budget.
    """
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (col("weight") > 0) & (cap <= col("weight") * level)
        remaining_budget = F.sum("source_size") * float(budget_share) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = next_level


def _sample_hash_expr(seed: int) -> str:
    return f"shiftrightunsigned(xxhash64({seed}L, doc_id, text), 1)"


def _copy_count_expr(allocation_col: str, seed: int) -> str:
    return f"{allocation_col}.epochs + IF({_sample_hash_expr(seed)} <= {allocation_col}.last_draw, 1, 0)"


def _allocate_source_budgets(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Compute each source's size, target, full epochs and inclusive sampling hash cutoff for an extra copy."""
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be positive"
        )
    with workspace(documents.sparkSession) as stage_result:
        doc_sizes = stage(
            documents.select(
                *named_exprs(
                    key=SOURCE_KEY, draw=_sample_hash_expr(seed), size=WORD_COUNT
                )
            )
        )
        valid_weights = weights.select(
            *named_exprs(key=SOURCE_KEY, weight="double(weight)")
        ).filter("nanvl(weight, 0) > 0")
        aggregates = named_exprs(
            source_size="sum(size)", weight="coalesce(sum(weight), 0)"
        )
        sources = (
            doc_sizes.unionByName(valid_weights, allowMissingColumns=True)
            .groupBy("key")
            .agg(*aggregates)
        )
        targets = water_fill(
            stage(sources.filter("source_size IS NOT NULL")), budget_share, max_epochs
        )
        allocations = with_exprs(
            targets, epochs="int(coalesce(floor(try_divide(target, source_size)), 0))"
        )
        quotas = allocations.selectExpr(
            "key", "target - epochs * source_size AS quota"
        ).filter("quota > 0")
        return broadcast_if_small(
            stage_result(
                allocations.join(
                    _find_sampling_cutoffs(doc_sizes, quotas), "key", "left"
                )
            )
        )


def _find_sampling_cutoffs(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find, for each source, the sampling hash at which the cumulative word count is closest to its ``quota``.

    To avoid sorting an entire source, word counts are summed per hash bin. The bin in which the quota is reached is
    subdivided the same way, and only the documents in the resulting fine bin are examined individually.
    """
    candidates = doc_sizes.join(broadcast_if_small(quotas), "key")
    for shift in BIN_SHIFTS:
        bin_expr = f"shiftright(draw, {shift})"
        bins = candidates.groupBy("key", "quota", *named_exprs(bin=bin_expr)).agg(
            F.sum("size").alias("words")
        )
        remaining_quotas = with_exprs(
            bins,
            quota="quota - (sum(words) OVER (PARTITION BY key ORDER BY bin) - words)",
        )
        cutoff_bins = stage(
            remaining_quotas.filter("quota > 0 AND quota <= words").drop("words")
        )
        candidates = with_exprs(doc_sizes, bin=bin_expr).join(
            broadcast_if_small(cutoff_bins), ["key", "bin"]
        )
    sizes_by_hash = candidates.groupBy("key", "quota", "draw").agg(
        F.sum("size").alias("size")
    )
    flagged_df = with_exprs(
        sizes_by_hash,
        taken="sum(size) OVER (PARTITION BY key ORDER BY draw) - size / 2 < quota",
    )
    return flagged_df.groupBy("key").agg(
        *named_exprs(last_draw="coalesce(max(IF(taken, draw, NULL)), min(draw) - 1)")
    )
