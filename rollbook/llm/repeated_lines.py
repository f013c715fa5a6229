"""Remove duplicate runs of lines, found by winnowing over line hashes. Only built-in functions are used.

A window is the shortest run that starts at a line and meets the length threshold, and its fingerprint is its line with
the minimum hash. Every qualifying run contains a window, and equal runs select the same line in it, so each repeat is
guaranteed to share a fingerprint with its first occurrence (Schleimer, Wilkerson and Aiken, "Winnowing").

The positions of a fingerprint are then joined and extended to the left and right. Doing that pairwise would be
quadratic for a common line, so all positions are extended together and grouped by the resulting content: those in the
same group match. A position need not be extended beyond ``min_lines`` lines, since the matches of neighbouring
fingerprints overlap, and together they cover a repeated run of any length exactly.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rollbook.functions.sql import (
    named_exprs,
    let,
    literal,
    unique_column_name,
    with_exprs,
)
from rollbook.llm.frames import DOCUMENT_KEY, WHITE_SPACE, left_join_lookup, workspace
from rollbook.operators.groups import with_group_aggregates
from rollbook.operators.merge import rewrite_affected_rows
from rollbook.operators.sizing import repartition_if_small
from rollbook.sources.scratch import stage

LINE_BREAK = r"'\n'"
TRIM_CHARACTERS = r"' \t\r\u000B\u000C'"


def remove_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    count_column: str = "removed_lines",
) -> DataFrame:
    """Remove from each ``text`` the runs of lines that occur earlier, and count the removed lines in ``count_column``.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. Earlier means in a document with a
    smaller ``doc_id`` or further up in the same one, so the first occurrence of every line is kept. Lines are trimmed
    for comparison. Blank lines neither count nor break a run, and are removed with a run that surrounds them.

    Every row is returned, with its other columns; an existing ``count_column`` is replaced. A text with all its lines
    removed becomes empty, null and empty texts are unchanged, and long texts are not truncated. Null ids sort last.
    Texts that share an id are ordered by hash, and rows with equal id and text are treated as one document and get
    the same result. Empty input returns no rows.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    with workspace(documents.sparkSession) as stage_result:
        removals = stage_result(
            _find_duplicate_runs(documents, _RunThreshold(min_lines, min_words))
        )

    def remove_lines(df: DataFrame) -> DataFrame:
        # A row of removals grows with its document, so their file size is not a safe bound for a broadcast.
        joined, match_column = left_join_lookup(df, key, removals.hint("merge"))
        remaining_lines_expr = f"transform(array_except(sequence(0, size(_lines) - 1), {match_column}.numbers), _number -> _lines[_number])"
        text_expr = let(
            "_lines",
            f"split(text, {LINE_BREAK})",
            f"array_join({remaining_lines_expr}, {LINE_BREAK})",
        )
        count_exprs = {count_column: f"coalesce(array_size({match_column}.numbers), 0)"}
        return with_exprs(
            joined, text=f"IF({match_column} IS NULL, text, {text_expr})", **count_exprs
        ).drop(match_column)

    key = unique_column_name(documents, "document")
    keyed = with_exprs(documents, **{key: DOCUMENT_KEY, count_column: "0"})
    return rewrite_affected_rows(
        keyed, removals.withColumnRenamed("key", key), [key], remove_lines
    ).drop(key)


def drop_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    length_column: str | None = None,
) -> DataFrame:
    """Apply ``remove_repeated_runs``, keeping the input columns and dropping documents that lose all their words.

    Where lines were removed, ``length_column`` is set to the number of remaining characters.
    """
    count_column = unique_column_name(documents, "removed")
    deduplicated = remove_repeated_runs(documents, min_lines, min_words, count_column)
    is_unchanged = col(count_column) == 0
    if length_column:
        length = when(is_unchanged, col(length_column)).otherwise(F.length("text"))
        deduplicated = deduplicated.withColumn(length_column, length)
    return deduplicated.filter(
        is_unchanged | col("text").rlike(f"[^{WHITE_SPACE}]")
    ).drop(count_column)


@dataclass(frozen=True)
class _RunThreshold:
    """The minimum run length in lines or words, with SQL expressions that apply it to arrays of lines."""

    lines: int
    words: int

    @property
    def reach(self) -> int:
        """The maximum lines in an extended match. At least two, so neighbouring matches overlap across blank lines."""
        return max(self.lines, 2)

    def window(self, lines: str, start: str) -> str:
        """Return SQL for the shortest qualifying run from position ``start``, which is null if the text ends first."""
        word_counts = [
            f"get({lines}, {start} + {offset}).words" for offset in range(self.lines)
        ]
        cases = [
            f"WHEN {' + '.join(word_counts[:length])} >= {self.words} THEN {length}"
            for length in range(1, self.lines)
        ]
        cases.append(f"WHEN {start} + {self.lines} <= size({lines}) THEN {self.lines}")
        return f"slice({lines}, {start} + 1, CASE {' '.join(cases)} END)"

    def is_met(self, run: str) -> str:
        word_count = f"aggregate({run}, 0, (total, line) -> total + line.words)"
        return f"size({run}) >= {self.lines} OR {word_count} >= {self.words}"


def _fingerprint_lines(documents: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Return a row per selected line: its hash, its context lines (``around``) and its index in them (``centre``)."""
    trimmed_expr = f"transform(split(text, {LINE_BREAK}), (raw, at) -> struct(at, btrim(raw, {TRIM_CHARACTERS}) AS content))"
    # Matching on a second hash as well makes a collision as unlikely as with a 128-bit hash.
    line_struct_expr = f"""named_struct(
        'number', line.at, 'hash', xxhash64(line.content), 'check', xxhash64(1, line.content),
        'words', size(split(line.content, {literal(f"[{WHITE_SPACE}]+")}, {threshold.words})))"""
    lines_expr = f"transform(filter({trimmed_expr}, line -> line.content != ''), line -> {line_struct_expr})"

    argmin_expr = "start + int(array_position(hashes, array_min(hashes))) - 1"
    hashes_expr = f"{threshold.window('lines', 'start')}.hash"
    minima_expr = (
        f"transform(lines, (line, start) -> {let('hashes', hashes_expr, argmin_expr)})"
    )
    centre_expr = f"least(chosen, {threshold.reach - 1})"
    context_expr = f"""transform(slice(lines, chosen - {centre_expr} + 1, {centre_expr} + {threshold.reach}),
        line -> named_struct('number', line.number, 'check', line.check, 'words', line.words))"""
    positions_expr = f"""transform(array_distinct(array_compact({minima_expr})),
        chosen -> named_struct('fingerprint', lines[chosen].hash, 'centre', {centre_expr}, 'around', {context_expr}))"""
    texts = repartition_if_small(documents.select("doc_id", "text")).selectExpr(
        f"{DOCUMENT_KEY} AS key", "text"
    )
    return texts.selectExpr(
        "key", f"inline({let('lines', lines_expr, positions_expr)})"
    )


def _extend_runs(positions: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Extend each position to the left and right, and return the runs that meet the threshold."""
    extension_exprs = [
        f"IF(centre >= {left} AND centre + {right} < size(around), "
        f"slice(around, centre - {left} + 1, {left + 1 + right}), NULL)"
        for left in range(threshold.reach)
        for right in range(threshold.reach - left)
    ]
    runs_expr = f"filter(array_compact(array({', '.join(extension_exprs)})), run -> {threshold.is_met('run')})"
    extended = positions.selectExpr(
        "key", "fingerprint", f"explode({runs_expr}) AS run"
    )
    location_expr = "named_struct('key', key, 'first_line', run[0].number)"
    return extended.select(
        "fingerprint",
        *named_exprs(
            content="xxhash64(run.check)",
            place=location_expr,
            last_line="element_at(run, -1).number",
        ),
    )


def _find_duplicate_runs(documents: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Return the line ``numbers`` to remove for each document ``key``."""
    positions = stage(_fingerprint_lines(documents, threshold))
    candidates = with_group_aggregates(
        positions, ["fingerprint"], "key", having="positions > 1", positions="count(*)"
    )
    runs = stage(_extend_runs(candidates, threshold))
    aggregates = {"places": "count(*)", "earliest": "min(place)"}
    matches = with_group_aggregates(
        runs, ["fingerprint", "content"], "place", having="places > 1", **aggregates
    )
    line_numbers_expr = (
        "array_distinct(flatten(collect_set(sequence(place.first_line, last_line))))"
    )
    return (
        matches.filter("place > earliest")
        .groupBy("place.key")
        .agg(*named_exprs(numbers=line_numbers_expr))
    )
