"""Test winnowing-based line deduplication against a reference that extends every pair of matching lines."""

from itertools import combinations

import pytest

from rollbook.llm.queries import texts_without_repeated_runs
from rollbook.llm.repeated_lines import (
    _fingerprint_lines,
    _RunThreshold,
    drop_repeated_runs,
    remove_repeated_runs,
)
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
    run_reference_sql,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_rows


def brute_force_line_dedup(rows, min_lines, min_words):
    nonblank = [
        [(n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()]
        for _, text in rows
    ]
    removed_by_doc = [set() for _ in rows]
    positions = [
        (doc_index, i)
        for doc_index, lines in enumerate(nonblank)
        for i in range(len(lines))
    ]
    for (earlier_doc, i), (later_doc, j) in combinations(positions, 2):
        run = []
        for (_, original), (line_no, line) in zip(
            nonblank[earlier_doc][i:], nonblank[later_doc][j:]
        ):
            if original != line:
                break
            run.append((line_no, len(split_words(line))))
        if len(run) >= min_lines or sum(num_words for _, num_words in run) >= min_words:
            removed_by_doc[later_doc].update(range(run[0][0], run[-1][0] + 1))
    for (doc_id, text), removed in zip(rows, removed_by_doc):
        retained_lines = [
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in removed
        ]
        yield {
            "doc_id": doc_id,
            "text": "\n".join(retained_lines),
            "removed_lines": len(removed),
        }


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 12), (5, 1000)])
def test_removes_repeated_runs_and_keeps_first_occurrence(
    spark, chance, min_lines, min_words
):
    lines = [generate_text(chance, chance.choice([1, 2, 5, 13])) for _ in range(60)] + [
        "",
        " ",
        "menu",
        "menu",
        " menu\r",
    ] * 4
    passages = [chance.choices(lines, k=chance.randrange(1, 9)) for _ in range(25)] + [
        ["echo"] * 7
    ]
    rows = [
        (n, "\n".join(sum(chance.choices(passages, k=chance.randrange(4)), [])))
        for n in range(60)
    ]
    deduped_df = remove_repeated_runs(documents(spark, rows), min_lines, min_words)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        brute_force_line_dedup(rows, min_lines, min_words),
    )


def test_winnowing_has_expected_fingerprint_density(spark, chance):
    text = "\n".join(generate_text(chance, 3) for _ in range(3000))
    num_fingerprints = _fingerprint_lines(
        documents(spark, [(1, text)]), _RunThreshold(lines=9, words=1000)
    ).count()
    assert num_fingerprints == pytest.approx(3000 * 2 / (9 + 1), rel=0.1)


def test_edge_case_rows_in_large_table(spark, as_if_large):
    long_text = make_edge_case_rows()[3][1]
    repeated_text = make_edge_case_rows()[6][1]
    input_df = documents(
        spark,
        make_edge_case_rows()
        + [
            (None, repeated_text),
            (9100, f"new\n{long_text}"),
            (9100, f"new\n{long_text}"),
        ],
    )
    rows = collect_rows(
        remove_repeated_runs(input_df.selectExpr("*", "'old' AS removed_lines"))
    )
    assert preserves_clashing_columns(rows)
    expected = [(*row[:2], 0) for row in make_edge_case_rows()] + [
        (None, "", 1),
        (9100, "new", 1500),
        (9100, "new", 1500),
    ]
    actual = [(row["doc_id"], row["text"], row["removed_lines"]) for row in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    deduped = collect_rows(
        drop_repeated_runs(
            input_df.selectExpr("*", "-1L AS n_chars"), length_column="n_chars"
        )
    )
    assert list(deduped[0]) == [
        *input_df.columns,
        "n_chars",
    ] and preserves_clashing_columns(deduped)
    assert sorted(row["n_chars"] for row in deduped) == [-1] * len(
        make_edge_case_rows()
    ) + [3, 3]


def test_empty_input(spark):
    assert remove_repeated_runs(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_database):
    expected = run_reference_sql("texts_without_repeated_runs", sample_database)
    assert any(row["removed_lines"] for row in expected)
    assert_same_rows(texts_without_repeated_runs(spark, sample_database), expected)
