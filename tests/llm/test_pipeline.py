"""Test each pipeline stage's output and its handling of edge-case input."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from rollbook.llm.queries import read_table
from rollbook.sources.scratch import stage
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    split_words,
)
from tests.support.tables import collect_rows


def test_stages_end_to_end(spark, sample_database):
    docs_df = input_df = read_table(spark, sample_database, "documents")
    original_conf, results = spark.conf.getAll, []
    for _, apply in STAGES[:-1]:
        docs_df = stage(apply(spark, docs_df, sample_database))
        assert docs_df.dtypes == input_df.dtypes
        results.append(docs_df.collect())
    filtered, line_deduped, doc_deduped, mixed = results
    assert spark.conf.getAll == original_conf

    labels = dict(
        read_table(spark, sample_database, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    retained_counts = Counter(labels.get(row.doc_id) for row in filtered)
    label_counts = Counter(labels.values())
    assert (
        retained_counts[1] >= 0.99 * label_counts[1]
        and retained_counts[0] <= 0.1 * label_counts[0]
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sum(row.n_chars for row in line_deduped) < sum(
        row.n_chars for row in filtered
    )
    assert set(doc_deduped) < set(line_deduped) and len(
        {row.text for row in doc_deduped}
    ) == len(doc_deduped)
    assert set(mixed) < set(doc_deduped) and 1 < max(Counter(mixed).values()) <= 3
    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in (doc_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.05)

    packed = run(spark, sample_database).filter("start = 0").select("doc_id").collect()
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("apply", dict(STAGES).values(), ids=dict(STAGES))
def test_edge_case_and_empty_input(spark, sample_database, apply):
    edge_case_df, empty_df = (
        documents(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars")
        for rows in (make_edge_case_rows(), [])
    )
    rows = collect_rows(apply(spark, edge_case_df, sample_database))
    assert rows and apply(spark, empty_df, sample_database).collect() == []
    if apply is not STAGES[-1][1]:
        assert list(rows[0]) == edge_case_df.columns and preserves_clashing_columns(
            rows
        )
