"""Test streaming deduplication against a reference that groups by full text, across batches, restarts and hash collisions."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.llm.exact_duplicates import select_canonical_rows, deduplicate_stream
from rollbook.llm.queries import exact_duplicate_documents
from tests.llm.support import (
    CLASHING_COLUMNS,
    make_edge_case_rows,
    run_reference_sql,
    split_words,
)
from tests.support.expected import group_rows
from tests.support.streams import inject_commit_failure
from tests.support.tables import assert_same_rows


@pytest.fixture
def deliver(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()

    def write_batch(rows):
        file_number = len(list(folder.iterdir())) + 1
        columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
        columns |= {
            name: pa.array([row[1] for row in rows], pa.string())
            for name in ("text", *CLASHING_COLUMNS)
        }
        # Name files in descending order so tests can distinguish arrival order from file name order.
        pq.write_table(
            pa.table(columns), folder / f"{9 - file_number}.parquet", row_group_size=4
        )
        os.utime(folder / f"{9 - file_number}.parquet", (file_number, file_number))
        return str(folder)

    return write_batch


def reference_exact_dedup(rows):
    for group in group_rows(rows, lambda row: "".join(split_words(row[1]))).values():
        ranked = sorted(
            group, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
        )
        for rank, row in enumerate(ranked):
            yield {
                "doc_id": row[0],
                "keep_id": ranked[0][0],
                "group_size": len(group),
                "kept": rank == 0,
            }


def get_dedup_decisions(dedup_log):
    return select_canonical_rows(dedup_log).select(
        "doc_id", "keep_id", "group_size", "kept"
    )


def test_state_persists_across_batches_and_restarts(
    spark, monkeypatch, deliver, output
):
    batches = [
        [(5, "a b"), (6, "c")],
        [(2, "ab"), (7, "d"), (8, "c")],
        [(9, " a\tb "), (1, "c")],
        [(3, "é ")],
    ]
    source = deliver(batches[0])
    deduplicate_stream(spark, source, output)
    for batch in batches[1:]:
        deliver(batch)
    for is_committed in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            inject_commit_failure(patch, is_committed)
            deduplicate_stream(spark, source, output, files_per_batch=1)

    dedup_log = deduplicate_stream(spark, source, output)
    assert_same_rows(
        get_dedup_decisions(dedup_log), reference_exact_dedup(sum(batches, []))
    )
    assert dict(dedup_log.filter("is_copy").select("doc_id", "first_id").collect()) == {
        2: 5,
        9: 5,
        8: 6,
        1: 6,
    }
    assert "RocksDB" in (Path(output) / "_checkpoint/offsets/0").read_text()


def test_hash_collisions_do_not_merge_distinct_texts(spark, configure, chance, deliver):
    configure({"spark.rollbook.broadcastKeys.maxRows": 0})
    rows = [(n, "".join(chance.choices("ab ", k=4))) for n in range(120)]
    deliver(rows[:60])
    dedup_log = deduplicate_stream(
        spark, deliver(rows[60:]), files_per_batch=1, digest="length({}) % 2"
    )
    assert not dedup_log.filter("collision IS NOT NULL").isEmpty()
    assert_same_rows(get_dedup_decisions(dedup_log), reference_exact_dedup(rows))


def test_deduplicates_edge_case_rows(spark, deliver):
    rows = make_edge_case_rows() + [
        (1, make_edge_case_rows()[3][1].replace("\n", "")),
        (None, make_edge_case_rows()[6][1]),
    ]
    dedup_log = deduplicate_stream(spark, deliver(rows))
    assert_same_rows(get_dedup_decisions(dedup_log), reference_exact_dedup(rows))
    expected_digests = {
        hashlib.sha256("".join(split_words(row[1])).encode()).digest() for row in rows
    }
    assert {bytes(row.digest) for row in dedup_log.collect()} == expected_digests


def test_handles_empty_input(spark, deliver):
    assert get_dedup_decisions(deduplicate_stream(spark, deliver([]))).isEmpty()


def test_query_matches_reference_sql(spark, sample_database):
    actual = exact_duplicate_documents(spark, sample_database)
    assert actual.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert_same_rows(
        actual, run_reference_sql("exact_duplicate_documents", sample_database)
    )
