import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, inject_failure_at_call, write_rows
from tillcast.llm import frames
from tillcast.llm.exact_dedup import (
    ExactDeduplicator,
    drop_duplicates,
    find_duplicate_groups,
    read_table_stream,
)
from tillcast.sources.batch_table import BatchTable

SCHEMA = "doc_id bigint, text string"
LONG_TEXT = "x" * 2_000_000

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *enumerate(
        ["ONE", "one ", "é", "É", f"{LONG_TEXT}a", f"{LONG_TEXT}A", f"{LONG_TEXT}b"],
        start=10,
    ),
    *[(None, "one"), (None, "nameless"), (None, "Nameless"), (3, "other")],
    *[(20, "again")] * 300,
]


def assert_duplicate_groups(result_df, rows) -> None:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = []
    for doc_ids in groups.values():
        doc_ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        expected += [
            (doc_id, doc_ids[0], len(doc_ids), not rank)
            for rank, doc_id in enumerate(doc_ids)
        ]
    assert_rows_equal(
        result_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_groups_edge_case_rows_with_special_characters_in_filename(spark, tmp_path):
    result_df = find_duplicate_groups(
        spark, write_rows(tmp_path / "a b%20é+.parquet", EDGE_CASE_ROWS, SCHEMA)
    )
    assert_duplicate_groups(result_df, EDGE_CASE_ROWS)
    assert (
        result_df.filter("doc_id = 10").first().digest
        == hashlib.sha256(b"one").hexdigest()
    )


def length_as_digest(text):
    return length(text).cast("string")


def test_digest_collisions_do_not_merge_distinct_texts_across_batches_and_restarts(
    spark, tmp_path, monkeypatch
):
    batches = [
        [(5, "aa"), (6, "bb"), (7, "c")],
        [(1, "BB"), (9, "AA")],
        [(2, "dd"), (8, "bb")],
    ]
    input_dir = tmp_path / "inbox"

    def run_job():
        job = ExactDeduplicator(spark, str(tmp_path / "job"), digest=length_as_digest)
        return job.run(read_table_stream(spark, str(input_dir), files_per_batch=1))

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    write_rows(input_dir / "0.parquet", batches[0], SCHEMA)
    write_rows(input_dir / "[1].parquet", batches[1], SCHEMA)
    inject_failure_at_call(monkeypatch, BatchTable, "append", number=2)
    with pytest.raises(StreamingQueryException):
        run_job()
    assert_duplicate_groups(run_job(), batches[0] + batches[1])
    write_rows(input_dir / "2.parquet", batches[2], SCHEMA)
    assert_duplicate_groups(run_job(), sum(batches, []))


def test_rocksdb_state_has_one_row_per_digest_and_input_is_read_once(spark, tmp_path):
    write_rows(
        tmp_path / "in" / "0.parquet",
        [(doc_id, str(doc_id % 3)) for doc_id in range(900)],
        SCHEMA,
    )
    job = ExactDeduplicator(spark, str(tmp_path / "job"))
    query = job.start(read_table_stream(spark, str(tmp_path / "in")))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 3 and "rocksdbSstFileSize" in state.customMetrics
    assert query.lastProgress.numInputRows == 900


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns():
    deduped_df = drop_duplicates(
        with_conflicting_columns(create_documents_df(EDGE_CASE_ROWS), "_metadata")
    )
    assert_conflicting_columns_preserved(deduped_df)
    expected_ids = [1, 2, 3, 4, 5, 6, 10, 11, 12, 13, 15, 16, 20, None]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected_ids)
    assert deduped_df.filter("doc_id = 3").first().text == "other"


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "b")]])
def test_input_without_duplicates_is_unchanged(rows):
    assert_rows_equal(drop_duplicates(create_documents_df(rows)), rows)
