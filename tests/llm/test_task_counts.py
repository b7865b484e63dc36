"""Test that task counts scale with input size without changing results."""

import pytest

from hazeline.llm import corpus, queries
from hazeline.llm.corpus import estimate_num_partitions, resolve_tokenizer_path
from hazeline.llm.hilbert_shards import assign_shards
from hazeline.llm.line_dedup import dedup_lines
from hazeline.llm.repeated_spans import remove_repeated_spans
from hazeline.llm.token_store import TokenStore
from hazeline.parallel import task_count
from tests.llm.corpora import make_documents_df, sort_rows, generate_text

SHARED_LINE = generate_text(99, 60)
ROWS = [(doc_id, f"{SHARED_LINE}\n{chr(ord('A') + doc_id)}") for doc_id in range(24)]


@pytest.fixture
def docs(spark, tmp_path, monkeypatch):
    """Return a Parquet-backed corpus, with `BYTES_PER_TASK` patched so that it needs eight tasks."""
    make_documents_df(spark, ROWS).write.parquet(str(tmp_path / "docs"))
    total_bytes = sum(
        file.stat().st_size for file in (tmp_path / "docs").glob("*.parquet")
    )
    monkeypatch.setattr(corpus, "BYTES_PER_TASK", total_bytes // 8 + 1)
    return spark.read.parquet(str(tmp_path / "docs"))


def test_partition_count_scales_with_file_size_within_bounds(spark, docs, monkeypatch):
    in_memory_df = make_documents_df(spark, ROWS)
    assert estimate_num_partitions(in_memory_df) == task_count(spark)
    assert (
        estimate_num_partitions(docs)
        == estimate_num_partitions(docs.join(in_memory_df, "doc_id"))
        == 8
    )
    monkeypatch.setattr(corpus, "MAX_TASKS", 5)
    assert estimate_num_partitions(docs) == 5
    monkeypatch.setattr(corpus, "MAX_TASKS", 1)
    assert estimate_num_partitions(docs) == task_count(spark)


def test_assigns_shards_across_partitions(docs):
    sharded_rows = (
        assign_shards(docs, ["doc_id"], 2)
        .selectExpr("doc_id", "shard", "slot", "spark_partition_id()")
        .collect()
    )
    assert sort_rows(row[:3] for row in sharded_rows) == sort_rows(
        (doc_id, *divmod(doc_id, 12)) for doc_id, _ in ROWS
    )
    assert len({row[3] for row in sharded_rows}) == 8


def test_token_offsets_are_contiguous_across_files(spark, docs, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(docs, resolve_tokenizer_path(queries.BYTE_BPE_FILE), end_id=0)
    assert len(list((tmp_path / "tokens").glob("*.orc"))) == 8
    stored_rows = sorted(store.read().collect())
    assert [(row.doc_id, row.start) for row in stored_rows] == [
        (doc_id, doc_id * stored_rows[0].n_tokens) for doc_id, _ in ROWS
    ]


def test_removes_repeated_spans_across_partitions(docs):
    actual = remove_repeated_spans(docs).select("doc_id", "kept").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, text[-1].encode()) for doc_id, text in ROWS
    )


def test_deduplicates_lines_across_partitions(docs):
    actual = dedup_lines(docs, batches=2).select("doc_id", "text").collect()
    assert sort_rows(actual) == sort_rows(
        [ROWS[0], *((doc_id, text[-1]) for doc_id, text in ROWS[1:])]
    )
