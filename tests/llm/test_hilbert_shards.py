import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import array, shiftright

from hazeline.llm import queries
from hazeline.llm.hilbert_shards import ShardStore, assign_shards, hilbert_index
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_rows,
    get_executed_plan,
    read_document_rows,
    with_conflicting_columns,
)


def assert_balanced_contiguous_shards(rows, num_shards):
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in sorted_rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row.slot for row in sorted_rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(sorted_rows)
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    coords = [shiftright("id", bits * axis) % (1 << bits) for axis in range(dimensions)]
    curve = sorted(
        spark.range(1 << bits * dimensions)
        .select(hilbert_index(coords, bits), array(*coords))
        .collect()
    )
    assert [index for index, _ in curve] == list(range(len(curve)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1], curr[1], strict=True)) == 1
        for prev, curr in pairwise(curve)
    )


def test_query_assigns_all_documents_to_balanced_shards(spark, small_archive):
    rows = queries.document_shards(spark, small_archive).collect()
    assert_balanced_contiguous_shards(rows, 8)
    texts = {
        doc_id: text.encode() for doc_id, text in read_document_rows(small_archive)
    }
    actual = [
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (i, len(text) + 1, zlib.crc32(text), "rows", None) for i, text in texts.items()
    )


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid = [(40 * x + y, x, f"site {y:02}") for x, y in product(range(40), repeat=2)]
    store = ShardStore(spark, str(tmp_path / "two words"))
    store.write(
        spark.createDataFrame(grid, "doc_id long, size int, source string").coalesce(2),
        ["size", "source"],
        32,
    )
    total_files = len(store.read().inputFiles())
    for bounds in ({"size": (2, 5)}, {"source": ("site 32", "site 35")}):
        filtered_df = store.read_box(bounds)
        assert filtered_df.count() == 160
        assert len(filtered_df.inputFiles()) < total_files / 2
    assert store.read_box({"size": (99, 100)}).count() == 0


def test_shards_edge_case_rows_without_python_udfs(spark):
    rows = [
        (*row, "hot" if i % 3 else None, None)
        for i, row in enumerate(make_edge_case_rows() * 2)
    ]
    schema = "doc_id long, text string, source string, shard string"
    docs = with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))
    sharded_df = assign_shards(docs, ["source", "key", "shard"], 3)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    assert "Python" not in get_executed_plan(sharded_df)
    sharded_rows = sharded_df.collect()
    assert_balanced_contiguous_shards(sharded_rows, 3)
    assert sort_rows(row[:3] for row in sharded_rows) == sort_rows(
        row[:3] for row in rows
    )
    assert {(row["range"], row["position"]) for row in sharded_rows} == {
        ("range", "position")
    }


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    store = ShardStore(spark, str(tmp_path))
    store.write(
        spark.range(count).selectExpr("id AS doc_id", "id AS size"), ["size"], 8
    )
    assert store.read().count() == count
    assert_balanced_contiguous_shards(store.read().collect(), 8)
