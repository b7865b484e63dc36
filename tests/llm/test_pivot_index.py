import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from hazeline.llm import queries
from hazeline.llm.pivot_index import PivotIndex, quantize
from tests.llm.corpora import sort_rows, with_conflicting_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


def brute_force_knn(rows, query_rows, k):
    neighbours = []
    for query_id, query in query_rows:
        scores = (
            (-sum(a * b for a, b in zip(query, vector, strict=False)), i)
            for i, vector in rows
            if i != query_id
        )
        neighbours += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(neighbours)


def test_query_matches_reference_sql(spark, medium_archive):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{medium_archive}/embeddings.parquet'"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    result = queries.nearest_vectors(spark, medium_archive)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_search_handles_ties_varying_norms_and_skew_across_shells(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-3, 4, (600, 4)) * rng.integers(1, 6, (600, 1))
    points[::3] = (9, 9, -9, 0)
    rows = list(enumerate(points.tolist()))
    index = PivotIndex(
        make_vectors_df(spark, rows), pivots=7, shell_rows=40, annulus_rows=6
    )
    assert sort_rows(
        index.search(make_vectors_df(spark, rows[::7]), 9).collect()
    ) == brute_force_knn(rows, rows[::7], 9)


def test_search_prunes_distant_clusters(spark, monkeypatch):
    rng = np.random.default_rng(2)
    points = np.repeat(1000 * np.eye(10, dtype=int), 50, axis=0) + rng.integers(
        -9, 10, (500, 10)
    )
    rows = list(enumerate(points.tolist()))
    index = PivotIndex(make_vectors_df(spark, rows), pivots=30, shell_rows=64)
    probe_counts = []
    original_matches = index._matches
    monkeypatch.setattr(
        index,
        "_matches",
        lambda probes, k: probe_counts.append(probes.count())
        or original_matches(probes, k),
    )
    assert sort_rows(
        index.search(make_vectors_df(spark, rows[::10]), 3).collect()
    ) == brute_force_knn(rows, rows[::10], 3)
    assert sum(probe_counts) < 50 * 30 / 3


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, -0.51]),
        (2, [0.5]),
        (3, []),
        (4, [0.25, 0.25]),
        (4, [0.25, 0.25]),
        (5, [2.0**50, 1 / 64]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(
            valid_rows + invalid_rows, "vec_id long, embedding array<float>"
        ).coalesce(2)
    )
    vectors_df = embeddings_df.withColumn("vector", quantize(col("embedding"), 64))
    rows = [(i, [math.floor(64 * x) for x in vector]) for i, vector in valid_rows]
    assert sort_rows(
        PivotIndex(vectors_df).search(vectors_df, 20).collect()
    ) == brute_force_knn(rows, dict(rows).items(), 20)


def test_empty_index_and_invalid_k(spark):
    index = PivotIndex(make_vectors_df(spark, []))
    assert index.search(make_vectors_df(spark, [(1, [1, 2])]), 5).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        index.search(make_vectors_df(spark, []), 0)
