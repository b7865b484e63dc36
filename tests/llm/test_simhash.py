import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, shiftleft

from hazeline.llm import queries
from hazeline.llm.gray_index import gray_rank, search_block, find_spanning_edges
from hazeline.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_classes,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while (
        (min_adjacent_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_adjacent_labels)
    return labels.tolist()


def generate_clustered_fingerprints(count):
    """Generate chains and clusters of fingerprints, with many pairs near the Hamming distance threshold of 3."""
    rng = np.random.default_rng(0)
    fingerprints = [
        0,
        2**64 - 1,
        *rng.integers(2**64, size=count // 10, dtype=np.uint64).tolist(),
    ]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 6), replace=False)
        )
        fingerprints.append(fingerprints[rng.integers(len(fingerprints))] ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize(
    "text",
    [
        "",
        "One",
        "ÄB\x0bcD",
        "a\xa0b c\x1cd e",
        "a b c d",
        "a b " * 40_000,
        generate_text(1, 99, "de"),
    ],
    ids=len,
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) % 2**64 == compute_reference_simhash(text)


def test_gray_order_changes_one_bit_at_a_time(spark):
    codes_df = spark.range(256).select(shiftleft("id", 56).alias("code"))
    sorted_codes = (
        np.array(codes_df.orderBy(gray_rank(col("code"))).collect())
        .ravel()
        .view(np.uint64)
    )
    assert sorted_codes[0] == 0
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("size", [1, 5, 1500])
def test_search_block_matches_brute_force(size):
    probes = generate_clustered_fingerprints(20_000)
    diff_bits = probes[:, None] ^ probes[:size]
    expected = np.argwhere(
        (np.bitwise_count(diff_bits) <= 3)
        & (np.bitwise_count(diff_bits >> np.uint64(32)) <= 1)
    )
    actual = np.concatenate(
        [np.column_stack(pairs) for pairs in search_block(probes, probes[:size], 3)]
    )
    assert sorted(actual.tolist()) == expected.tolist()


@pytest.mark.parametrize(("distance", "block"), [(3, 4), (4, 100)])
def test_spanning_edges_preserve_connected_components_across_blocks(
    spark, distance, block
):
    fingerprints = generate_clustered_fingerprints(1200)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints.view(np.int64).tolist()], "fingerprint long"
    )
    edges = np.array(
        find_spanning_edges(
            fingerprints_df.coalesce(2), len(fingerprints), distance, block
        ).collect()
    ).view(np.uint64)
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    adjacency[tuple(np.searchsorted(fingerprints, edges).T)] = True
    assert find_connected_components(
        adjacency | adjacency.T
    ) == find_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    )


def test_query_matches_brute_force(spark, small_archive):
    docs = (
        pq.read_table(f"{small_archive}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    fingerprints = np.array(
        [compute_reference_simhash(doc["text"]) for doc in docs], np.uint64
    )
    component_labels = find_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    )
    expected = [
        (doc["doc_id"], f"{fingerprints[n]:016x}", docs[component_labels[n]]["doc_id"])
        for n, doc in enumerate(docs)
    ]
    assert sort_rows(
        queries.near_duplicates(spark, small_archive).collect()
    ) == sort_rows(expected)


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    rows.append((8, f"{rows[-1][1].replace('a', 'A')} one more"))
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    components = near_duplicate_classes(docs).select("doc_id", "component_id").collect()
    blank_doc_components = [(doc_id, 1) for doc_id in (1, 2, 3, None)]
    assert sort_rows(components) == sort_rows(
        [
            *blank_doc_components,
            (4, 4),
            (4, 4),
            (5, 5),
            (5, 5),
            (None, None),
            (-7, -7),
            (8, -7),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        rows[index] for index in (0, 3, 5, 6, 7, 9)
    )


def test_empty_input(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []
