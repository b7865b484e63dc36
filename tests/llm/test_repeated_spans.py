import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from hazeline.llm import queries
from hazeline.llm.repeated_spans import remove_repeated_spans
from hazeline.llm.suffix_sort import rank_suffixes
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
    with_conflicting_columns,
)


def brute_force_repeated_spans(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                retained_bytes,
            )
        )
    return results


def assert_matches_brute_force(docs, rows, window, **options):
    result = remove_repeated_spans(docs, window, **options).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_repeated_spans(rows, window))
    return result


@pytest.mark.parametrize("depth", [8, 13, 40, 200])
def test_suffix_ranks_match_lexicographic_byte_order(depth):
    rng = random.Random(depth)
    blocks = [
        bytes(rng.choices(b"\0ab\xff", k=rng.randrange(1, 300))) for _ in range(6)
    ]
    blocks += [b"a" * 250, b"ab" * 150]
    data = b"".join(rng.choices(blocks, k=60))
    starts = np.arange(len(data) - depth + 1)
    buckets = starts * 3 // len(starts)
    ranks = rank_suffixes(np.frombuffer(data, np.uint8), starts, buckets, depth)
    keys = [
        (bucket, data[start : start + depth])
        for start, bucket in zip(starts, buckets, strict=True)
    ]
    assert [keys[index] for index in np.lexsort((ranks, buckets))] == sorted(keys)
    assert len(set(ranks)) == len(set(keys)) == len(set(zip(ranks, keys, strict=True)))


def test_query_matches_brute_force(spark, small_archive):
    rows = read_document_rows(small_archive)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            rows, brute_force_repeated_spans(rows, 200), strict=True
        )
    ]
    assert any(row[2] for row in expected)
    assert sort_rows(
        queries.repeated_passages(spark, small_archive).collect()
    ) == sort_rows(expected)


def test_edge_case_rows_and_window_boundaries(spark):
    passage = generate_text(20, 90)[:200]
    other_passage = generate_text(21, 90)[:200]
    split_passage = generate_text(22, 90)[:300]
    boundary_cases = [
        f"A{passage}{other_passage}B",
        f"C{passage}D{other_passage}",
        f"E{passage[:199]}F",
        split_passage,
        split_passage[:150],
        split_passage[150:],
        "x" * 200,
        "y" * 201,
        "né" * 3000,
        f"{generate_text(23, 90)} é",
        f"{generate_text(23, 90)} è",
    ]
    rows = make_edge_case_rows() + list(enumerate(boundary_cases, 10))
    result = assert_matches_brute_force(
        with_conflicting_columns(make_documents_df(spark, rows)), rows, 200
    )
    assert {(row["row"], row["offset"]) for row in result} == {("row", "offset")}


def test_bucket_splitting_preserves_all_matches(spark):
    rng = random.Random(3)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randrange(12)))

    rows = list(
        enumerate(
            [
                f"{generate_noise()}a very common phrase{generate_noise()}"
                for _ in range(300)
            ]
            + [generate_text(1, 12)] * 100
        )
    )
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, 24, bucket_segments=16
    )


def test_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
