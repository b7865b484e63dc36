import math
import random

import duckdb
import pytest

from hazeline.llm import queries
from hazeline.llm.line_dedup import LineIndex, dedup_lines
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    split_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    first_doc_by_line = {
        normalize(line): sort_key
        for sort_key, lines in sorted(split_docs, reverse=True)
        for line in lines
    }
    results = []
    for (doc_id, text), (sort_key, lines) in zip(rows, split_docs, strict=True):
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or first_doc_by_line[normalize(line)] == sort_key
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


def test_query_matches_reference_sql(spark, medium_archive):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_archive}/documents.parquet'"
        )
        expected = connection.sql(queries.DEDUPLICATED_LINES_SQL).fetchall()
    assert sort_rows(
        queries.deduplicated_lines(spark, medium_archive).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("batches", [1, 5])
def test_edge_cases_match_brute_force_regardless_of_batch_count(spark, batches):
    lines = [
        "Shared Line One",
        " \tshared line ONE\r\x0b",
        "\xa0shared line one",
        "Éléphants roses",
        "éléphants ROSES",
    ]
    lines += [
        "nine char",
        "ten chars!",
        "ééééééééé",
        "",
        generate_text(6, 80, "de"),
        generate_text(1500, 30, "fr"),
    ]
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (n, "\n".join(rng.choices([*lines, generate_text(n // 9, 5)], k=4)))
        for n in range(60, 10, -1)
    ]
    result = dedup_lines(
        with_conflicting_columns(make_documents_df(spark, rows)), batches=batches
    ).collect()
    assert sort_rows(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result
    ) == brute_force_line_dedup(rows)
    assert {(row["row"], row["lines"], row["dropped"]) for row in result} == {
        ("row", "lines", "dropped")
    }


def test_index_is_persistent_compacted_and_idempotent(spark, tmp_path):
    def add_batch(batch_id):
        batch_df = make_documents_df(
            spark, [(-batch_id, f"line number {batch_id}\nline number {batch_id // 2}")]
        )
        index = LineIndex(spark, str(tmp_path / "two words"), runs_per_level=2)
        return index.add(batch_df, f"day {batch_id}").first().text, index.levels

    assert add_batch(0) == ("line number 0\nline number 0", [0])
    expected_levels = [[0, 0], [1, 0], [1, 0, 0], [2, 0]]
    assert [add_batch(batch_id) for batch_id in range(1, 5)] == [
        (f"line number {n}", levels) for n, levels in enumerate(expected_levels, 1)
    ]
    assert add_batch(2) == ("line number 2", [2, 0])


def test_merge_join_does_not_shuffle_or_sort_index_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    for batch_id in range(2):
        text = "\n".join(
            generate_text(50 * batch_id + line_number, 5) for line_number in range(50)
        )
        index.add(make_documents_df(spark, [(batch_id, text)]), str(batch_id))
    hashes_df = spark.range(9).selectExpr(
        "struct(id AS doc_id) AS row", "id % 2 AS high", "id % 3 AS low"
    )
    plan = get_executed_plan(index.unseen(hashes_df))
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Exchange"),
        plan.count("Sort ["),
    ) == (2, 1, 1)


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
