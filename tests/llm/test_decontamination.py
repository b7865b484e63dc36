import random
import re

import numpy as np
import pyarrow.parquet as pq

from hazeline.llm import queries
from hazeline.llm.decontamination import drop_contaminated, find_leaks, smith_waterman
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def compute_local_alignment_score(item, passage):
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i][j] + (2 if item_word == passage_word else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal_score, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


def test_smith_waterman_matches_reference_implementation():
    rng = random.Random(0)
    for _ in range(200):
        item, passage = (
            np.array(rng.choices(range(4), k=rng.randrange(1, size)))
            for size in (15, 40)
        )
        score, start, end = smith_waterman(item, passage)
        assert (
            score
            == compute_local_alignment_score(item, passage)
            == compute_local_alignment_score(item, passage[start:end])
        )


def test_detects_edited_copies_and_ignores_superficial_overlap(spark):
    item = generate_text(100, 30).split()
    long_item = generate_text(101, 400).split()
    cjk_item = "山上有一棵很高的树树上住着三只小鸟"
    copies = [
        " ".join(item),
        ",\n".join(item).upper(),
        " ".join(
            "changed" if position % 4 == 3 else word
            for position, word in enumerate(item)
        ),
        " ".join([*item[:8], "three", "more", "words", *item[8:18], *item[21:]]),
        " ".join(long_item[200:215]),
        f"他说：“{cjk_item}”。",
    ]
    clean_texts = [
        " ".join(item[:6]),
        " ".join(reversed(item)),
        " ".join([*item[:5], generate_text(7, 200), *item[20:25]]),
    ]
    rows = [
        (n, f"{generate_text(n, 50)} {text} {generate_text(50 + n, 50)}")
        for n, text in enumerate(copies + clean_texts)
    ]
    benchmark = make_benchmark_df(
        spark, [(1, " ".join(item)), (2, " ".join(long_item)), (3, cjk_item)]
    )
    actual = sorted(find_leaks(make_documents_df(spark, rows), benchmark).collect())
    assert [[leak.item_id for leak in row.leaks] for row in actual] == [
        [1],
        [1],
        [1],
        [1],
        [2],
        [3],
        [],
        [],
        [],
    ]
    verbatim_leak = actual[0].leaks[0]
    assert (
        verbatim_leak.similarity,
        actual[0].text[verbatim_leak.start : verbatim_leak.end],
    ) == (1.0, copies[0])
    for edited_doc in actual[2:4]:
        assert edited_doc.leaks[0].score == compute_local_alignment_score(
            item, edited_doc.text.split()
        )


def test_detects_frequent_item_and_ignores_shared_instruction(spark):
    instruction = "choose the one best answer to the question below"
    items = [
        (item_id, f"{instruction} {generate_text(200 + item_id, 30)}")
        for item_id in range(20)
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {items[0][1] if doc_id % 3 else instruction}",
        )
        for doc_id in range(150)
    ]
    clean_docs = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert sort_rows(clean_docs.collect()) == sort_rows(rows[::3])


def test_widely_shared_excerpt_is_reported_for_every_matching_item(spark):
    passage = generate_text(300, 200).split()
    duplicated_item = generate_text(301, 20).split()
    items = [
        (item_id, f"{' '.join(passage)} {generate_text(310 + item_id, 10)}")
        for item_id in range(10)
    ]
    items += [(item_id, " ".join(duplicated_item)) for item_id in range(10, 19)]
    # The edits are synthetic.
    edited_words = [
        "changed" if position % 6 == 5 else word
        for position, word in enumerate(passage[160:])
    ]
    cases = [(passage[60:140], range(10))] * 2 + [
        (edited_words, range(10)),
        (duplicated_item[9:], range(10, 19)),
    ]
    cases += [(passage[:6], []), ([], [])]
    rows = [
        (
            n,
            f"{generate_text(n, 20, 'de')} {' '.join(cases[n % 6][0])} {generate_text(n, 20, 'fr')}",
        )
        for n in range(90)
    ]
    docs = make_documents_df(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    actual = sorted(find_leaks(docs, benchmark).collect())
    assert [{leak.item_id for leak in row.leaks} for row in actual] == [
        set(ids) for _, ids in cases
    ] * 15
    spans = {
        (leak.score, actual[0].text[leak.start : leak.end]) for leak in actual[0].leaks
    }
    assert spans == {(160, " ".join(passage[60:140]))}
    assert sort_rows(drop_contaminated(docs, benchmark).collect()) == sort_rows(
        rows[4::6] + rows[5::6]
    )


def test_single_seed_match_suffices_regardless_of_document_frequency(spark):
    item = generate_text(400, 15).split()
    short_item = generate_text(401, 3)
    # The edits are synthetic.
    edited_text = " ".join(
        "changed" if position in (4, 7, 10, 13) else word
        for position, word in enumerate(item, 1)
    )
    rows = [(n, f"{generate_text(n, n, 'de')} {edited_text}") for n in range(30)] + [
        (30, short_item),
        (31, " ".join(item[:3])),
    ]
    actual = sorted(
        find_leaks(
            make_documents_df(spark, rows),
            make_benchmark_df(spark, [(1, " ".join(item)), (2, short_item)]),
        ).collect()
    )
    assert [[(leak.item_id, leak.score) for leak in row.leaks] for row in actual] == [
        [(1, 18)]
    ] * 30 + [[(2, 6)], []]


def test_copies_with_intact_seed_match_reference_scores(spark):
    rng = random.Random(0)
    # The words and their edits are synthetic.
    items = [
        [f"w{item_id}x{position}" for position in range(rng.randrange(8, 60))]
        for item_id in range(20)
    ]
    copies = [
        (n, [*item[:3], *(token for word in item[3:] for token in ("added", word))])
        for n, item in enumerate(items)
    ]
    for item_id in rng.choices(range(20), k=300):
        edits = (
            rng.choices([[word], ["changed"], [], [word, "added"]], [6, 1, 1, 2])[0]
            for word in items[item_id]
        )
        copies.append((item_id, [word for edit in edits for word in edit]))
    expected = []
    for item_id, copy in copies:
        item = items[item_id]
        score = compute_local_alignment_score(item, copy)
        has_seed_match = any(
            f" {' '.join(item[start : start + 3])} " in f" {' '.join(copy)} "
            for start in range(len(item) - 2)
        )
        expected.append(
            [(item_id, score)]
            if has_seed_match and score >= max(min(len(item), 26), 14)
            else []
        )
    rows = [
        (n, f"{generate_text(n, n % 40)} {' '.join(copy)} {generate_text(n, n % 7)}")
        for n, (_, copy) in enumerate(copies)
    ]
    benchmark = make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    actual = sorted(find_leaks(make_documents_df(spark, rows), benchmark).collect())
    assert [
        [(leak.item_id, leak.score) for leak in row.leaks[:1]] for row in actual
    ] == expected


def test_handles_edge_case_rows(spark):
    items = [
        (1, generate_text(4, 20)),
        (1, generate_text(4, 20)),
        (None, generate_text(55, 20)),
        (3, generate_text(1999, 30, "fr")),
    ]
    items += [(4, None), (5, "th")]
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    benchmark = with_conflicting_columns(make_benchmark_df(spark, items))
    actual = find_leaks(docs, benchmark).select("doc_id", "leaks.item_id").collect()
    clean_rows = [(doc_id, []) for doc_id in (1, 2, 3, 5, None, None)]
    assert sort_rows(actual) == sort_rows(
        [(4, [1]), (4, [1]), (5, [None]), (-7, [3]), *clean_rows]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, generate_text(1, 20))]),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, generate_text(1, 20))]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_query_flags_only_documents_containing_a_benchmark_item(spark, medium_archive):
    def read_normalized_texts(table_name):
        rows = pq.read_table(f"{medium_archive}/{table_name}.parquet").to_pylist()
        return [
            (
                row.get("doc_id"),
                f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} ",
            )
            for row in rows
        ]

    items = [text for _, text in read_normalized_texts("benchmark")]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    actual = (
        queries.benchmark_leaks(spark, medium_archive)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(expected)
