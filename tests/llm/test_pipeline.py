import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from hazeline.llm.corpus import read_table, resolve_tokenizer_path
from hazeline.llm.queries import PIECE_MODEL_FILE
from hazeline.scratch import materialize
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})


def write_corpus(folder, docs, benchmark_items):
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, docs),
        ("benchmark", BENCHMARK_SCHEMA, benchmark_items),
    ):
        records = [dict(zip(schema.names, row, strict=False)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    footer = generate_text(30, 8)
    benchmark_text = generate_text(31, 25)
    long_text = generate_text(32, 3000)
    labelled_rows = [
        (10, f"{generate_text(10, 60)}\n{footer}", "en", "a"),
        (11, f"{generate_text(11, 60, 'de')}\n{footer}", "de", "a"),
        (12, generate_text(12, 300, "fr"), "fr", "b"),
        (13, long_text, "en", "b"),
        (14, long_text.replace(" ", "  ", 5), "en", "b"),
        (
            15,
            f"{generate_text(15, 40)} {benchmark_text} {generate_text(16, 40)}",
            "en",
            "a",
        ),
        (16, "404 - 500", "en", "a"),
    ]
    corpus_dir = write_corpus(
        tmp_path, labelled_rows + make_edge_case_rows(), [(1, benchmark_text)]
    )
    docs = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        assert docs.columns == columns
        ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        )
    accepted_ids = [-7, 0, 4, 4, 5, 5, 10, 11, 12, 13, 14, 15]
    assert ids_by_stage == [
        accepted_ids,
        accepted_ids,
        [-7, 0, 4, 5, 5, 10, 11, 12, 13, 15],
        [-7, 0, 4, 5, 5, 10, 11, 12, 13],
    ]
    assert docs.filter("doc_id = 11").first()[:5] == (
        11,
        generate_text(11, 60, "de"),
        "de",
        "a",
        len(generate_text(11, 60, "de")),
    )

    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    encoded = (
        corpus_pipeline.run(spark, corpus_dir)
        .select("doc_id", "piece_ids", "exact_round_trip")
        .collect()
    )
    assert sort_rows(encoded) == sort_rows(
        (row.doc_id, reference.encode(row.text), True) for row in docs.collect()
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
