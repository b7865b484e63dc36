import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from hazeline.llm import queries
from hazeline.llm.arrays import to_code_points
from hazeline.llm.corpus import resolve_tokenizer_path
from hazeline.llm.token_counts import count_tokens
from hazeline.llm.token_transducer import TokenTransducer
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_document_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"'''strevmld  \n\t\x1c\x85\xa0　\0.!<>/w17½Ⅷé字😀İΣẞ̸́Å가",
    *("the", "ing", "TION", "ha", "aaaa", "...", "'RE", "'ll", "</w>"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.WORD_BPE_FILE)


def compute_reference_token_counts(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


def build_expected_rows(path, rows):
    counts = compute_reference_token_counts(path, [text for _, text in rows])
    return [
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in zip(rows, counts, strict=True)
    ]


def test_counts_match_reference_tokenizer_regardless_of_chunk_size(path):
    rng = random.Random(0)
    transducer = TokenTransducer(
        Path(path).read_text(encoding="utf-8"), max_transitions=20_000
    )
    for chunk_chars in (1, 2, 7, 250):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
        ]
        transducer.trim()
        state_maps = transducer.state_maps(
            *to_code_points([transducer.tape(text) for text in texts]), chunk_chars
        )
        assert state_maps["tokens"].tolist() == compute_reference_token_counts(
            path, texts
        )


def test_state_count_is_bounded_for_very_long_words(path):
    texts = ["a" * 20_001, "ha" * 10_000, "!" * 9_999]
    transducer = TokenTransducer(Path(path).read_text(encoding="utf-8"))
    state_maps = transducer.state_maps(
        *to_code_points([transducer.tape(text) for text in texts]), 250
    )
    assert state_maps["tokens"].tolist() == compute_reference_token_counts(path, texts)
    assert len(transducer.state_names) < 300


def test_query_matches_reference_tokenizer(spark, small_archive, path):
    rows = read_document_rows(small_archive)
    expected = [(*row, row[2] > 2048) for row in build_expected_rows(path, rows)]
    assert sort_rows(queries.token_counts(spark, small_archive).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_rows(), (8, "字" * 1000 + "'ll" * 100)], []],
    ids=["odd", "empty"],
)
def test_long_texts_are_counted_in_sections(spark, path, rows):
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)),
        path,
        chunk_chars=16,
        section_chars=101,
    )
    assert sort_rows(counts_df.collect()) == sort_rows(build_expected_rows(path, rows))


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word-end suffix"):
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path(queries.BYTE_BPE_FILE)
        )
