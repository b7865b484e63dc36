import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from hazeline.llm import queries
from hazeline.llm.corpus import resolve_tokenizer_path
from hazeline.llm.sentence_pieces import PieceCodec, SentencePieces
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
)

FRAGMENTS = [*"aaeinrst  \n\t\r\0.,=-*17éß字語😀\U0001fae0▁́"]
FRAGMENTS += ["    ", "the", "ing", "The", "...", "====", "<s>", "<0x41>", "ла"]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PIECE_MODEL_FILE)


def make_unigram_model(scores):
    """Build a serialized unigram model with the given piece scores, an `<unk>` piece, and no normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    return b"".join(
        encode_field(1, piece)
        for piece in [encode_field(1, b"<unk>") + b"\x18\x02", *pieces]
    )


def assert_matches_sentencepiece(model_proto, texts):
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(sequence) if sequence else "" for sequence in ids.to_pylist()
    ]


def test_bpe_model_matches_sentencepiece(path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(5000)]
    assert_matches_sentencepiece(
        Path(path).read_bytes(), [*texts, "a" * 5001, " " * 777, "=-" * 300]
    )


def test_unigram_model_matches_sentencepiece():
    rng = random.Random(1)
    pieces = [
        "▁",
        "a",
        "b",
        *("".join(rng.choices("▁abc", k=rng.randint(2, 5))) for _ in range(80)),
    ]
    model_proto = make_unigram_model(
        {piece: -rng.randrange(1, 4096) / 256 for piece in pieces}
    )
    assert_matches_sentencepiece(
        model_proto,
        ["".join(rng.choices("aabbc x", k=rng.randrange(30))) for _ in range(2000)],
    )


def test_decode_handles_special_and_invalid_ids(path):
    codec = PieceCodec(Path(path).read_bytes())
    reference = SentencePieceProcessor(model_file=path)
    word_id = reference.piece_to_id("▁the")
    space_id = reference.piece_to_id("▁")
    lead_byte_id = reference.piece_to_id("<0xE2>")
    sequences = [
        [1, word_id, 2],
        [0, word_id],
        [space_id, word_id],
        [lead_byte_id, reference.piece_to_id("<0x82>"), word_id],
        [2],
    ]
    assert codec.decode(pa.array(sequences)).to_pylist() == reference.decode(sequences)
    assert codec.decode(pa.array([None, [], [None], [-1], [10**6]])).to_pylist() == [
        "",
        "",
        *[reference.decode([0])] * 3,
    ]


def test_query_matches_sentencepiece(spark, small_archive, path):
    reference = SentencePieceProcessor(model_file=path)
    docs = pq.read_table(f"{small_archive}/documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], ids := reference.encode(doc["text"]), len(ids), True)
        for doc in docs
    ]
    result = queries.sentence_piece_ids(spark, small_archive)
    assert "Exchange" not in get_executed_plan(result)
    assert sort_rows(result.collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_rows(), (8, "a▁b")], []], ids=["odd", "empty"]
)
def test_round_trip(spark, path, rows):
    tokenizer = SentencePieces(spark, path)
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    decoded = docs.select(
        "doc_id", tokenizer.decode(tokenizer.encode("text"))
    ).collect()
    assert sort_rows(decoded) == sort_rows(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows
    )
    round_trip_flags = (
        tokenizer.encode_documents(docs).select("doc_id", "exact_round_trip").collect()
    )
    assert sort_rows(round_trip_flags) == sort_rows(
        (doc_id, doc_id != 8) for doc_id, _ in rows
    )
