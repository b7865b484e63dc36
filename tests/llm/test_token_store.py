import random
import struct
import zlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from hazeline.llm import queries
from hazeline.llm.byte_bpe import ByteBpeEncoder
from hazeline.llm.corpus import resolve_tokenizer_path
from hazeline.llm.token_store import TokenStore
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'<é字😀1.",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|end",
]
FRAGMENTS += [",", "?!", "\0" * 24, "long" * 6]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_BPE_FILE)


def build_expected_token_stream(rows, path, end_id):
    """Return the expected token store records. `rows` must already be sorted."""
    tokenizer = Tokenizer.from_file(path)
    start = 0
    stream = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        stream.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return stream


@pytest.mark.parametrize("name", [queries.BYTE_BPE_FILE, queries.WORD_BPE_FILE])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = ByteBpeEncoder(tokenizer.to_str())
    for _ in range(2):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_query_matches_reference_tokenizer(spark, small_archive, path):
    docs = (
        pq.read_table(f"{small_archive}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    stream = build_expected_token_stream(
        [(doc["doc_id"], doc["text"]) for doc in docs], path, 0
    )
    expected = [
        (i, start, count, zlib.crc32(struct.pack(f"<{count}I", *ids)))
        for i, start, count, ids in stream
    ]
    assert sort_rows(
        queries.stored_tokens(spark, small_archive).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trip(spark, tmp_path, path, rows):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        with_conflicting_columns(make_documents_df(spark, rows)), path, end_id=50256
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    assert sort_rows(store.read().collect()) == sort_rows(
        build_expected_token_stream(sorted_rows, path, 50256)
    )


def test_orc_stripes_indexes_bloom_filters_and_predicate_pushdown(
    spark, tmp_path, path
):
    rows = [(2 * i, generate_text(i, 20)) for i in range(9000)]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        make_documents_df(spark, rows[::-1]),
        path,
        end_id=0,
        stripe_bytes=1 << 16,
        index_rows=1000,
    )
    largest_file = max(
        (tmp_path / "tokens").glob("*.orc"), key=lambda file: file.stat().st_size
    )
    assert orc.ORCFile(largest_file).nstripes > 1
    assert orc.ORCFile(largest_file).row_index_stride == 1000
    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(largest_file)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert all(
        marker in footer for marker in ("BLOOM_FILTER", "ROW_INDEX", "DIRECT_V2")
    )

    stream = build_expected_token_stream(rows, path, 0)
    filtered_df = store.read().filter("doc_id = 5000")
    assert "EqualTo(doc_id,5000)" in get_executed_plan(filtered_df)
    assert sort_rows(filtered_df.collect()) == [stream[2500]]
    start, end = stream[2000][1] + 1, stream[7000][1]
    assert sort_rows(store.read_window(start, end).collect()) == sort_rows(
        stream[2000:7000]
    )
    assert store.read_window(start, start).count() == 0
