"""Predefined queries over a corpus directory with the tables `documents`, `pages`, `benchmark` and `embeddings`.

Each query applies one operator to a whole table. For operators that produce text or files, the query
returns counts and checksums of the output, which are small enough to store and compare between runs.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
)

from hazeline.llm import arrays, web
from hazeline.llm.corpus import read_table, resolve_tokenizer_path
from hazeline.llm.decontamination import find_leaks
from hazeline.llm.hilbert_shards import ShardStore
from hazeline.llm.language_id import identify_languages
from hazeline.llm.language_model import train_language_model
from hazeline.llm.line_dedup import dedup_lines
from hazeline.llm.pivot_index import PivotIndex, quantize
from hazeline.llm.repeated_spans import remove_repeated_spans
from hazeline.llm.sentence_pieces import SentencePieces
from hazeline.llm.simhash import near_duplicate_classes
from hazeline.llm.token_counts import count_tokens
from hazeline.llm.token_store import TokenStore
from hazeline.scratch import create_scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Reference implementations of two of the queries in DuckDB SQL. They are not designed to scale.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
    (row_number() OVER best_first)::INT AS rank,
    c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
WHERE q.vec_id % 20 = 0
WINDOW best_first AS (PARTITION BY q.vec_id ORDER BY list_dot_product(q.vector, c.vector) DESC, c.vec_id)
QUALIFY rank <= 20
"""
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` inner product matches for every twentieth embedding, after quantizing to steps of 1/64."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return PivotIndex(vectors_df).search(vectors_df.filter("vec_id % 20 = 0"), k)


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Write shards with equal row counts, clustered by language, source and length, and list their contents."""
    store = ShardStore(spark, create_scratch_folder(spark, "shards"))
    store.write(
        read_table(spark, data_dir, "documents"),
        ["lang", "source", "n_chars"],
        num_shards,
        size=col("n_chars"),
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return store.read().select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, offsets = arrays.flatten_lists(batch["ids"])
        ids = values.to_numpy().astype("<u4")
        checksums = pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids as ORC, read them back, and return each document's offset, length and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir),
        end_id=0,
    )
    return store.read().mapInArrow(
        _compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte spans and return per-document removal statistics."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "bigint(zeroifnull(octet_length(text)) - length(kept)) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page, using a model trained on the document labels.

    Pages also supply a URL and HTML markup; a document's source is used as its host. To share one id
    column without collisions, page n is returned with `doc_id` -1 - n and `page_id` n.
    """
    docs_df = read_table(spark, data_dir, "documents")
    pages_df = read_table(spark, data_dir, "pages")
    model = train_language_model(docs_df)
    html = col("html")
    page_texts_df = pages_df.select(
        col("page_id").alias("doc_id"),
        web.extract_visible_text(html).alias("text"),
        "url",
        "html",
    )
    page_languages_df = identify_languages(
        page_texts_df, model, col("url"), web.declared_language(html)
    )
    rekeyed_df = page_languages_df.withColumns(
        {"page_id": col("doc_id"), "doc_id": bitwise_not("doc_id")}
    )
    return identify_languages(docs_df, model, col("source")).unionByName(
        rekeyed_df, allowMissingColumns=True
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best alignment."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(array_distinct(leaks.item_id)) AS n_items",
        "get(leaks, 0).item_id AS best_item",
        "zeroifnull(get(leaks, 0).score) AS score",
        "zeroifnull(get(leaks, 0).similarity) AS similarity",
        "get(leaks, 0).start AS passage_start",
        "get(leaks, 0).end AS passage_end",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    clusters_df = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token count and whether it exceeds the context length `limit`."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines against earlier documents and return line counts and a checksum of each remaining text."""
    deduped_df = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    tokenizer = SentencePieces(
        spark, resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return tokenizer.encode_documents(read_table(spark, data_dir, "documents"))
