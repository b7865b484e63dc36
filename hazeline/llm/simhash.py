"""Near-duplicate detection with SimHash: similar texts have fingerprints within a small Hamming distance.

Texts are scanned once and then deduplicated by fingerprint, so a large group of duplicates costs
no more than a single text. The distinct fingerprints are linked through a Gray-order index.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, row_number, struct
from xxhash import xxh64_intdigest

from hazeline.llm.bit_filter import might_contain_row
from hazeline.llm.corpus import (
    ROW_KEY_DDL,
    join_on_row_key,
    configure_session,
    row_key,
    unique_column_name,
)
from hazeline.llm.gray_index import BLOCK_FINGERPRINTS, find_spanning_edges
from hazeline.operators.graph import connected_components
from hazeline.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_COUNTED_AT_ONCE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in more than half of its word shingle hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _COUNTED_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _COUNTED_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            fingerprint(text or b"", shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        yield pa.record_batch(
            {"row": batch["row"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _classes(
    docs: DataFrame, shingle_words: int, max_distance: int, block_fingerprints: int
) -> DataFrame:
    """Return each `row` with its `fingerprint` and the `first` row of its cluster, ordered by id with nulls last."""
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "Shingles need at least one word, and the distance must be from 0 to 64."
        )
    configure_session(docs.sparkSession)
    texts = docs.select(row_key(), "text")
    hashed = texts.mapInArrow(
        partial(_fingerprints, shingle_words), f"{ROW_KEY_DDL}, fingerprint long"
    )
    row_fingerprints = materialize(hashed, "fingerprints")
    sort_key = struct(isnull("row.doc_id").alias("unnamed"), "row")
    distinct = materialize_with_metrics(
        row_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "fingerprints",
    )
    components = connected_components(
        find_spanning_edges(
            distinct.rows, distinct.count, max_distance, block_fingerprints
        )
    )
    members = materialize(
        distinct.rows.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        ),
        "classes",
    )
    canonical_rows = materialize(
        members.groupBy("component").agg(F.min("first").alias("leader")), "classes"
    )
    canonical_lookup = members.join(canonical_rows, "component").select(
        "fingerprint", "leader"
    )
    with_canonical = distinct.rows.join(canonical_lookup, "fingerprint", "left")
    clusters = materialize(
        with_canonical.select(
            "fingerprint", coalesce("leader", "first")["row"].alias("first")
        ),
        "classes",
    )
    return row_fingerprints.join(clusters, "fingerprint")


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_fingerprints: int = BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. Shingles are hashed with XXH64, and a text shorter
    than a shingle forms a single shingle. Fingerprints are linked if they differ in at most `max_distance` bits.

    Null text or text without words has fingerprint zero, which is linked like any other. Duplicate rows
    are all returned. Rows with a null id are linked too, but never supply the cluster's id; a cluster of only
    such rows has a null `component_id`. Other columns are ignored. The block size does not affect the result.
    """
    clusters = _classes(docs, shingle_words, max_distance, block_fingerprints)
    return clusters.selectExpr(
        "row.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per cluster: the one with the smallest id, deduplicated if it is repeated."""
    row_counts = (
        _classes(docs, shingle_words, max_distance, BLOCK_FINGERPRINTS)
        .groupBy("row", "first")
        .count()
    )
    duplicates = materialize_with_metrics(
        row_counts.filter("row != first OR count > 1"), "duplicates"
    )
    maybe_duplicate = might_contain_row(duplicates)
    row_number_col = unique_column_name(docs, "copy")
    canonical_docs = join_on_row_key(
        docs.filter(maybe_duplicate),
        duplicates.rows.filter("row != first").select("row"),
        "left_anti",
    )
    numbered_docs = canonical_docs.withColumn(
        row_number_col, row_number().over(Window.partitionBy(row_key()).orderBy(lit(0)))
    )
    return docs.filter(~maybe_duplicate).union(
        numbered_docs.filter(col(row_number_col) == 1).drop(row_number_col)
    )
