"""Store token ids in ORC files, sorted by document id.

ORC stores the ids as run-length encoded integers in stripes, which Spark reads in parallel. Since the
files are sorted, their statistics, row indexes and Bloom filters prune a `doc_id` lookup to a single
row group. A manifest, written last, records each file's start offset in the global token stream.
"""

import json
import os
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hazeline.llm.arrays import to_list_array
from hazeline.llm.byte_bpe import ByteBpeEncoder
from hazeline.llm.corpus import (
    cache_per_worker,
    configure_session,
    estimate_num_partitions,
)
from hazeline.llm.ordering import long_array_literal, with_range_id
from hazeline.sources.paths import StoragePath

# `part` identifies the file written by one task. `offset` and `end` are token offsets within that file.
_STORAGE_SCHEMA = "doc_id long, part int, offset long, end long, ids array<int>"


class TokenStore:
    """A directory containing the token ids of a corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = configure_session(spark)
        self._files = StoragePath(spark, path) / "tokens"
        self._manifest = StoragePath(spark, path) / "manifest.json"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        stripe_bytes: int = 16 << 20,
        index_rows: int = 1000,
    ) -> None:
        """Encode each `text` in full, append `end_id`, and write the ids. The store must not already contain tokens.

        Null or empty text is stored as just `end_id`. Null document ids sort first. Rows with duplicate ids
        are all stored, ordered by text. Empty input produces an empty store. Other columns are ignored.
        """
        get_encoder = cache_per_worker(
            self._spark,
            Path(tokenizer_path).read_text(encoding="utf-8"),
            ByteBpeEncoder,
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Disable tokenizer parallelism because Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            token_offset = 0
            for batch in batches:
                ids, bounds = get_encoder().encode(batch["text"])
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                token_columns = {
                    "offset": token_offset + bounds[:-1],
                    "end": token_offset + bounds[1:],
                    "ids": to_list_array(ids, bounds),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "part": batch["part"], **token_columns}
                )
                token_offset += len(ids)

        texts = docs.select(col("doc_id").cast("long"), "text")
        num_partitions = estimate_num_partitions(docs)
        orc_options = {
            "compression": "zstd",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": min(index_rows, 5000),
            "orc.row.index.stride": index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
        partitioned = with_range_id(
            texts, ["doc_id"], "part", texts.count(), num_partitions
        ).repartitionById(num_partitions, "part")
        encoded = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            encode_partition, _STORAGE_SCHEMA
        )
        encoded.write.options(**orc_options).orc(str(self._files))
        part_sizes = dict(self._stored().groupBy("part").agg(F.max("end")).collect())
        part_starts = list(
            accumulate(
                (part_sizes.get(part, 0) for part in range(num_partitions)), initial=0
            )
        )
        self._manifest.write_text(
            json.dumps({"end_id": end_id, "part_starts": part_starts})
        )

    def read(self) -> DataFrame:
        """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`, including the end id."""
        return self._documents(self._stored(), self._part_starts())

    def read_window(self, start: int, end: int) -> DataFrame:
        """Return the documents that overlap the global token range [`start`, `end`). Other stripes are skipped."""
        part_starts = self._part_starts()
        parts = [
            part
            for part in range(len(part_starts) - 1)
            if max(start, part_starts[part]) < min(end, part_starts[part + 1])
        ]
        if not parts:
            return self.read().limit(0)
        first, last = parts[0], parts[-1]
        df = self._stored().filter(
            f"part BETWEEN {first} AND {last} AND (part > {first} OR end > {start - part_starts[first]})"
            f" AND (part < {last} OR offset < {end - part_starts[last]})"
        )
        return self._documents(df, part_starts)

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_STORAGE_SCHEMA).orc(str(self._files))

    def _part_starts(self) -> list[int]:
        return json.loads(self._manifest.read_text())["part_starts"]

    @staticmethod
    def _documents(df: DataFrame, part_starts: list[int]) -> DataFrame:
        start = long_array_literal(part_starts)[col("part")] + col("offset")
        return df.select(
            "doc_id",
            start.alias("start"),
            (col("end") - col("offset")).alias("n_tokens"),
            "ids",
        )
