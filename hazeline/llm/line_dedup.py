"""Incremental cross-document line deduplication using built-in Spark functions.

Hashes of previously seen lines are stored as sorted runs in levels, as in an LSM tree. Each batch's
distinct hashes are anti-joined against every run with a sort-merge join, and the remainder becomes a new
level 0 run. A full level is compacted into a single run on the next level. Runs are bucketed and sorted on
disk, so reading them needs no shuffle or sort, and their number grows only logarithmically.

A line's deduplication key is the line with leading and trailing ASCII whitespace trimmed and A-Z
lowercased. Keys are compared by a 128-bit hash.
"""

import json
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    left,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from hazeline.llm.corpus import (
    ROW_KEY_DDL,
    join_on_row_key,
    configure_session,
    row_key,
    estimate_num_partitions,
    unique_column_name,
)
from hazeline.parallel import task_count
from hazeline.scratch import create_scratch_folder, materialize_with_metrics
from hazeline.sources.paths import StoragePath

MIN_KEY_CHARS = 10
NUM_BATCHES = 4

_HASH_COLUMNS = ["high", "low"]
_ASCII_SPACES = " \t\n\v\f\r"


def _hash_lines(docs_df: DataFrame, min_key_chars: int) -> DataFrame:
    """Return the `row`, `number` and hash of each line whose key has at least `min_key_chars` characters."""
    lines_df = docs_df.select(row_key(), split("text", "\n").alias("lines")).select(
        "row", posexplode_outer("lines").alias("number", "line")
    )
    line = btrim("line", lit(_ASCII_SPACES))
    # For ASCII-only lines, `lower` is equivalent to `translate` and much faster.
    key = when(length(line) == octet_length(line), lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        lines_df.filter(length(left(line, lit(min_key_chars))) == min_key_chars)
        .select("row", "number", key.alias("key"))
        .select(
            "row",
            "number",
            xxhash64("key").alias("high"),
            xxhash64(lit(1), "key").alias("low"),
        )
    )


def _remove_lines(
    docs_df: DataFrame, duplicates_df: DataFrame, counts: bool = True
) -> DataFrame:
    dropped_col = unique_column_name(docs_df, "dropped")
    lines_col = unique_column_name(docs_df, "lines")
    dropped = col(dropped_col)
    lines = col(lines_col)
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), dropped), lambda i: lines[i]
    )
    output_cols = {
        "text": when(dropped.isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        )
    }
    if counts:
        output_cols["n_lines"] = size(lines).cast("long")
        output_cols["n_dropped"] = zeroifnull(array_size(dropped)).cast("long")
    joined_df = join_on_row_key(
        docs_df, duplicates_df.withColumnRenamed("dropped", dropped_col)
    )
    split_df = joined_df.withColumn(lines_col, split(coalesce("text", lit("")), "\n"))
    return split_df.withColumns(output_cols).drop(dropped_col, lines_col)


class LineIndex:
    """Persistent index of the line hashes of all ingested batches. Supports one writer at a time.

    A batch is committed when a new manifest references its run, so an interrupted batch has no effect.
    Ingestion is idempotent: adding a batch again under the same name returns its earlier result.
    `buckets` and `min_key_chars` are fixed by the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        runs_per_level: int = 3,
        buckets: int | None = None,
        min_key_chars: int = MIN_KEY_CHARS,
    ):
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs.")
        self._spark = configure_session(spark)
        self._root = StoragePath(spark, path)
        self._runs_per_level = runs_per_level
        self._written: set[str] = set()
        self._version = len((self._root / "manifests").names())
        defaults = {
            "buckets": buckets or task_count(spark),
            "min_key_chars": min_key_chars,
            "runs": {},
            "batches": {},
        }
        self._state = (
            json.loads(self._manifest(self._version).read_text())
            if self._version
            else defaults
        )

    @property
    def levels(self) -> list[int]:
        """The level of each run, oldest first."""
        return list(self._state["runs"].values())

    def add(self, docs_df: DataFrame, batch_name: str) -> DataFrame:
        """Ingest a batch and return it deduplicated as in `dedup_lines`, and also against earlier batches."""
        if batch_name not in self._state["batches"]:
            hashes = materialize_with_metrics(
                _hash_lines(docs_df, self._state["min_key_chars"]), "line-hashes"
            )
            self.add_hashes(hashes.rows, batch_name)
            hashes.release()
        return _remove_lines(docs_df, self.verdicts(batch_name))

    def add_hashes(self, hashes_df: DataFrame, batch_name: str) -> None:
        """Ingest a batch's line hashes and record which lines are duplicates."""
        self._compact()
        run_id = self._write_run(self.unseen(hashes_df))
        owners_df = self._read_run(run_id)
        # Including the document id in the join key avoids skew from lines that occur in many documents.
        join_condition = [
            *(hashes_df[c] == owners_df[c] for c in _HASH_COLUMNS),
            hashes_df["row.doc_id"].eqNullSafe(owners_df["owner"]),
        ]
        duplicates_df = (
            hashes_df.join(owners_df, join_condition, "left_anti")
            .groupBy("row")
            .agg(collect_set("number").alias("dropped"))
        )
        duplicates_df.write.parquet(str(self._root / "verdicts" / run_id))
        self._commit(
            runs=self._state["runs"] | {run_id: 0},
            batches=self._state["batches"] | {batch_name: run_id},
        )

    def unseen(self, hashes_df: DataFrame) -> DataFrame:
        """Return the distinct hashes not yet in the index, each with its smallest document id as `owner`."""
        new_hashes_df = hashes_df.groupBy(*_HASH_COLUMNS).agg(
            F.min("row.doc_id").alias("owner")
        )
        for run_id in self._state["runs"]:
            new_hashes_df = new_hashes_df.join(
                self._read_run(run_id).hint("merge"), _HASH_COLUMNS, "left_anti"
            )
        return new_hashes_df

    def verdicts(self, *batch_names: str) -> DataFrame:
        """Return each `row` in the given batches that has duplicate lines, with their line numbers as `dropped`."""
        paths = (
            str(self._root / "verdicts" / self._state["batches"][name])
            for name in batch_names
        )
        return self._spark.read.schema(f"{ROW_KEY_DDL}, dropped array<int>").parquet(
            *paths
        )

    def _compact(self) -> None:
        level = 0
        while self.levels.count(level) >= self._runs_per_level:
            runs_to_merge = [
                run_id
                for run_id, run_level in self._state["runs"].items()
                if run_level == level
            ]
            merged_run_id = self._write_run(
                reduce(DataFrame.unionByName, map(self._read_run, runs_to_merge))
            )
            other_runs = {
                run_id: run_level
                for run_id, run_level in self._state["runs"].items()
                if run_level != level
            }
            level += 1
            self._commit(runs=other_runs | {merged_run_id: level})
            for run_id in self._written.intersection(runs_to_merge):
                (self._root / "runs" / run_id).remove()

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only for catalog tables. Dropping an external table leaves its files in place.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write_run(self, hashes_df: DataFrame) -> str:
        run_id = uuid.uuid4().hex
        buckets = self._state["buckets"]
        with self._table_name() as table:
            writer = (
                hashes_df.repartition(buckets, *_HASH_COLUMNS)
                .write.bucketBy(buckets, *_HASH_COLUMNS)
                .sortBy(*_HASH_COLUMNS)
            )
            writer.saveAsTable(
                table, "parquet", path=(self._root / "runs" / run_id).qualified()
            )
        self._written.add(run_id)
        return run_id

    def _read_run(self, run_id: str) -> DataFrame:
        location = (
            (self._root / "runs" / run_id)
            .qualified()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (high LONG, low LONG, owner LONG) USING parquet CLUSTERED BY (high, low)"
                f" SORTED BY (high, low) INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    def _manifest(self, version: int) -> StoragePath:
        return self._root / "manifests" / f"{version:09}.json"

    def _commit(self, **changes: dict) -> None:
        temp_path = self._root / "manifests" / f"_{uuid.uuid4().hex}"
        temp_path.write_text(json.dumps(self._state | changes))
        temp_path.move_to(self._manifest(self._version + 1))
        self._state, self._version = self._state | changes, self._version + 1


def _build_id_range_filters(docs_df: DataFrame, batches: int) -> list[Column]:
    """Build filters that split line hashes into roughly equal batches by ascending id, with null ids in the last."""
    quantiles = [batch / batches for batch in range(1, batches)]
    bounds = sorted(
        set(
            quantiles
            and docs_df.agg(percentile_approx("doc_id", quantiles)).first()[0]
            or []
        )
    )
    if not bounds:
        return [lit(True)]
    doc_id = col("row.doc_id")
    middle_filters = (
        (doc_id > low) & (doc_id <= high) for low, high in pairwise(bounds)
    )
    return [
        doc_id <= bounds[0],
        *middle_filters,
        (doc_id > bounds[-1]) | doc_id.isNull(),
    ]


def _find_duplicates_in_batches(
    docs_df: DataFrame, min_key_chars: int, batches: int
) -> DataFrame:
    spark = configure_session(docs_df.sparkSession)
    hashes = materialize_with_metrics(
        _hash_lines(docs_df, min_key_chars), "line-hashes"
    )
    index_dir = create_scratch_folder(spark, "line-index")
    index = LineIndex(
        spark,
        index_dir,
        buckets=estimate_num_partitions(hashes.rows),
        min_key_chars=min_key_chars,
    )
    batch_filters = {
        f"batch-{i}": id_filter
        for i, id_filter in enumerate(_build_id_range_filters(docs_df, batches))
    }
    for batch_name, id_filter in batch_filters.items():
        index.add_hashes(hashes.rows.filter(id_filter), batch_name)
    hashes.release()
    return index.verdicts(*batch_filters)


def dedup_lines(
    docs_df: DataFrame, min_key_chars: int = MIN_KEY_CHARS, batches: int = NUM_BATCHES
) -> DataFrame:
    """Remove lines from `text` whose key occurs in a document with a smaller `doc_id`; add `n_lines` and `n_dropped`.

    Lines with keys shorter than `min_key_chars` code points are always kept, as are repeats within the
    first document that contains a line. The input is loaded into a new `LineIndex` in `batches` ascending
    id ranges; the number of batches does not affect the result.

    Every row is returned. A null or empty text counts as one empty line and is left unchanged, and a text
    with all lines removed becomes empty. Rows that share an id count as one document, as do all rows with
    a null id, which sort last. Other columns are preserved unless their name matches an output column.
    """
    return _remove_lines(
        docs_df, _find_duplicates_in_batches(docs_df, min_key_chars, batches)
    )


def drop_duplicate_lines(
    docs_df: DataFrame, min_key_chars: int = MIN_KEY_CHARS, batches: int = NUM_BATCHES
) -> DataFrame:
    """Deduplicate lines like `dedup_lines`, but without adding the count columns. Only `text` changes."""
    return _remove_lines(
        docs_df,
        _find_duplicates_in_batches(docs_df, min_key_chars, batches),
        counts=False,
    )
