"""Shard documents along a Hilbert curve over several metadata columns, enabling file skipping on any of them.

Each column is quantised into equal-frequency buckets, and a row's buckets are its coordinates on the
curve. Rows are sorted by Hilbert index and split into contiguous ranges. Only built-in Spark functions
are used, and the documents are shuffled once.
"""

import json
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    getbit,
    lit,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from hazeline.llm.corpus import configure_session
from hazeline.llm.ordering import search_range_bounds, long_array_literal, with_position
from hazeline.parallel import run_concurrently
from hazeline.scratch import materialize_with_metrics
from hazeline.session import ordered_writes
from hazeline.sources.paths import StoragePath

MAX_DIMENSIONS = 5
MAX_BITS = 12


def _build_transition_table(num_dims: int) -> list[int]:
    """Build the curve's state transition table, following Hamilton's "Compact Hilbert Indices".

    A state is the corner at which the curve enters a cube and the axis along which it leaves. For each
    state and subcube, an entry encodes the next state and the subcube's position on the curve.
    """
    num_corners = 1 << num_dims
    gray_codes = [rank ^ rank >> 1 for rank in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        shift %= num_dims
        return (corner << shift | corner >> (num_dims - shift)) % num_corners

    transitions = []
    for entry, axis, subcube in product(
        range(num_corners), range(num_dims), range(num_corners)
    ):
        rank = gray_codes.index(rotate_left(subcube ^ entry, -axis - 1))
        even = rank + rank % 2
        subcube_entry, direction = (
            (gray_codes[(rank - 1) & ~1], (even & -even).bit_length() - 1)
            if rank
            else (0, 0)
        )
        state = (entry ^ rotate_left(subcube_entry, axis + 1)) * num_dims + (
            axis + direction + 1
        ) % num_dims
        transitions.append(state * num_corners + rank)
    return transitions


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point whose coordinates are below 2 ** `bits`."""
    num_corners = 1 << len(coords)
    transitions = long_array_literal(_build_transition_table(len(coords)))

    def make_acc(point: Column, state: Column, index: Column) -> Column:
        return struct(
            point.alias("point"),
            state.cast("long").alias("state"),
            index.cast("long").alias("index"),
        )

    def descend(acc: Column, bit: Column) -> Column:
        subcube = sum(
            getbit(acc["point"][axis], bit).cast("int") * (1 << axis)
            for axis in range(len(coords))
        )
        step = transitions[acc["state"] * num_corners + subcube]
        return make_acc(
            acc["point"],
            shiftright(step, len(coords)),
            acc["index"] * num_corners + step % num_corners,
        )

    return aggregate(
        lit(list(reversed(range(bits)))),
        make_acc(array(*coords), lit(0), lit(0)),
        descend,
    )["index"]


def _quantile_bucket(docs: DataFrame, dimension: str, bits: int, count: int) -> Column:
    """Return each row's exact quantile bucket in one dimension. Equal values are aggregated before ranking."""
    value_counts = materialize_with_metrics(
        docs.groupBy(col(dimension).alias("value")).agg(F.count("*").alias("rows")),
        "quantiles",
    )
    ranked = with_position(
        value_counts.rows, ["value"], "before", value_counts.count, places=col("rows")
    )
    # Repeat each value once per quantile boundary that falls within its rows.
    repeat_expr = f"(before + rows) * {1 << bits} div {max(count, 1)} - before * {1 << bits} div {max(count, 1)}"
    boundaries = sorted(
        ranked.selectExpr(
            "before", f"explode(array_repeat(value, int({repeat_expr})))"
        ).collect()
    )
    value_counts.release()
    return search_range_bounds(
        docs, [dimension], [{dimension: value} for _, value in boundaries[:-1]]
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = 8,
    size: Column | None = None,
) -> DataFrame:
    """Add each document's `curve_index`, its zero-based `shard`, and its zero-based `slot` within that shard.

    Shard row counts differ by at most one, so some shards are empty if there are fewer rows than shards.
    Dimensions can be of any atomic type, and nulls sort first. Ties on the curve are ordered by `doc_id`,
    nulls first. Duplicate rows each get a slot, and may fall on either side of a shard boundary.
    Texts are passed through without being inspected. Existing columns with the three output names are overwritten.

    The curve can cluster long documents and skew tasks. Pass an estimate of each row's `size` to balance
    them; this does not affect the result.
    """
    if not (
        1 <= len(dimensions) <= MAX_DIMENSIONS
        and 1 <= bits <= MAX_BITS
        and num_shards >= 1
    ):
        raise ValueError(
            f"Use 1 to {MAX_DIMENSIONS} dimensions of 1 to {MAX_BITS} bits, and at least one shard."
        )
    spark = configure_session(docs.sparkSession)
    count = docs.count()
    buckets = run_concurrently(
        spark,
        *(
            partial(_quantile_bucket, docs, dimension, bits, count)
            for dimension in dimensions
        ),
    )
    indexed = docs.withColumn("curve_index", hilbert_index(buckets, bits))
    return (
        with_position(indexed, ["curve_index", "doc_id"], "slot", count, size)
        .withColumn("shard", expr(f"int(slot * {num_shards} div {max(count, 1)})"))
        .withColumn(
            "slot",
            expr(f"slot - (shard * {count}L + {num_shards - 1}) div {num_shards}"),
        )
    )


class ShardStore:
    """A directory of Parquet shards, with a table of per-file min/max statistics for each dimension."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = configure_session(spark)
        self._root = StoragePath(spark, path)

    def write(
        self,
        docs: DataFrame,
        dimensions: Sequence[str],
        num_shards: int,
        bits: int = 8,
        size: Column | None = None,
    ) -> None:
        """Write `docs` partitioned by `assign_shards`. The directory must not already contain shards."""
        sharded = assign_shards(docs, dimensions, num_shards, bits, size)
        writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        )
        with ordered_writes(self._spark):
            writer.parquet(str(self._root / "shards"), compression="zstd")
        (self._root / "schema.json").write_text(sharded.schema.json())
        low, high = (
            struct(*(agg_func(name).alias(name) for name in dimensions))
            for agg_func in (F.min, F.max)
        )
        stored = self.read()
        by_file = stored.groupBy(
            stored.metadataColumn("_metadata")["file_path"].alias("file")
        )
        by_file.agg(low.alias("low"), high.alias("high")).write.parquet(
            str(self._root / "boxes")
        )

    def read(self) -> DataFrame:
        """Read all documents, including `curve_index`, `shard` and `slot`."""
        return self._read([str(self._root / "shards")])

    def read_box(self, bounds: Mapping[str, tuple[Any, Any]]) -> DataFrame:
        """Read the documents whose dimensions lie within the inclusive `bounds`, skipping files outside them."""
        file_stats = self._spark.read.parquet(str(self._root / "boxes"))
        predicate = lit(True)
        for name, (low, high) in bounds.items():
            file_stats = file_stats.filter(
                (col("high")[name] >= low) & (col("low")[name] <= high)
            )
            predicate &= col(name).between(low, high)
        return self._read(
            [unquote(row["file"]) for row in file_stats.select("file").collect()]
        ).filter(predicate)

    def _read(self, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(
            json.loads((self._root / "schema.json").read_text())
        )
        return (
            self._spark.read.schema(schema)
            .option("basePath", str(self._root / "shards"))
            .parquet(*paths)
        )
