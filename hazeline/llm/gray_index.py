"""Link 64-bit fingerprints within a small Hamming distance, using a hierarchical index in Gray code order.

Neighbours in Gray order share most of their leading bits. Each index node stores the masked bit pattern
common to all fingerprints below it, excluding bits covered by its ancestors. A search accumulates the
distance to these patterns as it descends, and prunes a subtree as soon as the threshold is exceeded.

Two fingerprints within distance d differ by at most d // 2 bits in one of their halves. Two indexes are
therefore built, each with a different half as its prefix, and a search allows only d // 2 differences in
the prefix. The number of nodes visited then grows logarithmically with the size of the index.

The upper levels are DataFrames, traversed with joins to produce candidate pairs of bounded-size blocks.
Tasks then search the lower levels within those blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from hazeline.llm.ordering import with_position
from hazeline.operators.graph import union_components
from hazeline.parallel import repartition_for_compute
from hazeline.scratch import materialize

BLOCK_FINGERPRINTS = 32_768

_HALF_BITS = 32
_MIN_BLOCKS = 8
_UPPER_FAN_OUT = 16
_BLOCK_FAN_OUT = 4
_VISITS_PER_BATCH = 16_384


def gray_rank(code: Column) -> Column:
    """Return a bit pattern's rank in the reflected Gray code, offset so that it sorts correctly as a signed long."""

    def xor_shift(acc: Column, shift: Column) -> Column:
        return acc.bitwiseXOR(call_function("shiftrightunsigned", acc, shift))

    return aggregate(lit([1, 2, 4, 8, 16, 32]), code, xor_shift).bitwiseXOR(-(1 << 63))


def _build_block_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the node patterns and masks for each level of a block, from the root down to single fingerprints.

    Row i of a level holds the children of node i of the level above. The masks along a path are disjoint.
    """
    levels, pattern, mask = [], codes, np.full(len(codes), ~np.uint64(0))
    while len(pattern) > 1:
        pad_width = (0, -len(pattern) % _BLOCK_FAN_OUT)
        pattern, mask = (
            np.pad(bits, pad_width, "edge").reshape(-1, _BLOCK_FAN_OUT)
            for bits in (pattern, mask)
        )
        parent_mask = np.bitwise_and.reduce(mask & ~(pattern ^ pattern[:, :1]), axis=1)
        levels.append((pattern, mask & ~parent_mask[:, None]))
        pattern, mask = pattern[:, 0], parent_mask
    return [(pattern[:, None], mask[:, None]), *reversed(levels)]


def search_block(
    queries: np.ndarray, codes: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of `queries` and Gray-sorted `codes` within Hamming `distance`.

    At most `distance // 2` of the differing bits may be in the upper half.
    """
    levels = _build_block_levels(codes)
    level_sizes = [len(pattern) for pattern, _ in levels[1:]] + [len(codes)]
    zero_dist = np.zeros(len(queries), np.uint8)
    stack = [
        (
            0,
            np.arange(len(queries)),
            np.zeros(len(queries), np.int64),
            zero_dist,
            zero_dist,
        )
    ]
    while stack:
        depth, *visits = stack.pop()
        if len(visits[0]) > _VISITS_PER_BATCH:
            stack.append((depth, *(column[_VISITS_PER_BATCH:] for column in visits)))
        query, parent, total_dist, prefix_dist = (
            column[:_VISITS_PER_BATCH] for column in visits
        )
        pattern, mask = levels[depth]
        diff_bits = (queries[query, None] ^ pattern.take(parent, axis=0)) & mask.take(
            parent, axis=0
        )
        total_dist = (total_dist[:, None] + np.bitwise_count(diff_bits)).ravel()
        prefix_dist = (
            prefix_dist[:, None] + np.bitwise_count(diff_bits >> np.uint64(_HALF_BITS))
        ).ravel()
        matches = np.flatnonzero(
            (total_dist <= distance) & (prefix_dist <= distance // 2)
        )
        visit, child = np.divmod(matches, pattern.shape[1])
        node = parent[visit] * _BLOCK_FAN_OUT + child
        in_bounds = node < level_sizes[depth]
        query = query[visit[in_bounds]]
        node = node[in_bounds]
        matches = matches[in_bounds]
        if depth + 1 == len(levels):
            yield query, node
        elif len(query):
            stack.append(
                (depth + 1, query, node, total_dist[matches], prefix_dist[matches])
            )


def _link_blocks(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each block pair and yield a spanning forest of its connected components instead of every match."""
    for batch in batches:
        for swapped, left, right in zip(
            batch["swapped"], batch["queries"], batch["codes"], strict=True
        ):
            queries, codes = (
                block.values.to_numpy().view(np.uint64) for block in (left, right)
            )
            vertices = np.concatenate([queries, codes])
            roots = np.arange(len(vertices))
            for query, code in search_block(queries, codes, distance):
                roots = union_components(roots, query, len(queries) + code)
            if swapped.as_py():
                vertices = vertices << np.uint64(_HALF_BITS) | vertices >> np.uint64(
                    _HALF_BITS
                )
            non_root = vertices != vertices[roots]
            edges = np.unique(
                np.column_stack([vertices[roots][non_root], vertices[non_root]]).view(
                    np.int64
                ),
                axis=0,
            )
            yield pa.record_batch({"source": edges[:, 0], "target": edges[:, 1]})


def _build_blocks(fingerprints: DataFrame, count: int, block_size: int) -> DataFrame:
    """Build the blocks of both indexes, each with its sorted `codes` and the bits set or clear in all of them."""
    swap_expr = f"shiftleft(fingerprint, {_HALF_BITS}) | shiftrightunsigned(fingerprint, {_HALF_BITS})"
    codes = fingerprints.selectExpr(
        f"stack(2, false, fingerprint, true, {swap_expr}) AS (swapped, code)"
    )
    ordered = with_position(
        codes.withColumn("rank", gray_rank(col("code"))),
        ["swapped", "rank"],
        "place",
        2 * count,
    )
    blocks = ordered.groupBy(
        "swapped", expr(f"place % {max(count, 1)} div {block_size}").alias("block")
    ).agg(
        sort_array(collect_list(struct("rank", "code")))["code"].alias("codes"),
        expr("bit_and(code)").alias("ones"),
        expr("bit_and(~code)").alias("zeros"),
    )
    return materialize(blocks, "gray-index")


def _find_candidate_block_pairs(
    blocks: DataFrame, block_count: int, distance: int
) -> DataFrame:
    """Traverse the upper levels in node pairs, pruning those whose patterns exceed the distance thresholds."""
    spans = [1]
    while spans[-1] * _UPPER_FAN_OUT < block_count:
        spans.append(spans[-1] * _UPPER_FAN_OUT)
    diff_bits = "((ones & other_zeros) | (zeros & other_ones))"
    in_range = f"bit_count({diff_bits}) <= {distance} AND bit_count({diff_bits} >>> {_HALF_BITS}) <= {distance // 2}"
    pairs = blocks.sparkSession.range(2).selectExpr(
        "id = 1 AS swapped", "0L AS node", "0L AS other"
    )
    for span in reversed(spans):
        nodes = (
            blocks.groupBy("swapped", expr(f"block div {span}").alias("child"))
            .agg(bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros"))
            .withColumn("node", expr(f"child div {_UPPER_FAN_OUT}"))
        )
        pairs = (
            pairs.join(nodes, ["swapped", "node"])
            .join(
                nodes.toDF(
                    "swapped", "other_child", "other_ones", "other_zeros", "other"
                ),
                ["swapped", "other"],
            )
            .filter(f"child <= other_child AND {in_range}")
            .selectExpr("swapped", "child AS node", "other_child AS other")
        )
    return pairs


def find_spanning_edges(
    fingerprints: DataFrame,
    count: int,
    distance: int,
    block_fingerprints: int = BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Return (`source`, `target`) edges with the same connected components as all pairs within `distance`.

    `fingerprints` must hold `count` distinct values in its `fingerprint` column.
    """
    block_size = min(block_fingerprints, count // _MIN_BLOCKS + 1)
    blocks = _build_blocks(fingerprints, count, block_size)
    query_blocks = _find_candidate_block_pairs(
        blocks, -(-count // block_size), distance
    ).join(
        blocks.selectExpr("swapped", "block AS node", "codes AS queries"),
        ["swapped", "node"],
    )
    index_blocks = blocks.selectExpr("swapped", "block AS other", "codes")
    pairs = (
        repartition_for_compute(query_blocks, "swapped", "other")
        .join(index_blocks, ["swapped", "other"])
        .select("swapped", "queries", "codes")
    )
    return pairs.mapInArrow(partial(_link_blocks, distance), "source long, target long")
