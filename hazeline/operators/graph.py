"""Connected components and shortest paths over edge lists with string or long `source` and `target` columns.

Both algorithms iterate until convergence, so they handle paths of any length.
Each iteration is materialized to truncate the lineage.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from hazeline.parallel import task_count
from hazeline.scratch import MaterializedResult, materialize_with_metrics

BLOCK_EDGES = 500_000

_MIN_TASK_EDGES = 200
_RINGS_PER_TABLE = 32


def _choose_task_count(edges: MaterializedResult, block_edges: int) -> int:
    """Use the session's full parallelism if each task gets enough edges, and more tasks if blocks would overflow."""
    parallelism = min(
        task_count(edges.rows.sparkSession), edges.count // _MIN_TASK_EDGES
    )
    return max(parallelism, 2 * edges.count // block_edges + 1)


def _iter_blocks(
    batches: Iterator[pd.DataFrame], block_size: int
) -> Iterator[pd.DataFrame]:
    """Rebatch a partition into DataFrames of at most `block_size` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), block_size):
            chunk = batch.iloc[start : start + block_size]
            if row_count + len(chunk) > block_size:
                yield pd.concat(buffer)
                buffer, row_count = [], 0
            buffer.append(chunk)
            row_count += len(chunk)
    if buffer:
        yield pd.concat(buffer)


def union_components(
    roots: np.ndarray, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Apply new edges with vectorized union-find and return the updated `roots`, each node's lowest connected node."""
    while (unmerged := roots[source] != roots[target]).any():
        source = source[unmerged]
        target = target[unmerged]
        endpoint_roots = roots[source], roots[target]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_block_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to its root (`leader`): the connected node with the lowest `priority` within the block."""
    codes, nodes = pd.factorize(
        pd.concat([edges["source"], edges["target"]]).to_numpy()
    )
    # Hashed priorities are independent of ID order, so a long chain shrinks by a constant factor per iteration.
    priority = pd.util.hash_array(nodes, categorize=False).view(np.int64)
    order = np.argsort(priority)
    nodes, priority = nodes[order], priority[order]
    source, target = np.argsort(order)[codes].reshape(2, -1)
    roots = union_components(np.arange(len(nodes)), source, target)
    return pd.DataFrame(
        {"node": nodes, "priority": priority[roots], "leader": nodes[roots]}
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    lookup = roots.select(col("node").alias(column), "leader")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("leader", column))
        .drop("leader")
    )


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Label every `node` that has an edge with its `component`, identified by one of the component's nodes.

    In each iteration, tasks run union-find on blocks of at most `block_edges` edges. Nodes are then
    replaced by their roots, and only edges between different roots remain for the next iteration.
    """

    def find_partition_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(_find_block_roots, _iter_blocks(batches, block_edges))

    remaining = materialize_with_metrics(edges.select("source", "target"), "edges")
    labels = None
    node_type = dict(edges.dtypes)["source"]
    while labels is None or remaining.count:
        roots = materialize_with_metrics(
            remaining.rows.repartitionByRange(
                _choose_task_count(remaining, block_edges), "source", "target"
            )
            .mapInPandas(
                find_partition_roots,
                f"node {node_type}, priority long, leader {node_type}",
            )
            .groupBy("node")
            .agg(F.min(struct("priority", "leader"))["leader"].alias("leader")),
            "leaders",
        ).rows
        labels = (
            roots.toDF("node", "component")
            if labels is None
            else _relabel(labels, "component", roots)
        )
        contracted = _relabel(
            _relabel(remaining.rows, "source", roots), "target", roots
        )
        cross_edges = contracted.where(col("source") != col("target")).select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        previous = remaining
        remaining = materialize_with_metrics(cross_edges.distinct(), "edges")
        previous.release()
    return labels.select("node", "component")


def propagate_one_hop(labels: DataFrame, *edge_sets: DataFrame) -> DataFrame:
    """Propagate each node's `origin` through the edge sets in order, keeping the minimum per target node."""
    for edges in edge_sets:
        messages = edges.join(labels.selectExpr("node AS source", "origin"), "source")
        labels = messages.groupBy(col("target").alias("node")).agg(
            F.min("origin").alias("origin")
        )
    return labels


def find_nearest_origins(start_nodes: DataFrame, *edge_sets: DataFrame) -> DataFrame:
    """Return the minimum `hops` and nearest `origin` of each `node` reachable from `start_nodes`, by breadth-first search.

    A hop traverses `edge_sets` in order and must be symmetric. Ties go to the lowest origin. Each iteration
    expands only the latest frontier, and by symmetry can only revisit nodes in the last two frontiers.
    """
    frontiers = [
        materialize_with_metrics(
            start_nodes.select("node", lit(0).alias("hops"), "origin"), "ring"
        )
    ]
    hops = 0
    while frontiers[-1].count:
        hops += 1
        recently_visited = reduce(
            DataFrame.union, (frontier.rows for frontier in frontiers[-2:])
        )
        unvisited = propagate_one_hop(frontiers[-1].rows, *edge_sets).join(
            recently_visited, "node", "left_anti"
        )
        frontiers.append(
            materialize_with_metrics(
                unvisited.select("node", lit(hops).alias("hops"), "origin"), "ring"
            )
        )
        if len(frontiers) > _RINGS_PER_TABLE:
            to_compact = frontiers[:-2]
            frontiers[:-2] = [
                materialize_with_metrics(
                    reduce(
                        DataFrame.union, (frontier.rows for frontier in to_compact)
                    ).hint("rebalance"),
                    "rings",
                )
            ]
            for frontier in to_compact:
                frontier.release()
    return reduce(DataFrame.union, (frontier.rows for frontier in frontiers))
