"""Exact maximum inner product search over integer vectors, using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance from that pivot. Sorted by this key, vectors are
grouped into *shells* of bounded size, which are distributed across tasks and subdivided into thin *annuli*.

Since 2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2, only vectors within a certain search radius of a query can
match its k-th best score. By the triangle inequality, any annulus whose radius differs from the query's
distance to the pivot by more than the search radius can be pruned. Each query first probes its home shell
(the one that would contain it) to establish a search radius, and then probes only the shells within it.
Only the pivots are broadcast, so the query set can be as large as the indexed set.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from hazeline.llm import arrays
from hazeline.llm.corpus import cache_per_worker, configure_session
from hazeline.llm.ordering import long_array_literal, with_position
from hazeline.parallel import repartition_for_compute
from hazeline.scratch import materialize, materialize_with_metrics

MAX_PIVOTS = 512
SAMPLE_PER_PIVOT = 32
# Maximum number of vector components per shell. A task holds one shell in memory at a time.
MAX_SHELL_COMPONENTS = 1 << 22

_KMEANS_ITERATIONS = 8
_QUERIES_PER_BATCH = 1024
# Pruning bounds are widened by this fraction of the lengths involved, well above any rounding error.
_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)
_MATCH_SCHEMA = "query struct<id: long, digest: long>, id long, score long"


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to floor(`scale` * x). Return null if any component is null or not finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to `width`."""
    values, offsets = arrays.flatten_lists(vectors)
    return arrays.to_padded_matrix(values.to_numpy(), offsets, width)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots with k-means. Centroids give compact shells, but results are exact for any pivots."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = np.random.default_rng(0).permutation(np.unique(sample, axis=0))[
        :num_pivots
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [
                sample[assignments == pivot].mean(axis=0)
                for pivot in np.unique(assignments)
            ]
        )
    return pivots


def _assign_pivots(
    vectors_df: DataFrame, pivots: Callable[[], np.ndarray]
) -> DataFrame:
    """Add each vector's `norm`, `distances` to all pivots, nearest `pivot` and distance to that pivot (`radius`)."""

    @arrow_udf("norm double, distances array<double>, pivot long, radius double")
    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        points = _to_matrix(batch, pivots().shape[1]).astype(float)
        distances = _pairwise_distances(points, pivots())
        distance_lists = arrays.to_list_array(
            distances.ravel(), np.arange(len(points) + 1) * len(pivots())
        )
        fields = [
            np.linalg.norm(points, axis=1),
            distance_lists,
            distances.argmin(axis=1),
            distances.min(axis=1),
        ]
        return pa.StructArray.from_arrays(
            fields, ["norm", "distances", "pivot", "radius"]
        )

    return vectors_df.withColumn("key", find_nearest_pivot("vector")).select(
        *vectors_df.columns, "key.*"
    )


def _inner_products(
    queries: np.ndarray, candidates: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute exact inner products, using floats if every partial sum is representable and Python ints otherwise."""
    if max_magnitude < 2**52:
        return (queries.astype(float) @ candidates.T.astype(float)).astype(np.int64)
    return np.clip(
        queries.astype(object) @ candidates.T.astype(object),
        _INT64_INFO.min,
        _INT64_INFO.max,
    ).astype(np.int64)


class _Shell:
    """A block of vectors assigned to one pivot, sorted by radius."""

    def __init__(self, members: pa.RecordBatch, width: int, annulus_rows: int):
        self._ids = members["id"].to_numpy()
        self._vectors = _to_matrix(members["vector"], width)
        starts = np.arange(0, len(members), annulus_rows)
        radius = members["radius"].to_numpy()
        self._annuli = [slice(start, start + annulus_rows) for start in starts]
        self._inner = radius[starts]
        self._outer = np.maximum.reduceat(radius, starts)
        self._longest = np.maximum.reduceat(members["norm"].to_numpy(), starts)

    def search(self, probes: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's top `k` matches in this shell that score at least its `floor` threshold."""
        query_ids = probes["id"].to_numpy()
        vectors = _to_matrix(probes["vector"], self._vectors.shape[1])
        norm = probes["norm"].to_numpy()[:, None]
        radius = probes["radius"].to_numpy()[:, None]
        thresholds = probes["floor"].to_numpy().copy()
        min_distance = np.maximum(self._inner - radius, radius - self._outer)
        error_scale = norm + radius + self._longest
        upper_bound = (
            norm**2 + self._longest**2 - np.maximum(min_distance, 0) ** 2
        ) / 2 + _TOLERANCE * error_scale**2
        pending = np.argsort(min_distance.mean(axis=0))
        query_idx, match_ids, match_scores = np.empty((3, 0), np.int64)
        while len(
            pending := pending[
                (upper_bound[:, pending] >= thresholds[:, None]).any(axis=0)
            ]
        ):
            annulus, pending = pending[0], pending[1:]
            active = np.flatnonzero(upper_bound[:, annulus] >= thresholds)
            members = self._annuli[annulus]
            max_magnitude = norm[active].max() * self._longest[annulus]
            scores = _inner_products(
                vectors[active], self._vectors[members], max_magnitude
            )
            rows, cols = np.nonzero(
                (scores >= thresholds[active, None])
                & (query_ids[active, None] != self._ids[members])
            )
            query_idx = np.append(query_idx, active[rows])
            match_ids = np.append(match_ids, self._ids[members][cols])
            match_scores = np.append(match_scores, scores[rows, cols])
            order = np.lexsort((match_ids, ~match_scores, query_idx))
            rank = arrays.concat_ranges(0, np.bincount(query_idx))
            kth_best = order[rank == k - 1]
            top_k = order[rank < k]
            thresholds[query_idx[kth_best]] = match_scores[kth_best]
            query_idx = query_idx[top_k]
            match_ids = match_ids[top_k]
            match_scores = match_scores[top_k]
        return pa.record_batch(
            {
                "query": probes["query"].take(query_idx),
                "id": match_ids,
                "score": match_scores,
            }
        )


def _search_shells(
    width: int, annulus_rows: int, k: int, batches: Iterator[pa.RecordBatch]
):
    """Load each shell into memory and stream its queries against it. A shell's vectors must precede its queries."""

    def split_by_key() -> Iterator[tuple[tuple[int, int, bool], pa.RecordBatch]]:
        for batch in batches:
            keys = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("pivot", "shell", "is_query")
            ]
            for start, end in pairwise(
                [*np.flatnonzero(arrays.mark_run_starts(*keys)), len(batch)]
            ):
                yield tuple(key[start] for key in keys), batch[start:end]

    for (_, _, is_query), group in groupby(split_by_key(), key=lambda item: item[0]):
        if not is_query:
            shell = _Shell(
                pa.concat_batches([rows for _, rows in group]), width, annulus_rows
            )
            continue
        for _, probes in group:
            for start in range(0, len(probes), _QUERIES_PER_BATCH):
                yield shell.search(probes.slice(start, _QUERIES_PER_BATCH), k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors_df = df.select(
        col("vec_id").cast("long").alias("id"), col("vector").cast("array<long>")
    )
    return vectors_df.filter(col("id").isNotNull() & forall("vector", isnotnull))


class PivotIndex:
    """An index over rows of `vec_id` and an integer `vector`. Other columns are ignored.

    Pivots are fitted on a sample of at most `SAMPLE_PER_PIVOT` vectors per pivot, but every vector is indexed.
    Rows with a null id, vector or component are excluded as both candidates and queries. Short vectors
    are zero-padded. Shell and annulus sizes do not affect the result.
    """

    def __init__(
        self,
        vectors_df: DataFrame,
        pivots: int | None = None,
        shell_rows: int | None = None,
        annulus_rows: int = 256,
    ):
        spark = configure_session(vectors_df.sparkSession)
        valid_df = _filter_valid_vectors(vectors_df)
        num_vectors, width = valid_df.agg(count("*"), F.max(size("vector"))).first()
        self._width = max(width or 0, 1)
        self._annulus_rows = annulus_rows
        pivots = min(MAX_PIVOTS, pivots or math.isqrt(num_vectors) // 4 + 1)
        # Larger shells reduce query replication, but a skewed pivot must still be split across tasks.
        shell_rows = (
            shell_rows
            or min(MAX_SHELL_COMPONENTS // self._width, 2 * num_vectors // pivots) + 1
        )
        sample_size = pivots * SAMPLE_PER_PIVOT
        sample = (
            valid_df.sample(min(1.0, sample_size / max(num_vectors, 1)), seed=0)
            .limit(sample_size)
            .toArrow()
        )
        centroids = _fit_pivots(
            _to_matrix(sample["vector"].combine_chunks(), self._width).astype(float),
            pivots,
        )
        self._pivots = cache_per_worker(spark, centroids, np.asarray)
        assigned = materialize_with_metrics(
            _assign_pivots(valid_df, self._pivots).drop("distances"), "vectors"
        )
        ordered_df = with_position(
            assigned.rows, ["pivot", "radius", "id"], "shell", num_vectors
        )
        pivot_counts = dict(assigned.rows.groupBy("pivot").count().collect())
        pivot_offsets = long_array_literal(
            arrays.lengths_to_offsets(
                [pivot_counts.get(pivot, 0) for pivot in range(len(centroids))]
            )
        )
        shell_id = floor((col("shell") - pivot_offsets[col("pivot")]) / shell_rows)
        self._members = materialize(
            ordered_df.withColumn("shell", shell_id), "pivot-index"
        )
        assigned.release()
        shell_bounds_df = self._members.groupBy("pivot", "shell").agg(
            F.min("radius").alias("inner"),
            F.max("radius").alias("outer"),
            F.max("norm").alias("longest"),
        )
        window = Window.partitionBy("pivot").orderBy("shell")
        neighbour_cols = {
            "below": lag("outer").over(window),
            "is_last": lead("shell").over(window).isNull(),
        }
        self._shells = materialize(
            shell_bounds_df.withColumns(neighbour_cols), "shells"
        )

    def search(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return each query's top `k` inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

        Ties are broken by ascending id. Rows with the query's own id are excluded, and a query with fewer
        than `k` candidates returns all of them. Queries are deduplicated, but duplicate candidates are
        ranked separately. Scores that overflow a long are clamped to its range.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        keyed_df = (
            _filter_valid_vectors(queries_df)
            .distinct()
            .withColumn("query", struct("id", xxhash64("vector").alias("digest")))
        )
        assigned_df = materialize(_assign_pivots(keyed_df, self._pivots), "queries")
        in_shell = expr(
            "(below IS NULL OR radius > below) AND (is_last OR radius <= outer)"
        )
        home_probes_df = assigned_df.join(self._shells, "pivot").filter(in_shell)
        home_matches_df = materialize(
            self._matches(home_probes_df.withColumn("floor", lit(_INT64_INFO.min)), k),
            "matches",
        )
        thresholds_df = home_matches_df.groupBy("query").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        # The last lower bound holds because a vector is at least as close to its own pivot as to the query's.
        min_distance_sql = (
            "greatest(0, inner - radius, radius - outer, (radius - home_radius) / 2)"
        )
        upper_bound = expr(
            f"(norm * norm + longest * longest - pow({min_distance_sql}, 2)) / 2 + {_TOLERANCE} * pow(norm + radius + longest, 2)"
        )
        other_probes_df = (
            assigned_df.join(thresholds_df, "query", "left")
            .withColumn("floor", coalesce("floor", lit(_INT64_INFO.min)))
            .withColumnsRenamed({"pivot": "home", "radius": "home_radius"})
            .select("*", posexplode("distances").alias("pivot", "radius"))
            .join(self._shells, "pivot")
            .filter(
                (upper_bound >= col("floor"))
                & ~((col("pivot") == col("home")) & in_shell)
            )
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "id")
        )
        ranked_df = (
            home_matches_df.unionByName(self._matches(other_probes_df, k))
            .withColumn("rank", rank)
            .filter(col("rank") <= k)
        )
        return ranked_df.selectExpr(
            "query.id AS query_id", "rank", "id AS vec_id", "score"
        )

    def _matches(self, probes_df: DataFrame, k: int) -> DataFrame:
        queries_df = probes_df.select(
            *self._members.columns, "query", "floor", lit(True).alias("is_query")
        )
        combined_df = self._members.withColumn("is_query", lit(False)).unionByName(
            queries_df, allowMissingColumns=True
        )
        ordered_df = repartition_for_compute(
            combined_df, "pivot", "shell"
        ).sortWithinPartitions("pivot", "shell", "is_query", "radius")
        return ordered_df.mapInArrow(
            partial(_search_shells, self._width, self._annulus_rows, k), _MATCH_SCHEMA
        )
