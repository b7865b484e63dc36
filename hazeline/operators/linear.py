"""Solve many independent sparse linear systems, each symmetric and positive definite.

An unknown is a row of `system`, `unknown`, `diagonal` and `constant`. A link is a row of `system`,
`unknown`, `other` and `weight`, given in one direction only. The equation of an unknown x is

    diagonal * x + (the sum over its links of weight * the linked unknown) = constant

When many unknowns share the same links, links can connect groups instead. A member is then a row of
`system`, `unknown`, `group` and `share`, and a link between two groups represents a link of weight
share * weight * share between each member of one group and each member of the other.

All systems are solved by conjugate gradients with a diagonal (Jacobi) preconditioner, each with its own step
sizes and convergence check. A system within the per-task link limit is solved in memory in a single
task. A larger one runs the same iterations as distributed joins.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, pmod, xxhash64

from hazeline.parallel import repartition_for_compute, task_count
from hazeline.scratch import materialize, materialize_with_metrics

MAX_TASK_LINKS = 1_000_000

# A system has converged when its residual has shrunk by this factor.
_TOLERANCE = 1e-10
# Small systems are sent to the Python workers in hash buckets of about this many rows.
_BUCKET_ROWS = 100_000
_KEY_COLUMNS = ["system", "unknown"]


def _build_sparse_factors(links: DataFrame, members: DataFrame | None) -> DataFrame:
    """Express the off-diagonal matrix as a product of sparse factors, with entries from `source` to `target`."""
    symmetric_links = links.selectExpr(
        "system",
        "stack(2, unknown, other, other, unknown) AS (source, target)",
        "weight",
    )
    entries = symmetric_links.withColumn(
        "weight", expr("double(weight) / IF(source = target, 2, 1)")
    )
    if members is None:
        return entries.withColumn("factor", lit(0))
    return (
        entries.withColumn("factor", lit(1))
        .union(members.selectExpr("system", "unknown", "group", "double(share)", "0"))
        .union(members.selectExpr("system", "group", "unknown", "double(share)", "2"))
    )


def _solve_in_tasks(
    unknowns: DataFrame, entries: DataFrame, num_factors: int, num_buckets: int
) -> DataFrame:
    def solve_bucket(equations: pd.DataFrame, matrix: pd.DataFrame) -> pd.DataFrame:
        endpoints = [
            matrix[["system", column]].set_axis(_KEY_COLUMNS, axis=1)
            for column in ("source", "target")
        ]
        node_ids = (
            pd.concat([equations[_KEY_COLUMNS], *endpoints])
            .groupby(_KEY_COLUMNS, sort=False)
            .ngroup()
            .to_numpy()
        )
        num_unknowns = len(equations)
        system_ids = pd.factorize(equations["system"])[0]
        (source, target), weight = (
            node_ids[num_unknowns:].reshape(2, -1),
            matrix["weight"].to_numpy(),
        )
        factor_masks = (
            matrix["factor"].to_numpy() == factor for factor in range(num_factors)
        )
        factors = [(source[mask], target[mask], weight[mask]) for mask in factor_masks]

        def sum_by_system(terms: np.ndarray) -> np.ndarray:
            return np.bincount(system_ids, terms)[system_ids]

        diagonal = equations["diagonal"].to_numpy()
        residual = equations["constant"].to_numpy()
        solution = np.zeros(num_unknowns)
        direction = residual / diagonal
        num_nodes = node_ids.max(initial=0) + 1
        error = sum_by_system(residual * direction)
        threshold = error * _TOLERANCE**2
        while (unconverged := error > threshold).any():
            partial_product = direction
            for sources, targets, weights in factors:
                partial_product = np.bincount(
                    targets, weights * partial_product[sources], num_nodes
                )
            matvec = diagonal * direction + partial_product[:num_unknowns]
            step_size = error / np.where(
                unconverged, sum_by_system(direction * matvec), np.inf
            )
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            previous_error = error
            error = sum_by_system(residual * residual / diagonal)
            direction = (
                residual / diagonal
                + error / np.where(unconverged, previous_error, np.inf) * direction
            )
        return equations[_KEY_COLUMNS].assign(value=solution)

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.withColumn("parcel", pmod(xxhash64("system"), num_buckets)).groupBy(
            "parcel"
        )

    cogrouped = group_by_bucket(unknowns).cogroup(group_by_bucket(entries))
    return cogrouped.applyInPandas(
        solve_bucket, "system string, unknown string, value double"
    )


def _with_matvec_product(state: DataFrame, factors: list[DataFrame]) -> DataFrame:
    """Add `image`, the product of the matrix and `direction`, for the systems that have not converged."""
    partial_product = state.where("unsolved").selectExpr(
        "system", "unknown AS source", "direction AS pulled"
    )
    for factor in factors:
        by_target = factor.join(partial_product, ["system", "source"]).groupBy(
            "system", col("target").alias("source")
        )
        partial_product = by_target.agg(expr("sum(weight * pulled) AS pulled"))
    joined = state.join(
        partial_product.withColumnRenamed("source", "unknown"), _KEY_COLUMNS, "left"
    )
    return joined.withColumn(
        "image", expr("diagonal * direction + zeroifnull(pulled)")
    ).drop("pulled")


def _run_solver_step(state: DataFrame) -> DataFrame:
    """Run one conjugate gradient iteration per system. Four sums give both the step size and the updated error."""
    sums = state.groupBy("system").agg(
        expr("sum(residual * residual / diagonal) AS error"),
        expr("sum(direction * image) AS curvature"),
        expr("sum(residual * image / diagonal) AS mixed"),
        expr("sum(image * image / diagonal) AS squared"),
    )
    beta_expr = "IF(unsolved, greatest(error - 2 * step * mixed + step * step * squared, 0) / error, 0)"
    return (
        state.join(sums, "system")
        .withColumn("goal", coalesce("goal", col("error") * _TOLERANCE**2))
        .withColumn("unsolved", expr("error > goal"))
        .withColumn("step", expr("IF(unsolved, error / curvature, 0)"))
        .withColumns(
            {
                "value": expr("value + step * direction"),
                "residual": expr("residual - step * image"),
            }
        )
        .withColumn("direction", expr(f"residual / diagonal + {beta_expr} * direction"))
        .select(
            *_KEY_COLUMNS,
            "diagonal",
            "value",
            "residual",
            "direction",
            "goal",
            "unsolved",
        )
    )


def _solve_distributed(
    unknowns: DataFrame, entries: DataFrame, num_factors: int
) -> DataFrame:
    # Partition and sort the matrix once. A lost executor's partitions are recomputed from the materialized entries.
    partitioned = (
        repartition_for_compute(
            entries.where(col("factor") == factor), "system", "source"
        )
        for factor in range(num_factors)
    )
    factors = [
        df.sortWithinPartitions("system", "source").persist() for df in partitioned
    ]
    initial_exprs = (
        "0D AS value",
        "constant AS residual",
        "constant / diagonal AS direction",
        "double(NULL) AS goal",
    )
    next_state = unknowns.selectExpr(
        *_KEY_COLUMNS, "diagonal", *initial_exprs, "true AS unsolved"
    )
    state = None
    while state is None or state.figures["unsolved"]:
        previous_state = state
        state = materialize_with_metrics(
            _with_matvec_product(next_state, factors),
            "gradients",
            unsolved=count_if("unsolved"),
        )
        next_state = _run_solver_step(state.rows)
        if previous_state:
            previous_state.release()
    for factor in factors:
        factor.unpersist()
    return state.rows.select(*_KEY_COLUMNS, "value")


def solve(
    unknowns: DataFrame,
    links: DataFrame,
    max_task_links: int = MAX_TASK_LINKS,
    members: DataFrame | None = None,
) -> DataFrame:
    """Return each unknown's `value`, keyed by the strings `system` and `unknown`. With `members`, links connect groups."""
    terms = (col(name).cast("double") for name in ("diagonal", "constant"))
    equations = materialize_with_metrics(
        unknowns.select(*_KEY_COLUMNS, *terms), "equations"
    )
    entries = materialize_with_metrics(_build_sparse_factors(links, members), "links")
    num_factors = 1 if members is None else 3
    inputs = (equations.rows, entries.rows)
    num_buckets = max(
        task_count(unknowns.sparkSession),
        (equations.count + entries.count) // _BUCKET_ROWS,
    )
    if entries.count <= 2 * max_task_links:
        return _solve_in_tasks(*inputs, num_factors, num_buckets)
    large_systems = materialize(
        entries.rows.groupBy("system").count().where(col("count") > 2 * max_task_links),
        "systems",
    )
    task_solutions = _solve_in_tasks(
        *(df.join(large_systems, "system", "left_anti") for df in inputs),
        num_factors,
        num_buckets,
    )
    return task_solutions.union(
        _solve_distributed(
            *(df.join(large_systems, "system", "left_semi") for df in inputs),
            num_factors,
        )
    )
