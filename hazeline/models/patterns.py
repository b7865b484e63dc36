"""Unsupervised models: location clustering by daily profile, and source apportionment by pollutant mix."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    exp,
    hour,
    lit,
    ln,
    log1p,
    posexplode,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from hazeline.models.fitting import clip, order_deterministically
from hazeline.schemas import GASES, LOCATION_HOUR
from hazeline.scratch import materialize, materialize_with_metrics

# Particles are split into disjoint size fractions, since PM10 includes PM2.5, which includes PM1.0.
SPECIES = ("pm_below_1", "pm_1_to_2_5", "pm_2_5_to_10", *GASES)


def build_daily_profiles(location_hours: DataFrame) -> DataFrame:
    """Return centred mean log PM2.5 by hour of day for each location that has data for all 24 hours."""
    return (
        location_hours.filter(col("pm2_5") >= 0)
        .groupBy("location_name", hour("hour_timestamp").alias("hour"))
        .agg(avg(log1p("pm2_5")).alias("level"))
        .groupBy("location_name")
        .agg(
            F.expr("sort_array(collect_list(struct(hour, level))).level AS levels"),
            avg("level").alias("mean"),
        )
        .filter(size("levels") == 24)
        .selectExpr(
            "location_name", "transform(levels, level -> level - mean) AS profile"
        )
    )


def train_profile_clusters(
    profiles: DataFrame, path: str, num_clusters: int = 4, num_runs: int = 3
) -> None:
    """Run k-means to convergence with `num_runs` different seeds and save the best model."""
    points = order_deterministically(profiles, "location_name").select(
        array_to_vector(col("profile")).alias("features")
    )
    # One initialization step per cluster lets even near-identical profiles get their own centroids.
    # Each iteration lowers the cost until the centroids converge, so no iteration limit is needed.
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        tol=1e-12,
        maxIter=2**31 - 1,
        solver="row",
    )
    models = [kmeans.setSeed(seed).fit(points) for seed in range(num_runs)]
    best_model = max(
        models,
        key=lambda model: (
            np.count_nonzero(model.summary.clusterSizes),
            -model.summary.trainingCost,
        ),
    )
    best_model.save(path)


def assign_clusters(profiles: DataFrame, path: str) -> DataFrame:
    """Assign each location to the nearest saved `cluster`, with its Euclidean `distance` from the centroid."""
    model = KMeansModel.load(path)
    centroid = array(*(lit(centroid) for centroid in model.clusterCenters()))[
        col("prediction")
    ]
    squared_diffs = zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
    return model.transform(
        profiles.withColumn("features", array_to_vector(col("profile")))
    ).select(
        "location_name",
        col("prediction").alias("cluster"),
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def cluster_locations(
    location_hours: DataFrame, path: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster locations by their daily profiles and save the model to `path`."""
    profiles = materialize_with_metrics(
        build_daily_profiles(location_hours), "profiles"
    )
    if not profiles.count:
        return profiles.rows.selectExpr(
            "location_name", "0 AS cluster", "0D AS distance"
        )
    train_profile_clusters(profiles.rows, path, num_clusters)
    return assign_clusters(profiles.rows, path)


def build_hourly_mixtures(
    device_hours: DataFrame, hourly_gases: DataFrame
) -> DataFrame:
    """Return `SPECIES` concentrations per location-hour, with null for missing or negative values."""
    size_fractions = zip(
        SPECIES,
        ("avg_pm1_0", "avg_pm2_5 - avg_pm1_0", "avg_pm10_0 - avg_pm2_5"),
        strict=False,
    )
    mixtures = (
        device_hours.groupBy(*LOCATION_HOUR)
        .agg(
            *(
                F.expr(f"avg({expr}) FILTER (WHERE {expr} >= 0) AS {name}")
                for name, expr in size_fractions
            )
        )
        .join(hourly_gases, list(LOCATION_HOUR), "left")
        .withColumns({gas: when(col(gas) >= 0, col(gas)) for gas in GASES})
    )
    return materialize(mixtures.select("location_name", *SPECIES), "mixtures")


def _nonnegative_least_squares(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """For each row p of `rhs`, find the x >= 0 that minimizes `x @ gram @ x - 2 * p @ x`.

    There are only a few factors, so an exhaustive search over the sets of nonzero factors is exact and fast.
    """
    solution = np.zeros_like(rhs)
    best_gain = np.zeros(len(rhs))
    for bitmask in range(1, 2 ** len(gram)):
        support = np.flatnonzero(bitmask >> np.arange(len(gram)) & 1)
        candidate = np.zeros_like(rhs)
        candidate[:, support] = rhs[:, support] @ np.linalg.pinv(
            gram[np.ix_(support, support)]
        )
        gain = np.einsum("ij,ij->i", candidate, rhs)
        improved = (gain > best_gain) & (candidate >= 0).all(axis=1)
        solution[improved], best_gain[improved] = candidate[improved], gain[improved]
    return solution


def _estimate_source_strengths(
    batch: pa.RecordBatch, units: np.ndarray, signatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled mixtures (NaN for missing species) and the source strengths that best fit observed species.

    Each mixture is rescaled so that its norm becomes log1p(norm). Polluted hours still carry more weight,
    but a few outliers cannot dominate a source.
    """
    mixtures = (
        np.column_stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in SPECIES]
        )
        / units
    )
    norms = np.maximum(
        np.hypot.reduce(np.nan_to_num(mixtures), axis=1, keepdims=True), 1e-9
    )
    mixtures *= np.log1p(norms) / norms
    observed_masks = np.packbits(~np.isnan(mixtures), axis=1).ravel()
    strengths = np.zeros((len(batch), len(signatures)))
    for mask in np.unique(observed_masks):
        rows = np.flatnonzero(observed_masks == mask)
        species = np.flatnonzero(np.unpackbits(mask))
        basis = signatures[:, species]
        strengths[rows] = _nonnegative_least_squares(
            basis @ basis.T, mixtures[np.ix_(rows, species)] @ basis.T
        )
    return mixtures, strengths


def _compute_moments(
    units: np.ndarray, signatures: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-species Gram matrices of [source strengths, species value] over hours where it was observed."""
    for batch in batches:
        mixtures, strengths = _estimate_source_strengths(batch, units, signatures)
        augmented_matrices = (
            np.column_stack([strengths, values])[~np.isnan(values)]
            for values in mixtures.T
        )
        moments = np.ravel([matrix.T @ matrix for matrix in augmented_matrices])
        yield pa.record_batch({"cell": np.arange(len(moments)), "moment": moments})


def train_source_signatures(
    mixtures: DataFrame, path: str, num_sources: int = 3, tolerance: float = 2e-4
) -> None:
    """Fit and save source signatures by non-negative matrix factorization with alternating least squares.

    Each pass over the data collects a fixed number of sums. Iteration stops once the explained fraction improves
    by less than `tolerance`. Each species is scaled by its mean, computed with values capped at 100 times
    the geometric mean.
    """
    geo_means = mixtures.agg(*(exp(avg(ln(name))) for name in SPECIES)).first()
    means = (
        avg(clip(col(name), 0.0, 100 * (gmean or 1)))
        for name, gmean in zip(SPECIES, geo_means, strict=True)
    )
    units = np.array([mean or 1.0 for mean in mixtures.agg(*means).first()])
    # Initialize each source with high weights on a distinct subset of the species.
    signatures = 0.1 + (
        np.arange(len(SPECIES)) * num_sources // len(SPECIES)
        == np.arange(num_sources)[:, None]
    )
    explained = 0.0
    while True:
        sums = mixtures.select(*SPECIES).mapInArrow(
            partial(_compute_moments, units, signatures), "cell long, moment double"
        )
        moments = np.zeros((len(SPECIES), num_sources + 1, num_sources + 1))
        for cell, moment in sums.groupBy("cell").sum("moment").collect():
            moments.flat[cell] = moment
        signatures = np.vstack(
            [
                _nonnegative_least_squares(gram[:-1, :-1], gram[-1:, :-1])
                for gram in moments
            ]
        ).T
        previous = explained
        explained = np.sum(signatures.T * moments[:, -1, :-1]) / max(
            moments[:, -1, -1].sum(), 1
        )
        signatures /= np.maximum(signatures.sum(axis=1, keepdims=True), 1e-12)
        if explained - previous < tolerance:
            break
    model = {
        "source": range(num_sources),
        "signature": signatures.tolist(),
        "units": [units.tolist()] * num_sources,
    }
    mixtures.sparkSession.createDataFrame(pa.table(model)).write.parquet(path)


def _load_signatures(spark: SparkSession, path: str) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(spark.read.parquet(path).collect())
    return np.array(rows[0].units), np.array([row.signature for row in rows])


def compute_source_shares(mixtures: DataFrame, path: str) -> DataFrame:
    """Compute each saved source's `share` per location, with the source's signature and `marker` species.

    A signature holds one weight per species, in that species' scaled units, and its weights sum to one.
    All of a location's `hours` are included, each contributing the fitted values for its observed species.
    Shares are null for a location with no nonzero observations.
    """
    units, signatures = _load_signatures(mixtures.sparkSession, path)
    source_cols = [f"source_{source}" for source in range(len(signatures))]

    def apportion(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled, strengths = _estimate_source_strengths(batch, units, signatures)
            contributions = strengths * (~np.isnan(scaled) @ signatures.T)
            yield pa.record_batch(
                [batch["location_name"], *contributions.T],
                names=["location_name", *source_cols],
            )

    source = col("source")
    return (
        mixtures.mapInArrow(
            apportion,
            ", ".join(
                ["location_name string", *(f"{name} double" for name in source_cols)]
            ),
        )
        .groupBy("location_name")
        .agg(
            count("*").alias("hours"),
            *(F.sum(name).alias(name) for name in source_cols),
        )
        .withColumn("total", F.expr(" + ".join(source_cols)))
        .select(
            "location_name",
            "hours",
            "total",
            posexplode(array(*source_cols)).alias("source", "strength"),
        )
        .select(
            "location_name",
            source,
            lit([SPECIES[index] for index in signatures.argmax(axis=1)])[source].alias(
                "marker"
            ),
            "hours",
            try_divide("strength", "total").alias("share"),
            *(
                lit(weights.tolist())[source].alias(name)
                for name, weights in zip(SPECIES, signatures.T, strict=True)
            ),
        )
    )
