"""Spatial joins implemented as equi-joins on the cells of a 3D grid.

Points are rows with `latitude` and `longitude`. Both joins are exact anywhere on the globe.
"""

import math
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
)

from hazeline.functions.geo import cartesian_km, distance_km, is_valid_coordinate
from hazeline.operators.quantiles import lower_medians
from hazeline.parallel import repartition_for_compute
from hazeline.scratch import materialize

NEIGHBOUR_RADIUS_KM = 2.0

_AXES = ("x", "y", "z")
_CHUNK_POINTS = 512
# Cell edge length at each grid level of the nearest-site search. Eight top-level cells cover the Earth.
_CUBE_SIZES_KM = (8192, 1024, 128, 16, 2, 0.25)
# Pruning tolerance: a site within a metre of the nearest distance can still tie after rounding.
_TIE_MARGIN_KM = 0.002


def compute_location_positions(readings: DataFrame) -> DataFrame:
    """Compute each location's position as the per-axis lower median of its valid coordinates.

    The result is materialized because spatial joins scan their input several times.
    """
    latitude = "location_latitude"
    longitude = "location_longitude"
    is_valid = is_valid_coordinate(latitude, longitude) & expr(
        f"{latitude} != 0 OR {longitude} != 0"
    )
    # Avoid a filter here: predicate pushdown would parse the coordinates twice.
    coordinates_df = readings.select(
        "location_name",
        posexplode_outer(when(is_valid, array(latitude, longitude))).alias(
            "axis", "degrees"
        ),
    )
    medians_df = lower_medians(coordinates_df, ["location_name", "axis"], "degrees")
    axis_aggregates = (
        F.max(when(col("axis") == axis, col("median"))).alias(name)
        for axis, name in enumerate(("latitude", "longitude"))
    )
    return materialize(
        medians_df.groupBy("location_name").agg(*axis_aggregates), "positions"
    )


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(cartesian_km("latitude", "longitude"))


def _grid_cell(size_km: float, shifts: tuple[float, ...] = (0, 0, 0)) -> Column:
    indices = (
        f"floor(({axis} + {shift}D) / {size_km}D) AS {axis}"
        for axis, shift in zip(_AXES, shifts, strict=True)
    )
    return expr(f"struct({', '.join(indices)})")


def _find_pairs_within(
    positions: DataFrame, radius_km: float, chunk_points: int
) -> DataFrame:
    """Return all pairs of points at most `radius_km` apart, including self-pairs.

    Cells are twice the radius wide, so the corners of a point's bounding cube identify every cell
    that can contain a match. Dense cells are salted into chunks to spread skewed keys across tasks.
    """
    padded_km = radius_km * 1.001
    cell_km = 2 * padded_km * 1.001
    points_df = _with_cartesian_coordinates(positions).withColumn(
        "cell", _grid_cell(cell_km)
    )
    chunk_counts_df = points_df.groupBy("cell").agg(
        ceil(count("*") / chunk_points).alias("chunks")
    )
    neighbours_df = points_df.join(chunk_counts_df, "cell").select(
        "cell",
        pmod(xxhash64("location_name"), "chunks").alias("chunk"),
        col("location_name").alias("neighbour_name"),
        col("latitude").alias("to_latitude"),
        col("longitude").alias("to_longitude"),
    )
    corners = array_distinct(
        array(
            *(
                _grid_cell(cell_km, shifts)
                for shifts in product((-padded_km, padded_km), repeat=3)
            )
        )
    )
    probes_df = (
        points_df.withColumn("cell", explode(corners))
        .join(chunk_counts_df, "cell")
        .withColumn("chunk", explode(sequence(lit(0), col("chunks") - 1)))
        .select("cell", "chunk", "location_name", "latitude", "longitude")
    )
    distance = distance_km("latitude", "longitude", "to_latitude", "to_longitude")
    return (
        repartition_for_compute(probes_df, "cell", "chunk")
        .join(neighbours_df, ["cell", "chunk"])
        .select(
            "location_name",
            "neighbour_name",
            "latitude",
            "longitude",
            distance.alias("distance_km"),
        )
        .filter(col("distance_km") <= radius_km)
    )


def find_neighbours_within(
    positions: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    chunk_points: int = _CHUNK_POINTS,
) -> DataFrame:
    """Pair each location with every other location at most `radius_km` away, in both directions."""
    return _find_pairs_within(positions, radius_km, chunk_points).filter(
        "location_name != neighbour_name"
    )


def _box_distance(axis_template: str) -> Column:
    terms = (f"pow({axis_template.format(axis)}, 2)" for axis in _AXES)
    return expr(f"sqrt({' + '.join(terms)})")


def find_nearest_sites(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each location's nearest site at any distance, as `site_latitude`, `site_longitude` and `site_metres`.

    Distances are rounded to whole metres, and ties are broken by lowest latitude, then longitude.
    The search is branch-and-bound over a hierarchical grid. Each level prunes the cells whose lower distance
    bound exceeds the location's smallest upper bound, leaving few candidate sites for the final join.
    """
    sites_df = materialize(
        _with_cartesian_coordinates(sites.select("latitude", "longitude").distinct()),
        "sites",
    )
    octants = (
        expr(f"struct({x}L AS x, {y}L AS y, {z}L AS z)")
        for x, y, z in product((-1, 0), repeat=3)
    )
    candidates_df = (
        _with_cartesian_coordinates(repartition_for_compute(positions, "location_name"))
        .withColumn("cell", explode(array(*octants)))
        .withColumn("assured", lit(math.inf))
    )
    lower_bound = _box_distance("greatest(low_{0} - {0}, {0} - high_{0}, 0)")
    upper_bound = _box_distance("greatest({0} - low_{0}, high_{0} - {0})")
    is_candidate = lower_bound <= col("assured") + _TIE_MARGIN_KM
    for outer_km, inner_km in pairwise(_CUBE_SIZES_KM):
        bounds_df = sites_df.groupBy(
            _grid_cell(outer_km).alias("cell"), _grid_cell(inner_km).alias("inner_cell")
        ).agg(
            *(expr(f"min({axis}) AS low_{axis}") for axis in _AXES),
            *(expr(f"max({axis}) AS high_{axis}") for axis in _AXES),
        )
        candidates_df = (
            candidates_df.join(bounds_df, "cell")
            .filter(is_candidate)
            .withColumn(
                "assured", F.min(upper_bound).over(Window.partitionBy("location_name"))
            )
            .filter(is_candidate)
            .select(
                "location_name",
                "latitude",
                "longitude",
                *_AXES,
                "assured",
                col("inner_cell").alias("cell"),
            )
        )
    leaves_df = sites_df.select(
        _grid_cell(_CUBE_SIZES_KM[-1]).alias("cell"),
        col("latitude").alias("site_latitude"),
        col("longitude").alias("site_longitude"),
    )
    distance_metres = F.round(
        distance_km("latitude", "longitude", "site_latitude", "site_longitude") * 1000
    )
    return (
        candidates_df.join(leaves_df, "cell")
        .withColumn("site_metres", distance_metres.cast("long"))
        .groupBy("location_name")
        .agg(
            F.min(struct("site_metres", "site_latitude", "site_longitude")).alias(
                "nearest"
            )
        )
        .select(
            "location_name",
            "nearest.site_latitude",
            "nearest.site_longitude",
            "nearest.site_metres",
        )
    )
