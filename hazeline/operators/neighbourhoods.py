"""Fixed-radius neighbour search without enumerating every pair.

A *spot* is a distinct position, shared by any number of locations. Spots are indexed in a hierarchical grid
of cubes. When all spots of one cube are within the radius of all spots of another, a single *link* between
these two *groups* represents all their pairs. Only cubes that straddle the radius boundary are subdivided,
so a town that fits within the radius needs only a few links regardless of its number of spots.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    max_by,
    posexplode,
    struct,
)

from hazeline.functions.geo import EARTH_RADIUS_KM, cartesian_km, distance_km
from hazeline.operators.spatial import NEIGHBOUR_RADIUS_KM
from hazeline.scratch import materialize, materialize_with_metrics

# Two cubes with at most this many spot pairs are compared pairwise instead of being subdivided.
MAX_DIRECT_PAIRS = 64

_AXES = ("x", "y", "z")
# A power of two, so that rounding cannot extend a cube beyond its parent's bounds.
_SPLIT_FACTOR = 4
# Within this tolerance of the radius, fall back to the exact distance between spots.
_MARGIN_KM = 1e-6


def with_position_key(positions: DataFrame) -> DataFrame:
    """Add the position key `spot`. Locations with the same key have the same neighbours."""
    return positions.withColumn("spot", concat_ws(",", "latitude", "longitude"))


@dataclass(frozen=True)
class Neighbourhoods:
    """A compressed neighbour graph: `members` maps each `spot` to its groups, `links` each `group` to `nearby` ones.

    For every ordered pair of spots within the radius, including self-pairs, there is exactly one link
    between their groups. A spot's groups are nested, with smaller groups at greater `depth`, and all
    members of a group are within the radius of each other.
    """

    members: DataFrame
    links: DataFrame

    def legs(self) -> list[DataFrame]:
        """Return the three edge sets leading from a spot to its neighbours: spot to group, group to group, group to spot."""
        edge_sets = (
            self.members.select("spot", "group"),
            self.links,
            self.members.select("group", "spot"),
        )
        return [edges.toDF("source", "target") for edges in edge_sets]

    def zones(self) -> DataFrame:
        """Return each spot's smallest group as its `zone`. All spots in a zone have identical neighbours."""
        return self.members.groupBy("spot").agg(max_by("group", "depth").alias("zone"))


def _cube_id(radius_km: float, depth: int) -> Column:
    """Return the ID of a spot's cube at `depth`. Top-level cubes have a diagonal just under the radius."""
    side_km = 0.99 * radius_km / math.sqrt(3) / _SPLIT_FACTOR**depth
    return concat_ws(":", lit(depth), *(floor(col(axis) / side_km) for axis in _AXES))


def _compute_bounding_boxes(
    spots: DataFrame, radius_km: float, depth: int
) -> DataFrame:
    """Return each cube at `depth` with its `parent` and the minimum bounding `box` of its spots."""
    bounds = (
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in _AXES
    )
    cubes = spots.groupBy(
        _cube_id(radius_km, max(depth - 1, 0)).alias("parent"),
        _cube_id(radius_km, depth).alias("group"),
    )
    return cubes.agg(struct(*bounds, count("*").alias("spots")).alias("box"))


def _find_candidate_pairs(boxes: DataFrame, radius_km: float) -> DataFrame:
    """Pair top-level cubes by joining on a grid coarse enough that each search area overlaps at most eight cells."""
    search_radius_km = 1.6 * radius_km

    def build_cell_key(offsets: tuple[float, ...]) -> Column:
        axis_offsets = zip(_AXES, offsets, strict=True)
        indices = (
            f"floor((box.min_{axis} + {offset}D) / {2.01 * search_radius_km}D)"
            for axis, offset in axis_offsets
        )
        return expr(f"array({', '.join(indices)})")

    search_cells = explode(
        array_distinct(
            array(
                *map(
                    build_cell_key,
                    product((-search_radius_km, search_radius_km), repeat=3),
                )
            )
        )
    )
    candidates = boxes.select(build_cell_key((0, 0, 0)), "group", "box").toDF(
        "cell", "nearby", "other"
    )
    return boxes.withColumn("cell", search_cells).join(candidates, "cell")


def _classify_pairs(
    pairs: DataFrame, radius_km: float, direct_pairs: int, is_last: bool
) -> DataFrame:
    """Drop cube pairs that are entirely outside the radius and classify the rest as `linked`, `direct` or `open`."""

    def build_distance_expr(axis_template: str) -> str:
        squares = (f"pow(greatest({axis_template.format(axis)}), 2)" for axis in _AXES)
        return f"sqrt({' + '.join(squares)})"

    chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    min_distance = build_distance_expr(
        "box.min_{0} - other.max_{0}, other.min_{0} - box.max_{0}, 0"
    )
    max_distance = build_distance_expr(
        "box.max_{0} - other.min_{0}, other.max_{0} - box.min_{0}"
    )
    return pairs.filter(f"{min_distance} <= {chord + _MARGIN_KM}").selectExpr(
        "group",
        "nearby",
        f"CASE WHEN {max_distance} <= {chord - _MARGIN_KM} THEN 'linked'"
        f" WHEN {is_last} OR box.spots * other.spots <= {direct_pairs} THEN 'direct' ELSE 'open' END AS state",
    )


def _subdivide_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each cube pair into all pairs of their `children`, which are rows of `parent`, `group` and `box`."""
    parents = pairs.selectExpr("group AS parent", "nearby AS other_parent")
    return parents.join(children, "parent").join(
        children.toDF("other_parent", "nearby", "other"), "other_parent"
    )


def build_neighbourhoods(
    positions: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    direct_pairs: int = MAX_DIRECT_PAIRS,
) -> Neighbourhoods:
    """Build the exact neighbourhoods of the spots in `positions`, anywhere on the globe."""
    distinct_positions = (
        with_position_key(positions).select("spot", "latitude", "longitude").distinct()
    )
    spots = materialize(
        distinct_positions.withColumns(cartesian_km("latitude", "longitude")), "spots"
    )
    pairs = _find_candidate_pairs(
        _compute_bounding_boxes(spots, radius_km, 0), radius_km
    )
    levels = []
    while True:
        classified = _classify_pairs(
            pairs,
            radius_km,
            direct_pairs,
            is_last=radius_km / _SPLIT_FACTOR ** len(levels) < _MARGIN_KM,
        )
        level = materialize_with_metrics(
            classified, "cubes", open=count_if(col("state") == "open")
        )
        levels.append(level.rows)
        if not level.figures["open"]:
            break
        pairs = _subdivide_pairs(
            level.rows.filter("state = 'open'"),
            _compute_bounding_boxes(spots, radius_km, len(levels)),
        )

    all_pairs = reduce(DataFrame.union, levels)
    group_hierarchy = array(
        *(_cube_id(radius_km, depth) for depth in range(len(levels))), "spot"
    )
    members = spots.select("*", posexplode(group_hierarchy).alias("depth", "group"))
    leaves = members.selectExpr(
        "group AS parent", "spot AS group", "struct(latitude, longitude) AS box"
    )
    within_radius = (
        distance_km(
            "box.latitude", "box.longitude", "other.latitude", "other.longitude"
        )
        <= radius_km
    )
    direct_links = (
        _subdivide_pairs(all_pairs.filter("state = 'direct'"), leaves)
        .filter(within_radius)
        .select("group", "nearby")
    )
    links = materialize(
        all_pairs.filter("state = 'linked'")
        .select("group", "nearby")
        .union(direct_links),
        "links",
    )
    linked_members = members.join(links.select("group").distinct(), "group").select(
        "spot", "group", "depth"
    )
    return Neighbourhoods(materialize(linked_members, "members"), links)
