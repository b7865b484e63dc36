"""Graph analytics on the sensor network, where edges connect nearby locations and co-located devices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    expr,
    lag,
    lit,
    ln,
    struct,
)

from hazeline.analytics.particulates import PM25_LIMIT, valid_days
from hazeline.functions.times import hourly_window, to_epoch_hour, with_hour_number
from hazeline.operators.graph import (
    connected_components,
    find_nearest_origins,
    propagate_one_hop,
)
from hazeline.operators.linear import MAX_TASK_LINKS, solve
from hazeline.operators.neighbourhoods import (
    Neighbourhoods,
    build_neighbourhoods,
    with_position_key,
)
from hazeline.schemas import DEVICE_HOUR, LOCATION_HOUR
from hazeline.scratch import materialize


def _make_node_id(prefix: Column, column_name: str) -> Column:
    """Build a node id that uniquely identifies a prefix (a number, date or word) and a string column's value."""
    return concat(prefix.cast("string"), lit(":"), column_name)


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected `component` of each row's `node`. An isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _assign_episode_nodes(exceedances: DataFrame) -> DataFrame:
    """Assign an episode `node` to each polluted position and hour.

    An episode continues as long as at least one location at the position stays polluted from one hour to the next.
    """
    episode_id = count_if(~col("continues")).over(hourly_window("spot"))
    position_hours = exceedances.groupBy("spot", "hour").agg(
        bool_or("continues").alias("continues")
    )
    return materialize(
        position_hours.select(
            "spot", "hour", _make_node_id(episode_id, "spot").alias("node")
        ),
        "spells",
    )


def _link_overlapping_episodes(
    episodes: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Build edges between nearby episodes that overlap in time: a star within each group, and one edge per group link."""
    group_episodes = episodes.join(neighbourhoods.members, "spot")
    hubs = materialize(
        group_episodes.groupBy("group", "hour").agg(F.min("node").alias("source")),
        "hubs",
    )
    intra_group_edges = group_episodes.join(hubs, ["group", "hour"]).select(
        "source", col("node").alias("target")
    )
    inter_group_edges = (
        neighbourhoods.links.filter("group < nearby")
        .join(hubs, "group")
        .join(hubs.toDF("nearby", "hour", "target"), ["nearby", "hour"])
        .select("source", "target")
    )
    return (
        intra_group_edges.union(inter_group_edges).filter("source != target").distinct()
    )


def find_regional_events(
    location_hours: DataFrame, positions: DataFrame, threshold: float = PM25_LIMIT
) -> DataFrame:
    """Group polluted location-hours into regional events using connected components.

    Location-hours are connected if they are consecutive hours at one location, or the same hour at neighbouring ones.
    """
    is_consecutive = (
        lag("hour").over(hourly_window("location_name")).eqNullSafe(col("hour") - 1)
    )
    # A location without coordinates gets its own position key and has no neighbours.
    position_key = coalesce("spot", _make_node_id(lit("unplaced"), "location_name"))
    exceedances = materialize(
        with_hour_number(location_hours.filter(col("pm2_5") > threshold))
        .join(with_position_key(positions), "location_name", "left")
        .select(
            *LOCATION_HOUR,
            "hour",
            "pm2_5",
            position_key.alias("spot"),
            is_consecutive.alias("continues"),
        ),
        "polluted",
    )
    episodes = _assign_episode_nodes(exceedances)
    neighbourhoods = build_neighbourhoods(positions)
    return (
        _with_component(
            exceedances.join(episodes, ["spot", "hour"]),
            _link_overlapping_episodes(episodes, neighbourhoods),
        )
        .groupBy("component", "location_name")
        .agg(
            F.min("hour_timestamp").alias("first"),
            F.max("hour_timestamp").alias("last"),
            count("*").alias("hours"),
            F.max("pm2_5").alias("peak"),
        )
        .groupBy("component")
        .agg(
            F.min(struct("first", "location_name"))["location_name"].alias("origin"),
            F.min("first").alias("start_hour"),
            F.max("last").alias("end_hour"),
            count("*").alias("locations"),
            F.sum("hours").alias("location_hours"),
            F.max("peak").alias("peak_pm2_5"),
        )
        .drop("component")
    )


def compute_hops_to_monitors(
    positions: DataFrame, monitor_hours: DataFrame
) -> DataFrame:
    """Find each location's nearest reference monitor by hop count, or null if none is reachable."""
    monitors = monitor_hours.select(
        "location_name", lit(True).alias("is_monitor")
    ).distinct()
    locations = with_position_key(positions).join(monitors, "location_name", "left")
    edge_sets = build_neighbourhoods(positions).legs()
    # Start the search after the first hop, which also reaches other locations at a monitor's own position.
    initial_frontier = propagate_one_hop(
        locations.filter("is_monitor").selectExpr(
            "spot AS node", "location_name AS origin"
        ),
        *edge_sets,
    )
    nearest_monitors = find_nearest_origins(
        initial_frontier, *edge_sets
    ).withColumnRenamed("node", "spot")
    return locations.join(nearest_monitors, "spot", "left").selectExpr(
        "location_name",
        "IF(is_monitor, 0, hops + 1) AS hops",
        "IF(is_monitor, location_name, origin) AS monitor_name",
    )


def fit_device_gains(
    device_hours: DataFrame,
    shrinkage: float = 0.1,
    max_task_links: int = MAX_TASK_LINKS,
) -> DataFrame:
    """Jointly fit each device's gain from all hours in which it was co-located with another device.

    The model is ln(PM2.5) = location-hour level + device bias, fitted by least squares with an L2
    penalty of `shrinkage` * bias^2 per device-hour. The normal equations decompose into one independent
    system per connected component of locations, linked by devices that moved between them.
    """
    log_values = materialize(
        device_hours.filter(col("avg_pm2_5") > 0).select(
            *DEVICE_HOUR, ln("avg_pm2_5").alias("logarithm")
        ),
        "hours",
    )
    levels = materialize(
        log_values.groupBy(*LOCATION_HOUR)
        .agg(count("*").alias("diagonal"), F.sum("logarithm").alias("constant"))
        .filter(col("diagonal") >= 2),
        "levels",
    )
    colocated = log_values.join(levels, list(LOCATION_HOUR), "left_semi")
    level_id = _make_node_id(to_epoch_hour(), "location_name")
    device_id = _make_node_id(lit("device"), "name")
    location_id = _make_node_id(lit("location"), "location_name")
    systems = connected_components(
        colocated.select(
            location_id.alias("source"), device_id.alias("target")
        ).distinct()
    )

    def with_system_id(df: DataFrame, node_id: Column) -> DataFrame:
        return (
            df.withColumn("node", node_id)
            .join(systems, "node")
            .withColumnRenamed("component", "system")
        )

    devices = materialize(
        colocated.groupBy("name").agg(
            count("*").alias("hours"), F.sum("logarithm").alias("constant")
        ),
        "devices",
    ).withColumns({"unknown": device_id, "diagonal": col("hours") * (1 + shrinkage)})
    unknowns = with_system_id(
        levels.withColumn("unknown", level_id), location_id
    ).unionByName(with_system_id(devices, device_id), allowMissingColumns=True)
    links = with_system_id(colocated, location_id).withColumns(
        {"unknown": level_id, "other": device_id, "weight": lit(1)}
    )
    biases = solve(unknowns, links, max_task_links)
    return devices.join(biases, "unknown").select(
        "name", "hours", exp("value").alias("gain")
    )


def _count_daily_spot_coverage(
    locations: DataFrame, daily_means: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Count locations with (`measured`) and without (`silent`) a daily mean, per position and date.

    Only dates with a measurement somewhere in the position's connected component are included.
    Each component and date forms one linear `system`.
    """
    membership_edges, inter_group_edges, _ = neighbourhoods.legs()
    components = connected_components(
        membership_edges.union(inter_group_edges)
    ).withColumnRenamed("node", "spot")
    measured_totals = daily_means.groupBy("spot", "date").agg(
        count("*").alias("measured"), F.sum("pm2_5").alias("total")
    )
    dates_with_data = (
        measured_totals.join(components, "spot").select("component", "date").distinct()
    )
    return (
        locations.groupBy("spot")
        .agg(count("*").alias("locations"))
        .join(components, "spot")
        .join(dates_with_data, "component")
        .join(measured_totals, ["spot", "date"], "left")
        .fillna({"measured": 0, "total": 0.0})
        .withColumns(
            {
                "silent": col("locations") - col("measured"),
                "system": _make_node_id(col("date"), "component"),
            }
        )
    )


def impute_from_neighbours(
    location_hours: DataFrame,
    positions: DataFrame,
    max_task_links: int = MAX_TASK_LINKS,
) -> DataFrame:
    """Impute PM2.5 for locations without a valid daily mean, so that each value is the mean of its neighbours.

    Unmeasured locations at the same position all get the same value, so their equations are summed into one.
    """
    locations = with_position_key(positions).select("location_name", "spot")
    daily_means = materialize(
        valid_days(location_hours).join(locations, "location_name"), "days"
    )
    neighbourhoods = build_neighbourhoods(positions)
    daily_coverage = materialize(
        _count_daily_spot_coverage(locations, daily_means, neighbourhoods).join(
            neighbourhoods.members, "spot"
        ),
        "spot-days",
    )
    sum_exprs = (
        F.sum(name).alias(f"near_{name}")
        for name in ("locations", "measured", "silent", "total")
    )
    group_totals = materialize(
        daily_coverage.groupBy("system", "group").agg(*sum_exprs), "group-days"
    )
    links = (
        group_totals.filter("near_silent > 0")
        .select("system", "group")
        .join(neighbourhoods.links, "group")
        .join(group_totals.withColumnRenamed("group", "nearby"), ["system", "nearby"])
    )
    sum_columns = ("near_locations", "near_measured", "near_total")
    neighbour_totals = links.groupBy("system", "group").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    members = daily_coverage.filter("silent > 0").withColumnsRenamed(
        {"spot": "unknown", "silent": "share"}
    )
    # Each location is counted as its own neighbour; that term appears on both sides of its equation and cancels out.
    equations = (
        members.join(neighbour_totals, ["system", "group"])
        .groupBy("system", "date", "unknown", "share")
        .agg(
            expr("share * sum(near_locations) AS diagonal"),
            expr("share * sum(near_total) AS constant"),
            expr("sum(near_measured) AS measured_neighbours"),
        )
    )
    unknowns = materialize(equations, "equations")
    couplings = links.filter("near_silent > 0 AND group <= nearby").selectExpr(
        "system", "group AS unknown", "nearby AS other", "-1 AS weight"
    )
    return (
        unknowns.join(
            solve(unknowns, couplings, max_task_links, members), ["system", "unknown"]
        )
        .join(locations.withColumnRenamed("spot", "unknown"), "unknown")
        .join(daily_means, ["location_name", "date"], "left_anti")
        .selectExpr("location_name", "date", "measured_neighbours", "value AS pm2_5")
    )
