"""Spatial air-quality analytics: nearest-site gases, spatial outliers, grid aggregation and interpolation."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
)

from hazeline.analytics.particulates import PM25_LIMIT
from hazeline.functions.aqi import GAS_SCALES, PM_SCALES, MissingPolicy
from hazeline.functions.geo import EARTH_RADIUS_KM, distance_km, is_valid_coordinate
from hazeline.functions.times import from_epoch_nanos, truncate_to_hour
from hazeline.operators.gold import (
    gas_precedence,
    deduplicate_gas_by_hour,
    with_aqi,
    with_indices,
)
from hazeline.operators.neighbourhoods import build_neighbourhoods, with_position_key
from hazeline.operators.quantiles import percentile, ranked_values
from hazeline.operators.spatial import NEIGHBOUR_RADIUS_KM, find_nearest_sites
from hazeline.schemas import DEVICE_HOUR, GASES, LOCATION_HOUR
from hazeline.scratch import materialize, materialize_with_metrics

_SITE_COLUMNS = ["site_latitude", "site_longitude"]
# In-memory size of a gas validity period row: nine values plus three words of overhead, at eight bytes each.
_PERIOD_ROW_BYTES = 96


def _rename_site_columns(observations: DataFrame) -> DataFrame:
    return observations.withColumnsRenamed(
        {"latitude": "site_latitude", "longitude": "site_longitude"}
    )


def assign_sites(positions: DataFrame, observations: DataFrame) -> DataFrame:
    """Assign each location to its nearest polled site."""
    sites = observations.filter(
        col("timestamp").isNotNull() & is_valid_coordinate("latitude", "longitude")
    )
    return materialize(find_nearest_sites(positions, sites), "assignments")


def get_hourly_gases_by_location(
    observations: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the hourly gas observations from each location's assigned site."""
    return assignments.join(
        deduplicate_gas_by_hour(_rename_site_columns(observations), by=_SITE_COLUMNS),
        _SITE_COLUMNS,
    ).drop(*_SITE_COLUMNS)


def compute_nearest_site_aqi(
    device_hours: DataFrame,
    observations: DataFrame,
    assignments: DataFrame,
    missing: MissingPolicy = "cap",
) -> DataFrame:
    """Compute hourly AQI using gases from each location's assigned site, with no fallback to other sites."""
    site_hours = with_indices(
        deduplicate_gas_by_hour(_rename_site_columns(observations), by=_SITE_COLUMNS),
        GAS_SCALES,
    )
    indexed = (
        with_indices(device_hours, PM_SCALES)
        .join(assignments, "location_name", "left")
        .join(
            materialize(site_hours, "site-hours"),
            [*_SITE_COLUMNS, "hour_timestamp"],
            "left",
        )
    )
    return with_aqi(indexed, missing).select(
        *DEVICE_HOUR,
        *_SITE_COLUMNS,
        *GASES,
        "final_aqi",
        "aqi_health_category",
        "dominant_pollutant",
    )


def _prepare_hash_join_lookup(periods: DataFrame) -> DataFrame:
    """Materialize gas validity periods as the build side of a hash join, to avoid sorting the readings.

    Hint a shuffle hash join unless the estimated in-memory size is within the broadcast threshold.
    Spark's own estimate would use the much smaller file size.
    """
    materialized = materialize_with_metrics(periods, "periods")
    can_broadcast = (
        materialized.count * _PERIOD_ROW_BYTES
        <= periods.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return (
        materialized.rows if can_broadcast else materialized.rows.hint("shuffle_hash")
    )


def with_latest_gas(
    readings: DataFrame,
    observations: DataFrame,
    assignments: DataFrame,
    max_age_hours: int = 3,
) -> DataFrame:
    """As-of join each reading to its site's latest observation, if it is at most `max_age_hours` old.

    An observation is valid until it is superseded or expires. Validity periods do not overlap, so the
    as-of join becomes an equi-join on site and hour in which each reading matches at most once.
    Gas timestamps have minute precision, so a site-hour has at most 60 periods regardless of reading volume.
    """
    next_time = lead("gas_time").over(
        Window.partitionBy(*_SITE_COLUMNS).orderBy("gas_time")
    )
    inclusive_end = next_time - expr("INTERVAL 1 MICROSECOND")
    hours_covered = sequence(
        truncate_to_hour("gas_time"),
        truncate_to_hour("current_until"),
        expr("INTERVAL 1 HOUR"),
    )
    gas_columns = [f"chosen.{gas}" for gas in GASES]
    periods = (
        _rename_site_columns(observations)
        .dropna(subset=[*_SITE_COLUMNS, "timestamp"])
        .groupBy(*_SITE_COLUMNS, col("timestamp").alias("gas_time"))
        .agg(F.max(gas_precedence()).alias("chosen"))
        # Spark pushes this join below the aggregation's shuffle if the assignments are small enough to broadcast.
        .join(assignments, _SITE_COLUMNS, "left_semi")
        .withColumn(
            "current_until",
            least(inclusive_end, expr(f"gas_time + INTERVAL {max_age_hours} HOURS")),
        )
        .withColumn("hour", explode(hours_covered))
        .select(
            struct(*_SITE_COLUMNS).alias("site"),
            "hour",
            "gas_time",
            "current_until",
            *gas_columns,
        )
    )
    # Derive the timestamp from `time_nano`, which the output already needs, to avoid shuffling `reading_time`.
    reading_time = from_epoch_nanos(col("time_nano"))
    join_conditions = [
        *(col(name) == col(f"site.{name}") for name in _SITE_COLUMNS),
        truncate_to_hour(reading_time) == col("hour"),
        reading_time.between(col("gas_time"), col("current_until")),
    ]
    return (
        readings.join(assignments, "location_name", "left")
        .join(_prepare_hash_join_lookup(periods), join_conditions, "left")
        .select("name", "time_nano", "location_name", "pm2_5", "gas_time", *GASES)
    )


def _find_candidate_zone_hours(
    exceedances: DataFrame, group_values: DataFrame, zone_neighbours: DataFrame
) -> DataFrame:
    """Find zone-hours whose neighbour median could be below half of the zone's maximum.

    This pre-filter only needs a small histogram per group, with log-scale buckets that are 19% wide.
    """

    def bucket_sql(value: str) -> str:
        return f"floor(4 * log2(greatest({value}, {PM25_LIMIT / 2})))"

    histograms = (
        group_values.groupBy(
            "nearby", "hour_timestamp", expr(bucket_sql("pm2_5")).alias("band")
        )
        .count()
        .groupBy("nearby", "hour_timestamp")
        .agg(
            collect_list(struct("band", "count")).alias("bands"),
            F.sum("count").alias("known"),
        )
    )
    low_count_sql = "aggregate(bands, 0L, (low, each) -> low + IF(each.band <= half_peak, each.count, 0))"
    return (
        exceedances.groupBy("zone", "hour_timestamp")
        .agg(expr(bucket_sql("max(pm2_5) / 2")).alias("half_peak"))
        .join(zone_neighbours, "zone")
        .join(materialize(histograms, "tallies"), ["nearby", "hour_timestamp"])
        .groupBy("zone", "hour_timestamp")
        .agg(expr(f"2 * sum({low_count_sql}) >= sum(known) - 1").alias("possible"))
        .filter("possible")
    )


def find_spatial_outliers(
    location_hours: DataFrame, positions: DataFrame, min_neighbours: int = 2
) -> DataFrame:
    """Find hours in which a location exceeded both the PM2.5 limit and twice the lower median of its neighbours.

    An outlier is above that median, so excluding it does not change any rank up to the median. All
    locations in a zone can therefore share one ranking of the nearby values. Values are ranked only
    for zone-hours that pass the histogram pre-filter.
    """
    neighbourhoods = build_neighbourhoods(positions)
    zone_hour_keys = ["zone", "hour_timestamp"]
    zones = neighbourhoods.zones()
    measured_hours = location_hours.filter(col("pm2_5").isNotNull())
    hours_with_zone = measured_hours.join(
        with_position_key(positions).join(zones, "spot"), "location_name"
    )
    values = materialize(
        hours_with_zone.select("location_name", "spot", *zone_hour_keys, "pm2_5"),
        "hours",
    )
    exceedances = values.filter(col("pm2_5") > PM25_LIMIT)
    zone_groups = (
        neighbourhoods.members.join(zones, "spot").select("zone", "group").distinct()
    )
    zone_neighbours = materialize(
        zone_groups.join(neighbourhoods.links, "group").select("zone", "nearby"),
        "reach",
    )
    group_values = values.join(neighbourhoods.members, "spot").selectExpr(
        "group AS nearby", "hour_timestamp", "pm2_5"
    )
    candidates = _find_candidate_zone_hours(exceedances, group_values, zone_neighbours)
    neighbour_values = candidates.join(zone_neighbours, "zone").join(
        group_values, ["nearby", "hour_timestamp"]
    )
    medians = (
        ranked_values(neighbour_values, zone_hour_keys, "pm2_5")
        .withColumn("total", col("total") - 1)
        .groupBy(*zone_hour_keys)
        .agg(
            F.max("total").alias("neighbours"),
            percentile("pm2_5", 50).alias("neighbour_median"),
        )
        .filter(col("neighbours") >= min_neighbours)
    )
    return (
        exceedances.join(materialize(medians, "medians"), zone_hour_keys)
        .filter(col("pm2_5") > 2 * col("neighbour_median"))
        .select(*LOCATION_HOUR, "pm2_5", "neighbours", "neighbour_median")
    )


def aggregate_aqi_by_grid_cell(
    gold: DataFrame, positions: DataFrame, zoom_levels: tuple[int, ...] = (1, 8, 64)
) -> DataFrame:
    """Aggregate daily AQI by grid cell at each zoom level, given in cells per degree."""
    location_days = gold.groupBy("location_name", "date").agg(
        count("*").alias("rows"),
        F.sum("final_aqi").alias("aqi_sum"),
        F.max("final_aqi").alias("peak"),
    )
    zoom = col("cells_per_degree")
    return (
        location_days.join(positions, "location_name")
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            zoom,
            floor(col("latitude") * zoom).cast("int").alias("cell_y"),
            floor(col("longitude") * zoom).cast("int").alias("cell_x"),
            "date",
        )
        .agg(
            count("*").alias("locations"),
            F.sum("rows").alias("gold_rows"),
            (F.sum("aqi_sum") / F.sum("rows")).alias("avg_aqi"),
            F.max("peak").alias("max_aqi"),
            F.min(struct(-col("peak"), "location_name"))["location_name"].alias(
                "worst_location"
            ),
        )
    )


def _find_nearby_grid_nodes(
    positions: DataFrame,
    nodes_per_degree: int,
    radius_km: float,
    max_latitude: int = 85,
) -> DataFrame:
    """Find grid nodes within `radius_km` of each location, with their `distance`. Polar regions are excluded."""
    radius_degrees = 1.01 * math.degrees(radius_km / EARTH_RADIUS_KM)
    antimeridian_index = 180 * nodes_per_degree

    def grid_indices_sql(centre: str, half_width: str) -> str:
        low, high = (
            f"({centre} {sign} {half_width}) * {nodes_per_degree}" for sign in "-+"
        )
        return f"explode(sequence(int(floor({low})), int(ceil({high}))))"

    node_coordinates = (f"node_y / {nodes_per_degree}", f"node_x / {nodes_per_degree}")
    return (
        positions.filter(F.abs("latitude") <= max_latitude + radius_degrees)
        .withColumn("node_y", expr(grid_indices_sql("latitude", f"{radius_degrees}D")))
        .filter(F.abs("node_y") <= max_latitude * nodes_per_degree)
        .withColumn(
            "node_x",
            expr(
                grid_indices_sql(
                    "longitude",
                    f"{radius_degrees}D / cos(radians(abs(latitude) + {radius_degrees}D))",
                )
            ),
        )
        .withColumn(
            "node_x",
            pmod(col("node_x") + antimeridian_index, 2 * antimeridian_index)
            - antimeridian_index,
        )
        .withColumn("distance", distance_km("latitude", "longitude", *node_coordinates))
        .filter(col("distance") <= radius_km)
    )


def interpolate_pm25_grid(
    location_hours: DataFrame,
    positions: DataFrame,
    nodes_per_degree: int = 64,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_distance_km: float = 0.1,
) -> DataFrame:
    """Interpolate daily PM2.5 at grid nodes from nearby locations by inverse distance weighting (power 2)."""
    daily_means = (
        location_hours.groupBy("location_name", to_date("hour_timestamp").alias("date"))
        .agg(avg("pm2_5").alias("value"))
        .filter(col("value").isNotNull())
    )
    weight = F.pow(greatest("distance", lit(min_distance_km)), -2)
    weighted_mean = F.sum(weight * col("value")) / F.sum(weight)
    return (
        daily_means.join(
            _find_nearby_grid_nodes(positions, nodes_per_degree, radius_km),
            "location_name",
        ).groupBy("node_y", "node_x", "date")
        # Clamp the mean to the input range to guard against floating-point error.
        .agg(
            count("*").alias("sources"),
            greatest(F.min("value"), least(F.max("value"), weighted_mean)).alias(
                "pm2_5"
            ),
        )
    )
