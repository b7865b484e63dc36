-- The earlier AQI is computed again from the rows that had landed by then.
-- uses: gold_aqi_build, readings, typed_snapshots, scored_observations, standard_bands
WITH earlier_means AS (
    SELECT location_name, name, date_trunc('hour', reading_time) AS hour_timestamp,
        round(sum(pm2_5) / (count(pm2_5) * 1e4)) / 100 AS fine,
        round(sum(pm10_0) / (count(pm10_0) * 1e4)) / 100 AS coarse
    FROM (
        SELECT location_name, name, reading_time,
            (try_cast(COLUMNS('^pm\d+_\d$')::VARCHAR AS DECIMAL(18, 6))::DECIMAL(30, 6) * 1000000)::BIGINT
        FROM readings
        WHERE landed_at < '2025-02-01'
    )
    GROUP BY ALL
), earlier_gas AS (
    SELECT hour_timestamp, arg_min(greatest(no2_index, so2_index, ozone_index, co_index), precedence) AS gas_aqi
    FROM scored_observations o
    JOIN typed_snapshots s ON s.landed_at < '2025-02-01' AND s."timestamp" = o."timestamp"
        AND [s.carbon_monoxide, s.nitrogen_dioxide, s.ozone, s.sulphur_dioxide]
            IS NOT DISTINCT FROM [o.carbon_monoxide, o.nitrogen_dioxide, o.ozone, o.sulphur_dioxide]
    GROUP BY ALL
), earlier AS (
    SELECT location_name, name, hour_timestamp, greatest(
        coalesce(round(a.slope * (fine - a.c_lo) + a.i_lo), 200),
        coalesce(round(b.slope * (coarse - b.c_lo) + b.i_lo), 200),
        coalesce(gas_aqi, 201)
    ) AS previous_aqi
    FROM earlier_means
    LEFT JOIN earlier_gas USING (hour_timestamp)
    LEFT JOIN standard_bands a ON a.pollutant = 'PM2.5' AND fine > a.above AND fine <= a.c_hi
    LEFT JOIN standard_bands b ON b.pollutant = 'PM10' AND coarse > b.above AND coarse <= b.c_hi
), touched AS (
    SELECT date FROM readings WHERE landed_at >= '2025-02-01'
    UNION
    SELECT date FROM typed_snapshots WHERE landed_at >= '2025-02-01' AND date IS NOT NULL
)
SELECT location_name, name, hour_timestamp, avg_pm2_5, final_aqi, dominant_pollutant, previous_aqi,
    date IN (FROM touched) AS rewritten
FROM gold_aqi_build LEFT JOIN earlier USING (location_name, name, hour_timestamp)
