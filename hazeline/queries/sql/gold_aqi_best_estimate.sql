-- uses: device_hours, location_gas_sites, gas_gap_fill, standard_bands
WITH levels AS (
    SELECT *, unnest(range(6)) AS tie_order, unnest(['PM2.5', 'PM10', 'NO2', 'O3', 'SO2', 'CO']) AS pollutant,
        unnest([200, 200, 150, 201, 200, 150]) AS cap,
        unnest([
            avg_pm2_5, avg_pm10_0, nitrogen_dioxide * 0.5314, ozone * 0.5094, sulphur_dioxide * 0.3816,
            carbon_monoxide / 1000
        ]) AS c
    FROM device_hours
    LEFT JOIN location_gas_sites USING (location_name)
    LEFT JOIN (
        SELECT latitude AS site_latitude, longitude AS site_longitude, hour_timestamp,
            max(value) FILTER (gas = 'carbon_monoxide') AS carbon_monoxide,
            max(value) FILTER (gas = 'nitrogen_dioxide') AS nitrogen_dioxide,
            max(value) FILTER (gas = 'ozone') AS ozone,
            max(value) FILTER (gas = 'sulphur_dioxide') AS sulphur_dioxide
        FROM gas_gap_fill
        GROUP BY ALL
    ) USING (site_latitude, site_longitude, hour_timestamp)
), scored AS (
    SELECT l.*, if(c IS NULL, NULL, coalesce(round(slope * (c - c_lo) + i_lo), cap)) AS score
    FROM levels l LEFT JOIN standard_bands b ON b.pollutant = l.pollutant AND c > above AND c <= c_hi
)
SELECT location_name, name, hour_timestamp, site_latitude, site_longitude,
    carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide, max(score) AS final_aqi,
    CASE WHEN max(score) <= 50 THEN 'Good' WHEN max(score) <= 100 THEN 'Moderate'
        WHEN max(score) <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN max(score) > 150 THEN 'Unhealthy'
    END AS aqi_health_category,
    first(pollutant ORDER BY score DESC, tie_order) FILTER (score IS NOT NULL) AS dominant_pollutant
FROM scored
GROUP BY ALL
