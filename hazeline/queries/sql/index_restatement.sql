-- uses: gold_aqi_build
WITH levels AS (
    SELECT scheme, location_name, name, hour_timestamp, final_aqi, unnest(range(6)) AS tie_order,
        unnest(['PM2.5', 'PM10', 'NO2', 'O3', 'SO2', 'CO']) AS pollutant,
        unnest([avg_pm2_5, avg_pm10_0, nitrogen_dioxide, ozone, sulphur_dioxide, carbon_monoxide]) AS c
    FROM gold_aqi_build, (SELECT DISTINCT scheme FROM index_bands)
), usable AS (
    FROM index_bands WHERE isfinite(c_lo) AND isfinite(c_hi) AND isfinite(i_lo) AND isfinite(i_hi) AND c_hi > c_lo
), scored AS (
    SELECT scheme, location_name, name, hour_timestamp, final_aqi, tie_order, pollutant, coalesce(
        first(round((i_hi - i_lo) / (c_hi - c_lo) * (c - c_lo) + i_lo) ORDER BY c_hi, band_id) FILTER (c <= c_hi),
        max(i_hi) FILTER (c IS NOT NULL)
    ) AS score
    FROM levels LEFT JOIN usable USING (scheme, pollutant)
    GROUP BY ALL
)
SELECT scheme, location_name, name, hour_timestamp, final_aqi, max(score) AS restated_aqi,
    first(pollutant ORDER BY score DESC, tie_order) FILTER (score IS NOT NULL) AS restated_pollutant
FROM scored
GROUP BY ALL
