-- uses: reading_corrections_merge, location_gas_sites, scored_observations
SELECT name, time_nano, location_name, pm2_5, o."timestamp" AS gas_time,
    carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide
FROM reading_corrections_merge
LEFT JOIN location_gas_sites USING (location_name)
LEFT JOIN scored_observations o ON o.latitude = site_latitude AND o.longitude = site_longitude
    AND o."timestamp" BETWEEN reading_time - INTERVAL 3 HOURS AND reading_time
QUALIFY row_number() OVER (PARTITION BY name, time_nano ORDER BY precedence) = 1
