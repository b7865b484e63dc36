-- uses: scored_observations
SELECT hour_timestamp, carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide,
    no2_index, so2_index, ozone_index, co_index
FROM scored_observations
QUALIFY precedence = min(precedence) OVER (PARTITION BY hour_timestamp)
