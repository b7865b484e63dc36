-- Observations that have a time, with their sub-indices. The lowest `precedence` is the greatest observation.
-- uses: observations, standard_bands
SELECT o.*, date_trunc('hour', "timestamp") AS hour_timestamp,
    coalesce(round(n.slope * (no2 - n.c_lo) + n.i_lo), 150) AS no2_index,
    coalesce(round(s.slope * (so2 - s.c_lo) + s.i_lo), 200) AS so2_index,
    coalesce(round(z.slope * (o3 - z.c_lo) + z.i_lo), 201) AS ozone_index,
    coalesce(round(c.slope * (co - c.c_lo) + c.i_lo), 150) AS co_index,
    row_number() OVER (
        ORDER BY "timestamp" DESC, carbon_monoxide DESC, nitrogen_dioxide DESC, ozone DESC, sulphur_dioxide DESC
    ) AS precedence
FROM (
    SELECT *, nitrogen_dioxide * 0.5314 AS no2, sulphur_dioxide * 0.3816 AS so2, ozone * 0.5094 AS o3,
        carbon_monoxide / 1000 AS co
    FROM observations
    WHERE "timestamp" IS NOT NULL
) o
LEFT JOIN standard_bands n ON n.pollutant = 'NO2' AND no2 > n.above AND no2 <= n.c_hi
LEFT JOIN standard_bands s ON s.pollutant = 'SO2' AND so2 > s.above AND so2 <= s.c_hi
LEFT JOIN standard_bands z ON z.pollutant = 'O3' AND o3 > z.above AND o3 <= z.c_hi
LEFT JOIN standard_bands c ON c.pollutant = 'CO' AND co > c.above AND co <= c.c_hi
