-- uses: aqi_summary_by_frequency
SELECT location_name, count(*) OVER () AS locations, avg_final_aqi,
    round(avg(round(avg_final_aqi * 100)) OVER ()) / 100 AS network_avg_aqi,
    (round(avg_final_aqi * 100) - round(avg(round(avg_final_aqi * 100)) OVER ())) / 100 AS aqi_difference,
    (round(avg_pm25_index * 100) - round(avg(round(avg_pm25_index * 100)) OVER ())) / 100 AS pm25_difference,
    (round(avg_pm10_index * 100) - round(avg(round(avg_pm10_index * 100)) OVER ())) / 100 AS pm10_difference,
    (round(avg_no2_index * 100) - round(avg(round(avg_no2_index * 100)) OVER ())) / 100 AS no2_difference,
    (round(avg_so2_index * 100) - round(avg(round(avg_so2_index * 100)) OVER ())) / 100 AS so2_difference,
    (round(avg_ozone_index * 100) - round(avg(round(avg_ozone_index * 100)) OVER ())) / 100 AS ozone_difference,
    (round(avg_co_index * 100) - round(avg(round(avg_co_index * 100)) OVER ())) / 100 AS co_difference
FROM aqi_summary_by_frequency
