-- uses: gold_aqi_build
SELECT * FROM gold_aqi_build
