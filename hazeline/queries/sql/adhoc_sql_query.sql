-- Holds for magnitudes from 0.001 to ten million, which DuckDB and Spark both write without an exponent.
-- uses: gold_aqi_build
SELECT regexp_replace(COLUMNS(*)::VARCHAR, '^-0\.0$', '0.0') FROM gold_aqi_build WHERE date = '2025-02-01'
