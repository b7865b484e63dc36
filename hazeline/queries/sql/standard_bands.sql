-- The standard bands. Each applies to the concentrations with above < c <= c_hi.
SELECT *, (i_hi - i_lo) / (c_hi - c_lo) AS slope,
    lag(c_hi, 1, '-inf') OVER (PARTITION BY pollutant ORDER BY c_hi) AS above
FROM (
    SELECT pollutant, COLUMNS('_lo|_hi')::DOUBLE
    FROM (VALUES
        ('PM2.5', 0, 12, 0, 50), ('PM2.5', 12.1, 35.4, 51, 100), ('PM2.5', 35.5, 55.4, 101, 150),
        ('PM10', 0, 54, 0, 50), ('PM10', 55, 154, 51, 100), ('PM10', 155, 254, 101, 150),
        ('NO2', 0, 53, 0, 50), ('NO2', 54, 100, 51, 100),
        ('O3', 0, 54, 0, 50), ('O3', 55, 70, 51, 100), ('O3', 71, 85, 101, 150), ('O3', 86, 105, 151, 200),
        ('SO2', 0, 35, 0, 50), ('SO2', 36, 75, 51, 100), ('SO2', 76, 185, 101, 150),
        ('CO', 0, 4.4, 0, 50), ('CO', 4.5, 9.4, 51, 100)
    ) AS bands (pollutant, c_lo, c_hi, i_lo, i_hi)
)
