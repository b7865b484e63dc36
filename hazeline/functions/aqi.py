"""Air Quality Index: six sub-indices, their maximum, the health category and the dominant pollutant.

This is an EPA-style index, not a regulatory one: every pollutant is scored on its hourly value,
and each scale is capped.
"""

from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest

# How to handle a missing concentration: score it at the pollutant's cap, or skip it.
MissingPolicy = Literal["cap", "skip"]


class Band(NamedTuple):
    """AQI breakpoints that map a concentration range to an index range."""

    c_lo: float
    c_hi: float
    i_lo: float
    i_hi: float


@dataclass(frozen=True)
class Scale:
    """AQI scoring parameters for one pollutant.

    `concentration` and `index` are gold table column names. A concentration in µg/m³ is
    multiplied by `factor` and divided by `divisor` to convert it to the unit of the bands.
    """

    label: str
    concentration: str
    index: str
    bands: tuple[Band, ...]
    cap: float
    factor: float = 1.0
    divisor: float = 1.0


# Standard breakpoints: particulates in µg/m³, CO in mg/m³ and the other gases in ppb.
PM25 = Scale(
    "PM2.5",
    "avg_pm2_5",
    "pm25_index",
    (Band(0, 12, 0, 50), Band(12.1, 35.4, 51, 100), Band(35.5, 55.4, 101, 150)),
    cap=200,
)
PM10 = Scale(
    "PM10",
    "avg_pm10_0",
    "pm10_index",
    (Band(0, 54, 0, 50), Band(55, 154, 51, 100), Band(155, 254, 101, 150)),
    cap=200,
)
NO2 = Scale(
    "NO2",
    "nitrogen_dioxide",
    "no2_index",
    (Band(0, 53, 0, 50), Band(54, 100, 51, 100)),
    cap=150,
    factor=0.5314,
)
O3 = Scale(
    "O3",
    "ozone",
    "ozone_index",
    (
        Band(0, 54, 0, 50),
        Band(55, 70, 51, 100),
        Band(71, 85, 101, 150),
        Band(86, 105, 151, 200),
    ),
    cap=201,
    factor=0.5094,
)
SO2 = Scale(
    "SO2",
    "sulphur_dioxide",
    "so2_index",
    (Band(0, 35, 0, 50), Band(36, 75, 51, 100), Band(76, 185, 101, 150)),
    cap=200,
    factor=0.3816,
)
CO = Scale(
    "CO",
    "carbon_monoxide",
    "co_index",
    (Band(0, 4.4, 0, 50), Band(4.5, 9.4, 51, 100)),
    cap=150,
    divisor=1000,
)

PM_SCALES = (PM25, PM10)
GAS_SCALES = (NO2, O3, SO2, CO)
# When sub-indices tie, the pollutant listed first is dominant.
SCALES = PM_SCALES + GAS_SCALES

# Inclusive upper AQI bound of each health category.
CATEGORY_BOUNDS = {
    "Good": 50,
    "Moderate": 100,
    "Unhealthy for Sensitive Groups": 150,
    "Unhealthy": float("inf"),
}
WARNING_THRESHOLD = CATEGORY_BOUNDS["Good"]


def _interpolation_sql(
    concentration: str, c_lo: str, c_hi: str, i_lo: str, i_hi: str
) -> str:
    return (
        f"({i_hi} - {i_lo}) / ({c_hi} - {c_lo}) * ({concentration} - {c_lo}) + {i_lo}"
    )


def interpolate(concentration: str, band: str) -> Column:
    """Linearly interpolate and round the index using `band`, a struct with the fields of `Band`."""
    return expr(
        f"round({_interpolation_sql(concentration, *(f'{band}.{field}' for field in Band._fields))})"
    )


def sub_index(scale: Scale, concentration_ugm3: str) -> Column:
    """Compute the sub-index for a concentration in µg/m³, preserving nulls.

    Bands are selected by upper bound only. A value between two bands is extrapolated from the upper band,
    a negative value gives a negative index, and a value above all bands returns the cap.
    """
    concentration = f"({concentration_ugm3}) * {scale.factor}D / {scale.divisor}D"
    branches = " ".join(
        f"WHEN {concentration} <= {band.c_hi}D THEN {_interpolation_sql(concentration, *(f'{bound}D' for bound in band))}"
        for band in scale.bands
    )
    return expr(
        f"coalesce(round(CASE {branches} END), nvl2({concentration_ugm3}, {scale.cap}D, NULL))"
    )


def final_aqi() -> Column:
    """Return the largest non-null sub-index in each row."""
    return greatest(*(scale.index for scale in SCALES))


def dominant_pollutant(aqi: str) -> Column:
    """Return the label of the first pollutant whose sub-index equals `aqi`."""
    branches = " ".join(f"WHEN {scale.index} THEN '{scale.label}'" for scale in SCALES)
    return expr(f"CASE {aqi} {branches} END")


def health_category(aqi: str) -> Column:
    """Map an AQI value to its health category, preserving nulls."""
    branches = " ".join(
        f"WHEN {aqi} <= double('{bound}') THEN '{name}'"
        for name, bound in CATEGORY_BOUNDS.items()
    )
    return expr(f"CASE {branches} END")
