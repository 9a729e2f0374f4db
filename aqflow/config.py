"""Domain constants for air-quality monitoring data.

Every operator takes these as keyword defaults, so a deployment with other
limits, bands or locale passes its own values instead of editing this file.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 18 measures of a station export, in export order: (column, exact export header).
# Headers use the micro sign U+00B5 and must match exactly.
MEASURE_HEADERS: tuple[tuple[str, str], ...] = (
    ("pm25", "PM2.5 (µg/m³)"),
    ("pm10", "PM10 (µg/m³)"),
    ("no", "NO (µg/m³)"),
    ("no2", "NO2 (µg/m³)"),
    ("nox", "NOx (ppb)"),
    ("nh3", "NH3 (µg/m³)"),
    ("so2", "SO2 (µg/m³)"),
    ("co", "CO (mg/m³)"),
    ("ozone", "Ozone (µg/m³)"),
    ("benzene", "Benzene (µg/m³)"),
    ("toluene", "Toluene (µg/m³)"),
    ("at", "AT (°C)"),
    ("rh", "RH (%)"),
    ("ws", "WS (m/s)"),
    ("wd", "WD (deg)"),
    ("rf", "RF (mm)"),
    ("sr", "SR (W/mt2)"),
    ("bp", "BP (mmHg)"),
)
MEASURES: tuple[str, ...] = tuple(m for m, _ in MEASURE_HEADERS)
HEADER_OF: dict[str, str] = dict(MEASURE_HEADERS)

# Header of the reading time and of the free-text operator column.
TIMESTAMP_HEADER = "Timestamp"
REMARKS_HEADER = "Remarks"
# Where each known header's texts go in the table of raw export rows.
COLUMN_OF_HEADER: dict[str, str] = {TIMESTAMP_HEADER: "ts_text", REMARKS_HEADER: "remarks",
                                    **{h: f"{m}_text" for m, h in MEASURE_HEADERS}}

# Measures whose headers a file must carry to be loaded at all.
REQUIRED_MEASURES: tuple[str, ...] = ("pm25", "pm10", "no2", "so2", "co", "ozone")

# Physical ranges readings are clamped to (values outside are capped, not dropped).
CLAMP_RANGES: dict[str, tuple[float, float]] = {
    "pm25": (0.0, 1500.0),
    "pm10": (0.0, 2000.0),
    "no2": (0.0, 500.0),
    "so2": (0.0, 500.0),
    "co": (0.0, 50.0),
    "ozone": (0.0, 600.0),
    "at": (-10.0, 60.0),
    "rh": (0.0, 100.0),
}

# National ambient air-quality limits (24-hour), per pollutant.
LIMITS: dict[str, float] = {
    "pm25": 60.0,
    "pm10": 100.0,
    "no2": 80.0,
    "so2": 80.0,
    "co": 2.0,
    "ozone": 100.0,
}
PM25_LIMIT = LIMITS["pm25"]

# AQI bands on PM2.5: left-closed lower edges and their labels.
AQI_EDGES: tuple[float, ...] = (0.0, 30.0, 60.0, 90.0, 120.0, 250.0)
AQI_LABELS: tuple[str, ...] = ("Good", "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe")

# Pollutants competing for "dominant", in tie-break order, with their output names.
DOMINANT_CANDIDATES: tuple[tuple[str, str], ...] = (
    ("pm25", "PM25"),
    ("pm10", "PM10"),
    ("no2", "NO2"),
    ("so2", "SO2"),
)

# Display labels of the reportable pollutants, with units.
POLLUTANT_LABELS: dict[str, str] = {
    "pm25": "PM2.5 (µg/m³)",
    "pm10": "PM10 (µg/m³)",
    "no2": "NO₂ (µg/m³)",
    "so2": "SO₂ (µg/m³)",
    "co": "CO (mg/m³)",
    "ozone": "Ozone (µg/m³)",
    "no": "NO (µg/m³)",
    "nh3": "NH₃ (µg/m³)",
}
MIX_POLLUTANTS: tuple[str, ...] = ("pm25", "pm10", "no2", "so2", "co", "ozone")
QUALITY_POLLUTANTS: tuple[str, ...] = ("pm25", "pm10", "no2", "so2", "co", "ozone", "no", "nh3")

# Month abbreviations, January first.
MONTH_ABBR: tuple[str, ...] = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

# Wind classes of the analysis queries: left-closed upper edges and labels; the rest is "Strong".
WIND_CLASSES: tuple[tuple[float, str], ...] = (
    (1.0, "Calm (<1 m/s)"),
    (2.0, "Light (1-2 m/s)"),
    (4.0, "Moderate (2-4 m/s)"),
)
WIND_CLASS_TOP = "Strong (>4 m/s)"

# Wind chart bins: right-closed (lower, upper] edges with labels (en dash U+2013).
WIND_BINS: tuple[tuple[float, float, str], ...] = (
    (0.0, 1.0, "<1 m/s"),
    (1.0, 2.0, "1–2"),
    (2.0, 3.0, "2–3"),
    (3.0, 5.0, "3–5"),
    (5.0, 100.0, ">5"),
)

# Insights: calm air is ws below this, windy air is ws at or above the other.
CALM_BELOW = 1.0
WINDY_FROM = 3.0

# Text forms of the reading time that a load accepts.
TS_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2})?|T\d{2}:\d{2}:\d{2})$"
# A measure is a number only when written as an optionally signed decimal.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

# Where a station of an unregistered site is placed by default.
DEFAULT_CITY = "Amberfield"
DEFAULT_STATE = "Westmark"


@dataclass(frozen=True)
class Locale:
    """Default location given to stations whose site is not in the registry."""

    city: str = DEFAULT_CITY
    state: str = DEFAULT_STATE


@dataclass(frozen=True)
class Settings:
    """One bundle of the tunable constants, for callers that pass them around."""

    limits: dict = field(default_factory=lambda: dict(LIMITS))
    clamp_ranges: dict = field(default_factory=lambda: dict(CLAMP_RANGES))
    locale: Locale = field(default_factory=Locale)
