"""Constants for the monitoring network and the European air quality index."""

from collections.abc import Mapping, Sequence

Breakpoints = Mapping[int, Sequence[float]]

LOCAL_ZONE = "Europe/Tallinn"

# Observation types in the fact table.
MEASURED = "measured"
FORECAST = "forecast"

# Feed names and run statuses in the run ledger.
MONITORING_SOURCE = "monitoring"
FORECAST_SOURCE = "forecast"
RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"

# Data quality check status. Failed checks reuse the FAILED run status.
PASSED = "passed"

# The five index pollutants, mapping the network's indicator id to the forecast service's name.
FORECAST_CODES = {
    1: "sulphur_dioxide",
    3: "nitrogen_dioxide",
    6: "ozone",
    21: "pm10",
    23: "pm2_5",
}
POLLUTANTS = tuple(FORECAST_CODES)

# Concentrations in µg/m³ at which index levels 2 to 6 begin, per indicator id.
BREAKPOINTS: Breakpoints = {
    1: (20, 40, 125, 190, 275),
    3: (10, 25, 60, 100, 150),
    6: (60, 100, 120, 160, 180),
    21: (15, 45, 120, 195, 270),
    23: (5, 15, 50, 90, 140),
}
LEVELS = (1, 2, 3, 4, 5, 6)
POOR_LEVEL = 4

# Estonian display labels and map colours for index levels and check results.
LEVEL_LABELS = {
    1: "Hea",
    2: "Rahuldav",
    3: "Keskmine",
    4: "Halb",
    5: "Väga halb",
    6: "Eriti halb",
}
LEVEL_COLOURS = {
    1: "#50f0e6",
    2: "#50ccaa",
    3: "#f0e641",
    4: "#ff5050",
    5: "#960032",
    6: "#7d2181",
}
STATUS_LABELS = {PASSED: "✓ läbitud", FAILED: "✗ ei ole läbitud"}
MISSING_LABEL = "puudub"

# Analyser readings can drift this far below zero in clean air.
NOISE_TOLERANCE = 0.5

# Every load requests today and the previous seven days, so a reading can be revised for eight days.
LOOKBACK_DAYS = 7
LATENESS_HOURS = 192
FRESHNESS_HOURS = 6
