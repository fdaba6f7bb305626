"""Shared constants: hour columns, default time bands and value vocabularies."""

from __future__ import annotations

# Hours covered by the ridership exports: h05 holds riders in [05:00, 06:00), ... h23 in [23:00, 24:00).
FIRST_HOUR = 5
LAST_HOUR = 23
HOURS = list(range(FIRST_HOUR, LAST_HOUR + 1))
HOUR_COLUMNS = [f"h{h:02d}" for h in HOURS]

# Default time bands as half-open hour ranges [start, end).
DEFAULT_BANDS: dict[str, tuple[int, int]] = {
    "rush_am": (7, 10),
    "rush_pm": (18, 21),
    "morning": (5, 12),
    "afternoon": (13, 18),
    "total": (5, 24),
}
# The off-day afternoon peak used by the line and station rankings.
PEAK_BAND = (13, 18)

DIRECTIONS = ("board", "alight")
DAY_TYPES = ("weekday", "weekend", "holiday")
OFF_DAY_TYPES = ("weekend", "holiday")
CATEGORIES = ("residential", "business", "leisure")
TIERS = ("focus", "dominant", "mixed")

# Ten band-by-direction sums carried by the station and name summaries.
SUMMARY_BANDS = ("rush_am", "rush_pm", "morning", "afternoon", "total")
SUMMARY_COLUMNS = [f"{b}_{d}" for b in SUMMARY_BANDS for d in DIRECTIONS]

# The eight dashboard KPIs: weekday rush bands, then off-day morning and afternoon.
WEEKDAY_KPIS = ("rush_am_board", "rush_am_alight", "rush_pm_board", "rush_pm_alight")
OFFDAY_KPIS = ("morning_board", "morning_alight", "afternoon_board", "afternoon_alight")

# Fixed average shares printed on the advert map (residential, business, leisure).
FIXED_BASELINE = {"residential": 0.352, "business": 0.285, "leisure": 0.363}

# Tokens the export loader reads as a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NULL")

# Korean export vocabulary: the direction column's values.
DIRECTION_WORDS = {"승차": "board", "하차": "alight"}

RIDERSHIP_COLUMNS = (
    ["year", "service_date", "line", "station_id", "station_name", "direction"]
    + HOUR_COLUMNS
    + ["source_file", "loaded_at"]
)
