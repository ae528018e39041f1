"""Severity levels and the environmental quality standards that define their thresholds."""

# The five severity levels, from least to most severe.
LEVELS = ("safe", "moderate", "slightly_unhealthy", "unhealthy", "very_unhealthy")
SAFE = LEVELS[0]

# Guideline values by averaging period, in the unit of each measure.
HOURLY_LIMITS = {"so2": 0.10, "ox": 0.06, "spm": 0.20}
DAILY_LIMITS = {"pm25": 35.0, "no2": 0.04}
CO_LIMIT = 20.0
CO_WINDOW_HOURS = 8
LIMITS = {**HOURLY_LIMITS, **DAILY_LIMITS, "co": CO_LIMIT}

# Inclusive upper bounds of the first four levels: multiples of the guideline, except for NO2,
# whose standard is the range from 0.04 to 0.06 ppm.
RATIO_BOUNDS = (1, 2, 3, 4)
CO_BOUNDS = tuple(CO_LIMIT * ratio for ratio in RATIO_BOUNDS)
DAILY_BOUNDS = {
    "pm25": tuple(DAILY_LIMITS["pm25"] * ratio for ratio in RATIO_BOUNDS),
    "no2": (0.04, 0.06, 0.12, 0.18),
}

# Quantiles of a station's history, used as level thresholds for measures without a guideline.
QUANTILE_PROBABILITIES = {"q20": 0.2, "q40": 0.4, "q60": 0.6, "q80": 0.8}
