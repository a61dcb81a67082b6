"""Feed names, time zones and thresholds for validating and scoring delays."""

from dataclasses import dataclass

TRIP_UPDATES = "trip_updates"
VEHICLE_POSITIONS = "vehicle_positions"
FEEDS = (TRIP_UPDATES, VEHICLE_POSITIONS)

UTC = "UTC"
LOCAL_TIMEZONE = "Europe/Dublin"

# Exclusive bounds for a valid delay: one hour early to three hours late.
MIN_DELAY_SECONDS = -3600
MAX_DELAY_SECONDS = 10800

# Arrivals up to five minutes late count as on time. A score requires at least 30 events.
ON_TIME_SECONDS = 300
MIN_SAMPLES = 30


@dataclass(frozen=True)
class ScoringRules:
    """The on-time threshold and the minimum sample size required to score a group."""

    on_time_seconds: int = ON_TIME_SECONDS
    min_samples: int = MIN_SAMPLES


DEFAULT_SCORING_RULES = ScoringRules()
