"""Default thresholds used by the jobs."""

from typing import NamedTuple


class Range(NamedTuple):
    """A range with inclusive bounds."""

    low: float
    high: float

    def covers(self, other: "Range") -> bool:
        """Return whether this range fully contains ``other``."""
        return self.low <= other.low and other.high <= self.high


# Valid measurement ranges, in m/s and m. Cleaning uses a lower maximum altitude than collection.
VELOCITY = Range(0.0, 400.0)
COLLECTED_ALTITUDE = Range(-500.0, 18000.0)
CLEAN_ALTITUDE = Range(-500.0, 15000.0)
CLEAN_VERTICAL_RATE = Range(-50.0, 50.0)

# Absolute rates above which a report is flagged as extreme, in m/s and m/s^2.
EXTREME_VERTICAL_RATE = 100.0
EXTREME_ACCELERATION = 10.0

# How long the collector retains message deduplication state and per-aircraft state, in seconds.
DEDUP_WINDOW_S = 600
STATE_TTL_S = 3600
# Extra retention for both, to handle polls that arrive out of order.
LANDING_DELAY_S = 3600

# Segmentation and windowing. Profiling uses the strict gap.
MAX_GAP_S = 300
STRICT_GAP_S = 60
MIN_SEGMENT_ROWS = 8
WINDOW_SIZE = 10

# Resampling grid: step size, maximum missing steps filled per gap, and window length.
GRID_STEP_S = 30
GRID_FILL_LIMIT = 2
GRID_WINDOW_SIZE = 30

# Model data.
TRAIN_FRACTION = 0.8
SCALED_VALUE = Range(-5.0, 5.0)
SEED = 42

# Aircraft with more reports than this have enough data for modelling.
RICH_AIRCRAFT_ROWS = 20
