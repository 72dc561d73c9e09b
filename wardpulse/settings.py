"""Alert conditions and streaming trigger settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A monitor that sends no data for this long is considered idle.
IDLE_SECONDS = 600

# A floating-point mean must exceed its threshold by more than this, so that rounding errors from
# summation order cannot change the result.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Condition:
    """Alert rule for a metric whose mean exceeds a threshold in several consecutive windows.

    Attributes:
        entity: key column that identifies the monitored entity.
        metric: numeric column to average.
        threshold: a window is elevated if its unrounded mean is strictly above this.
        window_seconds: length of the tumbling, epoch-aligned windows.
        run_windows: number of consecutive elevated windows required for an alert.
        delay_seconds: watermark delay; how long to wait for late data before closing a window.
        tolerance: margin above the threshold; not needed for integer metrics.
    """

    entity: str = "patient_id"
    metric: str = "heart_rate"
    threshold: float = 100
    window_seconds: int = 120
    run_windows: int = 2
    delay_seconds: int = 60
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if self.window_seconds < 1 or self.run_windows < 1:
            raise ValueError("window_seconds and run_windows must be positive")
        if self.delay_seconds < 0:
            raise ValueError("delay_seconds must not be negative")

    def column(self, statistic: str) -> str:
        """Return the column name for a statistic of the metric, such as ``avg_heart_rate``."""
        return f"{statistic}_{self.metric}"

    def exceeded_by(self, column: str) -> Column:
        """Return a predicate that is true when the column exceeds the threshold plus tolerance."""
        return F.col(column) > self.threshold + self.tolerance

    def windows_in(self, seconds: int) -> int:
        """Return the minimum number of windows needed to cover a duration."""
        return -(-seconds // self.window_seconds)

    def minutes(self, window_count: Column) -> Column:
        """Convert a window count to minutes, rounding down."""
        return F.floor(window_count * self.window_seconds / 60)


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        trigger_seconds: trigger interval. ``None`` processes all available data and stops.
        files_per_trigger: maximum number of files per trigger. ``None`` means no limit.
        idle_triggers: run no-data micro-batches to emit windows that have just closed.
    """

    trigger_seconds: float | None = 30
    files_per_trigger: int | None = 5
    idle_triggers: bool = True

    def __post_init__(self) -> None:
        if self.trigger_seconds is not None and self.trigger_seconds < 0:
            raise ValueError("trigger_seconds must not be negative")
        if self.files_per_trigger is not None and self.files_per_trigger < 1:
            raise ValueError("files_per_trigger must be positive")

    @property
    def source_options(self) -> dict[str, int]:
        """File source options that enforce the rate limit."""
        return (
            {"maxFilesPerTrigger": self.files_per_trigger}
            if self.files_per_trigger
            else {}
        )

    @property
    def is_live(self) -> bool:
        """Whether the stream keeps running once it has caught up."""
        return self.trigger_seconds is not None


HIGH_HEART_RATE = Condition()
LIVE = Pace()
CATCH_UP = Pace(trigger_seconds=None, files_per_trigger=None)
