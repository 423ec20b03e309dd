"""Column expressions that split a video's duration into whole-second segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment bounds are 32-bit integers. Longer videos are reported as errors instead of being split.
MAX_SECONDS = 2**31 - 1
TOO_LONG_ERROR = f"segments can't be numbered beyond second {MAX_SECONDS}"


def planned_seconds(duration: Column, clamp: bool = False) -> Column:
    """Return the end time of a video's last segment in seconds, or null above `MAX_SECONDS`.

    The result is `duration + 0.5` rounded half to even: 30.0 gives 30 and 60.3 gives 61. Odd
    integer durations overshoot, so 31.0 gives 32. Existing segment names depend on this rounding.
    If `clamp` is set, the ceiling of the duration is used instead.
    """
    return (F.ceil(duration) if clamp else F.rint(duration + 0.5)).try_cast("int")


def segment_starts(duration: Column, seconds: Column, clamp: bool = False) -> Column:
    """Return the start times [0, seconds, 2 * seconds, ...], or null if there are no segments."""
    last_second = planned_seconds(duration, clamp) - 1
    return F.when(last_second >= 0, F.sequence(F.lit(0), last_second, seconds))


def segment_end(
    start_s: Column, duration: Column, seconds: Column, clamp: bool = False
) -> Column:
    """Return the exclusive end time of the segment that starts at `start_s`."""
    return start_s + F.least(seconds, planned_seconds(duration, clamp) - start_s)
