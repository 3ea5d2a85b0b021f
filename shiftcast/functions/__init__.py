"""Column expressions shared by the operators: rounding modes, guarded arithmetic, calendar parts."""

from shiftcast.functions.numeric import (
    clamp,
    half_even,
    half_up,
    plain_number,
    round6,
    round_half_up,
    safe_ratio,
)
from shiftcast.functions.timecols import (
    WEEKDAYS,
    at_hour,
    block_of,
    date_lit,
    hour_floor,
    ntz_lit,
    plus_hours,
    season,
    time_label,
    weekday_name,
)

__all__ = [
    "WEEKDAYS",
    "at_hour",
    "block_of",
    "date_lit",
    "clamp",
    "half_even",
    "half_up",
    "hour_floor",
    "ntz_lit",
    "plain_number",
    "plus_hours",
    "round6",
    "round_half_up",
    "safe_ratio",
    "season",
    "time_label",
    "weekday_name",
]
