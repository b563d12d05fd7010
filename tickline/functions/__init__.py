"""Column expressions used by the operators: strict parsing and time arithmetic."""

from tickline.functions.parsing import (
    field,
    non_empty,
    parse_date,
    parse_long,
    parse_price,
    parse_time,
)
from tickline.functions.timecols import (
    bar_start,
    epoch_micros,
    minutes,
    time_bucket,
)

__all__ = [
    "bar_start",
    "epoch_micros",
    "field",
    "minutes",
    "non_empty",
    "parse_date",
    "parse_long",
    "parse_price",
    "parse_time",
    "time_bucket",
]
