"""Column expressions shared by the operators; all run inside the JVM."""

from peerflow.functions.columns import (
    block_regex,
    in_block,
    int_div,
    month_name,
    percent_2dp,
    percent_floor,
    time_text,
    time_us_from_text,
)

__all__ = [
    "block_regex",
    "in_block",
    "int_div",
    "month_name",
    "percent_2dp",
    "percent_floor",
    "time_text",
    "time_us_from_text",
]
