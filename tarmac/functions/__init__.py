"""Column builders: scalar rules shared by every job, all JVM-side expressions."""

from tarmac.functions.columns import (
    cancelled_flag,
    delay_category,
    delayed_flag,
    dominant_cause,
    greatest_strict,
    hhmm_whole,
    kept_not_diverted,
    month_trunc,
    null_if_empty,
    number_text,
    partition_path,
    pct,
    round_half_away,
    sum_or_null,
    trim_ws,
    utc_date,
    whole_number_in_text,
)

__all__ = [
    "cancelled_flag", "delay_category", "delayed_flag", "dominant_cause",
    "greatest_strict", "hhmm_whole", "kept_not_diverted", "month_trunc",
    "null_if_empty", "number_text", "partition_path", "pct", "round_half_away",
    "sum_or_null", "trim_ws", "utc_date", "whole_number_in_text",
]
