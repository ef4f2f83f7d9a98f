"""Column expressions shared by the operators (all JVM-side built-ins)."""

from barflow.functions.scalars import (  # re-exported helpers
    epoch_ms_to_ts,
    mixed_epoch_to_ts,
    safe_div,
    round_half_away,
    utc_date,
    utc_midnight,
    live_keep_count,
    daily_keep_count,
    horizon_rows,
    whole_json,
    count_below,
)

__all__ = [
    "epoch_ms_to_ts",
    "mixed_epoch_to_ts",
    "safe_div",
    "round_half_away",
    "utc_date",
    "utc_midnight",
    "live_keep_count",
    "daily_keep_count",
    "horizon_rows",
    "whole_json",
    "count_below",
]
