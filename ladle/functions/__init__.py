"""Column expressions shared by the warehouse, marts and reports."""

from ladle.functions.expressions import (
    calendar_days, cents, count_when, d2, hour_bucket, hour_slot, hours_crossed, mean_d2,
    minutes_crossed, month_start, norm, ntz, pct, ratio_d2, round_to, whole_seconds,
)

__all__ = ["calendar_days", "cents", "count_when", "d2", "hour_bucket", "hour_slot",
           "hours_crossed", "mean_d2", "minutes_crossed", "month_start", "norm", "ntz", "pct",
           "ratio_d2", "round_to", "whole_seconds"]
