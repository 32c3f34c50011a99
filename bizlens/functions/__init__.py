"""Column expressions shared by the suites (all built-in Spark expressions, no UDFs)."""

from bizlens.functions.dates import (epoch_day, epoch_minute, minutes_crossed,
                                     sunday_week_of_year)
from bizlens.functions.numbers import format_2dp, half_up_ratio, trunc_div
from bizlens.functions.text import (DISTANCE_UNITS, DURATION_UNITS, fold_name, measure, norm_type,
                                    null_if_sentinel, parse_id_list, parse_measure,
                                    parse_timestamp, strip_ws)

__all__ = [
    "DISTANCE_UNITS", "DURATION_UNITS",
    "epoch_day", "epoch_minute", "fold_name", "format_2dp", "half_up_ratio",
    "measure", "minutes_crossed", "norm_type", "null_if_sentinel", "parse_id_list",
    "parse_measure", "parse_timestamp", "strip_ws",
    "sunday_week_of_year", "trunc_div",
]
