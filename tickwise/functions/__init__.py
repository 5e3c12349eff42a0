"""Column expressions shared by the operators; all built-in Spark functions."""

from tickwise.functions.columns import (
    direction,
    epoch_ms_to_second,
    exact_mean,
    interval_micros,
    json_kind,
    is_integer_kind,
    is_number_kind,
    price_sums,
    round_half_up,
    strict_json,
    usable_number,
)

__all__ = [
    "direction",
    "epoch_ms_to_second",
    "exact_mean",
    "interval_micros",
    "json_kind",
    "is_integer_kind",
    "is_number_kind",
    "price_sums",
    "round_half_up",
    "strict_json",
    "usable_number",
]
