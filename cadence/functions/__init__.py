"""Column-level helpers: text parsing, rounding, formatting, tempo buckets."""

from cadence.functions.scalars import (
    decimal_text_value,
    explode_bins,
    round_half_away,
    six_decimals,
    tempo_bin,
    window_bins,
)

__all__ = ["decimal_text_value", "explode_bins", "round_half_away", "six_decimals", "tempo_bin", "window_bins"]
