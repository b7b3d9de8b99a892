"""Column expressions shared by the operators."""

from marketlens.functions.columns import (
    NULL_TOKENS,
    fixed_two_decimals,
    nan_to_null,
    null_if_token,
    pct_change,
    reverse_pct_change,
    round_half_up,
    strip_commas,
    trim_whitespace,
    year_of_date,
    year_prefix,
)
