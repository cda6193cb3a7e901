"""Column expressions shared by the operators: rounding, parsing, latest-per-key."""

from pricelens.functions.latest import latest_per_key
from pricelens.functions.parsing import lenient_decimal, lenient_int, strict_date
from pricelens.functions.rounding import (exact_mean, half_even_int, pct_change, round_ratio,
                                          to_decimal_15)

__all__ = ["exact_mean", "half_even_int", "latest_per_key", "lenient_decimal", "lenient_int",
           "pct_change", "round_ratio", "strict_date", "to_decimal_15"]
