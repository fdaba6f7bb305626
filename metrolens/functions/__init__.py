"""Column expressions and join helpers shared by the operators."""

from metrolens.functions.expressions import (
    band_sum,
    hour_sum,
    is_finite,
    safe_ratio,
    utc_date,
)
from metrolens.functions.joins import broadcast_if_bounded

__all__ = [
    "band_sum",
    "broadcast_if_bounded",
    "hour_sum",
    "is_finite",
    "safe_ratio",
    "utc_date",
]
