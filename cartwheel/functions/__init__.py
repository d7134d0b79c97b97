"""Column expressions shared by every report."""
from cartwheel.functions.money import (
    exact_ratio,
    line_revenue,
    round_money,
    rounded_sqrt_of_ratio,
)

__all__ = [
    "exact_ratio",
    "line_revenue",
    "round_money",
    "rounded_sqrt_of_ratio",
]
