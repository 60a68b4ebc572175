"""Column expressions and reusable aggregations shared by the operators."""

from pricewatch.functions.stats import (
    exact_mean,
    exact_percentiles,
    price_statistics,
)

__all__ = ["exact_mean", "exact_percentiles", "price_statistics"]
