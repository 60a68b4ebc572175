"""Joins against dimension tables whose size is checked before they are broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 50_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column,
                   how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a large fact table with a dimension table.

    The dimension is broadcast only after its row count is proven to be at most ``max_rows``;
    otherwise both sides are shuffled on the join key and adaptive execution splits any skewed
    key's partition across several tasks.
    """
    side = F.broadcast(dim) if is_small(dim, max_rows) else dim
    return fact.join(side, on, how)
