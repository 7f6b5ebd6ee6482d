"""Column expressions for click counts, click-through rate (CTR) and log loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    try_divide,
)

from slaterank.parameters import REG, check_at_least


def is_click() -> Column:
    """Return true where ``clicked`` is 1. Null and invalid labels yield false, never null."""
    return col("clicked").eqNullSafe(1)


def count_rows_and_clicks() -> list[Column]:
    """Return the ``n_rows`` and ``n_clicks`` aggregates over impressions."""
    return [count("*").alias("n_rows"), count_if(is_click()).alias("n_clicks")]


def sum_counts(*col_names: str) -> list[Column]:
    """Sum each count column, keeping its name. Empty input yields 0."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in col_names]


def smoothed_ctr(
    reg: float = REG, clicks_col: str = "n_clicks", rows_col: str = "n_rows"
) -> Column:
    """Compute ``clicks / (rows + reg)``, defaulting to 0 where there are no counts.

    Smoothing shrinks the CTR of low-impression ads toward 0, not toward the global CTR.
    """
    check_at_least("reg", reg, 0)
    return coalesce(try_divide(col(clicks_col), col(rows_col) + reg), lit(0.0))


def click_rate() -> Column:
    """Compute the unsmoothed CTR, ``n_clicks / n_rows``."""
    return smoothed_ctr(0)


def log_loss(probability: Column, clicks: Column, non_clicks: Column) -> Column:
    """Compute the total log loss for the given counts of clicked and unclicked impressions."""
    clipped = clip_probability(probability)
    return -(clicks * log(clipped) + non_clicks * log(1 - clipped))


def clip_probability(probability: Column) -> Column:
    """Clip a probability to [1e-6, 1 - 1e-6] so that log(p) and log(1 - p) are finite."""
    return least(greatest(probability, lit(0.000001)), lit(0.999999))
