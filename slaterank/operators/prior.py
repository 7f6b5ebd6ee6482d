"""Maximum likelihood estimation of a beta prior for ad click-through rates.

With prior ``(alpha, beta)`` an ad's posterior mean rate is ``(clicks + alpha) / (rows + alpha +
beta)``, so the fit determines both the smoothing strength and the rate to smooth toward.

The beta-binomial likelihood depends on the data only through three histograms: of the ads' clicks,
non-clicks and rows. Spark aggregates the click log into those, and the fit runs on the driver.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, floor, log

LOWEST, HIGHEST = 0.01, 10_000.0  # bounds for both alpha and beta

# Counts share a bin only if they differ by less than one part in this many, so smaller counts are
# exact. A histogram has fewer than 150,000 bins, regardless of input size.
_BINS_PER_LOG_UNIT = 4096


class BetaPrior(NamedTuple):
    """A fitted prior. ``alpha`` and ``beta`` are None if no row, or every row, is a click."""

    n_ads: int
    alpha: float | None
    beta: float | None


def fit_beta_prior(counts: DataFrame) -> BetaPrior:
    """Fit the prior to per-ad ``n_rows`` and ``n_clicks``."""
    measures = counts.selectExpr("n_clicks", "n_rows - n_clicks AS n_others", "n_rows")
    unpivoted = measures.unpivot([], measures.columns, "measure", "value").filter(
        "value > 0"
    )
    bins = unpivoted.groupBy("measure", floor(log("value") * _BINS_PER_LOG_UNIT))
    rows = bins.agg(avg("value").alias("value"), count("*").alias("n_ads")).collect()
    clicks, non_clicks, totals = (
        np.array(
            sorted((row.value, row.n_ads) for row in rows if row.measure == measure)
        )
        for measure in measures.columns
    )
    n_ads = sum(row.n_ads for row in rows if row.measure == "n_rows")
    if not len(clicks) or not len(non_clicks):
        return BetaPrior(n_ads, None, None)

    def fit_at_strength(log_strength: float) -> tuple[float, float, float]:
        """Return the log likelihood, alpha and beta of the best fit at a fixed ``alpha + beta``."""
        strength = math.exp(log_strength)
        lower_bound = max(LOWEST, strength - HIGHEST)
        max_log_odds = math.log((strength - lower_bound) / lower_bound)

        def to_alpha_beta(log_odds: float) -> tuple[float, float]:
            return strength / (1 + math.exp(-log_odds)), strength / (
                1 + math.exp(log_odds)
            )

        def log_likelihood(log_odds: float) -> float:
            alpha, beta = to_alpha_beta(log_odds)
            return _sum_log_rising_factorials(
                clicks, alpha
            ) + _sum_log_rising_factorials(non_clicks, beta)

        best_log_odds = _maximize(log_likelihood, -max_log_odds, max_log_odds)
        return log_likelihood(best_log_odds) - _sum_log_rising_factorials(
            totals, strength
        ), *to_alpha_beta(best_log_odds)

    # The likelihood is unimodal at a fixed strength but may not be across strengths, so run a grid
    # search first.
    grid = np.linspace(math.log(2 * LOWEST), math.log(2 * HIGHEST), 29)
    best_index = int(np.argmax([fit_at_strength(point)[0] for point in grid]))
    low = grid[max(best_index - 1, 0)]
    high = grid[min(best_index + 1, len(grid) - 1)]
    _, *params = fit_at_strength(
        _maximize(lambda point: fit_at_strength(point)[0], low, high)
    )
    return BetaPrior(n_ads, *np.clip(params, LOWEST, HIGHEST).tolist())


def _sum_log_rising_factorials(histogram: np.ndarray, start: float) -> float:
    """Sum ``log(start * (start + 1) * ... * (start + count - 1))`` over all ads."""
    counts, n_ads = histogram.T
    log_gammas = np.fromiter(map(math.lgamma, (counts + start).tolist()), float)
    return float(n_ads @ (log_gammas - math.lgamma(start)))


def _maximize(objective: Callable[[float], float], low: float, high: float) -> float:
    """Find the argmax of a unimodal function on ``[low, high]`` by golden-section search."""
    inv_phi = (math.sqrt(5) - 1) / 2
    best = low + inv_phi * (high - low)
    best_value = objective(best)
    while abs(high - low) > 1e-8:
        probe = high + inv_phi * (low - high)
        probe_value = objective(probe)
        if probe_value > best_value:
            high, best, best_value = best, probe, probe_value
        else:
            low, high = high, probe
    return best
