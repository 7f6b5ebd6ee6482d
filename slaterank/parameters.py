"""Default values and range validation for the parameters shared by most jobs."""

SEED = 123  # hash seed for sampling and splitting displays
HOLDOUT = 0.2  # fraction of displays held out for validation
REG = 10  # CTR smoothing: pseudo-count of unclicked impressions added to every ad
CUTOFF = 12  # ranking cutoff, the k in MAP@k
NEIGHBOURS = 10  # nearest neighbours used or returned per ad

# Floating-point sums and means depend on summation order. Rounding to this many decimals
# before comparing them preserves ties.
SCORE_DECIMALS = 9


def check_fraction(name: str, value: float) -> None:
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, got {value}")


def check_at_least(name: str, value: float, minimum: float) -> None:
    if not value >= minimum:
        raise ValueError(f"{name} must be at least {minimum}, got {value}")
