"""Deterministic hash-based sampling of displays.

The display id is the only column hashed, so sampling needs no shuffle, never splits a display, and
does not depend on row order, partitioning or other rows. Samples with different salts are
independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, substring


def _hash_display_id(salt: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:{salt}:"), col("display_id").cast("string")))


def is_drawn(fraction: float, salt: str, seed: int) -> Column:
    """Return true for about ``fraction`` of displays. Larger samples include all smaller ones."""
    if fraction >= 1:
        return lit(True)
    return _hash_display_id(salt, seed) < f"{int(fraction * 2**32):08x}"


def assign_fold(n_folds: int, seed: int) -> Column:
    """Assign each display to a cross-validation fold, from 0 to ``n_folds - 1``."""
    hash_value = conv(substring(_hash_display_id("fold", seed), 1, 8), 16, 10).cast(
        "bigint"
    )
    return (hash_value % n_folds).cast("int")
