"""Train/validation splitting of impressions. All rows of a display belong to the same split."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from slaterank.functions.sampling import is_drawn
from slaterank.operators.joins import lookup
from slaterank.parameters import HOLDOUT, SEED, check_fraction

TRAIN = "train"
VALIDATION = "validation"


def filter_valid_impressions(impressions: DataFrame) -> DataFrame:
    """Keep impressions with a non-null ``display_id`` and ``ad_id``, preserving duplicates."""
    return impressions.filter("display_id IS NOT NULL AND ad_id IS NOT NULL")


@dataclass(frozen=True)
class Split:
    """Sample ``fraction`` of the displays and reserve ``holdout`` of the sample for validation.

    The methods apply to any batch or streaming DataFrame with a ``display_id``. They are filters
    on the scan: no list of ids is built and nothing is shuffled.
    """

    fraction: float = 1.0
    holdout: float = HOLDOUT
    seed: int = SEED

    def __post_init__(self) -> None:
        check_fraction("fraction", self.fraction)
        check_fraction("holdout", self.holdout)

    def is_sampled(self) -> Column:
        return is_drawn(self.fraction, "sample", self.seed)

    def is_held_out(self) -> Column:
        return is_drawn(self.holdout, "holdout", self.seed)

    def name(self) -> Column:
        """Return the ``split_name`` column, marking a sampled display as train or validation."""
        return when(self.is_held_out(), VALIDATION).otherwise(TRAIN).alias("split_name")

    def sample(self, df: DataFrame) -> DataFrame:
        return df.filter(col("display_id").isNotNull() & self.is_sampled())

    def train(self, df: DataFrame) -> DataFrame:
        return self.sample(df).filter(~self.is_held_out())

    def validation(self, df: DataFrame) -> DataFrame:
        return self.sample(df).filter(self.is_held_out())

    def label(self, df: DataFrame) -> DataFrame:
        return self.sample(df).select("*", self.name())


def split_train_validation(labelled_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``Split.label`` into training and validation DataFrames."""
    train, validation = (
        labelled_df.filter(col("split_name") == name).drop("split_name")
        for name in (TRAIN, VALIDATION)
    )
    return train, validation


def with_display_day(impressions: DataFrame) -> DataFrame:
    """Replace ``shown_at`` with ``shown_day``, the date of the display's earliest row.

    Splitting on that date keeps each display in one split. Displays with no timestamp are dropped.
    """
    display_days = impressions.groupBy("display_id").agg(
        to_date(F.min("shown_at")).alias("shown_day")
    )
    return lookup(
        impressions.drop("shown_at"), display_days.dropna(), "display_id", "inner"
    )


def keep_displays(df: DataFrame, displays: DataFrame) -> DataFrame:
    """Return rows whose ``display_id`` is in ``displays``."""
    return lookup(
        df, displays.select("display_id").distinct(), "display_id", "left_semi"
    )


def exclude_displays(df: DataFrame, displays: DataFrame) -> DataFrame:
    """Return rows whose ``display_id`` is null or not in ``displays``."""
    return lookup(
        df, displays.select("display_id").distinct(), "display_id", "left_anti"
    )
