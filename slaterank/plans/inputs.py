"""Load and prepare job inputs from typed tables and raw CSV feeds."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from slaterank.operators.ctr import (
    ad_counts_excluding,
    split_counts_and_rows,
    ctr_scores,
    scores_from_counts,
)
from slaterank.operators.profiles import build_ad_profiles, deduplicate_by_key
from slaterank.operators.ranking import score_impressions
from slaterank.operators.ratings import rating_counts
from slaterank.operators.splitting import Split, filter_valid_impressions
from slaterank.operators.user_blocks import UserBlocks
from slaterank.session import get_session_for_row_count
from slaterank.sources import feeds
from slaterank.sources.scratch import materialize
from slaterank.sources.stored import StoredTable
from slaterank.sources.tables import read_table

CLICK_COLUMNS = ("display_id", "ad_id", "clicked")
DISPLAY_USER_COLUMNS = ("display_id", "uuid")


def in_small_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Scale a job's partition count with the size of the click log to keep its tasks small.

    Use on jobs that group or sort the full log. The result is always bound to the caller's session.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, folder: str, **options: object) -> DataFrame:
        job_session = get_session_for_row_count(
            spark, read_table(spark, folder, "ad_impressions").count()
        )
        result = job(job_session, folder, **options)
        return (
            result if job_session is spark else materialize(result, spark, compact=True)
        )

    return wrapper


@dataclass(frozen=True)
class Tables:
    """Reader for the typed log and catalogue tables."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def impressions(self) -> DataFrame:
        return filter_valid_impressions(self.table("ad_impressions"))

    def events(self) -> DataFrame:
        return self.table("display_events")

    def ads(self) -> DataFrame:
        return self.table("promoted_content")

    def profiles(self) -> DataFrame:
        return build_ad_profiles(self.ads(), self.table("documents_meta"))

    def ratings(self, split: Split | None = None) -> DataFrame:
        """Return materialized rating counts for the full log, or a split's training displays."""
        logs = self.impressions(), self.events()
        counts = rating_counts(*(map(split.train, logs) if split else logs))
        return materialize(counts, compact=True)

    def user_blocks(self) -> UserBlocks:
        return UserBlocks.for_log(self.impressions(), self.events())

    def serving_scores(self, scores_path: str | None, reg: float) -> DataFrame:
        """Read the scores at ``scores_path``, or compute smoothed CTR on the full log if None."""
        if scores_path is None:
            return ctr_scores(self.impressions(), reg)
        return (
            StoredTable(self.spark, scores_path)
            .read()
            .withColumnRenamed("ctr", "score")
        )

    def counts_and_validation(self, split: Split) -> tuple[DataFrame, DataFrame]:
        """Return per-ad training counts and the materialized validation impressions.

        Hashing a display id costs several times more than reading its row, so the log is hashed
        once to select the validation rows. Training counts are the totals minus validation counts.
        """
        impressions = self.impressions().select(*CLICK_COLUMNS)
        validation = materialize(split.validation(impressions))
        return ad_counts_excluding(split.sample(impressions), validation), validation

    def scored_validation(self, split: Split, reg: float) -> DataFrame:
        """Return the validation impressions with each ad's training CTR as ``score``."""
        counts, validation = self.counts_and_validation(split)
        return score_impressions(validation, scores_from_counts(counts, reg))


@dataclass(frozen=True)
class RawFeeds:
    """Reader for the raw CSV feeds."""

    spark: SparkSession
    folder: str

    def feed(self, feed: feeds.Feed) -> feeds.CsvLines:
        return feeds.read_feed(self.spark, self.folder, feed)

    def impressions(self) -> DataFrame:
        return filter_valid_impressions(self.feed(feeds.CLICKS).typed(*CLICK_COLUMNS))

    def events(self) -> DataFrame:
        return self.feed(feeds.EVENTS).typed(*DISPLAY_USER_COLUMNS)

    def counts_and_validation(self, split: Split) -> tuple[DataFrame, DataFrame]:
        """Return per-ad training counts and validation impressions, materialized in one pass."""
        return split_counts_and_rows(
            split.sample(self.impressions()), split.is_held_out()
        )

    def catalogue(self, feed: feeds.Feed) -> DataFrame:
        """Read a catalogue feed, deduplicated by its key (the first declared column)."""
        records = self.feed(feed).typed(*feed.columns, with_line_no=True)
        return deduplicate_by_key(records, feed.columns[0])

    def profiles(self) -> DataFrame:
        return build_ad_profiles(
            self.catalogue(feeds.ADS), self.catalogue(feeds.DOCUMENTS)
        )
