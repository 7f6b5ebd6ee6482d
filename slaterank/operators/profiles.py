"""Ad attribute profiles, display context and catalogue maintenance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from slaterank.operators.joins import lookup
from slaterank.operators.ordering import top_k

# Ordered from most to least specific.
ATTRIBUTES = (
    "document_id",
    "campaign_id",
    "advertiser_id",
    "source_id",
    "publisher_id",
)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a raw export, keeping the record with the lowest ``line_no`` per non-null key."""
    keyed = df.filter(col(key).isNotNull())
    return top_k(keyed, [key], ["line_no"], 1).drop("line_no", "rank_no")


def build_ad_profiles(ads: DataFrame, documents: DataFrame) -> DataFrame:
    """Return every catalogue ad with its five attributes; an unknown document's are null."""
    return lookup(ads, documents, "document_id").select("ad_id", *ATTRIBUTES)


def unpivot_attributes(df: DataFrame) -> DataFrame:
    """Unpivot the attributes into ``attribute_name`` and ``attribute_value``, dropping nulls."""
    id_cols = [name for name in df.columns if name not in ATTRIBUTES]
    unpivoted = df.unpivot(
        id_cols, list(ATTRIBUTES), "attribute_name", "attribute_value"
    )
    return unpivoted.filter(col("attribute_value").isNotNull())


def get_display_context(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per display, with the smallest non-null value of each column among its events.

    Displays are sometimes logged twice, with different values. Deduplicating them prevents fan-out
    when impressions are joined to the events.
    """
    valid_events = events.filter(col("display_id").isNotNull())
    return valid_events.groupBy("display_id").agg(
        *[F.min(name).alias(name) for name in columns]
    )


def upsert_catalogue(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into the catalogue, and add the ``outcome`` for each key.

    Incoming rows replace existing ones entirely, nulls included. Rows not in ``updates`` are kept.
    """
    value_cols = [name for name in updates.columns if name != key]
    old = existing.select(key, struct(*value_cols).alias("old"))
    new = updates.select(key, struct(*value_cols).alias("new"))
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("old").eqNullSafe(col("new")), "unchanged")
        .otherwise("updated")
    )
    merged = old.join(new, key, "full").withColumn("latest", coalesce("new", "old"))
    return merged.select(key, "latest.*", outcome.alias("outcome"))
