"""Schemas and readers for the typed event logs and dimension tables.

Timestamps are timezone-naive UTC, so results do not depend on the session time zone. Logs may
contain duplicate rows and nulls in any column. Each dimension's first column is its unique key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slaterank.sources import files
from slaterank.sources.stored import StoredTable

SCHEMAS = {
    "ad_impressions": "display_id bigint, ad_id bigint, clicked int, shown_at timestamp_ntz",
    "display_events": (
        "display_id bigint, uuid string, document_id bigint, shown_at timestamp_ntz, "
        "platform string, country string"
    ),
    "page_views": (
        "uuid string, document_id bigint, viewed_at timestamp_ntz, platform string, referrer string"
    ),
    "promoted_content": (
        "ad_id bigint, document_id bigint, campaign_id bigint, advertiser_id bigint"
    ),
    "documents_meta": "document_id bigint, source_id bigint, publisher_id bigint",
}

# Loads of only a table's leading columns are stored separately so they never overwrite a full load.
NARROW_TABLES = {"ad_impressions": "click_log", "display_events": "display_users"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to the full or narrow table written by a load job.

    Columns that were never stored are omitted, so a job that needs one fails instead of reading
    nulls.
    """
    candidate_names = f"{name}.parquet", name, NARROW_TABLES.get(name, name)
    path = files.join(
        folder, files.find_first_existing(spark, folder, *candidate_names)
    )
    is_plain_parquet = path.endswith(".parquet")
    df = (
        spark.read.parquet(path)
        if is_plain_parquet
        else StoredTable(spark, path).read()
    )
    stored_fields = [
        field for field in StructType.fromDDL(SCHEMAS[name]) if field.name in df.columns
    ]
    return df.to(StructType(stored_fields))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read existing and new files in ``<name>.parquet`` as a stream."""
    source_glob = files.build_stream_glob(
        folder, files.find_first_existing(spark, folder, f"{name}.parquet")
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_glob)
