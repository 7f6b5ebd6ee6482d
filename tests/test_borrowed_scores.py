"""Score imputation prunes most attribute sets that match no unscored ad, limiting shuffle size."""

from slaterank.operators.neighbours import impute_scores_from_neighbours
from tests.compare import capture_shuffle_rows


def test_imputation_prunes_document_and_campaign_keys_without_unscored_ads(spark):
    profiles_df = spark.range(1000).selectExpr(
        *("id AS ad_id", "id DIV 2 AS document_id", "id DIV 4 AS campaign_id"),
        *(
            "id DIV 5 AS advertiser_id",
            "id DIV 8 AS source_id",
            "id DIV 10 AS publisher_id",
        ),
    )
    scores_df = spark.range(999).selectExpr("id AS ad_id", "double(id) AS score")
    with capture_shuffle_rows(spark) as shuffle_row_counts:
        rows = impute_scores_from_neighbours(scores_df, profiles_df, n=2).collect()
    assert sorted(rows) == [(ad, ad, 0) for ad in range(999)] + [
        (999, (998 + 996) / 2, 2)
    ]
    assert max(shuffle_row_counts) < 8 * 1000
