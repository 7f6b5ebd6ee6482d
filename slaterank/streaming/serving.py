"""Incremental ranking and evaluation of displays whose rows span multiple batches.

With fixed scores, the top ``k`` of all rows equals the top ``k`` of the stored ranking and the
new rows combined. The stored ranking is therefore the only state needed to rank a display.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, to_date

from slaterank.functions.rates import is_click, sum_counts
from slaterank.operators.ctr import clicked_rows, ctr_scores
from slaterank.operators.factorization import (
    AlsSettings,
    completed_rating_means,
    fit_factors,
)
from slaterank.operators.joins import lookup, build_bloom_splitter, union_by_name
from slaterank.operators.metrics import rank_hits
from slaterank.operators.ranking import (
    score_impressions,
    rank_top_k_impressions,
    with_click_flag,
)
from slaterank.operators.ratings import rating_counts, get_display_users
from slaterank.operators.splitting import Split, filter_valid_impressions
from slaterank.parameters import CUTOFF, REG, check_at_least
from slaterank.plans.inputs import Tables
from slaterank.sources import feeds, files
from slaterank.sources.scratch import materialize, output_folder
from slaterank.sources.stored import StoredTable
from slaterank.sources.tables import stream_table
from slaterank.streaming.batches import Batch, Pace, update_running_totals, run_batches

_POSITION_COLUMNS = ["display_id", "rank_no", "ad_id", "score"]
_RANKING_SCHEMA = (
    "display_id bigint, rank_no int, ad_id bigint, score double, click boolean"
)


def stream_rank_displays(
    spark: SparkSession,
    folder: str,
    *,
    scores: str | None = None,
    reg: float = REG,
    k: int = CUTOFF,
    pace: Pace = Pace(),
    output: str | None = None,
) -> DataFrame:
    """Maintain the top ``k`` ads per display in ``live_rankings`` as raw lines arrive.

    Scores come from the published table ``scores`` if given, otherwise from the typed log's
    click-through rates. They are snapshotted on the job's first run.
    """
    output = output_folder(spark, output)
    score_snapshot = _get_or_create_score_snapshot(
        Tables(spark, folder).serving_scores(scores, reg), output, "live_scores"
    )
    rankings = _ranking_table(spark, output, "live_rankings")
    click_feed = feeds.stream_feed(spark, folder, feeds.CLICKS, pace.files_per_batch)

    def parse_impressions(raw_df: DataFrame) -> DataFrame:
        return filter_valid_impressions(
            click_feed.lines_of(raw_df).typed("display_id", "ad_id")
        )

    def rank_batch(batch: Batch) -> None:
        _upsert_rankings(
            rankings, score_impressions(batch.rows, score_snapshot), k, batch
        )

    run_batches(
        "live_rankings",
        click_feed.stream,
        rank_batch,
        output,
        pace,
        prepare=parse_impressions,
    )
    return rankings.read().select(*_POSITION_COLUMNS)


def stream_daily_map(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
    pace: Pace = Pace(),
    output: str | None = None,
) -> DataFrame:
    """Monitor a CTR score snapshot for drift using the daily MAP of incoming held-out displays.

    A late row can change a display's average precision and move it to an earlier day. Its previous
    contribution is then retracted from ``daily_precision`` and the new one added.
    """
    output = output_folder(spark, output)
    train = split.train(Tables(spark, folder).impressions())
    scores = _get_or_create_score_snapshot(
        ctr_scores(train, reg), output, "training_scores"
    )
    rankings = _ranking_table(spark, output, "held_out_rankings")
    # Store precision as a decimal so retractions leave no floating-point error in the daily sums.
    display_precision = StoredTable(
        spark,
        files.join(output, "display_precision"),
        key=["display_id"],
        schema="display_id bigint, n_clicks bigint, shown_day date, ap decimal(18, 17), "
        "old_day date, old_ap decimal(18, 17)",
    )
    daily_totals = StoredTable(
        spark,
        files.join(output, "daily_precision"),
        key=["shown_day"],
        schema="shown_day date, n_displays bigint, ap_sum decimal(38, 17)",
    )

    def evaluate_batch(batch: Batch) -> None:
        _upsert_rankings(rankings, score_impressions(batch.rows, scores), k, batch)
        existing = display_precision.read_matching(batch.rows)
        display_precision.add(
            _compute_precision_updates(
                batch.rows, existing, rankings.read_tag(batch.tag), k
            ),
            batch.tag,
        )
        deltas = display_precision.read_tag(batch.tag).selectExpr(
            "stack(2, shown_day, 1, ap, old_day, -1, -old_ap) AS (shown_day, n_displays, ap_sum)"
        )
        deltas = deltas.withColumn("ap_sum", col("ap_sum").cast("decimal(38, 17)"))
        update_running_totals(
            daily_totals, deltas.filter("shown_day IS NOT NULL"), batch.tag
        )

    impressions = stream_table(spark, folder, "ad_impressions", pace.files_per_batch)
    held_out = split.validation(filter_valid_impressions(impressions))
    run_batches("daily_map", held_out, evaluate_batch, output, pace)
    map_expr = f"double(ap_sum) / n_displays AS map_at_{k}"
    return (
        daily_totals.read()
        .filter("n_displays > 0")
        .selectExpr("shown_day", "n_displays", map_expr)
    )


def stream_refit_and_rank(
    spark: SparkSession,
    folder: str,
    *,
    refit_every: int = 24,
    als: AlsSettings = AlsSettings(),
    k: int = CUTOFF,
    pace: Pace = Pace(),
    output: str | None = None,
) -> DataFrame:
    """Rank incoming displays with a factorization model that is refitted as clicks accumulate.

    Before the second batch, and then every ``refit_every`` batches, the model is fitted to all
    clicks logged so far. ``model_no`` is the number of batches it was trained on; model 0 scores
    every ad 0. A display is pinned to the model that first scored it, so its late rows get
    comparable scores and its own clicks never leak into its ranking.
    """
    check_at_least("refit_every", refit_every, 1)
    output = output_folder(spark, output)
    impressions = stream_table(spark, folder, "ad_impressions", pace.files_per_batch)
    events = stream_table(spark, folder, "display_events", pace.files_per_batch)
    combined_stream = union_by_name(
        [
            filter_valid_impressions(impressions).drop("shown_at"),
            get_display_users(events),
        ]
    )
    training_log = StoredTable(
        spark, files.join(output, "clicks_and_viewers"), schema=combined_stream.schema
    )
    model_scores = StoredTable(
        spark,
        files.join(output, "model_scores"),
        schema="model_no int, ad_id bigint, score double",
    )
    rankings = _ranking_table(spark, output, "refitted_rankings", "model_no int")

    def refit_model(batch: Batch) -> None:
        history = training_log.read()
        ratings = materialize(
            rating_counts(clicked_rows(history), get_display_users(history))
        )
        scores = completed_rating_means(ratings, fit_factors(ratings, als))
        model_scores.add(
            scores.selectExpr(f"{batch.number} AS model_no", "ad_id", "score"),
            batch.tag,
        )

    def rank_batch(batch: Batch) -> None:
        should_refit = batch.number > 0 and (batch.number - 1) % refit_every == 0
        if should_refit and not model_scores.has(batch.tag):
            refit_model(batch)
        batch_impressions = filter_valid_impressions(batch.rows)
        pinned_models = (
            rankings.read_matching(batch_impressions)
            .filter("rank_no = 1")
            .select("display_id", "model_no")
        )
        pinned_models = materialize(pinned_models)
        latest_model_no = model_scores.read().agg(F.max("model_no")).first()[0] or 0
        min_model_no = pinned_models.agg(
            coalesce(F.min("model_no"), lit(latest_model_no))
        ).first()[0]
        scores = model_scores.read().filter(col("model_no") >= min_model_no)
        late_candidates, new_impressions = build_bloom_splitter(
            pinned_models.to(batch_impressions.select("display_id").schema)
        )(batch_impressions)
        batch_impressions = union_by_name(
            [lookup(late_candidates, pinned_models, "display_id"), new_impressions]
        ).fillna({"model_no": latest_model_no})
        _upsert_rankings(
            rankings,
            score_impressions(batch_impressions, scores, on=["model_no", "ad_id"]),
            k,
            batch,
            pinned_models,
        )
        training_log.add(
            union_by_name([clicked_rows(batch.rows), get_display_users(batch.rows)]),
            batch.tag,
        )

    run_batches("refitted_rankings", combined_stream, rank_batch, output, pace)
    return rankings.read_in_full().select(*_POSITION_COLUMNS, "model_no")


def _get_or_create_score_snapshot(
    scores: DataFrame, output: str, name: str
) -> DataFrame:
    """Return the stored score snapshot, creating it from ``scores`` on the first run."""
    table = StoredTable(scores.sparkSession, files.join(output, name))
    table.replace(scores, tag="frozen")
    return table.read()


def _ranking_table(
    spark: SparkSession, output: str, name: str, *more_columns: str
) -> StoredTable:
    schema = ", ".join([_RANKING_SCHEMA, *more_columns])
    return StoredTable(
        spark, files.join(output, name), key=["display_id"], schema=schema
    )


def _upsert_rankings(
    rankings: StoredTable,
    scored: DataFrame,
    k: int,
    batch: Batch,
    ranked_displays: DataFrame | None = None,
) -> None:
    """Recompute and upsert the rankings of the displays in the batch.

    ``ranked_displays`` optionally lists which of them already have a stored ranking.
    """
    displays = batch.rows if ranked_displays is None else ranked_displays
    existing = rankings.read_matching(
        displays, scattered=ranked_displays is not None
    ).drop("rank_no")
    incoming = with_click_flag(scored).select(*existing.columns)
    rankings.add(rank_top_k_impressions(incoming.unionByName(existing), k), batch.tag)


def _compute_precision_updates(
    new_rows: DataFrame, existing: DataFrame, positions: DataFrame, k: int
) -> DataFrame:
    """Return the updated and previous day and average precision of each display with new rows."""
    previous = existing.withColumns({"old_day": col("shown_day"), "old_ap": col("ap")})
    incoming = new_rows.select(
        "display_id",
        is_click().cast("bigint").alias("n_clicks"),
        to_date("shown_at").alias("shown_day"),
    )
    by_display = union_by_name([previous, incoming]).groupBy("display_id")
    totals = by_display.agg(
        *sum_counts("n_clicks"),
        *[F.min(name).alias(name) for name in ("shown_day", "old_day", "old_ap")],
    )
    hits = rank_hits(positions).groupBy("display_id")
    precision_sums = hits.agg(expr("sum(hit_no / rank_no) AS precision_sum"))
    ap = expr(f"precision_sum / greatest(least(n_clicks, {k}), 1)").cast(
        "decimal(18, 17)"
    )
    return (
        totals.join(precision_sums, "display_id")
        .withColumn("ap", ap)
        .drop("precision_sum")
    )
