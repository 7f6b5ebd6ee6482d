"""Compare streaming results on out-of-order, incremental input with batch results on all rows."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from slaterank.plans import factor_models, inputs_sql
from slaterank.sources import feeds
from slaterank.sources.stored import StoredTable
from slaterank.streaming import (
    counts,
    counts_sql,
    serving,
    serving_sql,
    users,
    users_sql,
)
from slaterank.streaming.batches import Pace
from tests.builders import (
    SKEWED_DISPLAY_ID,
    START_TIME,
    add_stream_file,
    make_edge_case_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, query
from tests.crashes import crash_after_each_write

# Maps each job to its reference SQL and streaming source tables.
CASES = {
    counts.stream_ad_ctr: (counts_sql.AD_RATES, ["ad_impressions"]),
    counts.stream_hourly_campaign_ctr: (
        counts_sql.HOURLY_CAMPAIGN_RATES,
        ["ad_impressions"],
    ),
    counts.stream_load_page_views: (counts_sql.DAILY_VIEWS, ["view_lines"]),
    users.stream_click_attribution: (
        users_sql.ATTRIBUTED_CLICKS,
        ["ad_impressions", "display_events"],
    ),
    serving.stream_rank_displays: (serving_sql.NEW_POSITIONS, ["click_lines"]),
}


class StreamHarness:
    """Manage the input and output directories of a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.path = base_dir / "in"
        self.output = str(base_dir / "out")
        self.folder = str(self.path)

    def deliver(self, **tables):
        for name, rows in tables.items():
            add_stream_file(self.path, name, rows)

    def run(self, job, **options):
        """Run the job, restarting after each injected crash, for up to 20 attempts."""
        for _ in range(20):
            try:
                return job(self.spark, self.folder, output=self.output, **options)
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
        pytest.fail("the job makes no progress")

    def stored(self, table_name):
        return StoredTable(self.spark, f"{self.output}/{table_name}").read()


@pytest.fixture
def landing(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_processes_late_rows_exactly_once_across_restarts_and_crashes(
    landing, monkeypatch, job
):
    reference_sql, stream_sources = CASES[job]
    tables = make_edge_case_tables()
    landing.deliver(
        **{name: rows for name, rows in tables.items() if name not in stream_sources}
    )
    for offset in range(2):
        landing.deliver(**{name: tables[name][offset::3] for name in stream_sources})
    landing.run(job, pace=Pace(files_per_batch=1))

    crash_after_each_write(monkeypatch)
    landing.deliver(**{name: tables[name][2::3] for name in stream_sources})
    assert_matches_sql(landing.run(job), landing.folder, reference_sql)


@pytest.mark.parametrize("folder", ["small", "empty"])
@pytest.mark.parametrize(
    "job", [*CASES, serving.stream_daily_map], ids=lambda job: job.__name__
)
def test_single_file_source_matches_batch_result(spark, request, job, folder):
    folder = request.getfixturevalue(folder)
    reference_sql = CASES[job][0] if job in CASES else serving_sql.DAILY_MAP
    assert_matches_sql(job(spark, folder), folder, reference_sql)


def test_running_stream_picks_up_new_files(landing, spark):
    def wait_for_impressions(n_rows):
        table = StoredTable(spark, f"{landing.output}/ad_ctr")
        deadline = time.monotonic() + 120
        while not (table.exists() and table.read().first().n_rows == n_rows):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    landing.deliver(ad_impressions=[(1, 7, 1)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            landing.run, counts.stream_ad_ctr, pace=Pace(every="1 second")
        )
        try:
            wait_for_impressions(1)
            landing.deliver(ad_impressions=[(2, 7, 0)])
            wait_for_impressions(2)
        finally:
            for stream in spark.streams.active:
                stream.processAllAvailable()
                stream.stop()
        assert future.result().collect() == [(7, 2, 1, 1 / 12)]


def test_missing_input_raises_instead_of_idling(landing):
    with pytest.raises(FileNotFoundError, match="ad_impressions"):
        landing.run(counts.stream_ad_ctr)


def test_daily_map_updates_precision_and_day_for_late_rows(
    landing, awkward, monkeypatch
):
    sql = "SELECT DISTINCT display_id FROM impressions WHERE held_out"
    holdout_ids = {
        d for (d,) in query(awkward, inputs_sql.statement(inputs_sql.IMPRESSIONS, sql))
    }
    rows = make_edge_case_tables()["ad_impressions"]
    validation_rows = [row for row in rows if row[0] in holdout_ids]
    # This row temporarily assigns its display to a day that is absent from the final result.
    future_dated_row = (SKEWED_DISPLAY_ID, 7, 1, START_TIME + timedelta(days=30))
    early_rows = [row for row in validation_rows[::2] if row[0] != SKEWED_DISPLAY_ID]
    train_rows = [row for row in rows if row[0] not in holdout_ids]
    landing.deliver(ad_impressions=[*train_rows, *early_rows, future_dated_row])
    days = [row.shown_day for row in landing.run(serving.stream_daily_map).collect()]
    assert future_dated_row[3].date() in days

    crash_after_each_write(monkeypatch)
    late_rows = [row for row in validation_rows[::2] if row[0] == SKEWED_DISPLAY_ID]
    landing.deliver(ad_impressions=validation_rows[1::2] + late_rows)
    assert_matches_sql(
        landing.run(serving.stream_daily_map), landing.folder, serving_sql.DAILY_MAP
    )


def test_ingests_csv_files_incrementally_and_quarantines_malformed_lines(landing):
    input_dir = landing.path / feeds.VIEWS.file_name
    input_dir.mkdir(parents=True)
    # Synthetic page views, including one deliberately truncated line.
    batches = [
        ["a,1,2024-03-18 00:00:01.000,mobile,", "a,1"],
        ["a,2,2024-03-18 09:00:00.000,,", ",3,,,"],
    ]
    for batch_id, lines in enumerate(batches):
        (input_dir / f"{batch_id}.csv").write_text(
            "\n".join([feeds.VIEWS.header, *lines])
        )
        daily_views_df = landing.run(counts.stream_load_page_views)
    assert_same_rows(
        daily_views_df.collect(), [("2024-03-18", 2, 1), ("unknown", 1, 1)]
    )
    assert sorted(
        row.document_id for row in landing.stored("page_views").collect()
    ) == [1, 2, 3]
    assert [row.line for row in landing.stored("quarantine/view_lines").collect()] == [
        "a,1"
    ]


def test_parses_each_csv_file_with_its_own_header(landing):
    input_dir = landing.path / feeds.CLICKS.file_name
    input_dir.mkdir(parents=True)
    landing.deliver(ad_impressions=[])
    (input_dir / "a.csv").write_text("display_id,ad_id\n1,10")
    (input_dir / "b [1] 50%.csv").write_text("ad_id,display_id\n20,2")
    landing.run(serving.stream_rank_displays)
    (input_dir / "c.csv").write_text("clicked,ad_id,display_id\n0,30,3")
    ranked_df = landing.run(serving.stream_rank_displays).select("display_id", "ad_id")
    assert_same_rows(ranked_df.collect(), [(1, 10), (2, 20), (3, 30)])


def test_jobs_can_share_output_directory(landing):
    landing.deliver(**make_edge_case_tables())
    for job in (counts.stream_ad_ctr, serving.stream_rank_displays):
        assert_matches_sql(landing.run(job), landing.folder, CASES[job][0])
    assert_matches_sql(
        landing.run(serving.stream_daily_map), landing.folder, serving_sql.DAILY_MAP
    )


def test_user_indices_are_contiguous_and_stable(landing, monkeypatch):
    tables = make_edge_case_tables()
    events = tables["display_events"][:12]
    lines = tables["event_lines"]
    landing.deliver(display_events=events, event_lines=lines[:20])
    before = set(landing.run(users.stream_user_dictionary).collect())

    crash_after_each_write(monkeypatch)
    landing.deliver(event_lines=lines[10:])
    after = landing.run(users.stream_user_dictionary).orderBy("user_idx").collect()
    known_users = {row[1] for row in events} - {None}
    feed_rows = query(
        landing.folder, f"SELECT uuid FROM {inputs_sql.records(feeds.EVENTS)}"
    )
    new_users = {user for (user,) in feed_rows} - known_users - {None}
    assert before < set(after)
    assert [row.user_idx for row in after] == list(range(len(known_users | new_users)))
    assert [row.is_new for row in after] == [False] * len(known_users) + [True] * len(
        new_users
    )
    assert {row.uuid for row in after if not row.is_new} == known_users
    assert {row.uuid for row in after if row.is_new} == new_users


def test_refitted_model_applies_only_to_new_displays(landing, spark, monkeypatch):
    tables = make_edge_case_tables()
    rows = [row for row in tables["ad_impressions"] if None not in row[:2]]
    early_rows = [row for row in rows[:2000] if row[0] < 200]
    late_rows = [row for row in rows[:2000] if row[0] >= 200] + rows[2000:]
    landing.deliver(ad_impressions=early_rows, display_events=tables["display_events"])
    landing.run(serving.stream_refit_and_rank)
    refitted_scores_df = factor_models.als_ad_scores(spark, landing.folder).select(
        "ad_id", "score"
    )
    scores_by_version = [{}, dict(refitted_scores_df.collect())]

    crash_after_each_write(monkeypatch)
    landing.deliver(ad_impressions=late_rows)
    expected = []
    for display_id in {row[0] for row in rows}:
        version = int(all(row[0] != display_id for row in early_rows))
        shown_ads = [row[1] for row in rows if row[0] == display_id]
        ads = sorted((-scores_by_version[version].get(ad, 0.0), ad) for ad in shown_ads)
        expected += [
            (display_id, rank, ad, -s, version)
            for rank, (s, ad) in enumerate(ads[:12], 1)
        ]
    assert_same_rows(
        landing.run(serving.stream_refit_and_rank).collect(), expected, 1e-4
    )
