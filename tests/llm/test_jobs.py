"""Compare jobs with their DuckDB reference queries and run all on empty and edge-case tables."""

from functools import partial

import pytest

from slaterank import cli
from slaterank.llm import jobs, jobs_sql
from slaterank.session import run_concurrently
from tests.compare import assert_matches_sql
from tests.llm.corpus import write_corpus

SQL_BY_JOB = {
    jobs.exact_dedup: jobs_sql.EXACT_DEDUP_SQL,
    jobs.near_dedup: jobs_sql.NEAR_DEDUP_SQL,
    jobs.line_dedup: jobs_sql.LINE_DEDUP_SQL,
}
JOBS = list(cli.discover_jobs([jobs]).values())


def test_each_operator_has_a_cli_command(spark, small, capsys):
    assert len(JOBS) == 10
    cli.run(spark, cli.build_parser(modules=[jobs]).parse_args(["exact_dedup", small]))
    assert "group_size" in capsys.readouterr().out


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, mixed, medium, job):
    def check(data_dir):
        assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])

    run_concurrently(spark, partial(check, mixed), partial(check, medium))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_returns_one_row_per_input_including_nulls_and_duplicates(spark, tmp_path, job):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (1, "other text"),
        (None, "no id"),
        (2,),
        (),
        (),
    ]
    labels = [(1, 1, 1), (1, 1, 1), (1, 0, 0), (2, None, None), (None, 1, 1), (9, 0, 0)]
    edge_case_result, empty_result = run_concurrently(
        spark,
        lambda: job(spark, write_corpus(tmp_path / "awkward", rows, labels)).collect(),
        lambda: job(spark, write_corpus(tmp_path / "empty", [])).collect(),
    )
    assert sorted((row.doc_id for row in edge_case_result), key=str) == [
        1,
        1,
        1,
        2,
        None,
        None,
        None,
    ]
    assert empty_result == []
