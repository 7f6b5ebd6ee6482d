import pytest

from slaterank import cli
from slaterank.operators.factorization import AlsSettings
from slaterank.operators.splitting import Split
from slaterank.plans import evaluation_sql, splits_sql
from slaterank.sources import feeds
from tests.compare import assert_matches_sql, query


def parse_args(*argv):
    return cli.build_parser().parse_args(argv)


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "folder" in capsys.readouterr().out


def test_options_are_parsed_into_typed_arguments():
    argv = "als_predict_pairs logs --fraction 0.5 --rank 7 --implicit".split()
    expected = {"split": Split(fraction=0.5), "als": AlsSettings(rank=7, implicit=True)}
    assert cli.parse_job_options(parse_args(*argv)) == expected
    assert cli.parse_job_options(
        parse_args("smoothing_sweep", "logs", "--regs", "3", "30")
    )["regs"] == [3, 30]


def test_job_that_writes_tables_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        parse_args("load_click_log", "logs")
    assert "--output" in capsys.readouterr().err


def test_evaluation_runs_end_to_end_from_csv(spark, small, tmp_path, capsys):
    lines = query(small, "SELECT line FROM click_lines ORDER BY line_no")
    (tmp_path / feeds.CLICKS.file_name).write_text(
        "\n".join(line for (line,) in lines), "utf-8"
    )
    result_path = str(tmp_path / "result")
    options = ["--fraction", "1", "--reg", "10", "--save", result_path]
    cli.run(spark, parse_args("evaluate_ctr", str(tmp_path), *options))
    assert_matches_sql(
        spark.read.parquet(result_path), small, evaluation_sql.MAP_IN_BOTH_DIRECTIONS
    )
    stdout = capsys.readouterr().out
    assert stdout.count("map_at_12") == 1 and "seconds" in stdout


def test_result_is_printed_when_not_saved(spark, small, capsys):
    cli.run(spark, parse_args("split_summary", small))
    stdout = capsys.readouterr().out
    assert all(f"{row[3]}|" in stdout for row in query(small, splits_sql.SPLIT_SUMMARY))
