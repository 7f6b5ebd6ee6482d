from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from slaterank import session
from slaterank.session import run_concurrently
from slaterank.sources import scratch, stored
from slaterank.sources.stored import StoredTable
from tests.builders import make_df
from tests.compare import (
    assert_same_rows,
    get_executed_plan,
    get_total_shuffle_bytes,
    capture_shuffle_rows,
)

SCHEMA = "id bigint, value string"


def make_stored_table(spark, base_dir, **options):
    return StoredTable(spark, str(base_dir / "table"), **options)


def test_reader_keeps_snapshot_after_table_is_replaced(spark, tmp_path):
    table = make_stored_table(spark, tmp_path)
    table.replace(make_df(spark, SCHEMA, [(1, "old")]))
    snapshot_df = table.read()
    table.replace(make_df(spark, SCHEMA, [(2, "new")]))
    assert snapshot_df.collect() == [(1, "old")]
    assert make_stored_table(spark, tmp_path).read().collect() == [(2, "new")]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = make_stored_table(spark, tmp_path)
    df = make_df(spark, SCHEMA, [(1, "old")])
    table.replace(df)
    failing_df = spark.range(9).selectExpr(
        "id", "if(id < 8, 'x', raise_error('stop')) AS value"
    )
    with pytest.raises(PySparkException):
        table.add(failing_df, "second")
    assert table.read().collect() == [(1, "old")]
    table.add(df, "second")
    assert table.read().count() == 2


def test_ignores_files_without_success_marker(spark, tmp_path):
    table = make_stored_table(spark, tmp_path, schema=SCHEMA)
    writer = make_df(spark, SCHEMA, [(1, "half")]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(f"{table.path}/commit=0000000001-from1--first")
    assert not table.has("first") and table.read().isEmpty()


def test_add_is_idempotent_per_tag(spark, tmp_path):
    table = make_stored_table(spark, tmp_path)
    for tag in ("a", "b", "a"):
        table.add(make_df(spark, SCHEMA, [(1, tag)]), tag)
    assert_same_rows(table.read().collect(), [(1, "a"), (1, "b")])
    with pytest.raises(ValueError, match="tag"):
        table.add(table.read(), "../elsewhere")


def test_upsert_replaces_all_rows_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMMITS_PER_MERGE", 4)
    table, expected = make_stored_table(spark, tmp_path, key=["id"]), []
    batches = [
        [(1, "a"), (1, "b"), (2, "a")],
        [(1, "c")],
        [(3, "d"), (1, "e"), (1, "f")],
        [],
        [(2, "g")],
    ]
    for batch_id, rows in enumerate(batches):
        table.add(make_df(spark, SCHEMA, rows), f"write_{batch_id}")
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(make_stored_table(spark, tmp_path).read().collect(), expected)
    assert table.has("write_0")
    assert not any("write_0" in path for path in table.read().inputFiles())


def test_compaction_limits_commits_read_without_rewriting_old_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMMITS_PER_MERGE", 3)
    table = make_stored_table(spark, tmp_path)
    dirs_per_read = []
    for batch_id in range(12):
        table.add(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"write_{batch_id}"
        )
        dirs_per_read.append(
            {Path(path).parent.name for path in table.read().inputFiles()}
        )
    assert sorted(row.id for row in table.read().collect()) == list(range(12))
    assert [len(dirs) for dirs in dirs_per_read] == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2]
    assert dirs_per_read[8] < dirs_per_read[11]


def test_read_matching_pushes_down_key_range_filter(spark, tmp_path):
    table = make_stored_table(spark, tmp_path, key=["id"])
    table.replace(spark.range(100))
    matching_df = table.read_matching(
        make_df(spark, "id bigint", [(40,), (42,), (42,)])
    )
    assert_same_rows(matching_df.collect(), [(40,), (42,)])
    assert "GreaterThanOrEqual(id,40)" in get_executed_plan(matching_df)


def test_materialize_writes_to_shared_directory(spark):
    result_df = scratch.materialize(spark.range(10))
    assert result_df.count() == 10
    shared_dir = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in result_df.inputFiles())


def test_jvm_accepts_native_heap_trim_command(spark):
    command = session._trim_command(spark.sparkContext._gateway)
    assert command().startswith(("Trim native heap", "Not available"))


def test_materialize_trims_native_heap_and_tolerates_unsupported_jvm(
    spark, monkeypatch
):
    command = Mock(side_effect=Py4JError("no such operation"))
    monkeypatch.setattr(session, "_trim_command", lambda gateway: command)
    assert scratch.materialize(spark.range(10)).count() == 10
    command.assert_called_once()


def test_temporary_scratch_deletes_only_its_own_files(spark):
    def exists_on_disk(df):
        return any(Path(urlparse(path).path).exists() for path in df.inputFiles())

    retained_df = scratch.materialize(spark.range(10))
    with scratch.temporary_scratch(spark):
        (temp_df,) = run_concurrently(spark, lambda: scratch.materialize(retained_df))
        assert exists_on_disk(temp_df)
    assert exists_on_disk(retained_df) and not exists_on_disk(temp_df)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_falls_back_to_temp_directory():
    context = Mock(master="local[2]", **{"getCheckpointDir.return_value": None})
    scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert Path(context.setCheckpointDir.call_args.args[0]).is_dir()


def test_full_read_shuffles_only_rows_with_updated_keys(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    table = make_stored_table(spark, tmp_path, key=["id"])
    for batch_id in range(3):
        df = spark.range(batch_id * 20_000, (batch_id + 1) * 20_000 + 100)
        value_expr = f"md5(concat(id, '-', {batch_id})) AS value"
        table.add(
            df.selectExpr("nullif(id DIV 100, 200) AS id", value_expr),
            f"write_{batch_id}",
        )
    bytes_before = get_total_shuffle_bytes(spark)
    full_table = table.read_in_full().toArrow().sort_by("value")
    assert get_total_shuffle_bytes(spark) - bytes_before < full_table.nbytes / 10
    assert full_table == table.read().toArrow().sort_by("value")


def test_scattered_key_lookup_does_not_shuffle_unmatched_rows(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = make_stored_table(spark, tmp_path, key=["id"])
    table.add(
        spark.range(20_000).selectExpr("id DIV 100 AS id", "'old' AS value"), "old"
    )
    table.add(make_df(spark, SCHEMA, [(0, "new"), (199, "new")]), "new")
    keys_df = make_df(spark, "id int", [(0,), (7,), (199,), (None,)])
    with capture_shuffle_rows(spark) as shuffle_counts:
        matching_rows = table.read_matching(keys_df, scattered=True).collect()
        all_rows = table.read_in_full().collect()
    assert max(shuffle_counts) < 1000
    assert sorted(matching_rows) == [(0, "new"), *[(7, "old")] * 100, (199, "new")]
    assert sorted(all_rows) == sorted(table.read().collect())
