"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from slaterank.session import is_local, release_native_memory, get_session_for_row_count
from slaterank.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


_current_subfolder = ContextVar("scratch subfolder", default=_unique_name("slaterank"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only local mode can do without one. It then makes a temporary folder, which goes on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if not sc.getCheckpointDir():
        # Spark's built-in iterative algorithms use the SparkContext checkpoint directory.
        sc.setCheckpointDir(folder or _get_process_temp_folder())
    return folder or sc.getCheckpointDir()


def _get_process_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="slaterank-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return files.join(
        get_shared_folder(spark), _current_subfolder.get(), _unique_name(prefix)
    )


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the folder for a job's tables: ``output`` if given, or a new scratch folder."""
    return output or scratch_path(spark, "output")


def materialize(
    df: DataFrame,
    session: SparkSession | None = None,
    *,
    sized: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Compute ``df`` once for reuse across multiple steps or iterations.

    The rows are written as Parquet and read back, in ``session`` if one is given. This truncates
    the lineage like a checkpoint, and also lets later steps prune columns and plan joins from the
    table's actual size. With ``sized``, the read uses a session from ``get_session_for_row_count``.
    ``compact`` enables zstd compression, which helps for tables dominated by random string IDs.
    """
    session = session or df.sparkSession
    path = scratch_path(session, "step")
    writer = df.write.option("compression", "zstd") if compact else df.write
    with _shuffle_cleanup_enabled(df.sparkSession):
        writer.parquet(path)
    release_native_memory(session)
    if sized:
        session = get_session_for_row_count(
            session, session.read.schema(df.schema).parquet(path).count()
        )
    return session.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when an action ends, without waiting for garbage collection.

    If ``with`` blocks overlap, only a block that enabled the setting disables it on exit.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the ``with`` block's intermediate results to a new subfolder that is deleted on exit.

    DataFrames created in the block may read from it, so use them before the block exits. Outside
    such a block, intermediate results remain until the shared folder is cleaned up.
    """
    subfolder = _unique_name("slaterank")
    fs, hadoop_path = files.get_fs_and_path(
        spark, files.join(get_shared_folder(spark), subfolder)
    )
    fs.mkdirs(hadoop_path)
    token = _current_subfolder.set(subfolder)
    try:
        yield
    finally:
        _current_subfolder.reset(token)
        fs.delete(hadoop_path, True)
