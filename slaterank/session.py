"""Create and configure Spark sessions, and run independent actions concurrently."""

import math
import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from functools import cache, partial
from typing import Any

from py4j.java_gateway import JavaGateway
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results never depend on the settings in this module. Adaptive query execution (AQE) sizes shuffle
# partitions, chooses broadcast joins from runtime statistics and splits skewed join partitions.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Narrow rows sharing a key compress so well that the default equates to about 40 million rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join when build-side partitions are small, to avoid sorting the log.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs and parameter sweeps repeat the same stages; let them hit the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
}

# With inputs small enough for local mode, Spark's defaults would leave most cores idle.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# These cannot be changed once the session has started.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# A log row takes about 6 bytes in a file and 12 in a shuffle, but 200 in hash tables and sorts.
ROWS_PER_TASK = 2_000_000
_BYTES_PER_ROW = {
    "spark.sql.files.maxPartitionBytes": 8,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 12,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying recommended values to settings not explicitly set."""
    builder = SparkSession.builder.appName("slaterank")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    defaults = RECOMMENDED_SETTINGS | (LOCAL_SETTINGS if is_local(sc.master) else {})
    for key, value in defaults.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that keeps all cores busy in a compute-heavy step with a small input."""
    return min(get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism)


def get_session_for_row_count(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a session tuned for ``n_rows`` narrow rows, up to about ``ROWS_PER_TASK`` per task.

    Return ``spark`` itself if its partitions are already small enough, or otherwise a copy with
    smaller partitions. ``spark`` is never reconfigured, since other jobs may be using it.
    """
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    sc = spark.sparkContext
    if n_tasks <= min(get_shuffle_partitions(spark), sc.defaultParallelism):
        return spark
    parse_bytes = sc._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: str(row_bytes * ROWS_PER_TASK)
        for key, row_bytes in _BYTES_PER_ROW.items()
        if parse_bytes(spark.conf.get(key)) > row_bytes * ROWS_PER_TASK
    }
    if n_tasks > get_shuffle_partitions(spark):
        overrides["spark.sql.shuffle.partitions"] = str(n_tasks)
    if not overrides:
        return spark
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def release_native_memory(spark: SparkSession) -> None:
    """Trim the driver JVM's native heap, returning freed memory to the OS.

    The C allocator retains memory that the JVM used to JIT-compile Spark's planner. In a job with
    many steps, this reaches about 200 MB off-heap and counts against the container's memory limit.
    This is a no-op on JVMs without the ``System.trim_native_heap`` command.
    """
    with suppress(Py4JError):
        _trim_command(spark.sparkContext._gateway)()


@cache
def _trim_command(gateway: JavaGateway) -> Callable[[], str]:
    jvm = gateway.jvm
    arguments = gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Use reflection: Py4J cannot call the server directly because only its interface is public.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    return partial(invoke_method.invoke, mbean_server, arguments)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Executors left idle between the stages of one action can run tasks from the others.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        # Each thread gets its own copy of the caller's job group, scheduler pool and contextvars.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
