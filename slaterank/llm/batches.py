"""Run vectorized Python functions over text, slicing batches to bound memory use per task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from slaterank.llm.documents import text_or_empty

SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``SLICE_BYTES``, not counting each one's last row."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = lengths_to_offsets(sizes)[:-1] // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the text column as an Arrow UDF, one slice at a time.

    The JVM and Python both hold copies of a full Arrow batch, so this caps the session's batch size
    at a few slices unless a limit is already configured.
    """
    spark_conf = SparkSession.active().conf
    if spark_conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark_conf.set(_MAX_BATCH_BYTES_KEY, 8 * SLICE_BYTES)

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield func(texts[row_slice])

    return arrow_udf(map_slices, return_type)(text_or_empty())


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for use in tasks that evaluates ``factory(*args)`` once per worker process.

    The arguments are broadcast, so their size must be bounded. The result is cached inside the
    broadcast value, which a Python worker retains for as long as its tasks use it.
    """
    broadcast_cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast_cache.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, plus the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one value per segment of ``elements``."""
    byte_offsets = pa.array(offsets * elements.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(elements)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
