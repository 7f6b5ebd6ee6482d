"""Read and write binary files of Simple-8b encoded token ids, sorted by ascending ``doc_id``.

A dataset is a folder of ``.s8b`` files and a Parquet table ``manifest`` that lists them in order.
Each task attempt writes to a unique file name and Spark commits the manifest, so orphan files from
failed attempts are never read.

A file is ``MAGIC`` followed by frames of whole documents. A frame is eight length-prefixed arrays
of little-endian 64-bit words: the document ids, their token counts, and the fields of
``PackedIds``. Documents with a null id come first and have a token count but no document id entry.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import fields
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from slaterank.llm.batches import to_binary_array, lengths_to_offsets, iter_slices
from slaterank.llm.documents import text_or_empty
from slaterank.llm.simple8b import PackedIds
from slaterank.llm.tokenizing import CachingEncoder, make_encoder_loader
from slaterank.session import get_shuffle_partitions
from slaterank.sources import files
from slaterank.sources.scratch import materialize

MAGIC = b"S8BTOK01"

_WORD_TYPE = np.dtype("<u8")
_ARRAYS_PER_FRAME = 2 + len(fields(PackedIds))
_FILE_STATS_SCHEMA = "file_no int, name string, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: bytes, end_id: int
) -> DataFrame:
    """Write each row's token ids, followed by ``end_id``, to a new dataset and return its manifest.

    ``tokenizer`` is a JSON definition for the ``tokenizers`` library. Rows with duplicate ids are
    all written, ordered by text hash. Each non-empty shuffle partition produces one file.
    """
    spark = docs.sparkSession
    manifest_path = files.join(folder, "manifest")
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    file_system, path = files.get_fs_and_path(spark, folder)
    file_system.mkdirs(path)

    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
    )
    write_partition = partial(
        _write_file,
        _resolve_uri(spark, folder),
        make_encoder_loader(spark, tokenizer),
        end_id,
    )
    file_stats = materialize(
        sorted_docs.mapInArrow(write_partition, _FILE_STATS_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file_no")) - col("n_tokens")
    file_stats.withColumn("start", start).write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 token ids.
    """
    manifest = spark.read.parquet(files.join(folder, "manifest"))
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_files, _resolve_uri(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI in a form that Arrow file systems accept."""
    file_system, path = files.get_fs_and_path(spark, folder)
    return (
        file_system.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _write_file(
    folder: str,
    encoder: Callable[[], CachingEncoder],
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frames = (batch[rows] for batch in batches for rows in iter_slices(batch["text"]))
    if (first_frame := next(frames, None)) is None:
        return
    file_no = TaskContext.get().partitionId()
    name = f"tokens-{file_no:06}-{uuid.uuid4().hex}.s8b"
    file_system, path = FileSystem.from_uri(files.join(folder, name))
    n_docs, n_tokens, escape = 0, 0, None
    with file_system.open_output_stream(path) as stream:
        stream.write(MAGIC)
        for frame in chain([first_frame], frames):
            ids, offsets = encoder().encode(frame["text"], end_id)
            packed = PackedIds.of(ids, escape)
            for values in (
                frame["doc_id"].drop_null(),
                np.diff(offsets),
                *vars(packed).values(),
            ):
                words = np.atleast_1d(values).astype(_WORD_TYPE)
                stream.write(
                    len(words).to_bytes(_WORD_TYPE.itemsize, "little") + words.tobytes()
                )
            n_docs, n_tokens, escape = (
                n_docs + len(frame),
                n_tokens + len(ids),
                packed.escape,
            )
    entry = {"name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
    yield pa.record_batch({"file_no": pa.array([file_no], pa.int32()), **entry})


def _read_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        start = entry["start"]
        for doc_ids, counts, ids in read_frames(files.join(folder, entry["name"])):
            offsets = lengths_to_offsets(counts)
            columns = [
                doc_ids,
                start + offsets[:-1],
                counts,
                to_binary_array(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
            start += len(ids)
        if start != entry["start"] + entry["n_tokens"]:
            raise ValueError(
                f"{entry['name']} does not hold the tokens that the manifest lists"
            )


def read_frames(uri: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token counts and token ids of each frame in a file, without Spark."""
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as stream:

        def read_array() -> np.ndarray:
            (length,) = np.frombuffer(
                stream.read(_WORD_TYPE.itemsize), _WORD_TYPE, 1
            ).tolist()
            return np.frombuffer(
                stream.read(length * _WORD_TYPE.itemsize), _WORD_TYPE, length
            )

        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        while stream.tell() < stream.size():
            non_null_ids, counts, escape, *rest = (
                read_array() for _ in range(_ARRAYS_PER_FRAME)
            )
            null_ids = pa.nulls(len(counts) - len(non_null_ids), pa.int64())
            doc_ids = pa.concat_arrays(
                [null_ids, pa.array(non_null_ids.astype(np.int64))]
            )
            yield doc_ids, counts.astype(np.int64), PackedIds(
                escape.item(), *rest
            ).decode()
