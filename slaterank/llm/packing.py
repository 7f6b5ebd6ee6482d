"""Bin-pack tokenized documents into training sequences, splitting only oversized documents."""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from slaterank.llm.batches import (
    to_binary_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from slaterank.llm.bin_search import best_fit_decreasing, improve_packing
from slaterank.llm.tokenizing import ID_TYPE, make_encoder_loader
from slaterank.parameters import check_at_least
from slaterank.session import get_shuffle_partitions
from slaterank.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 1024
CHUNKS_PER_SHARD = 20_000


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: bytes, eos_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, the zero-based chunk index ``piece``, its ``start``
    in the document, its ``length``, and its token ``ids`` as little-endian unsigned 32-bit
    integers. Only a document's first chunk can be shorter than ``capacity``. An empty text yields
    one chunk containing only the EOS token. Null and duplicate ids get no special handling.
    """
    check_at_least("capacity", capacity, 1)
    load_encoder = make_encoder_loader(docs.sparkSession, tokenizer)
    token_ids = map_texts(
        lambda texts: to_binary_array(*load_encoder().encode(texts, eos_id)), "binary"
    )
    bytes_per_id = ID_TYPE.itemsize
    n_tokens_expr = f"length(ids) DIV {bytes_per_id}"
    chunk_ends_expr = f"posexplode(sequence(({n_tokens_expr} - 1) % {capacity} + 1, {n_tokens_expr}, {capacity}))"
    return (
        docs.select("doc_id", token_ids.alias("ids"))
        .selectExpr("*", f"{chunk_ends_expr} AS (piece, stop)")
        .withColumn("start", expr(f"greatest(stop - {capacity}, 0)"))
        .selectExpr(
            *("doc_id", "piece", "start", "stop - start AS length"),
            f"substring(ids, {bytes_per_id} * start + 1, {bytes_per_id} * (stop - start)) AS ids",
        )
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Pack chunks by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences have no gaps and at most ``capacity`` tokens. A full chunk forms its own sequence and
    skips the shuffle. Partial chunks are hash-partitioned into shards of about ``pieces_per_shard``
    rows so that all shards have a similar length distribution. Each shard is packed by local
    search. A length that is null, below 1 or above ``capacity`` raises an error.
    """
    check_at_least("pieces_per_shard", pieces_per_shard, 1)
    initial_layout = {
        "sequence_id": monotonically_increasing_id(),
        "offset": lit(0).cast("bigint"),
    }
    chunks = materialize(chunks.withColumns(initial_layout))
    is_full = col("length").eqNullSafe(capacity)
    partial_chunks = chunks.filter(~is_full)
    n_shards = partial_chunks.count() // pieces_per_shard + 1
    shard = pmod(xxhash64("sequence_id"), n_shards).alias("shard")
    packed = (
        partial_chunks.select(shard, struct("*").alias("row"))
        .repartition(get_shuffle_partitions(chunks.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(lambda table: _pack_shard(table, capacity), chunks.schema)
    )
    return chunks.filter(is_full).unionByName(packed)


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one shard. Each bin reuses the initial ``sequence_id`` of its first chunk."""
    chunks = pa.Table.from_struct_array(shard["row"])
    chunks = chunks.sort_by([("length", "ascending"), ("sequence_id", "ascending")])
    lengths = chunks["length"].to_numpy()
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    bins = improve_packing(best_fit_decreasing(lengths.tolist(), capacity), capacity)

    # Equal-length chunks are interchangeable, so assign the n-th shortest to the n-th shortest slot.
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    packed = chunks.take(slot_lengths.argsort(kind="stable").argsort())
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    first_slot = bin_offsets[offsets_to_segment_ids(bin_offsets)]
    token_offsets = lengths_to_offsets(slot_lengths)[:-1]
    layout = {
        "sequence_id": packed["sequence_id"].take(first_slot),
        "offset": token_offsets - token_offsets[first_slot],
    }
    return pa.table(
        {name: layout.get(name, packed[name]) for name in packed.column_names}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, listing chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
