"""Block-partitioned rating matrix that stays cached across factorization iterations.

Users and ads are each hash-partitioned into blocks and assigned consecutive local indices
(*slots*). A *tile* holds the ratings between one user block and one ad block. Each half-iteration
is one shuffle with one *message* per tile, so a vector is sent once to each block that needs it,
without its id or its ratings.

A skewed (*heavy*) user or ad has so many ratings that fetching the corresponding vectors costs more
than pre-aggregating them. Each block holding those vectors sends partial sums of the key's normal
equations instead, so no single task processes all ratings of a skewed key.

The ratings are shuffled as rows only once, into their tiles. Each tile then sends its distinct user
and ad ids to their blocks, which return the assigned slots.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.types import StructField

from slaterank.functions.vectors import (
    to_list_array,
    to_numpy_matrix,
    solve_ridge_batch,
)
from slaterank.operators.joins import union_by_name
from slaterank.session import run_concurrently
from slaterank.sources.scratch import materialize

RATINGS_PER_BLOCK = 5_000_000
_MIN_RATINGS_PER_TASK = 2_000
_MAX_MATRIX_ENTRIES = 2**20  # per batch of normal equations solved by a task

_OPPOSITE_KEY = {"uuid": "ad_id", "ad_id": "uuid"}
_BLOCK_COLUMNS = [f"{key}_block" for key in _OPPOSITE_KEY]
_RAW_TILE_SCHEMA = (
    "uuid_block int, ad_id_block int, uuid binary, ad_id binary, ratings binary"
)
_TILE_SCHEMA = (
    "side string, block int, peer int, wanted binary, own binary, for_peer binary"
)
_MESSAGE_SCHEMA = (
    "block int, peer int, vectors binary, slots binary, sums binary, gram binary"
)

# A rating adds the vector at ``source`` to the equations of ``slot``. Ratings are sorted by slot.
_RATING_DTYPE = np.dtype([("slot", "<i4"), ("source", "<i4"), ("n_ratings", "<i8")])

# In a raw tile, a rating references its user and ad by index into the tile's id lists.
_RAW_RATING_DTYPE = np.dtype([("uuid", "<i4"), ("ad_id", "<i4"), ("n_ratings", "<i8")])
_SLOT_DTYPE = np.dtype([("slot", "<i4"), ("heavy", "?")])

WeightFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LeastSquaresProblem:
    """The least-squares problem for a single factor vector.

    ``weights`` maps rating counts to a fixed vector's weights in the normal matrix and right-hand
    side, and its contribution to the ridge penalty. ``all_pairs`` adds the Gram matrix of all fixed
    vectors to the normal matrix.
    """

    rank: int
    weights: WeightFunction
    all_pairs: bool

    def solve(self, messages: pa.Table, tiles: pa.Table) -> np.ndarray:
        """Solve for a block's factor vectors, ordered by slot, from its incoming messages."""
        rank = self.rank
        n_slots = tiles["n_slots"][0].as_py()
        messages, tiles = messages.sort_by("peer"), tiles.sort_by("peer")
        peer_factors = [
            vectors.reshape(-1, rank)
            for vectors in _deserialize_arrays(messages["vectors"])
        ]
        partial_sums = list(
            zip(
                _deserialize_arrays(messages["slots"], "<i4"),
                _deserialize_arrays(messages["sums"]),
            )
        )
        gram = sum(_deserialize_arrays(messages["gram"]))
        batch_size = max(_MAX_MATRIX_ENTRIES // rank**2, 1)
        batch_starts = np.arange(0, n_slots, batch_size)
        chunks_by_tile = [
            np.split(ratings, np.searchsorted(ratings["slot"], batch_starts[1:]))
            for ratings in _deserialize_arrays(tiles["own"], _RATING_DTYPE)
        ]
        solutions = np.empty((n_slots, rank))
        for start, *chunks in zip(batch_starts, *chunks_by_tile):
            stop, ratings = min(start + batch_size, n_slots), np.concatenate(chunks)
            source_factors = np.concatenate(
                [
                    factors[chunk["source"]]
                    for factors, chunk in zip(peer_factors, chunks)
                ]
            )
            sums = self._sums(
                source_factors,
                ratings["n_ratings"],
                ratings["slot"] - start,
                stop - start,
            )
            for slots, peer_sums in partial_sums:
                batch_slice = slice(*np.searchsorted(slots, [start, stop]))
                sums[slots[batch_slice] - start] += peer_sums.reshape(
                    -1, sums.shape[1]
                )[batch_slice]
            penalties = sums[:, 0]
            rhs = sums[:, 1 : rank + 1]
            upper_triangles = sums[:, rank + 1 :]
            solutions[start:stop] = solve_ridge_batch(
                upper_triangles + gram, rhs, penalties
            )
        return solutions

    def send(self, vectors: np.ndarray, tiles: pa.Table) -> pa.Table:
        """Build one message per tile with the vectors and partial sums its peer block needs."""
        gram = (
            (vectors.T @ vectors)[np.triu_indices(self.rank)]
            if self.all_pairs
            else np.zeros(1)
        )
        requests = zip(
            _deserialize_arrays(tiles["wanted"], "<i4"),
            _deserialize_arrays(tiles["for_peer"], _RATING_DTYPE),
        )
        messages = []
        for block, peer, (requested_slots, ratings) in zip(
            tiles["block"], tiles["peer"], requests
        ):
            slots, group_ids = np.unique(ratings["slot"], return_inverse=True)
            sums = self._sums(
                vectors[ratings["source"]], ratings["n_ratings"], group_ids, len(slots)
            )
            payload = {
                "vectors": vectors[requested_slots],
                "slots": slots,
                "sums": sums,
                "gram": gram,
            }
            messages.append(_serialize_row({"block": peer, "peer": block}, payload))
        return pa.concat_tables(messages)

    def _sums(
        self,
        vectors: np.ndarray,
        n_ratings: np.ndarray,
        group_ids: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Sum the ridge penalty, right-hand side and normal matrix's upper triangle per group."""
        weight, target, penalty = self.weights(n_ratings.astype(float))
        sum_by_group = partial(
            np.bincount, group_ids.astype(np.intp), minlength=n_groups
        )
        components = np.ascontiguousarray(vectors.T)
        weighted = weight * components
        index_pairs = zip(*np.triu_indices(self.rank))
        rhs = [sum_by_group(target * component) for component in components]
        upper_triangle = [
            sum_by_group(weighted[i] * components[j]) for i, j in index_pairs
        ]
        return np.array([sum_by_group(penalty), *rhs, *upper_triangle], float).T


@dataclass(frozen=True)
class FactorBlocks:
    """The user-side or ad-side blocks. ``members`` has one row per ``key`` value."""

    key: str
    members: DataFrame
    tiles: DataFrame
    n_blocks: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by ``block`` so that the rows are co-partitioned with the tiles."""
        return df.repartitionById(self.n_blocks, "block")

    def send(self, vectors: DataFrame, problem: LeastSquaresProblem) -> DataFrame:
        """Build messages for the opposite side from co-partitioned ``members`` with ``factors``."""

        def build_messages(members: pa.Table, tiles: pa.Table) -> pa.Table:
            factors_by_slot = members.sort_by("slot")["factors"].combine_chunks()
            return problem.send(to_numpy_matrix(factors_by_slot, problem.rank), tiles)

        return self._meet(
            vectors.select("block", "slot", "factors"), build_messages, _MESSAGE_SCHEMA
        )

    def answer(self, messages: DataFrame, problem: LeastSquaresProblem) -> DataFrame:
        """Fuse ``solve`` and ``send`` so that the intermediate vectors stay within each task."""

        def solve_and_send(incoming: pa.Table, tiles: pa.Table) -> pa.Table:
            return problem.send(problem.solve(incoming, tiles), tiles)

        return self._meet(self.deal(messages), solve_and_send, _MESSAGE_SCHEMA)

    def solve(self, messages: DataFrame, problem: LeastSquaresProblem) -> DataFrame:
        """Return ``members`` with ``factors`` solved from the opposite side's messages.

        Ids are much smaller than vectors, so they are shuffled to the task that solves their block.
        """
        member_columns = self.members.columns

        def solve_block(rows: pa.Table, tiles: pa.Table) -> pa.Table:
            vectors = problem.solve(rows.filter(rows["peer"].is_valid()), tiles)
            factors = to_list_array(
                vectors.ravel(), np.full(len(vectors), problem.rank)
            )
            members = rows.select(member_columns).filter(rows["peer"].is_null())
            return members.sort_by("slot").append_column("factors", factors)

        schema = f"{self.members.schema.toDDL()}, factors array<double>"
        return self._meet(
            self.deal(union_by_name([messages, self.members])), solve_block, schema
        )

    def _meet(
        self, partitioned_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        by_block = partitioned_df.groupBy("block")
        return by_block.cogroup(self.tiles.groupBy("block")).applyInArrow(func, schema)


@contextmanager
def in_blocks(
    ratings: DataFrame, rank: int
) -> Iterator[tuple[FactorBlocks, FactorBlocks]]:
    """Yield the user and ad blocks of materialized ``ratings``, cached until the context exits.

    Fewer blocks mean less vector replication. A task keeps both the JVM and Python busy, so there
    is one block per two cores unless memory requires more. ``rank`` only affects performance.
    """
    spark = ratings.sparkSession
    n_ratings = ratings.count()
    n_tasks = min(
        spark.sparkContext.defaultParallelism // 2, n_ratings // _MIN_RATINGS_PER_TASK
    )
    n_blocks = max(math.ceil(n_ratings / RATINGS_PER_BLOCK), n_tasks, 1)
    block_exprs = [
        f"int(pmod(xxhash64({key}), {n_blocks})) AS {key}_block"
        for key in _OPPOSITE_KEY
    ]
    block_ratings = ratings.dropna(subset=list(_OPPOSITE_KEY)).selectExpr(
        *block_exprs, *_OPPOSITE_KEY, "n_ratings"
    )
    raw_tiles = materialize(
        block_ratings.groupBy(*_BLOCK_COLUMNS).applyInArrow(
            _build_raw_tile, _RAW_TILE_SCHEMA
        )
    )
    slot_jobs = [
        partial(_assign_member_slots, raw_tiles, ratings.schema[key], n_blocks, rank)
        for key in _OPPOSITE_KEY
    ]
    members, slot_assignments = zip(*run_concurrently(spark, *slot_jobs))
    tile_inputs = union_by_name([raw_tiles.drop(*_OPPOSITE_KEY), *slot_assignments])
    tiles = tile_inputs.groupBy(*_BLOCK_COLUMNS).applyInArrow(_pack_tile, _TILE_SCHEMA)
    tiles, sides = materialize(tiles), []
    try:
        for key, side_members in zip(_OPPOSITE_KEY, members):
            block_sizes = broadcast(
                side_members.groupBy("block").agg(count("*").alias("n_slots"))
            )
            side_tiles = (
                tiles.filter(col("side") == key).drop("side").join(block_sizes, "block")
            )
            side_tiles = side_tiles.repartitionById(n_blocks, "block").persist()
            sides.append(FactorBlocks(key, side_members, side_tiles, n_blocks))
        run_concurrently(spark, *[side.tiles.count for side in sides])
        yield tuple(sides)
    finally:
        for side in sides:
            side.tiles.unpersist()


def _build_raw_tile(ratings: pa.Table) -> pa.Table:
    """Serialize a tile to one row: its distinct users and ads, their counts, and its ratings."""
    header = {name: ratings[name][0] for name in _BLOCK_COLUMNS}
    indices = []
    ratings = ratings.append_column("n_pairs", pa.repeat(1, len(ratings)))
    for key in _OPPOSITE_KEY:
        key_counts = _totals(ratings, key)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, key_counts.schema, options=options) as stream:
            stream.write_table(key_counts)
        header[key] = pa.scalar(sink.getvalue().to_pybytes())
        indices.append(pc.index_in(ratings[key], key_counts[key]).to_numpy())
    packed = np.rec.fromarrays(
        [*indices, ratings["n_ratings"].to_numpy()], dtype=_RAW_RATING_DTYPE
    )
    return _serialize_row(header, {"ratings": packed[np.argsort(packed["uuid"])]})


def _totals(table: pa.Table, key: str) -> pa.Table:
    """Sum ``n_ratings`` and ``n_pairs`` per key, sorted by key."""
    count_columns = ["n_ratings", "n_pairs"]
    sums = table.group_by(key, use_threads=False).aggregate(
        [(name, "sum") for name in count_columns]
    )
    return sums.rename_columns({f"{name}_sum": name for name in count_columns}).sort_by(
        key
    )


def _assign_member_slots(
    drafts: DataFrame, field: StructField, n_blocks: int, rank: int
) -> tuple[DataFrame, DataFrame]:
    """Return one side's members and the slot assignments for each raw tile in ``drafts``."""
    key = field.name
    peer_key = _OPPOSITE_KEY[field.name]

    def assign_block_slots(tiles: pa.Table) -> pa.Table:
        tile_counts = [
            pa.ipc.open_stream(value.as_buffer()).read_all() for value in tiles[key]
        ]
        key_counts = pa.concat_tables(tile_counts)
        block = tiles["block"][0]
        totals = _totals(key_counts, key)
        slots = pc.index_in(key_counts[key], totals[key]).to_numpy()
        is_skewed = totals["n_pairs"].to_numpy() > n_blocks * (rank + 3)
        assignments = np.rec.fromarrays([slots, is_skewed[slots]], dtype=_SLOT_DTYPE)
        by_tile = zip(
            tiles["peer"],
            np.split(assignments, np.cumsum([len(counts) for counts in tile_counts])),
        )
        slot_rows = [
            _serialize_row({"block": block, "peer": peer}, {"places": tile_slots})
            for peer, tile_slots in by_tile
        ]
        members = totals.drop_columns("n_pairs")
        members = members.append_column("block", pa.repeat(block, len(totals)))
        members = members.append_column(
            "slot", pa.array(np.arange(len(totals), dtype=np.int32))
        )
        return pa.concat_tables([*slot_rows, members], promote_options="default")

    id_type = field.dataType.simpleString()
    schema = f"block int, peer int, places binary, {key} {id_type}, n_ratings bigint, slot int"
    slot_requests = drafts.selectExpr(
        f"{key}_block AS block", f"{peer_key}_block AS peer", key
    )
    by_block = slot_requests.repartitionById(n_blocks, "block").groupBy("block")
    members_and_slots = materialize(by_block.applyInArrow(assign_block_slots, schema))
    slot_exprs = [
        f"block AS {key}_block",
        f"peer AS {peer_key}_block",
        f"places AS {key}_places",
    ]
    return (
        members_and_slots.filter("peer IS NULL").select(
            key, "n_ratings", "block", "slot"
        ),
        members_and_slots.filter("peer IS NOT NULL").selectExpr(*slot_exprs),
    )


def _pack_tile(draft: pa.Table) -> pa.Table:
    """Pack a raw tile's ratings and slot assignments into one row for each of its two blocks.

    ``own`` holds the ratings the block aggregates for its own members, ``for_peer`` those it
    pre-aggregates for the peer's skewed keys, and ``wanted`` the slots of vectors the peer needs.
    """
    (ratings,) = _deserialize_arrays(draft["ratings"].drop_null(), _RAW_RATING_DTYPE)
    assignments = {
        key: _deserialize_arrays(draft[f"{key}_places"].drop_null(), _SLOT_DTYPE)[0][
            ratings[key]
        ]
        for key in _OPPOSITE_KEY
    }
    payloads = {
        key: dict.fromkeys(["wanted", "own", "for_peer"]) for key in _OPPOSITE_KEY
    }
    for key, peer_key in _OPPOSITE_KEY.items():
        slots = assignments[key]["slot"]
        source_slots = assignments[peer_key]["slot"]
        order = np.lexsort([source_slots, slots])
        packed = np.rec.fromarrays(
            [slots, source_slots, ratings["n_ratings"]], dtype=_RATING_DTYPE
        )[order]
        is_skewed = assignments[key]["heavy"][order]
        local_ratings = payloads[key]["own"] = packed[~is_skewed]
        payloads[peer_key]["wanted"], local_ratings["source"] = np.unique(
            local_ratings["source"], return_inverse=True
        )
        payloads[peer_key]["for_peer"] = packed[is_skewed]
    block_ids = {key: draft[f"{key}_block"][0] for key in _OPPOSITE_KEY}
    return pa.concat_tables(
        _serialize_row(
            {
                "side": pa.scalar(key),
                "block": block_ids[key],
                "peer": block_ids[peer_key],
            },
            payloads[key],
        )
        for key, peer_key in _OPPOSITE_KEY.items()
    )


def _serialize_row(
    address: dict[str, pa.Scalar], arrays: dict[str, np.ndarray]
) -> pa.Table:
    columns = {name: pa.repeat(value, 1) for name, value in address.items()}
    return pa.table(
        columns | {name: [_compress_array(array)] for name, array in arrays.items()}
    )


def _compress_array(array: np.ndarray) -> bytes:
    """Split an array into byte planes (byte shuffle) and compress each one losslessly.

    Signs, exponents and high bytes vary little, but only compress well when stored contiguously.
    """
    planes = np.frombuffer(array.tobytes(), np.uint8).reshape(-1, array.itemsize).T
    return b"".join(pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes)


def _deserialize_arrays(
    column: pa.ChunkedArray, dtype: np.dtype | str = "<f8"
) -> list[np.ndarray]:
    """Deserialize a column written by ``_serialize_row`` into flat arrays."""
    itemsize = np.dtype(dtype).itemsize
    streams = (pa.input_stream(value.as_buffer(), "zstd") for value in column)
    planes_by_row = (
        np.frombuffer(stream.read(), np.uint8).reshape(itemsize, -1)
        for stream in streams
    )
    return [planes.T.ravel().view(dtype) for planes in planes_by_row]
