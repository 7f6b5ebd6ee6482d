"""Exact top-k maximum inner product search, without scoring every query-item pair.

Items are clustered into *cells* of similar direction and norm. A cell's direction, angular radius
and maximum norm give an upper bound on its items' scores for a query. Each query first probes its
most promising cells, and the k-th best score becomes its threshold (``floor``). It then probes only
the remaining cells whose upper bound exceeds the threshold. Many cells overlap in angle, so a cell
must also pass a second bound, derived from its boundary with the cell nearest to the query.

Each probe (a row of ``visits``) is shuffled to the items of its cell. Large cells are split into
chunks and the probes of a hot chunk are salted by ``lane``, which bounds the size of each task's
matrix product.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
    zeroifnull,
)

from slaterank.functions.vectors import to_list_array, to_numpy_matrix, dot
from slaterank.operators.joins import lookup
from slaterank.operators.ordering import top_k
from slaterank.session import run_concurrently
from slaterank.sources.scratch import materialize

MAX_CELLS = 4096  # limits the size of the cell index sent to every task
_MAX_CENTROIDS = 2048
_MAX_ITEMS_PER_CHUNK = 50_000
_VISITS_PER_LANE = 20_000
_MAX_INLINE_EXCLUSIONS = 256  # per query, stored on each of its probe rows
_MAX_MATRIX_ENTRIES = 2**21  # per matrix in a task
_TIE_TOLERANCE = 1e-9  # scores this close, relative to the vector norms, count as tied


class _CellIndex(NamedTuple):
    """Cell statistics, with one array entry per cell."""

    directions: np.ndarray
    lengths: np.ndarray
    spreads: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    n_items: np.ndarray
    n_chunks: np.ndarray


def top_k_by_dot_product(
    queries: DataFrame, items: DataFrame, excluded: DataFrame, k: int, rank: int
) -> DataFrame:
    """Return the top ``k`` items by dot product for each query, omitting ``excluded`` pairs.

    ``queries`` has ``query_id`` and ``vector``, ``items`` has a bigint ``item_id`` and ``vector``,
    and ``excluded`` has distinct pairs of both ids. All three are read more than once. Returns
    ``query_id``, ``item_id``, ``score`` and ``rank_no``. Ties at rank ``k`` are broken
    arbitrarily.
    """
    items, cells = _build_cell_index(items, rank)
    n_chunks = expr(f"array({', '.join(map(str, cells.n_chunks))})")[col("cell")]
    items = items.withColumn("chunk", pmod(F.hash("item_id"), n_chunks))
    query_chunk = pmod(F.hash("query_id"), n_chunks)

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_k(candidates, ["query_id"], [desc("score"), "item_id"], k)

    # Over-fetch by one item per exclusion, so that k remain after filtering.
    queries = queries.join(excluded.groupBy("query_id").count(), "query_id", "left")
    queries = queries.select(
        "query_id", "vector", (zeroifnull("count") + k).alias("wanted")
    )
    inline_exclusions = top_k(
        excluded, ["query_id"], ["item_id"], _MAX_INLINE_EXCLUSIONS
    ).groupBy("query_id")
    inline_exclusions = inline_exclusions.agg(collect_list("item_id").alias("skipped"))
    queries = queries.join(inline_exclusions, "query_id", "left")
    queries = materialize(
        queries.withColumn(
            "first", _select_cells(cells, _select_initial_cells, "wanted")
        )
    )

    # Only queries whose exclusions overflow the inline list need an anti join.
    has_overflow = col("wanted") > k + _MAX_INLINE_EXCLUSIONS
    overflow_queries = materialize(queries.filter(has_overflow).select("query_id"))
    overflow_exclusions = materialize(
        lookup(excluded, overflow_queries, "query_id", "left_semi")
    )

    def apply_exclusions(candidates: DataFrame) -> DataFrame:
        candidates = materialize(candidates)
        filtered = candidates.filter(has_overflow).join(
            overflow_exclusions, ["query_id", "item_id"], "left_anti"
        )
        return candidates.filter(~has_overflow).unionByName(filtered).drop("wanted")

    # First pass: probe one chunk of each promising cell.
    no_threshold = lit(-math.inf)
    probes = queries.withColumn("cell", explode("first"))
    probes = probes.withColumns({"chunk": query_chunk, "floor": no_threshold})
    initial_candidates = apply_exclusions(_visit(probes, items, rank))

    # Second pass: probe every remaining chunk that could still beat the k-th best score.
    thresholds = (
        select_top_k(initial_candidates)
        .filter(col("rank_no") == k)
        .select("query_id", "score")
    )
    queries = queries.join(thresholds, "query_id", "left")
    queries = queries.withColumn("floor", coalesce("score", no_threshold))
    queries = materialize(
        queries.withColumn(
            "rest", _select_cells(cells, _select_cells_above_threshold, "floor")
        )
    )
    probes = (
        queries.withColumn("cell", explode("rest"))
        .withColumn("chunk", explode(sequence(lit(0), n_chunks - 1)))
        .filter(~array_contains("first", col("cell")) | (col("chunk") != query_chunk))
    )
    return select_top_k(
        initial_candidates.unionByName(apply_exclusions(_visit(probes, items, rank)))
    )


def _build_cell_index(items: DataFrame, rank: int) -> tuple[DataFrame, _CellIndex]:
    """Cluster the items around sampled centroids, so that dense regions get smaller cells.

    Cell 0 holds any high-norm outliers, regardless of direction. They are the top results for most
    queries, and would loosen the upper bound of any other cell they were assigned to.
    """
    n_items = items.count()
    n_cells = min(math.isqrt(n_items) // 2 + 1, MAX_CELLS)
    items_with_norm = items.withColumn("length", sqrt(dot("vector", "vector", rank)))
    high_norm_items = items_with_norm.orderBy(desc("length")).limit(
        min(n_items // 16, _MAX_CENTROIDS) + 1
    )
    sample, (outlier_threshold,) = run_concurrently(
        items.sparkSession,
        items.orderBy(xxhash64("item_id")).limit(n_cells).collect,
        high_norm_items.agg(F.min("length") * (1 + _TIE_TOLERANCE)).first,
    )
    directions, norms = _normalize_vectors(
        np.array([[0.0] * rank] + [row.vector for row in sample])
    )

    @arrow_udf("cell int, angle double, length double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        item_directions, item_norms = _normalize_vectors(to_numpy_matrix(vectors, rank))
        cell = np.empty(len(vectors), np.int32)
        for block in _iter_row_slices(len(vectors), len(norms)):
            log_norm_diffs = np.log(item_norms[block, None]) - np.log(norms[1:])
            similarity = (
                2 * item_directions[block] @ directions[1:].T - log_norm_diffs**2
            )
            cell[block] = 1 + np.argmax(similarity, axis=1)
        cell[item_norms > outlier_threshold] = 0
        angles = _cosines_to_angles(np.sum(item_directions * directions[cell], axis=1))
        return pa.StructArray.from_arrays(
            [cell, angles, item_norms], ["cell", "angle", "length"]
        )

    assigned = items.select("item_id", "vector", assign_cell("vector").alias("place"))
    assigned = materialize(assigned.select("item_id", "vector", "place.*"))
    cell_stats = np.zeros((len(norms), 4))
    agg_exprs = F.max("angle"), F.min("length"), F.max("length"), count("*")
    for cell, *stats in assigned.groupBy("cell").agg(*agg_exprs).collect():
        cell_stats[cell] = stats
    max_angles, min_norms, max_norms, sizes = cell_stats.T
    chunk_size = min(8 * n_items // n_cells + 1, _MAX_ITEMS_PER_CHUNK)
    n_chunks = np.maximum(np.ceil(sizes / chunk_size), 1).astype(int)
    cells = _CellIndex(
        directions, norms, max_angles, min_norms, max_norms, sizes, n_chunks
    )
    return assigned.drop("angle", "length"), cells


def _select_cells(
    cells: _CellIndex, selector: Callable[..., np.ndarray], param_col: str
) -> Column:
    """Return the array of cells that ``selector`` picks for a row's ``vector`` and ``param_col``."""

    @arrow_udf("array<int>")
    def select_cell_ids(vectors: pa.Array, parameters: pa.Array) -> pa.Array:
        matrix = to_numpy_matrix(vectors, cells.directions.shape[1])
        values = parameters.to_numpy()
        mask = np.empty((len(matrix), len(cells.n_items)), bool)
        for block in _iter_row_slices(*mask.shape):
            mask[block] = selector(cells, matrix[block], values[block]) & (
                cells.n_items > 0
            )
        return to_list_array(np.nonzero(mask)[1].astype(np.int32), mask.sum(axis=1))

    return select_cell_ids("vector", param_col)


def _select_initial_cells(
    cells: _CellIndex, vectors: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Select the most promising cells until one chunk of each totals ``2 * wanted`` items."""
    estimated_scores = vectors @ cells.directions.T * cells.longest
    estimated_scores[:, 0] = np.inf
    order = np.argsort(-estimated_scores, axis=1)
    sizes = (cells.n_items / cells.n_chunks)[order]
    mask = np.empty(order.shape, bool)
    np.put_along_axis(
        mask, order, np.cumsum(sizes, axis=1) - sizes < 2 * wanted[:, None], axis=1
    )
    return mask


def _select_cells_above_threshold(
    cells: _CellIndex, vectors: np.ndarray, floors: np.ndarray
) -> np.ndarray:
    """Select the cells that may contain an item scoring above the query's threshold."""
    directions = _normalize_vectors(vectors)[0]
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = directions @ cells.directions.T
    norm_bounds = norms * cells.longest
    mask = (
        norm_bounds * _cosine_upper_bounds(_cosines_to_angles(cosines) - cells.spreads)
        > floors[:, None]
    )
    rows, candidate_cells = np.nonzero(mask & (cells.n_items > 0))
    min_angles = _angle_lower_bounds(
        cells, directions[rows], cosines.argmax(axis=1)[rows], candidate_cells
    )
    mask[rows, candidate_cells] = (
        norm_bounds[rows, candidate_cells] * _cosine_upper_bounds(min_angles)
        > floors[rows]
    )
    return mask


def _angle_lower_bounds(
    cells: _CellIndex,
    directions: np.ndarray,
    nearest_cells: np.ndarray,
    candidate_cells: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on the angle between each direction and its candidate cell's items.

    Those items were assigned to the candidate cell rather than the query's nearest cell, so they
    lie beyond a hyperplane separating the two. Its offset depends on the item's norm and peaks at
    the cell's minimum or maximum norm. Cell 0 has no such boundaries.
    """
    normals, distances = _normalize_vectors(
        cells.directions[nearest_cells] - cells.directions[candidate_cells]
    )
    log_extrema = np.log(
        [cells.shortest[candidate_cells], cells.longest[candidate_cells]]
    )
    log_norms = np.log(cells.lengths)
    offsets = (
        np.max(
            (log_extrema - log_norms[nearest_cells]) ** 2
            - (log_extrema - log_norms[candidate_cells]) ** 2,
            axis=0,
        )
        / 2
    )
    boundary_angles = _cosines_to_angles(
        np.clip(offsets + _TIE_TOLERANCE, -distances, distances) / distances
    )
    min_angles = boundary_angles - _cosines_to_angles(
        np.sum(directions * normals, axis=1)
    )
    return np.where((nearest_cells > 0) & (candidate_cells > 0), min_angles, 0)


def _cosine_upper_bounds(min_angles: np.ndarray) -> np.ndarray:
    return np.cos(np.clip(min_angles, 0, np.pi / 2)) - _TIE_TOLERANCE


def _visit(visits: DataFrame, items: DataFrame, rank: int) -> DataFrame:
    """For each probe, return the chunk's top ``wanted`` items that score above the threshold.

    Items listed in the optional ``skipped`` column are then dropped from the result.
    """
    chunk_keys = ["cell", "chunk"]
    salt_counts = visits.groupBy(*chunk_keys).agg(
        ceil(count("*") / _VISITS_PER_LANE).alias("n_lanes")
    )
    # Materialize so Spark knows this table is small; otherwise the join shuffles every probe.
    salt_counts = materialize(salt_counts)
    query_salt = pmod(xxhash64("query_id"), col("n_lanes")).alias("lane")
    all_salts = expr("explode(sequence(0L, n_lanes - 1))").alias("lane")
    excluded_ids = (
        col("skipped")
        if "skipped" in visits.columns
        else lit(None).cast("array<bigint>")
    )
    query_cols = [
        "query_id",
        "vector",
        "wanted",
        "floor",
        excluded_ids.alias("skipped"),
    ]
    salted_queries = lookup(visits, salt_counts, chunk_keys).select(
        *chunk_keys, query_salt, *query_cols
    )
    replicated_items = lookup(items, salt_counts, chunk_keys, "inner").select(
        *chunk_keys, all_salts, "item_id", "vector"
    )

    def score_candidates(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        queries = queries.sort_by("wanted")
        candidates = candidates.sort_by("item_id")
        query_matrix = to_numpy_matrix(queries["vector"].combine_chunks(), rank)
        item_matrix = to_numpy_matrix(candidates["vector"].combine_chunks(), rank)
        limits = queries["wanted"].to_numpy()
        thresholds = queries["floor"].to_numpy()
        batches = []
        for block in _iter_row_slices(len(query_matrix), len(item_matrix)):
            rows, columns, scores = _top_k_per_row(
                query_matrix[block] @ item_matrix.T, limits[block], thresholds[block]
            )
            ids = rows + block.start, candidates["item_id"].take(columns)
            batches.append(pa.table([*ids, scores], ["row", "item_id", "score"]))
        filtered = _drop_excluded_items(
            pa.concat_tables(batches), queries["skipped"].combine_chunks()
        )
        rows = filtered["row"].to_numpy()
        query_fields = {
            "query_id": queries["query_id"].take(rows),
            "wanted": limits[rows].astype("i8"),
        }
        return pa.table(
            query_fields | {"item_id": filtered["item_id"], "score": filtered["score"]}
        )

    id_type = visits.schema["query_id"].dataType.simpleString()
    schema = f"query_id {id_type}, wanted bigint, item_id bigint, score double"
    cogrouped = salted_queries.groupBy(*chunk_keys, "lane").cogroup(
        replicated_items.groupBy(*chunk_keys, "lane")
    )
    return cogrouped.applyInArrow(score_candidates, schema)


def _drop_excluded_items(candidates: pa.Table, excluded_ids: pa.Array) -> pa.Table:
    """Drop candidates whose ``item_id`` is in the ``excluded_ids`` list for their ``row``."""
    pairs = pa.table(
        [pc.list_parent_indices(excluded_ids), excluded_ids.flatten()],
        ["row", "item_id"],
    )
    pairs = pairs.cast(candidates.select(pairs.column_names).schema)
    return candidates.join(
        pairs, pairs.column_names, join_type="left anti", use_threads=False
    )


def _top_k_per_row(
    scores: np.ndarray, wanted: np.ndarray, floors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and value of each row's top ``wanted`` entries above its threshold."""
    max_k = min(int(wanted.max()), scores.shape[1])
    rows = np.flatnonzero(scores.max(axis=1, initial=-np.inf) > floors)
    columns = np.argpartition(-scores[rows], max_k - 1, axis=1)[:, :max_k]
    values = scores[rows[:, None], columns]
    ranks = np.argsort(np.argsort(-values, axis=1), axis=1)
    mask = (ranks < wanted[rows, None]) & (values > floors[rows, None])
    return rows[np.nonzero(mask)[0]], columns[mask], values[mask]


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and norms. A zero vector stays zero and gets a tiny positive norm."""
    norms = np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny)
    return vectors / norms[:, None], norms


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _iter_row_slices(n_rows: int, n_cols: int) -> Iterator[slice]:
    """Yield row slices that keep a matrix of ``n_cols`` columns within ``_MAX_MATRIX_ENTRIES``."""
    step = max(_MAX_MATRIX_ENTRIES // max(n_cols, 1), 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))
