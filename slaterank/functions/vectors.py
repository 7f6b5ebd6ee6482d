"""Arithmetic on short ``array<double>`` columns.

The components are spelled out, because lambdas over arrays fall out of generated code.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, col, expr, sqrt, when


def dot(left: str, right: str, rank: int) -> Column:
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(rank)))


def l2_normalize(vector: str, rank: int) -> Column:
    """Scale the vector to unit L2 norm. Zero vectors are returned unchanged."""
    norm = sqrt(dot(vector, vector, rank))
    normalized = array(*[col(vector)[i] / norm for i in range(rank)])
    return when(norm > 0, normalized).otherwise(col(vector))


def vector_sum(vector: str, rank: int, weight: str = "1") -> Column:
    """Aggregate a vector column into its weighted sum."""
    return _sums([f"{weight} * {vector}[{i}]" for i in range(rank)])


def outer_product_sum(vector: str, rank: int, weight: str = "1") -> Column:
    """Aggregate the weighted sum of outer products as an upper triangle in row-major order."""
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    return _sums([f"{weight} * {vector}[{i}] * {vector}[{j}]" for i, j in pairs])


def solve_ridge(
    triangle: Column,
    rhs: Column,
    penalty: Column,
    shared_triangle: np.ndarray,
    rank: int,
) -> Column:
    """Solve ``(A + S + penalty * I) x = rhs`` for each row using a vectorized UDF.

    A and S are symmetric matrices in the ``outer_product_sum`` format. A varies by row, and S is
    shared by all rows.
    """

    @arrow_udf("array<double>")
    def solve(
        triangles: pa.Array, rhs_batch: pa.Array, penalties: pa.Array
    ) -> pa.Array:
        entries = to_numpy_matrix(triangles, rank * (rank + 1) // 2) + shared_triangle
        solutions = solve_ridge_batch(
            entries, to_numpy_matrix(rhs_batch, rank), penalties.to_numpy()
        )
        return to_list_array(solutions.ravel(), np.full(len(entries), rank))

    return solve(triangle, rhs, penalty)


def solve_ridge_batch(
    triangles: np.ndarray, rhs_batch: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve ``(A + penalty * I) x = rhs`` for each row, given the upper triangle of A."""
    n_rows, rank = rhs_batch.shape
    row_idx, col_idx = np.triu_indices(rank)
    matrices = np.empty((n_rows, rank, rank))
    matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = triangles
    matrices += penalties[:, None, None] * np.eye(rank)
    return np.linalg.solve(matrices, rhs_batch[:, :, None])[:, :, 0]


def to_numpy_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _sums(terms: list[str]) -> Column:
    return expr(
        "array(" + ", ".join(f"coalesce(sum({term}), 0D)" for term in terms) + ")"
    )
