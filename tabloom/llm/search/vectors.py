"""Helpers for validating vector columns and working with them as NumPy matrices."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, forall, lit, pmod, size, sqrt

from tabloom.functions.keys import seeded_hash

# Maximum number of elements in an intermediate matrix.
MAX_CHUNK_ELEMENTS = 2**20


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector``, dropping rows where either is null or a component is null, NaN or infinite."""
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    return vectors.filter(
        col("id").isNotNull()
        & forall("vector", lambda x: F.abs(x.cast("double")) < np.inf)
    )


@dataclass(frozen=True)
class VectorSummary:
    """Row count, maximum dimension, maximum norm and a shuffled sample of a vector table."""

    n_rows: int
    dimension: int
    max_norm: float
    sample: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, sample_rows: int, seed: int) -> Self:
        """Compute statistics over all rows and collect at most ``sample_rows`` of them, sampled by id hash."""
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        n_rows, dimension, max_norm = vectors.agg(
            count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))
        ).first()
        dimension = dimension or 1
        hashed = vectors.withColumn(
            "draw", pmod(seeded_hash(seed, "id"), lit(2**53)) / 2**53
        )
        candidates = hashed.filter(col("draw") * n_rows < 2 * sample_rows + 100)
        sample = candidates.orderBy("draw", "vector").limit(sample_rows).toArrow()
        return cls(
            n_rows,
            dimension,
            max_norm or 1.0,
            to_matrix(sample["vector"], dimension).astype(float),
        )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of an int64 or float64 matrix, zero-padded or truncated to ``dimension``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(sizes), sizes.max(initial=dimension)),
        np.promote_types(values.dtype, np.int64),
    )
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dimension]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def safe_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, replacing 0 with 1 to avoid division by zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return np.where(norms > 0, norms, 1.0)


def augment_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Divide vectors by ``max_norm`` and append a coordinate that puts each on the unit sphere.

    Queries are normalized and use 0 for that coordinate. The squared distance to an augmented vector is then
    ``2 - 2 * score / (query norm * max_norm)``, so the nearest neighbours have the largest inner products (Bachrach
    et al., 2014).
    """
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def row_chunks(n_rows: int, width: int) -> list[slice]:
    """Return row slices sized to fit ``MAX_CHUNK_ELEMENTS`` at this width, or one empty slice if there are no rows."""
    chunk_size = max(1, MAX_CHUNK_ELEMENTS // width)
    return [
        slice(start, start + chunk_size)
        for start in range(0, max(n_rows, 1), chunk_size)
    ]


def find_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid. Centroids must have unit length."""
    return np.concatenate(
        [
            (points[chunk] @ centroids.T).argmax(axis=1)
            for chunk in row_chunks(len(points), len(centroids))
        ]
    )
