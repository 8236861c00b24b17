"""The first principal component of all funds' returns.

The number of funds is unbounded, but the calendar bounds the number of dates. The leading singular
vector is therefore first computed along the date dimension, by block Lanczos iteration. In each
pass, tasks multiply their partition of funds by a few trial vectors, and the driver collects only
the sum, one row per date. No fund-by-fund matrix is built, and each pass is linear in the data size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.models.matrices import iter_centred_blocks
from fundlake.models.tiles import packed
from fundlake.session import create_local_df

_LOADINGS_SCHEMA = "symbol string, loading double, explained_share double"

# Wider blocks need fewer passes over the data.
_TRIAL_VECTORS = 32

# Convergence tolerance for the angle to the true eigenvector, as estimated from the residual.
_TOLERANCE = 1e-6


def factor_loadings(bars: DataFrame) -> DataFrame:
    """Compute each fund's loading on the dominant common factor, and that factor's explained variance ratio.

    Returns are mean-centred per fund, with missing dates treated as 0. The loadings have unit
    norm and a positive sum.
    """
    mean = F.expr("aggregate(values, 0D, (sum, x) -> sum + x) / size(values)")
    # Clamp the mean so that floating-point error cannot give a constant series nonzero variance.
    mean = F.greatest(F.array_min("values"), F.least(F.array_max("values"), mean))
    series = packed(bars, "pct_chg").withColumn("mean", mean)
    exploded = series.selectExpr(
        "mean", "inline(arrays_zip(days, values)) AS (day, value)"
    )
    daily_stats = exploded.groupBy("day").agg(
        F.expr("sum(value - mean)"), F.expr("sum(pow(value - mean, 2))")
    )
    days, sums, sums_of_squares = (
        np.asarray(column) for column in daily_stats.toArrow().sort_by("day").columns
    )
    if not sums_of_squares.sum():
        return create_local_df(bars.sparkSession, [], _LOADINGS_SCHEMA)

    eigenvalue, eigenvector = _leading_eigenpair(series, days)
    weights = eigenvector * np.copysign(1, eigenvector @ sums) / np.sqrt(eigenvalue)
    explained_share = float(eigenvalue / sums_of_squares.sum())

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for funds, returns in iter_centred_blocks(batches, days):
            yield pa.record_batch(
                {"symbol": funds["symbol"], "loading": returns @ weights}
            )

    return series.mapInArrow(
        compute_loadings, "symbol string, loading double"
    ).withColumn("explained_share", F.lit(explained_share))


def _leading_eigenpair(series: DataFrame, days: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue of the returns' date-by-date Gram matrix, and its eigenvector."""
    basis = gram_products = np.empty((len(days), 0))
    trial_vectors = np.random.default_rng(0).standard_normal(
        (len(days), _TRIAL_VECTORS)
    )
    while True:
        new_basis = np.linalg.qr(np.hstack([basis, trial_vectors]))[0][
            :, basis.shape[1] :
        ]
        trial_vectors = _multiply_by_gram_matrix(series, days, new_basis)
        basis = np.hstack([basis, new_basis])
        gram_products = np.hstack([gram_products, trial_vectors])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_products)
        ritz_vector = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            gram_products @ eigenvectors[:, -1] - eigenvalues[-1] * ritz_vector
        )
        max_residual = max(
            _TOLERANCE * (eigenvalues[-1] - eigenvalues[-2]), 1e-13 * eigenvalues[-1]
        )
        if residual <= max_residual or basis.shape[1] == len(days):
            return eigenvalues[-1], ritz_vector


def _multiply_by_gram_matrix(
    series: DataFrame, days: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    vector_cols = [f"v{i}" for i in range(vectors.shape[1])]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(vectors)
        for _, returns in iter_centred_blocks(batches, days):
            total += returns.T @ (returns @ vectors)
        yield pa.record_batch([days, *total.T], names=["day", *vector_cols])

    partial_sums = series.mapInArrow(
        compute_partial_sums,
        ", ".join(["day int", *(f"{name} double" for name in vector_cols)]),
    )
    return np.column_stack(
        partial_sums.groupBy("day")
        .sum(*vector_cols)
        .toArrow()
        .sort_by("day")
        .columns[1:]
    )
