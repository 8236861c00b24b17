"""Matrix operations that run on batches of series inside Spark tasks.

These need only NumPy and Arrow and are pickled by value, so the package need not be installed on executors.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Round correlations so that ties are preserved regardless of how the series are batched.
_DECIMAL_PLACES = 12


def to_dense_matrix(
    series: pa.Table | pa.RecordBatch, days: np.ndarray | None = None
) -> np.ndarray:
    """Build a series-by-day matrix with NaN for missing values. `days` defaults to all observed days."""
    observed_days = np.asarray(pc.list_flatten(series["days"]))
    days = np.unique(observed_days) if days is None else days
    rows = np.repeat(
        np.arange(len(series)), np.asarray(pc.list_value_length(series["days"]))
    )
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[rows, np.searchsorted(days, observed_days)] = np.asarray(
        pc.list_flatten(series["values"])
    )
    return matrix


def iter_centred_blocks(
    batches: Iterable[pa.RecordBatch], days: np.ndarray, block_size: int = 1000
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each block of series with its matrix of values centred on the `mean` column. Missing values are 0."""
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block = batch.slice(start, block_size)
            yield block, np.nan_to_num(
                to_dense_matrix(block, days) - np.asarray(block["mean"])[:, None]
            )


def random_hyperplane_hash(
    series: pa.RecordBatch, seed: int, num_planes: int = 48
) -> np.ndarray:
    """Compute a locality-sensitive hash with one bit per random hyperplane. More correlated series share more bits."""
    days = np.unique(pc.list_flatten(series["days"]))
    normals = np.array(
        [
            np.random.default_rng([seed, day % 2**32]).normal(size=num_planes)
            for day in days.tolist()
        ]
    )
    values = to_dense_matrix(series, days)
    centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
    return (centred @ normals > 0) @ (1 << np.arange(num_planes))


def correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Pearson correlation over overlapping days, and the overlap count, for each left/right row pair.

    The correlation is NaN if fewer than `min_days` days overlap or either side is constant over them.
    """

    def get_pair_values(row: int, column: int) -> tuple[np.ndarray, np.ndarray]:
        overlap = np.isfinite(left[row] + right[column])
        return left[row, overlap], right[column, overlap]

    sums = _pairwise_sums(
        *(side - np.nanmedian(side, axis=1, keepdims=True) for side in (left, right))
    )
    return _correlations_from_sums(sums, min_days, get_pair_values)


def return_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like `correlations`, but take price levels and correlate their returns between consecutive overlapping days.

    Returns between adjacent days do not depend on the other series, so they are summed by matrix products.
    Only returns that span a gap in either series are computed per pair.
    """
    left, right = (np.where(side > 0, side, np.nan) for side in (left, right))

    def get_pair_values(row: int, column: int) -> tuple[np.ndarray, np.ndarray]:
        overlap = np.isfinite(left[row] + right[column])
        return _returns(left[row, overlap]), _returns(right[column, overlap])

    sums = _pairwise_sums(_returns(left), _returns(right))
    for rows, columns, start_days, end_day in _iter_gap_pairs(
        np.isfinite(left), np.isfinite(right)
    ):
        x = left[rows, end_day] / left[rows, start_days] - 1
        y = right[columns, end_day] / right[columns, start_days] - 1
        sums[:, rows, columns] += [np.ones_like(x), x, y, x * x, y * y, x * y]
    return _correlations_from_sums(sums, min_days, get_pair_values)


def top_k_matches(
    symbols: pa.ChunkedArray,
    candidates: pa.ChunkedArray,
    corr: np.ndarray,
    day_counts: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each row's top `k` correlations as (symbol, match, correlation, days), breaking ties by column order."""
    top_indices = np.argsort(-corr, axis=1, kind="stable")[:, :k]
    rows, ranks = np.nonzero(np.isfinite(np.take_along_axis(corr, top_indices, axis=1)))
    columns = top_indices[rows, ranks]
    matches = [
        symbols.take(rows),
        candidates.take(columns),
        corr[rows, columns],
        day_counts[rows, columns],
    ]
    return pa.table(matches, names=["symbol", "match", "correlation", "days"])


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _returns(levels: np.ndarray) -> np.ndarray:
    return levels[..., 1:] / levels[..., :-1] - 1


def _iter_gap_pairs(
    has_x: np.ndarray, has_y: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each day, yield the row pairs whose overlap resumes after a gap, with their previous overlapping day."""

    def find_pairs_only_on(day: int, other_day: int) -> tuple[np.ndarray, np.ndarray]:
        x = has_x[:, day]
        y = has_y[:, day]
        x_other = has_x[:, other_day]
        y_other = has_y[:, other_day]
        gap_masks = (x & ~x_other, y), (x & x_other, y & ~y_other)
        grids = [
            np.meshgrid(np.flatnonzero(row_mask), np.flatnonzero(column_mask))
            for row_mask, column_mask in gap_masks
        ]
        return tuple(
            np.concatenate([part.ravel() for part in parts]) for parts in zip(*grids)
        )

    last_overlap = np.full((len(has_x), len(has_y)), -1)
    for day in range(1, has_x.shape[1]):
        last_overlap[find_pairs_only_on(day - 1, day)] = day - 1
        rows, columns = find_pairs_only_on(day, day - 1)
        has_previous = last_overlap[rows, columns] >= 0
        yield rows[has_previous], columns[has_previous], last_overlap[rows, columns][
            has_previous
        ], day


def _pairwise_sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the sums of 1, x, y, xx, yy and xy over the overlapping days of each row pair."""
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    return np.stack(
        [has_x @ has_y, x @ has_y, has_x @ y, (x * x) @ has_y, has_x @ (y * y), x @ y]
    )


def _correlations_from_sums(
    sums: np.ndarray,
    min_days: int,
    get_pair_values: Callable[[int, int], tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    day_counts, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    with np.errstate(all="ignore"):
        centred_xx = sum_xx - sum_x**2 / day_counts
        centred_yy = sum_yy - sum_y**2 / day_counts
        corr = (sum_xy - sum_x * sum_y / day_counts) / np.sqrt(centred_xx * centred_yy)
    is_valid = (day_counts >= min_days) & (sum_xx > 0) & (sum_yy > 0)
    # Fall back to the two-pass algorithm for pairs affected by catastrophic cancellation.
    for row, column in np.argwhere(
        is_valid & ((centred_xx < 1e-6 * sum_xx) | (centred_yy < 1e-6 * sum_yy))
    ):
        corr[row, column] = _two_pass_correlation(*get_pair_values(row, column))
    return np.where(
        is_valid, corr.round(_DECIMAL_PLACES).clip(-1, 1), np.nan
    ), day_counts.astype(np.int64)


def _two_pass_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Return the Pearson correlation, or NaN if either input is constant."""
    dx, dy = x - x.mean(), y - y.mean()
    return (
        dx @ dy / np.sqrt((dx @ dx) * (dy @ dy)) if np.ptp(x) and np.ptp(y) else np.nan
    )
