"""Approximate nearest-neighbour search over funds, by the correlation of daily returns.

The search runs in passes, each linear in the data size and the same for any number of funds. A pass sorts
the funds so that similar ones tend to be adjacent, splits them into blocks, and computes exact
correlations within each block. Passes alternate between two sort keys:

- a random-hyperplane locality-sensitive hash (LSH), which needs no known peers;
- the minimum hash (MinHash) of a fund's three-hop neighbourhood in the current peer graph, which groups
  neighbours of neighbours together.

The search stops once the miss rate is low. That rate is estimated by capture-recapture: a pass that
rediscovers a fraction of the known peers is assumed to find about the same fraction of the unknown ones.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.models.matrices import (
    top_k_matches,
    correlations,
    to_dense_matrix,
    random_hyperplane_hash,
)
from fundlake.models.tiles import (
    BLOCK_SIZE,
    MATCH_SCHEMA,
    MIN_DAYS,
    merge_top_matches,
    packed,
    diagonal_tiles,
)
from fundlake.operators.ordering import with_global_row_number
from fundlake.operators.skew import SaltPlan
from fundlake.scratch import ScratchDir, materialize

log = logging.getLogger(__name__)

# Stop when the estimated miss rate is at or below this threshold for two consecutive passes.
# Known peers are easier to find than unknown ones, so the actual miss rate is a few times higher.
MAX_MISSING_SHARE = 0.01

# A match whose correlation is within this tolerance of a true peer's counts as equivalent.
CORRELATION_TOLERANCE = 0.001

_HOPS = 3


def find_nearest_peers(
    bars: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each fund's `k` most correlated peers as (symbol, place, peer, correlation, days).

    The search may miss a few true peers, but every reported correlation is exact.
    """
    if block_size <= k:
        raise ValueError("A block must have room for a fund and all its peers.")
    series = packed(bars, "pct_chg")
    best_matches = materialize(
        _match_within_blocks(series, _hyperplane_sort_keys(series, 0), k, block_size)
    )
    miss_rates = []
    for seed in count(1):
        keys = (
            _neighbourhood_sort_keys(series, best_matches, seed)
            if seed % 2
            else _hyperplane_sort_keys(series, seed)
        )
        with ScratchDir(bars.sparkSession) as scratch:
            candidates = scratch.save(_match_within_blocks(series, keys, k, block_size))
            miss_rates.append(_estimate_miss_rate(best_matches, candidates, k))
            combined = best_matches.union(candidates).dropDuplicates(
                ["symbol", "match"]
            )
            best_matches = materialize(merge_top_matches(combined, k).drop("place"))
        log.info(
            "After pass %d, about %.1f%% of the peers are missing.",
            seed + 1,
            100 * miss_rates[-1],
        )
        # Neighbourhood passes are biased toward known peers, so a hyperplane pass must confirm convergence.
        if len(miss_rates) >= 2 and max(miss_rates[-2:]) <= MAX_MISSING_SHARE:
            return merge_top_matches(best_matches, k).withColumnRenamed("match", "peer")


def _hyperplane_sort_keys(series: DataFrame, seed: int) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (
                batch[start : start + BLOCK_SIZE]
                for start in range(0, len(batch), BLOCK_SIZE)
            ):
                yield pa.record_batch(
                    {
                        "symbol": block["symbol"],
                        "key": random_hyperplane_hash(block, seed),
                    }
                )

    return series.mapInArrow(hash_batches, "symbol string, key bigint")


def _neighbourhood_sort_keys(
    series: DataFrame, matches: DataFrame, seed: int
) -> DataFrame:
    """Build each fund's sort key: the minimum hash within three, two and one hops, followed by its own hash."""
    keys = series.select(
        "symbol", F.array(F.xxhash64("symbol", F.lit(seed))).alias("key")
    )
    salt_plan = SaltPlan(matches, ["match"])
    for _ in range(_HOPS):
        peer_hashes = salt_plan.join(
            matches, keys.selectExpr("symbol AS match", "key[0] AS lot"), by="symbol"
        )
        with_min_hash = keys.join(
            peer_hashes.groupBy("symbol").agg(F.min("lot").alias("lot")),
            "symbol",
            "left",
        )
        keys = materialize(
            with_min_hash.selectExpr(
                "symbol", "array_prepend(key, least(key[0], lot)) AS key"
            )
        )
    return keys


def _match_within_blocks(
    series: DataFrame, keys: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Split the series into blocks in `keys` order and return each series' top `k` matches within its block."""

    def match_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("symbol")
        returns = to_dense_matrix(block)
        corr, day_counts = correlations(returns, returns, MIN_DAYS)
        np.fill_diagonal(corr, np.nan)
        return top_k_matches(block["symbol"], block["symbol"], corr, day_counts, k)

    return diagonal_tiles(
        series, with_global_row_number(keys, "position", "key", "symbol"), block_size
    ).applyInArrow(match_block, MATCH_SCHEMA)


def _estimate_miss_rate(
    known_matches: DataFrame, candidates: DataFrame, k: int
) -> float:
    """Estimate the fraction of true peers missing from both `known_matches` and this pass's `candidates`."""
    threshold = F.expr(
        f"if(count(*) = {k}, min(correlation) + {CORRELATION_TOLERANCE}, NULL) AS to_beat"
    )
    known_peers = known_matches.groupBy("symbol").agg(
        F.collect_list("match").alias("peers"), threshold
    )
    is_known = "coalesce(array_contains(peers, match), false)"
    recaptured_count, improved_count = (
        candidates.join(known_peers, "symbol", "left")
        .selectExpr(
            f"count_if({is_known})",
            f"count_if(NOT {is_known} AND coalesce(correlation > to_beat, true))",
        )
        .first()
    )
    if not improved_count:
        return 0.0
    return (
        improved_count * (1 / recaptured_count - 1 / known_matches.count())
        if recaptured_count
        else math.inf
    )
