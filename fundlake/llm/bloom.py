"""A size-bounded Bloom filter for dropping non-matching rows before a shuffle.

It has no false negatives. An exact join always follows, so a saturated filter affects performance, not correctness.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.tasks import apply_text_kernel

MAX_FILTER_BYTES = 32 * 2**20

# Each hash sets four bits in one 64-bit block. Its low 24 bits select the bit positions; the next bits select the block.
_BIT_SHIFTS = (0, 6, 12, 18)
_CELL_SHIFT = 24


@dataclass(frozen=True)
class BloomFilter:
    cells: np.ndarray

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.uint64)
        blocks = self.cells[
            (hashes >> _CELL_SHIFT).view(np.int64) & (len(self.cells) - 1)
        ]
        matches = np.ones(len(hashes), np.uint64)
        for shift in _BIT_SHIFTS:
            matches &= blocks >> (hashes >> shift & 63)
        return matches.astype(bool)


def build_bloom_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a filter from a single column of 64-bit hashes, scanning it twice. `max_bytes` must be a power of two."""
    blocks = np.zeros(
        min(2 ** hashes_df.count().bit_length(), max_bytes // 8), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    block_index = F.expr(
        f"shiftrightunsigned(hash, {_CELL_SHIFT}) & {len(blocks) - 1}"
    ).alias("cell")
    block_masks = (
        hashes_df.toDF("hash")
        .groupBy(block_index)
        .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    blocks[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
    return BloomFilter(blocks.view(np.uint64))


def might_contain(bloom_filter: BloomFilter, hashes: Column) -> Column:
    return apply_text_kernel(
        lambda values: pa.array(bloom_filter.admits(values.to_numpy())),
        "boolean",
        hashes,
    )
