"""A size-bounded Bloom filter that lets tasks drop nearly all non-matching keys before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_CELL = 4
# 64 MB. Beyond this capacity the false positive rate rises, but there are never false negatives.
MOST_CELLS = 1 << 23

# The lowest 18 bits of a key select three bits within a cell, and the higher bits select the cell.
_BIT_SHIFTS = (0, 6, 12)
_CELL_SHIFT = 18


@dataclass(frozen=True)
class BloomFilter:
    cells: np.ndarray

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask that is true for every inserted key, with about 1% false positives."""
        cells = self.cells.take(
            (keys >> _CELL_SHIFT).view(np.int64) & (len(self.cells) - 1)
        )
        mask = np.ones(len(keys), np.uint64)
        for shift in _BIT_SHIFTS:
            mask &= cells >> (keys >> shift & 63)
        return mask.astype(bool)


def broadcast_bloom_filter(keys_df: DataFrame) -> Broadcast[BloomFilter]:
    """Build and broadcast a Bloom filter over the well-mixed 64-bit hashes in a materialized DataFrame's ``key``."""
    num_cells = min(1 << (keys_df.count() // KEYS_PER_CELL).bit_length(), MOST_CELLS)
    cell_index = F.shiftright("key", _CELL_SHIFT).bitwiseAND(num_cells - 1)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, cast(shiftright(key, {shift}) & 63 AS INT))"
            for shift in _BIT_SHIFTS
        )
    )
    nonzero_cells = (
        keys_df.groupBy(cell_index.alias("cell"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return keys_df.sparkSession.sparkContext.broadcast(
        BloomFilter(cells.view(np.uint64))
    )
