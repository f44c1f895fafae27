"""Sets of small integers as bit maps of a fixed size, sent to every task."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIECE_BITS = 15


def bit_map(cells: DataFrame, bits: int) -> Broadcast:
    """The values of the long column cell, each from 0 to 2**bits - 1, as a map of 2**bits bits whatever their number."""
    pieces = cells.groupBy((F.col("cell") / (1 << _PIECE_BITS)).cast("int").alias("piece")).agg(F.bitmap_construct_agg(F.col("cell") % (1 << _PIECE_BITS)).alias("bits"))
    size = 1 << _PIECE_BITS - 3
    flags = np.zeros(max(1 << bits - 3, size), np.uint8)
    for piece, own in pieces.toLocalIterator(prefetchPartitions=True):
        flags[piece * size : (piece + 1) * size] = np.frombuffer(own, np.uint8)
    return cells.sparkSession.sparkContext.broadcast(flags)


def is_set(flags: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (flags[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
