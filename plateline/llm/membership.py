"""A quick test of which rows may have a partner in another table, so that only those need a shuffle."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: The filter has 32 to 64 bits for each key, up to 32 MB in all. Fuller ones let more rows pass, which costs time but no results.
MAX_BITS = 28
BLOCK_BITS = 20


def _pack(batches):
    """The bits of each filter block from sorted rows of (block, place)."""
    last, bits = None, None

    def done():
        return pa.RecordBatch.from_pydict({"block": [last], "bits": [zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)]})

    for batch in batches:
        blocks, places = batch.column("block").to_numpy(), batch.column("place").to_numpy()
        for block in np.unique(blocks):
            if block != last:
                if last is not None:
                    yield done()
                last, bits = int(block), np.zeros(1 << BLOCK_BITS, bool)
            bits[places[blocks == block]] = True
    if last is not None:
        yield done()


def may_be_in(keys: DataFrame, column: str) -> Callable[[Column], Column]:
    """A condition that holds for every value of `keys`' `column`, and for few others: a Bloom filter with one hash.

    Only the filter, of a bounded size, reaches the driver. Null counts as a value. `keys` is read twice.
    """
    size = min(MAX_BITS, max(BLOCK_BITS, keys.count().bit_length() + 5))
    place = F.shiftrightunsigned(F.xxhash64(column), 64 - size)
    packed = (keys.select(F.shiftright(place, BLOCK_BITS).alias("block"), place.bitwiseAND((1 << BLOCK_BITS) - 1).alias("place")).distinct()
              .repartition("block").sortWithinPartitions("block").mapInArrow(_pack, "block long, bits binary"))
    bits = np.zeros(1 << (size - 3), np.uint8)
    width = 1 << (BLOCK_BITS - 3)
    for row in packed.toLocalIterator():
        bits[row.block * width: (row.block + 1) * width] = np.frombuffer(zlib.decompress(row.bits), np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(zlib.compress(bits.tobytes(), 1))
    opened: list[np.ndarray] = []

    @F.pandas_udf("boolean")
    def test(at: pd.Series) -> pd.Series:
        if not opened:
            opened.append(np.frombuffer(zlib.decompress(shared.value), np.uint8))
        at = at.to_numpy()
        return pd.Series((opened[0][at >> 3] >> (at & 7) & 1).astype(bool))

    return lambda value: test(F.shiftrightunsigned(F.xxhash64(value), 64 - size))
