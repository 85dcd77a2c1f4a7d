"""Connected groups of linked rows, and sets of ids small enough to send to every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.plans.storage import materialize

_BLOCK = 16


def connected_groups(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``): the smallest id it is linked with,
    directly or through others.

    Each round points the larger neighbours of every id at its smallest neighbour, then each id's
    neighbours below it at the smallest of them, until every id points straight at the smallest
    of its group.  That takes about as many rounds as the longest chain has binary digits.  All
    rounds are groupings and joins of two-column rows, so no group has to fit into one task.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    pairs, before = materialize(pairs), None
    while True:
        state = tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "u"))).first())
        if state == before or not state[0]:
            return pairs.select(F.col("v").alias("id"), F.col("u").alias("component")).unionByName(
                pairs.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct()
            )
        before = state
        both = pairs.unionByName(pairs.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        lowest = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(lowest, "v").select(F.explode(F.array(
            F.struct(F.col("v"), F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u"))
        )).alias("p"))
        pairs = materialize(small.select("p.v", "p.u").where("v <> u").distinct())


def bitmap(cells: DataFrame, size: int) -> np.ndarray:
    """The distinct numbers from 0 to ``size - 1`` in ``cells`` (``cell``) as packed bits.

    Executors pack blocks of 65,536 bits, so the driver gets ``size / 8`` bytes at most.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for block in batch.column(1):
                flags = np.zeros(1 << _BLOCK, dtype=bool)
                flags[block.values.to_numpy()] = True
                packed.append(np.packbits(flags, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["block", "bits"])

    blocks = cells.groupBy(F.shiftright("cell", _BLOCK).alias("block")).agg(
        F.collect_set(F.col("cell").bitwiseAND(F.lit((1 << _BLOCK) - 1)).cast("int")).alias("cells")
    )
    width = (1 << _BLOCK) // 8
    out = np.zeros(-(-size // (1 << _BLOCK)) * width, dtype=np.uint8)
    for row in blocks.mapInArrow(pack, "block long, bits binary").toLocalIterator():
        out[row["block"] * width : (row["block"] + 1) * width] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out


def has(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Which of ``cells`` are set in ``bits``."""
    return (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
