"""A blocked Bloom filter, built with a Spark aggregation, for pre-filtering rows before a shuffle join.

Each key sets one bit in each of the eight words of one 64-byte block, so a probe reads one cache line
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 8
BLOCK_BYTES = 8 * BLOCK_WORDS
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 64 * 2**20


def _hash_key(key: Column, blocks: int) -> list[Column]:
    """Return a key's block index and a hash that encodes its bit position in each word, six bits per word."""
    return [
        F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"),
        F.xxhash64(F.lit(1), key).alias("places"),
    ]


@dataclass(frozen=True)
class BloomFilter:
    words: Broadcast
    blocks: int

    @classmethod
    def of(
        cls, keys: DataFrame, column: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter containing every value of the column. `keys` is scanned twice.

        The size is capped at `max_bytes`, which bounds the data collected and broadcast. Once the cap allows
        fewer than two bytes per key, additional keys only raise the false positive rate from about 0.1%.
        """
        blocks = max(
            1,
            min(
                math.ceil(keys.count() * BITS_PER_KEY / 8 / BLOCK_BYTES),
                max_bytes // BLOCK_BYTES,
            ),
        )
        mask_aggs = [
            F.expr(f"bit_or(shiftleft(1L, int((places >> {6 * word}) & 63)))")
            for word in range(BLOCK_WORDS)
        ]
        block_ids, *masks = (
            keys.select(_hash_key(F.col(column), blocks))
            .groupBy("block")
            .agg(*mask_aggs)
            .toArrow()
            .columns
        )
        words = np.zeros((blocks, BLOCK_WORDS), np.int64)
        words[block_ids.to_numpy()] = np.column_stack(
            [mask.to_numpy() for mask in masks]
        )
        return cls(keys.sparkSession.sparkContext.broadcast(words), blocks)

    def might_contain(self, key: Column) -> Column:
        """Test membership, with possible false positives but no false negatives or nulls.

        `key` must have the same data type as the column the filter was built from.
        """
        words = self.words

        @F.pandas_udf("boolean")
        def probe(block_ids: pd.Series, hashes: pd.Series) -> pd.Series:
            bit_positions = (
                hashes.to_numpy()[:, None] >> 6 * np.arange(BLOCK_WORDS)
            ) & 63
            return pd.Series(
                ((words.value[block_ids.to_numpy()] >> bit_positions) & 1).all(axis=1)
            )

        return probe(*_hash_key(key, self.blocks))
