"""A blocked Bloom filter stored as a table, so it can exceed a single machine's memory.

Each key sets eight bits in one 256-bit block (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). The filter is built by aggregating per block and probed with a join.
At 16 keys per block, the table uses 2.5 bytes per key and has a false positive rate of about 0.15%.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from bunkhouse.operators.sizes import are_keys_broadcastable, is_broadcastable
from bunkhouse.storage import files

_KEYS_PER_BLOCK = 16
_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BITS_PER_POSITION = 6
_FOLDER = "bloom_filter"
# Caps a broadcast filter at about 40 MB, regardless of the number of keys.
_MOST_BROADCAST_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter: ``blocks`` holds the non-zero blocks out of ``block_count`` in total."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str, max_blocks: int = 2**62) -> BloomFilter:
        """Build a filter over the values of ``key``. Capping it at ``max_blocks`` raises the false positive rate."""
        block_count = min(df.count() // _KEYS_PER_BLOCK + 1, max_blocks)
        words = (
            bit_or(mask).alias(word) for word, mask in zip(_WORDS, _bit_masks(key))
        )
        return cls(df.groupBy(_block_index(key, block_count)).agg(*words), block_count)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BloomFilter:
        """Load the filter saved under ``folder``."""
        (name,) = files.list_entries(spark, f"{folder}/{_FOLDER}")
        schema = ", ".join(f"{column} BIGINT" for column in ("block", *_WORDS))
        return cls(
            spark.read.schema(schema).parquet(f"{folder}/{_FOLDER}/{name}"),
            int(name.removesuffix("-blocks")),
        )

    def save(self, folder: str) -> None:
        """Save the filter under ``folder``, overwriting any existing filter."""
        with files.publishing(self.blocks.sparkSession, folder) as staging:
            self.blocks.write.parquet(f"{staging}/{_FOLDER}/{self.block_count}-blocks")

    def screen(self, df: DataFrame, key: str, flag_column: str) -> DataFrame:
        """Add ``flag_column``, which is false if the key is definitely not in the filter.

        Keys must be distinct unless the blocks are broadcast.
        """
        joined = df.select("*", _block_index(key, self.block_count)).join(
            self.blocks, "block", "left"
        )
        all_bits_set = reduce(
            and_,
            (
                mask.bitwiseAND(col(word)) == mask
                for word, mask in zip(_WORDS, _bit_masks(key))
            ),
        )
        return joined.select(
            *df.columns, coalesce(all_bits_set, lit(False)).alias(flag_column)
        )


def split_by_keys(
    df: DataFrame, batch: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may occur in ``batch`` and non-matching rows, which can skip the join shuffle.

    If either side can be broadcast, the join shuffles little anyway, so the first DataFrame contains all rows.
    """
    keys = batch.select(col(key).cast(df.schema[key].dataType))
    if are_keys_broadcastable(keys) or is_broadcastable(df):
        return df, df.limit(0)
    bloom = BloomFilter.build(keys, key, _MOST_BROADCAST_BLOCKS)
    flagged = BloomFilter(broadcast(bloom.blocks), bloom.block_count).screen(
        df, key, "_may_occur"
    )
    return flagged.where("_may_occur").drop("_may_occur"), flagged.where(
        "NOT _may_occur"
    ).drop("_may_occur")


def _block_index(key: str, block_count: int) -> Column:
    return pmod(xxhash64(key), block_count).alias("block")


def _bit_masks(key: str) -> list[Column]:
    """Return a two-bit mask for each word of a block, using a hash independent of the block index hash."""
    key_hash = xxhash64(lit("bits"), key)

    def bit_mask(index: int) -> Column:
        position = (
            shiftright(key_hash, index * _BITS_PER_POSITION).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("long"), position)

    return [
        bit_mask(2 * word).bitwiseOR(bit_mask(2 * word + 1))
        for word in range(len(_WORDS))
    ]
