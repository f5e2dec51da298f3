"""A split-block Bloom filter stored as a table.

The filter grows with the number of keys, so it is built by an aggregation and probed by a join,
and never has to fit on one machine. A key sets one bit in each of the eight words of one block.
See Putze et al., "Cache-, hash- and space-efficient Bloom filters" (2007).
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from triplake.operators.lookups import join_hint
from triplake.sources import files

_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
_BLOCK_BYTES = 8 * (len(_WORD_COLUMNS) + 3)
# 16 bits per key, for a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


def _with_key_hashes(df: DataFrame, key_col: str, num_blocks: int) -> DataFrame:
    block = pmod(xxhash64(key_col), lit(num_blocks))
    return df.withColumns({"block": block, "bits": xxhash64(lit("bits"), key_col)})


def _bit_mask(word: str) -> Column:
    return expr(
        f"shiftleft(1L, int(shiftright(bits, {6 * _WORD_COLUMNS.index(word)}) & 63))"
    )


def write_key_filter(df: DataFrame, key_col: str, path: str) -> None:
    """Write a new Bloom filter of the values in `key_col`, using about two bytes per key."""
    (approx_key_count,) = df.agg(approx_count_distinct(key_col)).first()
    num_blocks = math.ceil((approx_key_count + 1) / _KEYS_PER_BLOCK)
    words = (bit_or(_bit_mask(word)).alias(word) for word in _WORD_COLUMNS)
    _with_key_hashes(df, key_col, num_blocks).groupBy("block").agg(
        *words
    ).write.parquet(path)
    files.write_json(df.sparkSession, f"{path}/_filter.json", {"blocks": num_blocks})


def probe_key_filter(
    df: DataFrame, key_col: str, path: str, output_col: str
) -> DataFrame:
    """Add `output_col`, which is false only if the key is definitely not in the Bloom filter."""
    spark = df.sparkSession
    bloom_filter = spark.read.parquet(path)
    num_blocks = files.read_json(spark, f"{path}/_filter.json")["blocks"]
    hint = join_hint(spark, num_blocks * _BLOCK_BYTES)
    might_contain = reduce(
        and_,
        (zeroifnull(word).bitwiseAND(_bit_mask(word)) != 0 for word in _WORD_COLUMNS),
    )
    probed = _with_key_hashes(df, key_col, num_blocks).join(
        bloom_filter.hint(hint), "block", "left"
    )
    return probed.select(*df.columns, might_contain.alias(output_col))
