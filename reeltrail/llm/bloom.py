"""A Bloom filter built with an aggregation and queried with a column expression."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    conv,
    explode,
    expr,
    forall,
    format_string,
    getbit,
    listagg,
    lit,
    pmod,
    shiftright,
    substring,
    unhex,
    xxhash64,
)

_WORDS_PER_ROW = 2**12
_PREFILTER_FALSE_POSITIVE_RATE = 1 / 64
_MAX_PREFILTER_BITS = 2**27


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with bit array ``bits`` and ``probes`` hash functions.

    Filters with the same ``seed`` use the same hash functions.
    """

    seed: int
    probes: int
    bits: bytes

    @staticmethod
    def bits_needed(count: int, false_positive_rate: float) -> int:
        num_hashes = max(1, round(-math.log2(false_positive_rate)))
        return 64 * math.ceil(count * num_hashes / math.log(2) / 64)

    @classmethod
    def of(cls, keys: DataFrame, count: int, size: int, seed: int = 0) -> BloomFilter:
        """Build a filter of ``size`` bits from the ``count`` values in the ``key`` column.

        ``size`` must be a multiple of 64.
        """
        num_hashes = max(1, min(int(size / count * math.log(2)), 30))
        word_index = col("word")
        packed_words_df = (
            keys.select(
                explode(_bit_positions(col("key"), seed, num_hashes, size)).alias("bit")
            )
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(bit_or(expr("shiftleft(1L, bit % 64)")).alias("bits"))
            .groupBy(word_index % (size // 64 // _WORDS_PER_ROW + 1))
            .agg(listagg(unhex(format_string("%08x%016x", word_index, "bits"))))
        )
        bits = bytearray(size // 8)
        for _, packed in packed_words_df.collect():
            for offset in range(0, len(packed), 12):
                start = 8 * int.from_bytes(packed[offset : offset + 4])
                bits[start : start + 8] = reversed(packed[offset + 4 : offset + 12])
        return cls(seed, num_hashes, bytes(bits))

    def lets_through(self, key: Column) -> Column:
        def is_bit_set(position: Column) -> Column:
            byte = substring(lit(self.bits), shiftright(position, 3) + 1, 1)
            return getbit(conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1

        return forall(
            _bit_positions(key, self.seed, self.probes, 8 * len(self.bits)), is_bit_set
        )


def bloom_prefilter(value: Column, keys: DataFrame) -> Column:
    """Return a predicate that is true for every value in ``keys``, with few false positives.

    ``keys`` must be a materialized single-column DataFrame. Apply the predicate before an exact
    join to keep most non-matching rows out of the shuffle. The filter is capped at 16 MB, so the
    false positive rate rises beyond roughly ten million keys.
    """
    count = keys.count()
    if not count:
        return lit(False)
    num_bits = min(
        BloomFilter.bits_needed(count, _PREFILTER_FALSE_POSITIVE_RATE),
        _MAX_PREFILTER_BITS,
    )
    return BloomFilter.of(keys.toDF("key"), count, num_bits).lets_through(value)


def _bit_positions(key: Column, seed: int, num_hashes: int, size: int) -> Column:
    hashes = (
        xxhash64(lit(seed), lit(hash_index), key) for hash_index in range(num_hashes)
    )
    return array(*(pmod(hash_value, lit(size)).cast("int") for hash_value in hashes))
