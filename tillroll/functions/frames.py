"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table to every row of df.

    `one_row` must hold at most one row whatever the input size: a global
    aggregate (no grouping) or a filter on a unique key. It is broadcast and
    matched without a key, which Spark runs as a broadcast nested-loop join
    with a single build row: one pass over df, df is never shuffled, and the
    broadcast stays one row at any scale. A left join keeps every row of df
    when `one_row` is empty (its columns are then null).
    """
    return df.join(F.broadcast(one_row), on=F.lit(True), how="left")


def keep_likely(df: DataFrame, key: Column, wanted: DataFrame, bits: int = 26) -> DataFrame:
    """The rows of df whose `key`, a 64-bit hash, may be in the one column of `wanted`.

    Every row whose hash is there stays, and few others do, so a join or grouping
    that follows has little to shuffle. The hashes are marked in a bitmap of 2^bits
    bits, which is broadcast in words of 64 bits: a million rows at most, however
    many hashes there are. The more there are, the more other rows stay.
    """
    def word(place: Column) -> Column:
        return F.shiftright(place.bitwiseAND(F.lit((1 << bits) - 1)), 6)

    def bit(place: Column) -> Column:
        return place.bitwiseAND(F.lit(63)).cast("int")

    place = F.col("_place")
    marks = wanted.toDF("_place").groupBy(word(place).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(place))).alias("_bits"))
    return df.join(F.broadcast(marks), (word(key) == F.col("_word")) & (F.getbit("_bits", bit(key)) == 1), "left_semi")
