"""Global rankings without a single-partition window.

`Window.orderBy(...)` with no partition key makes Spark move every row into one
task. For customer-level rankings (tens of millions of rows on a large
extract) that is the bottleneck, so positions are computed in distributed
form instead:

1. range-partition the rows on the full ordering and sort each partition;
2. materialise that layout once with a reliable checkpoint, so that the
   partition a row sits in cannot change between the two uses below, even if
   an executor is lost and work is recomputed;
3. count the rows of each partition (one row per partition), turn the counts
   into running offsets (a window over the partition count, not the data),
   broadcast them and add each row's index inside its partition.

The ordering must be total (end it with a unique key) so positions are
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exact."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add `name`: the 0-based position of each row in `order`, and `_rows`: the row count."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = laid_out.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_rows"),
    )
    # One row per partition of the layout: a bounded broadcast.
    placed = tagged.join(F.broadcast(offsets), "_part")
    return placed.withColumn(name, F.col("_offset") + F.col("_local")).drop(
        "_mid", "_part", "_local", "_offset"
    )


def tile_of(position: Column, rows: Column, tiles: int) -> Column:
    """Equal-count tile (1-based) of a 0-based position among `rows` rows.

    With q = rows div tiles and r = rows mod tiles, tiles 1..r hold q + 1 rows
    and the others q, filled in order; this is what SQL ntile does.
    """
    k = F.lit(tiles).cast("bigint")
    q = _int_div(rows, k)
    r = F.pmod(rows, k)
    big = r * (q + 1)
    first = _int_div(position, q + 1) + 1
    rest = r + _int_div(position - big, F.when(q > 0, q)) + 1
    return F.when(position < big, first).otherwise(rest).cast("int")


def equal_count_tiles(df: DataFrame, order: list[Column], name: str, tiles: int = 5) -> DataFrame:
    """Add an equal-count tile column (1..tiles) computed without a global window."""
    placed = with_positions(df, order, "_pos")
    return placed.withColumn(name, tile_of(F.col("_pos"), F.col("_rows"), tiles)).drop(
        "_pos", "_rows"
    )
