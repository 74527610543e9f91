"""Exactly-once micro-batch sinks built on `foreachBatch`.

A streaming query replays a micro-batch after a failure when the batch's
output was (partly) written but its commit was not recorded in the
checkpoint. The sink below makes that replay harmless: each micro-batch is
written to its own partition, named by feed and batch id, with dynamic
partition overwrite. A replay rewrites exactly that partition and nothing
else, so the table never holds a batch twice, whatever the stop point.

Several streams may write into one table as long as each uses its own feed
name (and its own checkpoint).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED = "feed"
BATCH = "batch_id"


def batch_partition_writer(path: str, feed: str,
                           partition_by: tuple[str, ...] = (), dealt: bool = False) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function that writes each micro-batch idempotently under `path`.

    Rows land in `path/feed=<feed>/batch_id=<id>/<partition_by...>/`. Readers
    select their own columns, so the two bookkeeping columns stay out of
    results; partition filters on `partition_by` still prune directories.
    `dealt` says that the rows come from a shuffle and needn't be dealt to files again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Few files per folder, however many tasks the micro-batch had.
        tagged = batch.withColumns({FEED: F.lit(feed), BATCH: F.lit(batch_id).cast("bigint")})
        tagged = tagged if dealt else tagged.hint("rebalance", *partition_by)
        (
            tagged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(FEED, BATCH, *partition_by)
            .parquet(path)
        )

    return write
