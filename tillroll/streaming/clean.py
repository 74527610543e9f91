"""Streaming ingest: clean invoice lines as they arrive and append them to the sales table.

Cleaning is a filter and a projection, so the streaming plan is stateless:
no watermark, no state store, and a line that arrives long after its
invoice time is cleaned like any other. The source is a landing folder of
Parquet files; the checkpoint records which files each micro-batch took, so
a restart continues with the files not yet committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.sqltext import CLEAN_SALES_SQL
from tillroll.functions.schema import RAW_COLUMNS, RAW_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from tillroll.operators import cleaning
from tillroll.sources.tables import path_exists
from tillroll.streaming.sinks import BATCH, FEED, batch_partition_writer

# Until the trigger is chosen by the caller: process what has landed, in as
# many micro-batches as the rate limit asks for, then stop.
AVAILABLE_NOW = {"availableNow": True}


def stream_pattern(path: str) -> str:
    """A glob that matches exactly `path`, be it a landing folder or a single file.

    The file stream source takes a plain path as the base of partition
    discovery, which must be a folder; a pattern has no such base, so a
    one-file extract can be streamed as well as a folder of parts.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    trimmed = path.rstrip("/")
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def read_raw_stream(spark: SparkSession, source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw invoice lines from a landing folder, a Parquet file or a file pattern."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_pattern(source)).select(*RAW_COLUMNS)


def start_clean_sales_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                             feed: str = "main", max_files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Clean the lines landing in `source` and append them to the sales table at `table`.

    Each micro-batch is written to its own partition (see
    `batch_partition_writer`), also split by year and month so readers of a
    month prune the rest. Exactly once across stops: a batch whose commit
    was lost is replayed and overwrites its own partition.
    """
    clean = cleaning.clean_sales(read_raw_stream(spark, source, max_files_per_trigger))
    writer = (
        clean.writeStream.queryName(f"clean_sales_{feed}")
        .foreachBatch(batch_partition_writer(table, feed, ("year", "month")))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    return writer.start()


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The sales table written by the clean streams, in the usual column order.

    The schema is declared (partition columns included), so nothing is
    inferred from file footers, and a table no batch has written yet reads
    as empty.
    """
    stored = T.StructType(
        [*SALES_SCHEMA.fields, T.StructField(FEED, T.StringType()), T.StructField(BATCH, T.LongType())]
    )
    if not path_exists(spark, table):
        return spark.createDataFrame([], SALES_SCHEMA)
    return spark.read.schema(stored).parquet(table).select(*SALES_COLUMNS)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure


# Reference SQL: the clean lines of both deliveries, appended by column name.
LATE_APPEND_CLEAN_SALES_SQL = CLEAN_SALES_SQL.replace(
    "FROM invoice_lines",
    "FROM (SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM late_invoice_lines)",
)
