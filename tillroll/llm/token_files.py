"""Token ids in Parquet: written once, read by column, row group or page.

Each row is a document with its ids in a list column. Ids use dictionary
encoding (a vocabulary fits one dictionary page, 16 bits an id); counts and
positions are delta or dictionary encoded. Row groups and pages are bounded, and
Parquet's page indexes let a reader with a filter on doc_id skip pages, also of
the ids. Files follow each other in ascending doc_id order, and each row knows
where its tokens start within its file, so the position in the whole collection
needs one total per file and no further pass over the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.encoding import encoder_of
from tillroll.llm.words import slices

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 2000
ENCODED_BYTES = 4 << 20  # text encoded at a time: the more, the fewer different words


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """A list column of 32-bit ids from each row's little-endian bytes."""
    ends = np.concatenate([[0], np.cumsum([len(e) // 4 for e in encoded])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def with_crc32(rows: DataFrame, ids: str = "ids", name: str = "ids_crc32") -> DataFrame:
    """Replace the list column `ids` by the unsigned CRC-32 of its little-endian 32-bit integers."""
    schema = rows.drop(ids).withColumn(name, F.lit(0).cast("long")).schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids)
            at = lists.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(data[4 * i : 4 * j]) for i, j in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in schema.names[:-1]), pa.array(sums, pa.int64())], schema.names)

    return rows.mapInArrow(digest, schema)


def write_token_files(docs: DataFrame, path: str, tokenizer: Broadcast, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append `end_id`, and write the ids to new files under `path` in ascending doc_id order.

    A null or empty text has the end id alone. Rows with equal ids stay apart, in
    the order of their texts; rows with a null id come first. Other columns of
    `docs` are ignored. No documents give an empty table. An existing `path` is an error.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, at, file = encoder_of(tokenizer), 0, TaskContext.get().partitionId()
        for batch in slices(batches, most=ENCODED_BYTES):
            lists = id_lists([e + end for e in encoder.encode(batch.column("text"))])
            ends = at + lists.offsets.to_numpy()[1:].astype(np.int64)
            n = np.diff(lists.offsets.to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(n), file, np.int32)), pa.array(ends - n), pa.array(n.astype(np.int64)), lists],
                ["doc_id", "file", "start_in_file", "n_tokens", "ids"])
            at = int(ends[-1])

    (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, f"doc_id {docs.schema[id_col].dataType.simpleString()}, file int, start_in_file long, n_tokens long, ids array<int>")
     .write.option("compression", "zstd").option("parquet.enable.dictionary", "true").option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: doc_id, start (ids of all documents before it), n_tokens and ids.

    Only the columns that are used are read; the positions need no ids.
    """
    rows = spark.read.schema("doc_id long, file int, start_in_file long, n_tokens long, ids array<int>").parquet(path)
    # One row per file; the running total over them is a short list at any size.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")
