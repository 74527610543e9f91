"""Count the tokens of each document in flat token files, which hold ids and end marks and no index.

A file is cut into blocks of fixed size. Each block is searched for end marks with
one vectorised comparison, and a running total over the short list of blocks tells
where the document that a block begins with has started. A document may be longer
than any number of blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def document_token_counts(spark: SparkSession, path: str, end_id: int, id_bytes: int = 4, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents of all files under `path`, of little-endian unsigned ids of `id_bytes` bytes.

    Returns (file, document, start, n_tokens): the document's number within its
    file from 0, the ids before it, and its ids with the end mark. Ids after the
    last mark are a document too; empty files have none. Executors read the files
    by pyarrow, from any store that it knows.
    """
    if block_bytes % id_bytes:
        raise ValueError("a block must hold whole ids")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
                with store.open_input_file(name) as f:
                    start = block * block_bytes
                    ids = np.frombuffer(f.read_at(min(block_bytes, length - start), start), f"<u{id_bytes}")
                ends = np.flatnonzero(ids == end_id) + 1 + start // id_bytes
                if start + block_bytes >= length and (not len(ends) or ends[-1] < length // id_bytes):
                    ends = np.append(ends, length // id_bytes)
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block], pa.int64()), pa.array([ends.tolist()], pa.list_(pa.int64()))], ["file", "block", "ends"])

    blocks = (spark.read.format("binaryFile").load(path).where("length > 0")
              .select(F.col("path").alias("file"), "length", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block_bytes))).alias("block")))
    found = blocks.repartition("file", "block").mapInArrow(scan, "file string, block long, ends array<long>").checkpoint()
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"), F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("open_since"))
    rows = found.join(carried, ["file", "block"]).select("file", "documents", "open_since", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.coalesce(F.get("ends", F.col("i") - 1), "open_since")
    return rows.select("file", (F.col("documents") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
