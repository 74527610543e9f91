"""Reading and writing tables: the raw extract, Parquet results and CSV exports.

Paths are always arguments (any Hadoop-compatible URI). Writes replace the
earlier output at the same path (`mode("overwrite")`), so a rerun never
appends to a stale table. Scratch space for checkpoints comes from the
session's `spark.checkpoint.dir`, the shared folder of the cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.schema import RAW_COLUMNS, RAW_SCHEMA, require_columns
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint()` has a folder to write to.

    Uses the cluster's `spark.checkpoint.dir`; a job cannot invent a shared
    folder, so an unset setting is an error the caller must fix.
    """
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) before running"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/tillroll-{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (the raw extract, the clean table or a result)."""
    return spark.read.parquet(path)


def read_raw_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read raw invoice lines stored as Parquet, in the declared types.

    A column that the file lacks is an error naming it. Customer numbers may be
    stored as whole numbers.
    """
    df = read_table(spark, path)
    require_columns(df, RAW_COLUMNS)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write df as Parquet at path, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def export_csv(df: DataFrame, path: str) -> str:
    """Write df as a CSV folder with a header, replacing earlier output.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; null is an empty field. Text is written as it is: the CSV
    writer's default trimming of leading and trailing spaces is turned off.
    Written by the executors, in parallel.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by `export_csv` under a declared schema."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("multiLine", True)
        .schema(schema)
        .csv(path)
    )
