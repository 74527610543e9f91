"""Prepares a corpus of documents for training: from raw texts to packed token sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written
and read again as the next one's `docs`, so a lost executor costs one stage at
most. All but the last return the columns of `documents`.

Null and empty texts go with the quality rules. Rows that repeat an id stay or go
together from the near-duplicates stage on. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language_id, near_duplicates, packing, quality
from tillroll.llm.encoding import share_tokenizer
from tillroll.sources.tables import scratch_path

LEAST_LANGUAGE_SCORE = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike natural text."""
    judged = quality.quality_verdicts(docs.withColumn("_row", F.struct(*docs.columns)), quality.learn_references(docs))
    return judged.where("kept").select("_row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose letters fit no language, and correct the language of the others."""
    known = language_id.identify_languages(docs, language_id.learn_prototypes(docs))
    return (known.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
            .withColumn("lang", F.col("lang_pred")).select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.without_benchmark_items(docs, benchmark).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack(docs, share_tokenizer(spark))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{i}")
        made = stage(spark, docs, data_dir)
        made.write.parquet(path)
        docs = spark.read.schema(made.schema).parquet(path)
    return docs
