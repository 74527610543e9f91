"""The text operators applied to whole tables, each as a job of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language_id, language_model, packing, personal_data, quality, source_divergence, token_files, toxicity
from tillroll.llm import near_duplicates as near
from tillroll.llm.encoding import share_tokenizer
from tillroll.sources.tables import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(n: int) -> Column:
    """A document's share of `n`, by the checksum of its id, to hold some back from learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, from shingles of four words."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to Parquet in doc_id order and report position, count and checksum from the files."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, share_tokenizer(spark))
    return token_files.with_crc32(token_files.read_token_files(spark, path))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens and list the pieces with their checksums."""
    return packing.pack(_table(spark, data_dir, "documents"), share_tokenizer(spark), digest=True)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    return quality.quality_verdicts(docs, quality.learn_references(docs)).select("doc_id", *quality.MEASURES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    prototypes = language_id.learn_prototypes(docs.where(_remainder(3) != 1))
    return language_id.identify_languages(docs.select("doc_id", (_remainder(3) == 1).alias("held_out"), "text"), prototypes).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels of four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(_remainder(5) != 0)
    model = toxicity.learn_toxicity(docs.join(labels, "doc_id"))
    scored = toxicity.score_toxicity(docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold an item of the benchmark, with the item and its place."""
    return decontamination.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document by a language model of four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, _remainder(5) != 1)
    return scored.select("doc_id", (_remainder(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their frequent words, and the words that each overuses."""
    return source_divergence.audit_sources(spark, _table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, and where it stands."""
    return personal_data.summarize_personal_data(personal_data.find_personal_data(_table(spark, data_dir, "documents")))
