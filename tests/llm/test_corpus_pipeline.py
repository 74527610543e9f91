"""The stages that prepare a corpus, on odd and ordinary texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
ITEM = "A train leaves Boston at 60 km per hour and reaches the town of Salem after 3 hours of travel without a stop on the way"


def prose(seed: int, n: int = 120) -> str:
    made = random.Random(seed)
    words = ["".join(made.choices("aeinrstlo", k=made.randint(2, 8))) for _ in range(n)]
    return " ".join(f"{w} {made.choice(['the', 'of', 'and', 'to', 'in'])}" for w in words) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts 0 to 39; a near copy, a leak, junk, short, null and repeated rows after them."""
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).parents[2])
    made = tmp_path_factory.mktemp("corpus")
    texts = [(i, prose(i)) for i in range(40)]
    texts += [(50, prose(3) + " more"), (51, f"{prose(51)} {ITEM} {prose(52)}"), (52, "### " * 200), (53, "too short"), (54, None), (55, ""), (None, prose(56)),
              (57, prose(57)), (57, prose(57)), (58, prose(58, 60_000))]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(made / "documents.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(str(made / "benchmark.parquet"))
    return str(made)


def ids(docs) -> Counter:
    return Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_each_stage_drops_what_it_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"kept": F.lit("x"), "id": F.lit(1), "score": F.lit(None).cast("int")})
    everything = ids(docs)
    want = {"quality rules": [52, 53, 54, 55], "language ID": [52, 54, 55], "near-duplicates": [50], "benchmark decontamination": [51]}
    for name, stage in pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        gone = everything - ids(left)
        # Hash signs have no letters, and two words may fit no language well.
        assert sorted(gone - Counter([53] if name == "language ID" else [])) == want[name], name


def test_stages_take_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name


def test_the_whole_run_packs_what_is_left(spark, folder):
    pieces = pipeline.run(spark, folder)
    packed = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert packed == {*range(40), None, 57, 58}
