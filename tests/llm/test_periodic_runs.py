"""Periodic runs against a search of every period at every word. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.llm import periodic_runs


@pytest.fixture(autouse=True)
def library_on_workers(spark):
    """Python workers import the library from this repository."""
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).parents[2])


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)  # a multiple of the smallest period gives the same stretch
            i = max(j, i + 1) if j > i else i + 1
    return sorted((i, length, q) for (i, length), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_texts() -> list[str | None]:
    texts: list[str | None] = [None, "", " \n\t", "one", "a " * 23, "a " * 24, "A a " * 12, "é\t漢字\n𝄞 " * 9, "word " * 30_000]
    made = random.Random(3)
    for _ in range(250):
        words: list[str] = []
        for _ in range(made.randint(1, 6)):
            base = made.choices("ab" if made.random() < 0.6 else "abcdefgh", k=made.choice([1, 2, 3, 7, 8, 9, 16, 17, 33, 40]))
            length = made.randint(1, 5 * len(base) + 20)
            words += (base * (length // len(base) + 1))[:length]
        texts.append(made.choice([" ", "\n", "  "]).join(words))
    # A period that itself holds shorter repeats.
    texts.append(" ".join((["a"] * 30 + ["b"] + ["a"] * 30 + ["c"]) * 4))
    return texts


def test_runs_match_a_search_of_every_period(spark):
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"runs": F.lit(1), "period": F.lit("x")})
    found = periodic_runs.find_runs(docs)
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(texts)
    digests = {r.doc_id: r for r in periodic_runs.summarize_runs(found).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = [(0, 30_000, 1)] if len(words) == 30_000 else brute_force(words)
        assert [tuple(r) for r in got[i].runs] == want
        assert (got[i].n_words, got[i].collapsed) == (len(words), collapsed(words, want))
        top = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        row = digests[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(want), *top)
        assert row.exponent_milli == (1000 * top[1] // top[2] if want else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in want).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, want).encode()).hexdigest()


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "x y " * 20)] * 2 + [(None, "x")], "doc_id long, text string")
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
    assert sorted(len(r.runs) for r in periodic_runs.find_runs(docs).collect()) == [0, 1, 1]
    with pytest.raises(ValueError, match="least_repeats"):
        periodic_runs.find_runs(docs, least_repeats=2)
