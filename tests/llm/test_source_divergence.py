"""The source audit against plain counting. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.llm import source_divergence


@pytest.fixture(autouse=True)
def library_on_workers(spark):
    """Python workers import the library from this repository."""
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).parents[2])


def plain_audit(rows, least, most):
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    seen, uses = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        seen[lang or ""].update(set(terms(text)))
        uses[lang or "", source or ""].update(terms(text))
    out = []
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= least]
        counts = {s: {t: c[t] for t in kept} for (of, s), c in uses.items() if of == lang}
        every = {t: sum(c[t] for c in counts.values()) for t in kept}
        p = {s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept} for s, c in counts.items()}
        q = {t: 1 + 10**9 * (every[t] + 5) // (sum(every.values()) + 5 * len(kept)) for t in kept}
        for s in counts:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in counts if o != s]
            over = [(q[t] - p[s][t], t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over)[:most])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def made_rows():
    made = random.Random(2)
    stock = ["".join(made.choices("abcé漢", k=made.randint(1, 16))) for _ in range(60)] + ["abc", "abcd", "abcabc", "abcabcabcabcabc"]
    rows = [(None, None, None), ("xx", "s1", "12 ?"), ("xx", "s2", ""), ("yy", "only", "word"), ("en", "none", None), ("en", "none", "A1b2_C`d{𝄞}")]
    for i in range(400):
        lang, source = made.choice(["en", "en", "en", None]), made.choice(["a", "a", "a", "b", "é", None])
        start = ord(source[0]) % 20 if source else 0
        words = made.choices(stock[start:], k=made.randint(0, 40)) + ["rare" + "xyz"[i % 3] * (i % 50)]
        rows.append((lang, source, made.choice([" ", ", ", "9"]).join(w.upper() if w.isascii() and made.random() < 0.3 else w for w in words)))
    return rows + [("en", "a", "long " * 20_000)]


def test_audit_matches_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK", 2)
    rows = made_rows()
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumns({"term": F.lit(1), "n": F.lit("x"), "value": F.lit(0)})
    got = source_divergence.audit_sources(spark, docs, least_documents=12, most_terms=7)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_audit(rows, 12, 7)


def test_a_full_bitmap_loses_and_adds_nothing(spark):
    docs = spark.createDataFrame(made_rows(), "lang string, source string, text string")
    def terms(**options):
        return {(r.lang, r.term): (r.documents, sorted(map(tuple, r.sources))) for r in source_divergence.frequent_terms(docs, 5, **options).collect()}
    assert terms() == terms(prefix_bytes=()) == terms(prefix_bytes=(1,), bits=32768)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.audit_sources(spark, empty).count() == 0
