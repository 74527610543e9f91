"""Personal data against plain regular expressions, and learning from contexts. All texts and identifiers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.llm import personal_data


@pytest.fixture(autouse=True)
def library_on_workers(spark):
    """Python workers import the library from this repository."""
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).parents[2])


def luhn(digits):
    doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def plain_spans(text):
    digits = lambda s: [int(c) for c in s if c in "0123456789"]
    forms = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, form, fits in forms for m in re.finditer(form, text or "") if fits(m[0])]


def made_texts():
    made = random.Random(5)
    pieces = ["a", "é", "漢", "@", "@", ".", ".", "-", "+", "_", "%", " ", " ", "\n", "(", ")", "0", "1", "25", "255", "256", "007", "b.c", "x@y.z", "10.0.0.1",
              "4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (017) 555-0100", "+44 20 7946 0000"]
    texts = ["".join(made.choices(pieces, k=made.randint(0, 40))) for _ in range(3000)]
    return texts + [None, "", "@", "a@a@a.b@c.d_e@f.g", "1" * 3000, "a" * 3000, "word " * 50_000 + "me@there.example.com", "@a.b" * 5000, "+1" * 5000]


def test_known_forms_match_plain_expressions(spark):
    texts = made_texts()
    rows = [(i // 2 if i else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, marks string, row int").repartition(8)
    found = personal_data.find_personal_data(docs.withColumn("doc_id", F.struct("doc_id", F.crc32(F.coalesce("text", F.lit("-")).cast("binary")).alias("of"))))
    got = sorted((r.doc_id.doc_id or 0, [tuple(s) for s in r.base]) for r in found.collect())
    assert got == sorted((i // 2, plain_spans(t)) for i, t in enumerate(texts))


def test_contexts_reveal_further_identifiers(spark):
    texts = [f"Hello , please call me at +1 (017) 555-01{n} any time soon" for n in range(10, 18)]
    texts += ["please call me at 555 0199 now", "we sold 30000 of the 20000 cups", "please call me at noon", "my line is 555 0199 , ask for Ann"]
    # Known by now, the numbers learned above support a pattern that no number with a country code has.
    texts += [f"please call me at 555 02{n} now" for n in range(10, 14)] + [f"he said dial extension 555 02{n} then" for n in range(10, 14)] + ["he said dial extension 777-8888 then"]
    texts += [f"in the house {n}@mail.example.com" for n in "abcd"] + ["in the house 123456 stood"] + ["in the house nobody stood"] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r.doc_id]: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.learned] for r in personal_data.find_personal_data(docs).collect()}
    learned = {text: spans for text, spans in found.items() if spans}
    want = {t: [("phone", re.search(r"555 0\d+|777-8888", t)[0])] for t in texts if re.search(r"(?<!\) )555 0\d|777", t)}
    assert learned == want


def test_summary(spark):
    text = "é +1 (017) 555-0100 , 10.0.0.1 or a@b.example.com"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, two = personal_data.summarize_personal_data(personal_data.find_personal_data(docs)).orderBy("doc_id").collect()
    spans = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans(text))
    assert tuple(one) == (1, 1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(two) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_long_texts_without_spaces_take_no_longer(spark):
    docs = spark.createDataFrame([(c,) for c in ("1", "a", "1.", "+", "@", "a@", "+1 ", "4-")], "doc_id string").withColumn("text", F.repeat("doc_id", F.lit(500_000)))
    assert {r.doc_id: len(r.base) for r in personal_data.find_personal_data(docs).collect()} == {"1": 0, "a": 0, "1.": 125_000, "+": 0, "@": 0, "a@": 0, "+1 ": 0, "4-": 0}


def test_no_documents(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
