"""The n-gram model and its trie against plain counting, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tillroll.llm import language_model
from tillroll.llm.ngram_trie import NgramTrie


@pytest.fixture(autouse=True)
def library_on_workers(spark):
    """Python workers import the library from this repository."""
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).parents[2])


def test_trie_answers_like_a_table_of_counts():
    made = np.random.default_rng(1)
    contexts = made.integers(0, 1 << 32, 3000)
    keys = np.unique(contexts[made.integers(0, 3000, 20_000)].astype(np.uint64) << np.uint64(20) | made.integers(0, 1 << 20, 20_000).astype(np.uint64))
    counts = made.zipf(1.5, len(keys)).clip(1, 10**6)
    trie = NgramTrie.open(NgramTrie.build(keys, counts, 20, 32).to_bytes())
    asked = np.unique(np.concatenate([keys[::3], keys[::5] + np.uint64(1), made.integers(0, 1 << 52, 500).astype(np.uint64)]))
    of_key, of_context = dict(zip(keys.tolist(), counts.tolist())), Counter()
    for key, n in of_key.items():
        of_context[key >> 20] += n
    totals, found = trie.look_up(asked)
    assert found == pytest.approx([of_key.get(k, 0) for k in asked.tolist()], rel=0.04)
    assert totals == pytest.approx([of_context[k >> 20] for k in asked.tolist()], rel=0.04)
    none = NgramTrie.build(keys[:0], counts[:0], 20, 32)
    assert [x.tolist() for x in none.look_up(asked[:2])] == [[0, 0], [0, 0]] and not len(trie.look_up(asked[:0])[0])


def plain_scores(texts: list[str | None], learned: list[str | None]) -> list[float]:
    tokens = lambda text: ["<start>", *re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "<end>"]
    one, two, three = (Counter(tuple(t[i : i + n]) for t in map(tokens, learned) for i in range(len(t) - n + 1)) for n in (1, 2, 3))
    total, distinct = sum(one.values()) - len(learned), len(one) - bool(learned)
    a, b = language_model.PRIOR
    scores = []
    for t in map(tokens, texts):
        score = 0.0
        for i in range(1, len(t)):
            p = (one[t[i],] + 0.5) / (total + 0.5 * (distinct + 1))
            p = (two[t[i - 1], t[i]] + a * p) / (one[t[i - 1],] + a)
            if i > 1:
                p = (three[t[i - 2], t[i - 1], t[i]] + b * p) / (two[t[i - 2], t[i - 1]] + b)
            score += math.log10(p)
        scores.append(score)
    return scores


@pytest.mark.parametrize("common", [3000, 3])
def test_scores_are_those_of_plain_counts(spark, monkeypatch, common):
    """Texts in many parts and shards, also with pairs that are spread over all shards."""
    for name, value in {"PART_BYTES": 9000, "SHARD_BYTES": 9000, "COMMON": common, "SAMPLE": 0.999}.items():
        monkeypatch.setattr(language_model, name, value)
    made = random.Random(2)
    vocabulary = ["".join(made.choices("abcdef", k=4)) for _ in range(60)]
    texts = [" ".join(made.choices(vocabulary, range(60, 0, -1), k=made.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " \n", "one", "One", "word " * 4000, texts[0], texts[0], "of the " * 500]
    docs = spark.createDataFrame([(i // 2, t, i % 3 > 0) for i, t in enumerate(texts)], "doc_id long, text string, score boolean")
    rows = language_model.score_texts(docs, docs.score).collect()
    want = plain_scores(texts, [t for i, t in enumerate(texts) if i % 3])
    # Rows that repeat an id are told apart by their scores alone.
    assert sorted(r.doc_id for r in rows) == sorted(i // 2 for i in range(len(texts)))
    assert sorted(r.score for r in rows) == pytest.approx(sorted(want), rel=0.02)


def test_no_texts_to_score_or_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert language_model.score_texts(docs.limit(0), docs.limit(0)).count() == 0
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.limit(0)).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[2].n_tokens) == (3, 0, 0, 1)
    assert got[1].score == pytest.approx(3 * got[2].score)
