"""The text operators on small made-up texts, against brute force, round trips and held-out accuracy.

All texts are invented for the tests; rude words stand for toxic documents.
"""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import (decontamination, encoding, language_id, language_model, ngram_trie, near_duplicates, packing, quality, token_files, token_scan,
                          toxicity, url_filters)

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (6, "a  b \n c "), (7, "é ü 漢字 𝄞"), (8, "word " * 30_000)]
SCHEMA = "doc_id long, text string"


def words_of(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    made = random.Random(seed)
    return ["".join(made.choices(letters, k=made.randint(2, 6))) for _ in range(n)]


@pytest.fixture(autouse=True)
def library_on_workers(spark):
    """Python workers import the library from this repository."""
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).parents[2])


@pytest.fixture(scope="module")
def tokenizer(spark):
    return encoding.share_tokenizer(spark)


def whole(spark, text: str | None) -> list[int]:
    made = encoding.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return made.encode(text or "", add_special_tokens=False).ids + [0]


def with_clashes(docs):
    """Columns whose names the operators use themselves."""
    return docs.withColumns({"id": F.lit("x"), "kept": F.lit(3), "score": F.lit("y"), "ids": F.lit(0), "n_words": F.lit(None).cast("int")})


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    docs = with_clashes(spark.createDataFrame(ODD, SCHEMA))
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer)
    rows = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    at = 0
    for row, (doc_id, text) in zip(rows, ODD, strict=True):
        assert (row.doc_id, row.start, row.ids) == (doc_id, at, whole(spark, text))
        at += row.n_tokens
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_keeps_every_id_once(spark, tokenizer):
    texts = ODD + [(i, " ".join(words_of(i, 40 * (i % 7)))) for i in range(20, 80)]
    pieces = packing.pack(with_clashes(spark.createDataFrame(texts, SCHEMA)), tokenizer, length=256, most_open=3).collect()
    for doc_id, text in texts:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [i for p in own for i in p.ids] == whole(spark, text)
    sizes = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes[p.sequence_id]
        sizes[p.sequence_id] += p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes.values())


def test_near_duplicates_match_brute_force(spark):
    made = random.Random(5)
    base = [words_of(s, 60) for s in range(12)]
    texts = list(ODD)
    for i in range(150):
        text = list(made.choice(base))
        for _ in range(made.randint(0, 4)):
            text[made.randrange(len(text))] = made.choice("xyz")
        texts.append((100 + i, " ".join(text).upper() if i % 5 == 0 else " ".join(text)))
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(with_clashes(spark.createDataFrame(texts, SCHEMA))).collect()}
    sets = {}
    for doc_id, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root, before = {i: i for i in sets}, None
    while root != before:
        before = dict(root)
        for a, b in links:
            root[a] = min(root[a], root[b])
    assert got == root
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quality_measures_and_verdicts(spark):
    natural = [(i, "en", " ".join(words_of(i, 80) + ["the", "of"] * 20) + ".") for i in range(30)]
    junk = [(50, "en", " ".join(f"{w}###" for w in words_of(50, 100))), (51, "en", "same three words " * 40), (52, None, None), (53, "en", "short text")]
    docs = spark.createDataFrame(natural + junk, "doc_id long, lang string, text string").withColumn("kept", F.lit(3))
    got = {r.doc_id: r for r in quality.quality_verdicts(docs, quality.learn_references(docs)).collect()}
    assert [i for i in got if got[i].kept] == [i for i, _, _ in natural]
    assert got[50].n_symbols == 300 and got[51].n_repeat_words == 120 and (got[52].n_words, got[52].word_chars) == (0, 0)
    empty = docs.limit(0)
    assert quality.quality_verdicts(empty, quality.learn_references(empty)).count() == 0


def test_one_common_word_does_not_stand_for_all_others(spark):
    stops = "the of and to in is that it for was".split()
    texts = [" ".join(f"{w} {random.Random(w).choice(stops)}" if k % 2 else w for k, w in enumerate(words_of(i, 300, "klmnprstuvz"))) for i in range(31)]
    texts[30] = re.sub(rf"\b({'|'.join(stops)})\b", "the", texts[30])
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    got = {r.doc_id: r for r in quality.quality_verdicts(docs, quality.learn_references(docs)).collect()}
    assert not got[30].base_failed and [i for i in sorted(got) if not got[i].kept] == [30]


def test_languages_are_told_apart(spark):
    docs = [(i, "ab" if i % 2 else "xy", " ".join(words_of(i, 60, "abcdefg" if i % 2 else "uvwxyzg"))) for i in range(40)]
    table = spark.createDataFrame([*docs, (90, None, None), (91, None, "12 ?!")], "doc_id long, lang string, text string")
    prototypes = language_id.learn_prototypes(table.where("doc_id < 20"))
    got = {r.doc_id: r for r in language_id.identify_languages(with_clashes(table), prototypes).collect()}
    assert all(got[i].lang_pred == lang and 0 < got[i].score <= 1 for i, lang, _ in docs)
    assert {(got[i].lang_pred, got[i].score) for i in (90, 91)} == {("und", 0.0)}
    assert {r.lang_pred for r in language_id.identify_languages(table, {}).collect()} == {"und"}


def test_toxic_texts_score_higher(spark):
    docs = [(i, " ".join(words_of(i, 60) + (["You", "idiot!"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.where("doc_id < 300"))
    got = toxicity.score_toxicity(with_clashes(table.where("doc_id >= 300")), model).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in got) >= 98 and len(model.features) < 2000
    assert toxicity.score_toxicity(spark.createDataFrame(ODD, SCHEMA), toxicity.learn_toxicity(table.limit(0))).where("score = 0.5").count() == len(ODD)


def test_benchmark_items_are_found_with_other_values(spark):
    item = "A train leaves Boston at 60 km per hour and reaches the town of Salem after 3 hours of travel without a stop"
    docs = [(1, "so it goes. " + item + " and more"), (2, item.replace("60", "75").replace("3 hours", "4 hours").replace("Salem", "Dover")),
            (3, " ".join(words_of(1, 200))), (4, None), (5, "A train leaves Boston at noon")]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = decontamination.find_benchmark_items(with_clashes(spark.createDataFrame(docs, SCHEMA)), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 7), (2, 7)]
    assert decontamination.without_benchmark_items(spark.createDataFrame(docs, SCHEMA), bench.limit(0)).count() == 5


def test_benchmark_items_are_found_with_names_first_and_in_part(spark):
    item = ("Anna has 12 red apples in a basket. Anna gives 5 of the apples to her brother. How many apples are left in the basket?")
    long = " ".join(words_of(8, 80))
    docs = [(1, item.replace("Anna", "Ben")), (2, item.replace("brother", "teacher")), (3, " ".join(long.split()[:60])), (4, "Ben has a basket. How many apples are left?")]
    bench = spark.createDataFrame([(7, item), (8, long)], "item_id long, text string")
    got = decontamination.find_benchmark_items(spark.createDataFrame(docs, SCHEMA), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 7), (2, 7), (3, 8)]


def test_short_items_and_slots_with_several_values(spark):
    shop = "At the shop Tom buys 3 pens of the blue kind and then he also takes 3 books from the shelf near the door before he walks home"
    items = [(1, shop), (2, "3 + 4 = 7"), (3, "blue whale"), (4, "7"), (5, "1 2 3 4 5 6 7 8"), (6, None), (7, "")]
    docs = [(1, shop.replace("3 pens", "4 pens").replace("3 books", "6 books")), (2, "so 3 + 4 = 7 it is"), (3, "a Blue\nwhale"), (4, "a whale, blue"),
            (5, "0 1 2 3 4 5 6 7 8 9"), (5, "0 1 2 3 4 5 6 7 8 9"), (6, None), (7, "blue whale " * 50_000)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark_items(spark.createDataFrame(docs, SCHEMA), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (2, 2), (3, 3), (5, 5), (7, 3)]
    assert [(r.first_word, r.last_word) for r in got if r.doc_id == 2] == [(1, 5)]


def test_elias_fano_finds_what_it_holds():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 5000))
    made = ngram_trie.EliasFano.of(values)
    assert (made[np.arange(len(values))] == values.astype(np.uint64)).all()
    asked = np.concatenate([values[::7], values[::7] + 1]).astype(np.uint64)
    found = made.find(asked, np.zeros(len(asked), np.int64), np.full(len(asked), len(values)))
    assert (found == np.where(np.isin(asked, values), np.searchsorted(values, asked), -1)).all()


def test_language_model_base_scores_and_gain(spark):
    line = " ".join(words_of(3, 30))
    docs = [*ODD[:7], *((i, f"{line} {' '.join(words_of(i, 10))}") for i in range(100, 160))]
    table = spark.createDataFrame(docs, SCHEMA)
    got = {r.doc_id: r for r in language_model.score_texts(with_clashes(table), table.where("doc_id < 150")).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in docs}
    counts = Counter(w for i, ws in tokens.items() if i < 150 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known) == (len(ws), sum(counts[w] > 0 for w in ws)) and math.isclose(got[i].base_score, base)
    assert all(got[i].score > got[i].base_score + 20 for i in range(150, 160))


def test_language_model_knows_rare_ngrams_of_a_large_corpus(spark):
    """Word pairs that occur twice count among more than a million other words, in any number of parts."""
    rare = "quince marble lantern orbit velvet"
    docs = [(1, rare), (2, rare), (3, rare), (4, " ".join(rare.split()[::-1])), *((i, " ".join(words_of(i, 40_000))) for i in range(10, 50))]
    table = spark.createDataFrame(docs, SCHEMA)
    learns = F.col("doc_id").isin(1, 2) | (F.col("doc_id") >= 10)
    got = {r.doc_id: r for r in language_model.score_texts(table, learns).collect()}
    assert len(got) == len(docs) and got[3].base_score == pytest.approx(got[4].base_score)
    assert got[3].score > got[4].score + 10
    apart = {r.doc_id: r for r in language_model.score_texts(table, table.where(learns)).collect()}
    assert all(apart[i].score == pytest.approx(got[i].score) for i in got)


def test_separator_scan_at_any_block_size(spark, tmp_path):
    sizes = [1, 5, 1, 900, 2, 40]
    ids = np.concatenate([np.append(np.arange(1, n), 9999) for n in sizes] + [np.array([4, 4])]).astype("<u4")
    (tmp_path / "flat.bin").write_bytes(ids.tobytes())
    (tmp_path / "empty.bin").write_bytes(b"")
    for block in (4, 64, 1 << 20):
        got = sorted(token_scan.document_token_counts(spark, str(tmp_path), 9999, block_bytes=block).collect(), key=lambda r: r.document)
        assert [r.n_tokens for r in got] == [*sizes, 2] and [r.start for r in got] == np.cumsum([0, *sizes]).tolist()


def test_url_lists_count_as_of_the_fetch(spark):
    at = lambda month: datetime(2024, month, 1)
    log = spark.createDataFrame([("ads", "bad.org", "add", at(2)), ("ads", "bad.org", "add", at(3)), ("ads", "bad.org", "remove", at(5)), ("spam", "ok.org/x", "add", at(1)),
                                 ("spam", None, "add", at(1))], "list string, rule string, action string, at timestamp")
    pages = [(1, "http://a.BAD.org/p", at(1)), (2, "http://a.bad.org/p", at(2)), (3, "http://bad.org", at(5)), (4, "https://ok.org/x/y?q=1", at(6)), (5, "https://ok.org/xy", at(6)),
             (6, None, at(3)), (7, "nonsense", at(3)), (8, "http://bad.org", None)]
    captures = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp").withColumn("rule", F.lit(1))
    got = {r.page_id: r.lists for r in url_filters.match_captures(captures, url_filters.validity_intervals(log)).collect()}
    assert got == {1: [], 2: ["ads"], 3: [], 4: ["spam"], 5: [], 6: [], 7: [], 8: []}


def test_url_lists_with_one_very_common_domain(spark):
    log = spark.createDataFrame([("ads", "x7.com", "add", datetime(2024, 1, 1)), ("deep", ".".join("a" * 150) + ".org", "add", datetime(2024, 1, 1))],
                                "list string, rule string, action string, at timestamp")
    pages = [(i, f"http://x{i % 100}.com/p", datetime(2024, 2, 1)) for i in range(3000)] + [(7, "http://x7.com/p", datetime(2024, 2, 1))]
    pages.append((9000, "http://b." + ".".join("a" * 150) + ".org/" + "p/" * 500, datetime(2024, 2, 1)))
    captures = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp")
    intervals = url_filters.validity_intervals(log)
    got = {r.page_id: r.lists for r in url_filters.match_captures(captures, intervals).collect()}
    assert got == {**{i: ["ads"] if i % 100 == 7 else [] for i in range(3000)}, 9000: ["deep"]}
    assert url_filters.match_captures(captures, intervals.limit(0)).where("NOT blocked").count() == 3001
    assert url_filters.match_captures(captures.limit(0), intervals).count() == 0


def test_ids_are_those_of_the_library(tokenizer):
    made, library = random.Random(3), encoding.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts = [" ", " ", "  ", "\n", "a", "Bé", "漢", "😀", "'s", "12", "!", "<|endoftext|>", "<|endof", "\t"]
    texts = ["".join(made.choices(parts, k=made.randint(0, 20))) for _ in range(3000)] + [None, ""]
    got = [np.frombuffer(e, "<u4").tolist() for e in encoding.encoder_of(tokenizer).encode(texts)]
    assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_of_part_of_an_arrow_column(tokenizer):
    library = encoding.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    spaces = ["\n", "\r", "\x1c", "\x85", "\xa0", "\u1680", "\u2003", "\u3000", " "]
    texts = ["left out", None, "", " ", "ends in a blank ", "next", " Été, <|endoftext|> été", *(f"a {s}b{s} c {s}" for s in spaces)]
    encoder = encoding.TextEncoder(tokenizer.value)
    for kind in (pa.string(), pa.large_string()):
        got = [np.frombuffer(e, "<u4").tolist() for e in encoder.encode(pa.array(texts, kind).slice(1))]
        assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts[1:]]


def test_packing_digests_are_those_of_the_ids(spark, tokenizer):
    docs = spark.createDataFrame([(i % 7, "some words " * (i * 13 % 900)) for i in range(40)] + [(None, None)], "doc_id long, text string").coalesce(2)
    digests = packing.pack(docs, tokenizer, digest=True)
    want = token_files.with_crc32(packing.pack(docs, tokenizer)).select(digests.columns)
    assert sorted(map(str, digests.collect())) == sorted(map(str, want.collect()))
    assert packing.pack(docs.limit(0), tokenizer, digest=True).count() == 0


def test_odd_texts_and_their_languages(spark):
    learned = spark.createDataFrame([("the cat and the dog sat on a mat", "en"), ("die Katze und der Hund", "de"), (None, "xx")], "text string, lang string")
    prototypes = language_id.learn_prototypes(learned)
    texts = ["A.", "a", "...z", "😀😀", "12 !", "", None, "𐐀", "the dog " * 100_000, "the dog"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(docs, prototypes).collect()}
    assert [found[i][0] == "und" for i in range(8)] == [False, False, False, True, True, True, True, False]
    assert found[8][0] == found[9][0] == "en"
    assert language_id.identify_languages(docs.limit(0), prototypes).count() == 0


def test_vectors_of_many_different_letters_need_little_memory():
    made = random.Random(4)
    texts = ["".join(chr(made.randint(0x4E00, 0x9FFF)) for _ in range(600)) for _ in range(500)]
    tracemalloc.start()
    vectors = language_id.text_vectors(texts)
    assert tracemalloc.get_traced_memory()[1] < 500 << 20
    tracemalloc.stop()
    for i in (0, 499):
        assert np.array_equal(vectors[i], language_id.text_vectors([texts[i]])[0])


def test_samples_of_any_number_of_labels():
    for rows in (10, 20_000, 20_001, 10**11, 10**15):
        assert (toxicity.highest_drawn(20_000, rows) + 1) / 2**63 * rows == pytest.approx(min(rows, 20_000), rel=1e-3)
