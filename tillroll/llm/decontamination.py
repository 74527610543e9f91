"""Find benchmark items in documents, also with their numbers, units and names changed.

Texts are brought to a template: a number, a unit after a number, and a name (a
capitalised word) each become a placeholder. A capitalised word that begins a
sentence may be a name or not, so its windows are read both ways. Windows of
template words are joined by hash with those of the benchmark. Windows that are
mostly placeholders say nothing and are left out. Along one alignment of an item
with a document, each slot value of the item must stand for one value of the
document throughout; else the windows that hold this value don't count.

An item without such a window, because it is short or made of numbers, is looked up
word for word as a whole.

Tasks hold a bitmap of the benchmark's hashes, of bounded size, and only send on
windows that it lets through, so the join is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bitmaps import bitmap, held_in
from tillroll.llm.words import constants, mix, slices, split_words, window_hashes

WINDOW = 5
LEAST_LITERAL = 3
#: So many words of an item in a row are a match, however long the item is.
LONG_RUN = 13
BITMAP_BITS = (22, 27)
UNITS = ("mm cm m km in ft yd mi mg g kg lb oz t ml cl l gal s sec min h hr hrs ms hz khz mhz ghz w kw kwh v a j kj cal kcal pa kpa bar "
         "seconds minutes hours days weeks months years metres meters kilometres kilometers miles feet inches grams kilograms pounds litres liters "
         "dollars euros cents percent degrees").split()

_TABLE = np.arange(256)
_MARK = np.isin(_TABLE, list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_DIGIT = (_TABLE >= 48) & (_TABLE <= 57)
_CAPITAL = (_TABLE >= 65) & (_TABLE <= 90)
_ENDS_SENTENCE = np.isin(_TABLE, list(b".!?:"))
_NUMBER, _UNIT, _NAME = constants(3, 31)


def _unit_hashes() -> np.ndarray:
    return np.unique(split_words(pa.array(UNITS)).hashes)


def template_windows(texts: pa.Array, k: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of `k` template words that have enough literal words, in each of their readings.

    Returns each one's text, its place (in words), its hash, and the hashes of the
    values in its slots, with 0 for a literal word, as one row of `k` columns.
    """
    words = split_words(texts)
    n = len(words.hashes)
    if n < k:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, k), np.uint64)
    data, starts, ends, row = words.data, words.starts.copy(), words.ends.copy(), words.row_of()
    for _ in range(4):  # marks around a word aren't part of it
        starts += (ends - starts > 1) & _MARK[data[starts]]
        ends -= (ends - starts > 1) & _MARK[data[ends - 1]]
    plain = words.span_hashes(starts, ends)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data] | np.isin(data, list(b".,:/-")))])
    number = _DIGIT[data[starts]] & (digits[ends] - digits[starts] == ends - starts)
    begins = np.ones(n, bool)
    begins[1:] = (row[1:] != row[:-1]) | _ENDS_SENTENCE[data[words.ends[:-1] - 1]]
    second = data[np.minimum(starts + 1, len(data) - 1)]
    capital = _CAPITAL[data[starts]] | ((data[starts] == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    unit = np.zeros(n, bool)
    unit[1:] = number[:-1] & (row[1:] == row[:-1]) & np.isin(plain[1:], _unit_hashes())
    size = n - k + 1
    within = row[:size] == row[k - 1 :]
    either = capital & begins & ~number & ~unit
    found = []
    for name, wanted in ((capital & ~begins & ~number & ~unit, within), (capital & ~number & ~unit, within & _any_of(either, k))):
        slot = number | unit | name
        template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, plain)))
        literal = np.concatenate([[0], np.cumsum(~slot)])
        at = np.flatnonzero(wanted & (literal[k:] - literal[:size] >= min(LEAST_LITERAL, k)))
        hashes = np.zeros(len(at), np.uint64)
        for i, c in enumerate(constants(k, 41)):
            hashes += template[at + i] * c
        values = np.where(slot, plain | np.uint64(1), np.uint64(0))[at[:, None] + np.arange(k)]
        found.append((row[at], at - words.rows[row[at]], mix(hashes), values))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _any_of(flags: np.ndarray, k: int) -> np.ndarray:
    """Whether each window of `k` has a flag."""
    upto = np.concatenate([[0], np.cumsum(flags)])
    return upto[k:] > upto[:-k]


def _window_rows(passes: bytes | None):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, place, hashes, values = template_windows(batch.column("text"))
            at = np.arange(len(row)) if passes is None else np.flatnonzero(held_in(passes, hashes))
            ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * WINDOW)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(row[at])), pa.array(place[at].astype(np.int32)), pa.array(hashes[at].view(np.int64)),
                pa.ListArray.from_arrays(ends, pa.array(values[at].reshape(-1).view(np.int64)))], ["id", "place", "window", "slots"])

    return find


def _bitmap_of(windows: DataFrame) -> bytes:
    """A bitmap of the windows' hashes, larger for more of them."""
    least, most = BITMAP_BITS
    return bitmap(windows, F.col("window"), 1 << min(most, max(least, (16 * windows.count()).bit_length())))


def _run_rows(sizes: list[int], passes: bytes | None):
    """All runs of words of the given sizes; without a bitmap, only those that are a whole text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            row, counts = words.row_of(), words.counts()
            for size in sizes if passes is not None else np.unique(counts[counts > 1]).tolist():
                hashes, first = window_hashes(words, size)
                at = np.flatnonzero(counts[row[first]] == size if passes is None else held_in(passes, hashes))
                of = row[first[at]]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(of)), pa.array((first[at] - words.rows[of]).astype(np.int32)), pa.array(np.full(len(at), size, np.int32)),
                    pa.array(hashes[at].view(np.int64))], ["id", "place", "size", "window"])

    return find


def _whole_items(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Where documents hold one of these items word for word; None if no item has two words."""
    schema = "id {}, place int, size int, window long"
    known = (items.mapInArrow(_run_rows([], None), schema.format(items.schema["id"].dataType.simpleString()))
             .select(F.col("id").alias("item_id"), "size", "window").distinct())
    sizes = [r[0] for r in known.select("size").distinct().collect()]
    if not sizes:
        return None
    found = texts.mapInArrow(_run_rows(sizes, _bitmap_of(known)), schema.format(texts.schema["id"].dataType.simpleString()))
    return (found.join(known, ["size", "window"]).groupBy(F.col("id").alias("doc_id"), "item_id")
            .agg(F.lit(1).alias("matched"), F.lit(1).alias("windows"), F.min("place").alias("first_word"), F.max(F.col("place") + F.col("size") - 1).alias("last_word")))


def _words_in(places: Column) -> Column:
    """The places of all words in the windows that begin at `places`, in order."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p, p + WINDOW - 1)))))


def _has_long_run(words: Column) -> Column:
    return F.exists(F.transform(words, lambda w, i: F.coalesce(F.get(words, i + LONG_RUN - 1) - w == LONG_RUN - 1, F.lit(False))), lambda x: x)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold at least `percent` of a benchmark item's words in matching windows, or a long run of them.

    Returns (doc_id, item_id, matched, windows, first_word, last_word): how many of
    the item's windows the document holds, how many it has, and where in the
    document, in words, they lie. An item without a window of at least three plain words
    is matched as a whole, word for word, and counts as one window. Null and empty
    texts, and items of a single word, match nothing. Repeated ids count as one
    document or item. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    schema = "id {}, place int, window long, slots array<long>"
    of_items = schema.format(items.schema["id"].dataType.simpleString())
    known = (items.mapInArrow(_window_rows(None), of_items).distinct().select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots")))
    found = texts.mapInArrow(_window_rows(_bitmap_of(known)), schema.format(texts.schema["id"].dataType.simpleString()))
    sizes = known.groupBy("item_id").agg(F.countDistinct("item_place").alias("windows"), F.size(_words_in(F.collect_set("item_place"))).alias("words"))
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    aligned = (found.join(known, "window")
               .groupBy("id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
               .agg(F.collect_set(F.struct("item_place", pairs.alias("pairs"))).alias("held"))
               .withColumn("pairs", F.array_sort(F.array_distinct(F.flatten("held.pairs"))))
               # Of one item value with several document values, all but the first follow another in this order.
               .withColumn("unclear", F.filter("pairs", lambda p, i: (i > 0) & (F.get("pairs", i - 1)["item_slots"] == p["item_slots"]))["item_slots"])
               .withColumn("places", F.filter("held", lambda w: ~F.arrays_overlap(w["pairs"]["item_slots"], "unclear"))["item_place"])
               .where(F.size("places") > 0))
    matched = (aligned.withColumn("long_run", _has_long_run(_words_in(F.col("places")))).groupBy("id", "item_id")
               .agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"), F.max("long_run").alias("long_run"),
                    F.min(F.col("shift") + F.array_min("places")).alias("first_word"), (F.max(F.col("shift") + F.array_max("places")) + WINDOW - 1).alias("last_word")))
    result = (matched.join(sizes, "item_id").where(F.col("long_run") | (100 * F.size(_words_in(F.col("places"))) >= percent * F.col("words")))
              .select(F.col("id").alias("doc_id"), "item_id", F.size("places").alias("matched"), "windows", "first_word", "last_word"))
    whole = _whole_items(texts, items.join(known.select(F.col("item_id").alias("id")).distinct(), "id", "left_anti"))
    return result if whole is None else result.unionByName(whole)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; those with a null id stay."""
    hit = find_benchmark_items(docs, benchmark, id_col=id_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(hit, id_col, "left_anti")
