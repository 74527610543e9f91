"""Personal data in whole texts: identifiers of a known form, and others that occur in the same contexts.

E-mail and IP addresses, payment cards and phone numbers are found by their form.
They seed a bootstrap. The two words before and the two after an identifier are
lexical patterns. A pattern around many different known identifiers, and seldom
around plain words, is trusted; what trusted patterns surround becomes known in
turn, such as a phone number without its country code, and supports further
patterns. Patterns and identifiers form a graph whose scores Spark updates round by
round. Only different pairs of both enter it, so copied texts count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bitmaps import bitmap, held_in
from tillroll.llm.words import Words, constants, mix, slices, split_words, text_buffers
from tillroll.sources.tables import scratch_path

KINDS = ("email", "ip", "card", "phone")
LEAST_VALUES = 3
LEAST_CONFIDENCE = 0.6
ROUNDS = 3
LEAST_DIGITS = 5
BITS = 1 << 26

_LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = bytes(b for b in range(256) if not 48 <= b <= 57)
_TWICE = bytes.maketrans(b"0123456789", b"0246813579")  # the digit sum of twice each digit


def find_personal_data(docs: DataFrame, least_values: int = LEAST_VALUES, least_confidence: float = LEAST_CONFIDENCE, rounds: int = ROUNDS,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data of every document: doc_id, `base` (found by form) and `learned` (found by context).

    Both are lists of kind, start and end, counted in characters, end exclusive, by kind
    (email, ip, card, phone), then start. Only words with an @ or at least 5 digits can be
    learned; neighbouring words without letters count as one. They never overlap `base`,
    and have the kind whose contexts they share. A pattern needs `least_values` different
    known identifiers of a kind, and they must make up `least_confidence` of them and of
    the plain words and other kinds that it surrounds. Null and empty texts have no
    personal data. Each row stands for itself, repeated and null ids included; other
    columns are ignored; no rows give none.
    """
    spark, docs = docs.sparkSession, docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    path = scratch_path(spark, "identifiers")
    marked = _marked(docs).withColumn("row", F.monotonically_increasing_id())
    marked.write.parquet(path)
    marked = spark.read.schema(marked.schema).parquet(path)

    marks = marked.select("row", F.inline("marks"))
    edges = (marks.select("kind", "value", F.inline(F.array(*[F.struct(F.lit(c).alias("side"), F.col(c).alias("words")) for c in ("before", "after")])))
             .where("words IS NOT NULL").groupBy("side", "words", "value", "kind").agg(F.count("*").alias("n")))
    path = scratch_path(spark, "contexts")
    _graph(docs, edges, least_values).write.parquet(path)
    known = _learn(spark.read.parquet(path), least_values, least_confidence, rounds)

    learned = (marks.where("kind IS NULL").select("row", "value", "start", "end").join(known, "value")
               .groupBy("row").agg(F.collect_list(F.struct("number", "start", "end")).alias("learned")))
    named = lambda spans: F.transform(F.array_sort(spans), lambda s: F.struct(F.element_at(F.array(*map(F.lit, KINDS)), s.number + 1).alias("kind"), s.start, s.end))
    base = F.transform(F.filter("marks", lambda m: m.kind.isNotNull()), lambda m: F.struct(m.kind.alias("number"), m.start, m.end))
    none = F.array().cast("array<struct<number: int, start: bigint, end: bigint>>")
    return marked.join(learned, "row", "left").select("doc_id", named(base).alias("base"), named(F.coalesce("learned", none)).alias("learned"))


def summarize_personal_data(found: DataFrame) -> DataFrame:
    """Per document: how many identifiers of each kind its form gave, their checksum, and all spans as kind:start:end."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    number = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s.kind)
    every = F.transform(F.array_sort(F.transform(F.concat("base", "learned"), lambda s: F.struct(number(s), s.start, s.end, s.kind))), lambda s: F.struct(s.kind, s.start, s.end))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed(every).alias("spans"))


# ---------------------------------------------------------------- patterns and identifiers


def _graph(docs: DataFrame, edges: DataFrame, least_values: int) -> DataFrame:
    """The edges of patterns around enough different values, with `others`: how often a pattern surrounds anything else."""
    patterns = edges.groupBy("side", "words").agg(F.count("*").alias("values"), F.sum("n").alias("around"), F.sum(F.when(F.col("kind").isNotNull(), F.col("n")).otherwise(0)).alias("seeded"))
    patterns = patterns.where(F.col("values") >= least_values)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(patterns, F.col("words"), BITS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs, valid = _word_pairs(split_words(batch.column("text")))
            words, n = np.unique(pairs[valid & held_in(shared.value, pairs)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["words", "n"])

    everywhere = docs.select("text").mapInArrow(count, "words long, n long").groupBy("words").agg(F.sum("n").alias("everywhere"))
    # Known identifiers count as others too, for all kinds but their own.
    others = F.greatest(F.lit(0), F.col("everywhere") - F.col("around")) + F.col("seeded")
    return edges.join(patterns.join(everywhere, "words").select("side", "words", others.alias("others")), ["side", "words"])


def _learn(graph: DataFrame, least_values: int, least_confidence: float, rounds: int) -> DataFrame:
    """Identifiers that trusted patterns surround, with the number of their kind."""
    seeds = graph.where("kind IS NOT NULL").select("value", F.col("kind").alias("number"), F.lit(1.0).alias("score")).distinct()
    unknown, known = graph.where("kind IS NULL"), seeds
    for _ in range(rounds):
        support = graph.join(known, "value").where("kind IS NULL OR kind = number").groupBy("side", "words", "number").agg(
            F.sum(F.col("n") * F.col("score")).alias("fit"), F.sum(F.when(F.col("kind").isNotNull(), F.col("n")).otherwise(0)).alias("own"),
            F.count("*").alias("values"), F.first("others").alias("others"))
        # One more plain word than seen keeps patterns of few identifiers modest.
        trusted = (support.where(F.col("values") >= least_values)
                   .withColumn("confidence", F.col("fit") / (F.col("fit") + F.col("others") - F.col("own") + 1))
                   .where(F.col("confidence") >= least_confidence).select("side", "words", "number", "confidence"))
        scores = unknown.join(trusted, ["side", "words"]).groupBy("value", "number").agg((1 - F.exp(F.sum(F.log1p(-F.col("confidence"))))).alias("score"))
        best = scores.groupBy("value").agg(F.max(F.struct("score", (-F.col("number")).alias("first"))).alias("best"))
        found = best.select("value", (-F.col("best.first")).alias("number"), "best.score")
        known = seeds.unionByName(found)
    return found.select("value", "number")


def _word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word with the next, and whether both are of one text."""
    one, two = constants(2, 131)
    following, row = np.append(words.hashes[1:], np.uint64(0)), words.row_of()
    return mix(words.hashes * one + following * two), np.append(row[1:] == row[:-1], False)[: len(row)]


# ---------------------------------------------------------------- finding identifiers


def _marked(docs: DataFrame) -> DataFrame:
    """Each document's identifiers (`kind` is a number) and words that may be one (`kind` is null), with hashes of value and context."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _marks(batch.column("text"))], ["doc_id", "marks"])

    return docs.mapInArrow(mark, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                           "marks array<struct<kind: int, start: bigint, end: bigint, value: bigint, before: bigint, after: bigint>>")


def _before(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place."""
    return np.concatenate([[0], np.cumsum(flags)])


def _marks(texts: pa.Array) -> pa.ListArray:
    data, at = text_buffers(texts)
    digit = (data >= 48) & (data <= 57)
    digits, ats = _before(digit), _before(data == ord("@"))
    worth = np.flatnonzero((np.diff(digits[at]) >= 4) | (np.diff(ats[at]) > 0))
    known = np.array([(kind, at[i] + start, at[i] + end) for i in worth.tolist() for kind, start, end in _known_forms(data[at[i] : at[i + 1]].tobytes())], np.int64).reshape(-1, 3)
    words = split_words(texts)
    start, end = _possible(words, digit, digits, ats)
    by_start = known[np.argsort(known[:, 1])]
    reach = np.maximum.accumulate(np.append(-1, by_start[:, 2]))[np.searchsorted(by_start[:, 1], end)]
    free = reach <= start
    kind = np.append(known[:, 0], np.full(free.sum(), -1))
    start, end = np.append(known[:, 1], start[free]), np.append(known[:, 2], end[free])
    row = np.searchsorted(at, start, side="right") - 1
    order = np.lexsort((start, kind, row))
    kind, start, end, row = kind[order], start[order], end[order], row[order]

    pairs, valid = _word_pairs(words)
    first, last = np.searchsorted(words.starts, start, side="right") - 1, np.searchsorted(words.starts, end) - 1
    in_front, behind = first - 2 >= words.rows[row], last + 2 < words.rows[row + 1]
    characters = _before((data & 0xC0) != 0x80)
    fields = [pa.array(kind.astype(np.int32), mask=kind < 0), pa.array(characters[start] - characters[at[row]]), pa.array(characters[end] - characters[at[row]]),
              pa.array(words.span_hashes(start, end).view(np.int64)),
              pa.array(pairs[np.where(in_front, first - 2, 0)].view(np.int64) if len(row) else start, mask=~in_front),
              pa.array(pairs[np.where(behind, last + 1, 0)].view(np.int64) if len(row) else start, mask=~behind)]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["kind", "start", "end", "value", "before", "after"]))


def _possible(words: Words, digit: np.ndarray, digits: np.ndarray, ats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with an @ or enough digits, without the marks around them; neighbouring words without letters are one."""
    if not len(words.starts):
        return words.starts, words.ends
    lower = words.data | 0x20
    letter = (words.data >= 128) | ((lower >= 97) & (lower <= 122))
    letters, row = _before(letter), words.row_of()
    number = (letters[words.ends] == letters[words.starts]) & (digits[words.ends] > digits[words.starts])
    begins = np.append(True, ~(number[1:] & number[:-1] & (row[1:] == row[:-1])))
    start, end = words.starts[begins], words.ends[np.append(begins[1:], True)]
    fits = (digits[end] - digits[start] >= LEAST_DIGITS) | ((ats[end] > ats[start]) & (letters[end] > letters[start]))
    start, end, solid = start[fits], end[fits], np.flatnonzero(letter | digit)
    return solid[np.searchsorted(solid, start)], solid[np.searchsorted(solid, end) - 1] + 1


def _known_forms(text: bytes) -> Iterator[tuple[int, int, int]]:
    """Number of the kind, start and end in bytes of each identifier that its form gives away."""
    free = 0
    for m in _AT_DOMAIN.finditer(text):
        name = text[free : m.start()]
        size = len(name) - len(name.rstrip(_LOCAL_PART))
        if size:
            yield 0, m.start() - size, m.end()
        free = m.end() if size else m.start() + 1
    for m in _IP.finditer(text):
        parts = [p.lstrip(b"0") for p in m[0].split(b".")]
        if all(len(p) < 3 or (len(p) == 3 and p <= b"255") for p in parts):
            yield 1, *m.span()
    for m in _CARD.finditer(text):
        number = m[0].translate(None, _NO_DIGITS)
        if 13 <= len(number) <= 19 and (sum(number[-1::-2]) + sum(number[-2::-2].translate(_TWICE)) - 48 * len(number)) % 10 == 0:
            yield 2, *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(m[0].translate(None, _NO_DIGITS)) <= 15:
            yield 3, *m.span()
