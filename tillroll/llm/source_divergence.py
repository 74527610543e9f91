"""How the sources of each language differ in their words: an audit before sources are mixed or dropped.

The words compared are those that occur in a minimum number of a language's
documents. Most different words of a large collection are rare, so they are never
counted one by one: byte prefixes of the words are counted first, and only words
whose prefix occurs in enough documents have a longer prefix counted, until whole
words are left. The living prefixes reach the tasks as a bitmap of fixed size. A
prefix that shares its bit with another is counted once more than it need be,
nothing else, so the result is exact at any size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.bitmaps import bitmap, held_in
from tillroll.llm.words import CASED, IN_TERM, Words, mix, slices, split_words, text_buffers
from tillroll.sources.tables import scratch_path

LEAST_DOCUMENTS = 30
PREFIX_BYTES = (6, 12)
BITS = 1 << 26
BLOCK = 256
SLICE = 2 << 20
HELD = 1 << 20
SCALE = 1_000_000_000


def frequent_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, prefix_bytes: tuple[int, ...] = PREFIX_BYTES, bits: int = BITS) -> DataFrame:
    """The terms in at least `least_documents` documents of a language, with their occurrences in each source.

    A term is a run of ASCII letters and characters beyond ASCII; A-Z count as a-z.
    Returns lang, term, documents and sources (a list of source and n). Null lang,
    source and text count as empty; other columns are ignored. Each row is a document,
    also if ids repeat. `bits`, a power of two from 32768 on, sets the size of the bitmap.
    """
    rows = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    known: tuple[int, Broadcast] | None = None
    for length in prefix_bytes:
        frequent = _prefixes(rows, length, known).groupBy("lang", "prefix").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
        place = F.col("prefix").bitwiseXOR(F.crc32(F.col("lang").cast("binary")))
        known = length, docs.sparkSession.sparkContext.broadcast(bitmap(frequent, place, bits))
    counts = _terms(rows, known).groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    # The list holds one entry for each source of the language.
    return (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("documents") >= least_documents))


def audit_sources(spark: SparkSession, docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = 50) -> DataFrame:
    """How far each source is from every other of its language, and which terms it overuses.

    A source's share of a term is 1 + floor(10^9 (n + 5) / (N + 5 V)): n occurrences
    of N, over the V frequent terms of its language. Rows of part `pair` compare the
    source with `item`, another source: value is the sum of the differences of all
    shares. Rows of part `term` name terms that occur in the source with a larger share
    than in its language: value is the difference, for the `most_terms` largest. Ranks
    start at 1 for each source and part; ties go by item. A language without frequent
    terms has pairs of value 0; no documents give no rows. As the result has a row for
    each pair of sources, the list of sources is taken to fit one machine.
    """
    path = scratch_path(spark, "frequent-terms")
    found = frequent_terms(docs, least_documents)
    found.write.parquet(path)
    terms = spark.read.schema(found.schema).parquet(path)

    uses = terms.select("lang", "term", F.inline("sources"))
    groups = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    sizes = uses.groupBy("lang", "source").agg(F.sum("n").alias("n_source"))
    vocabulary = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum(F.aggregate("sources", F.lit(0).cast("long"), lambda a, s: a + s.n)).alias("n_lang"))
    sized = (groups.join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left").fillna(0)
             .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    known = spark.createDataFrame(sized.collect(), sized.schema)

    in_lang = terms.select("lang", "term", F.aggregate("sources", F.lit(0).cast("long"), lambda a, s: a + s.n).alias("n_all"), F.inline("sources"))
    shares = in_lang.join(known, ["lang", "source"]).select(
        "lang", "source", "number", "term", _share("n", "n_source").alias("p"), _share("n_all", "n_lang").alias("q"))
    overused = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = overused.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    return _pairs(shares, known).withColumn("rank", F.row_number().over(order)).unionByName(top)


def _share(n: str, total: str) -> Column:
    return F.expr(f"1 + ({SCALE} * CAST({n} + 5 AS DECIMAL(28, 0))) DIV CAST({total} + 5 * v AS DECIMAL(28, 0))")


def _pairs(shares: DataFrame, known: DataFrame) -> DataFrame:
    """The sum of the differences of all shares for every two sources of a language."""
    rows = known.where("v > 0").select("lang", "number", (F.lit(1) + F.expr(f"({SCALE} * 5BD) DIV (n_source + 5 * v)")).alias("p")).orderBy("number").collect()
    absent: dict[str, list[int]] = {}
    for r in rows:
        absent.setdefault(r.lang, []).append(r.p)
    if not absent:
        sums = known.sparkSession.createDataFrame([], "lang string, number int, other int, value long")
    else:
        shared = known.sparkSession.sparkContext.broadcast({lang: np.array(p, np.int64) for lang, p in absent.items()})
        # A term's shares go to the tasks once for each block of sources, so that a task holds one block of the matrix.
        by_term = shares.groupBy("lang", "term").agg(F.collect_list("number").alias("numbers"), F.collect_list("p").alias("p"))
        blocks = by_term.join(known.groupBy("lang").agg(F.max("number").alias("last")), "lang").select(
            "lang", F.explode(F.sequence(F.lit(0), F.floor(F.col("last") / BLOCK).cast("int"))).alias("block"), "numbers", "p").sortWithinPartitions("lang", "block")
        sums = blocks.mapInArrow(lambda batches: _differences(batches, shared.value), "lang string, number int, other int, value long")
    one, two = known.select("lang", "source", "number"), known.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    every = one.join(two, "lang").where("number != other")
    return every.join(sums.groupBy("lang", "number", "other").agg(F.sum("value").alias("value")), ["lang", "number", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))


def _differences(batches: Iterator[pa.RecordBatch], absent: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Add up the differences of this task's terms, a block of sources against all, in order of language and block."""
    now, total = None, np.zeros((0, 0), np.int64)

    def rows() -> pa.RecordBatch:
        left, right = np.indices(total.shape)
        return pa.RecordBatch.from_arrays([
            pa.array([now[0]] * total.size, pa.string()), pa.array((left.ravel() + now[1] * BLOCK).astype(np.int32)),
            pa.array(right.ravel().astype(np.int32)), pa.array(total.ravel())], ["lang", "number", "other", "value"])

    for batch in batches:
        at, numbers, p = batch.column("numbers").offsets.to_numpy(), batch.column("numbers").values.to_numpy(), batch.column("p").values.to_numpy()
        for i, key in enumerate(zip(batch.column("lang").to_pylist(), batch.column("block").to_pylist(), strict=True)):
            if key != now:
                if now:
                    yield rows()
                now, base = key, absent[key[0]]
                total = np.zeros((len(base[key[1] * BLOCK : (key[1] + 1) * BLOCK]), len(base)), np.int64)
            share = base.copy()
            share[numbers[at[i] : at[i + 1]]] = p[at[i] : at[i + 1]]
            total += np.abs(share[key[1] * BLOCK : (key[1] + 1) * BLOCK, None] - share)
    if now:
        yield rows()


# ---------------------------------------------------------------- counting prefixes and terms


def _living(words: Words, row: np.ndarray, langs: pa.DictionaryArray, known: tuple[int, Broadcast] | None) -> np.ndarray:
    """The words whose shorter prefix occurs in enough documents of their language."""
    if known is None:
        return np.arange(len(row))
    checksums = np.array([zlib.crc32(x.encode()) for x in langs.dictionary.to_pylist()], np.uint64)
    return np.flatnonzero(held_in(known[1].value, _prefix_hashes(words, known[0]) ^ checksums[langs.indices.to_numpy()][row]))


def _prefix_hashes(words: Words, length: int) -> np.ndarray:
    return words.span_hashes(words.starts, np.minimum(words.starts + length, words.ends))


def _tally(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct key: where it is first, the rows that hold it, and how often it occurs; `row` ascends."""
    order = np.argsort(keys, kind="stable")
    keys, row = keys[order], row[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    in_row = new.copy()
    in_row[1:] |= row[1:] != row[:-1]
    at = np.flatnonzero(new)
    rows = np.diff(np.append(np.cumsum(in_row)[at], in_row.sum() + 1))
    return order[at], rows, np.diff(np.append(at, len(keys)))


def _text_hashes(texts: pa.Array) -> np.ndarray:
    _, at = text_buffers(texts)
    return split_words(texts, values=CASED).span_hashes(at[:-1], at[1:])


def _added_up(parts: Iterator[tuple[np.ndarray, pa.RecordBatch]], sums: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Add up the columns `sums` of rows with equal keys, as far as HELD rows at a time reach."""
    held: list[tuple[np.ndarray, pa.RecordBatch]] = []

    def merged() -> tuple[np.ndarray, pa.RecordBatch]:
        keys, table = np.concatenate([k for k, _ in held]), pa.Table.from_batches([b for _, b in held])
        order = np.argsort(keys, kind="stable")
        at = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        columns = [pa.array(np.add.reduceat(table[c].to_numpy()[order], at)) if c in sums else table[c].combine_chunks().take(pa.array(order[at])) for c in table.column_names]
        return keys[order[at]], pa.RecordBatch.from_arrays(columns, table.column_names)

    for keys, batch in parts:
        if not len(keys):
            continue
        held.append((keys, batch))
        if sum(len(k) for k, _ in held) > HELD:
            held = [merged()]
            if len(held[0][0]) > HELD // 2:
                yield held.pop()[1]
    if held:
        yield merged()[1]


def _prefixes(rows: DataFrame, length: int, known: tuple[int, Broadcast] | None) -> DataFrame:
    """Partial counts of the documents that hold each prefix of up to `length` bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        for batch in slices(batches, most=SLICE):
            words, langs = split_words(batch.column("text"), IN_TERM), batch.column("lang").dictionary_encode()
            row, lang = words.row_of(), langs.indices.to_numpy()
            alive = _living(words, row, langs, known)
            prefix, row = _prefix_hashes(words, length)[alive], row[alive]
            keys = prefix ^ mix(_text_hashes(langs.dictionary) + np.uint64(1))[lang][row]
            first, documents, _ = _tally(keys, row)
            yield keys[first], pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[row[first]])), pa.array(prefix[first].view(np.int64)), pa.array(documents)],
                                                          ["lang", "prefix", "documents"])

    return rows.select("lang", "text").mapInArrow(lambda batches: _added_up(count(batches), ("documents",)), "lang string, prefix long, documents long")


def _terms(rows: DataFrame, known: tuple[int, Broadcast] | None) -> DataFrame:
    """Partial counts of whole terms by language and source."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        for batch in slices(batches, most=SLICE):
            words, langs, sources = split_words(batch.column("text"), IN_TERM), batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
            row, lang, source = words.row_of(), langs.indices.to_numpy(), sources.indices.to_numpy()
            alive = _living(words, row, langs, known)
            row = row[alive]
            group = mix(mix(_text_hashes(langs.dictionary)[lang] + np.uint64(1)) + _text_hashes(sources.dictionary)[source])
            keys = words.hashes[alive] ^ group[row]
            first, documents, n = _tally(keys, row)
            of = row[first]
            yield keys[first], pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang[of])), sources.dictionary.take(pa.array(source[of])), words.lower_case(alive[first]), pa.array(documents), pa.array(n)],
                ["lang", "source", "term", "documents", "n"])

    return rows.mapInArrow(lambda batches: _added_up(count(batches), ("documents", "n")), "lang string, source string, term string, documents long, n long")
