"""Scores texts by an n-gram language model learned from a corpus of any size.

Every word and every run of two or three words counts, from one occurrence on,
whatever the size of the corpus. Texts are dealt into parts of bounded size. A part
sends each different run of three words once, with its count, to the shard that the
first two words belong to. The shard builds a trie of all that it was sent, with the
words that follow each two, and answers each part from it. How often two words occur
together is the sum over what follows them. So both the parts and the shards grow in
number with the corpus, not in size.

A pair that is very common, such as "of the", may be followed by more different words
than one shard can hold. What follows it is spread over all shards, and its own shard
only keeps its total. A sample tells which pairs those are; it has no influence on any
count or score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bitmaps import bitmap, held_in
from tillroll.llm.ngram_trie import NgramTrie
from tillroll.llm.words import Words, constants, mix, slices, split_words
from tillroll.sources.tables import scratch_path

PART_BYTES = 8 << 20
SHARD_BYTES = 32 << 20
#: How many occurrences the shorter context's estimate counts for, after one word and after two.
PRIOR = (1000.0, 3.0)
#: A pair is spread over all shards if it occurs so often in this share of the texts.
COMMON, SAMPLE = 3000, 0.01
COMMON_BITS = 1 << 22
#: Bits of a key within its shard: those of the two words before, and those of the word after them.
CONTEXT_BITS, WORD_BITS = 32, 20
START, END, STOP, ANY = constants(4, 91)
_PLACES = constants(3, 53)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and one end, and the text that each belongs to."""
    words: Words = split_words(texts)
    return np.insert(words.hashes, words.rows[1:], END), np.repeat(np.arange(len(texts)), words.counts() + 1)


def _part_tokens(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    tokens, rows, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for batch in slices(part.to_batches()):
        found, row = _tokens(batch.column("text"))
        tokens.append(found)
        rows.append(row + before)
        before += batch.num_rows
    return np.concatenate(tokens), np.concatenate(rows)


def _contexts(tokens: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, a hash of it with the one before it, and the token that follows."""
    first = np.flatnonzero(np.diff(row, prepend=-1))
    before, after = np.roll(tokens, 1), np.roll(tokens, -1)
    before[first], after[first - 1] = START, STOP
    return mix(before * _PLACES[0] + tokens * _PLACES[1]), after


def _trigrams(tokens: np.ndarray, row: np.ndarray, common: bytes, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of each token's context with the word after it, and the tokens whose context is common.

    Keys of the totals of common contexts follow those of all tokens. The highest
    bits of a key are its shard.
    """
    context, after = _contexts(tokens, row)
    spread = np.flatnonzero(held_in(common, context))
    place = np.concatenate([context, context[spread]])
    place[spread] = mix(context[spread] + after[spread] * _PLACES[2])
    word = np.concatenate([after, np.full(len(spread), ANY)]) & np.uint64((1 << WORD_BITS) - 1)
    used = min(64 - WORD_BITS, shard_bits + CONTEXT_BITS)
    return place >> np.uint64(64 - used) << np.uint64(WORD_BITS) | word, spread


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 as the lowest bit of each, then the next bit of each, up to the highest that any needs."""
    used = int(values.max()).bit_length() if len(values) else 0
    size = (used + 7) // 8
    low = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size])
    return bytes([used]) + np.packbits(np.unpackbits(low, axis=1, bitorder="little").T[:used], axis=1).tobytes()


def _unpack(data: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    if n and data[0]:
        bits = np.unpackbits(np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1), axis=1, count=n)
        low = np.packbits(bits.T, axis=1, bitorder="little")
        out[:, : low.shape[1]] = low
    return out.reshape(-1).view("<u8")


def _key_bits(shard_bits: int) -> dict[str, int]:
    """How many bits the keys of words and of three words have after those of the shard."""
    return {"words": 64 - shard_bits, "ngrams": min(64, shard_bits + CONTEXT_BITS + WORD_BITS) - shard_bits}


def _common_contexts(texts: DataFrame) -> bytes:
    """A bitmap of the pairs of words that are too common for one shard."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            context, n = np.unique(_contexts(*_tokens(batch.column("text")))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(context.view(np.int64)), pa.array(n)], ["context", "n"])

    some = texts.where(F.xxhash64("text", "id") < int((SAMPLE - 0.5) * 2**64)).select("text")
    common = some.mapInArrow(find, "context long, n long").groupBy("context").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON)
    return bitmap(common, F.col("context"), COMMON_BITS)


def _count_part(common: bytes, shard_bits: int):
    """The different words and runs of three words of a part with their counts in the texts to learn from, a row for each shard that gets any."""
    def count(key: tuple, part: pa.Table) -> pa.Table:
        tokens, row = _part_tokens(part)
        learns = part.column("learns").to_numpy()[row]
        ngrams, spread = _trigrams(tokens, row, common, shard_bits)
        sent, columns = {}, {}
        for name, keys, known in (("words", tokens, learns), ("ngrams", ngrams, np.concatenate([learns, learns[spread]]))):
            (different, _), (learned, n) = (np.unique(x, return_counts=True) for x in (keys, keys[known]))
            counts = np.zeros(len(different), np.int64)
            counts[np.searchsorted(different, learned)] = n
            bits = _key_bits(shard_bits)[name]
            shard = (different >> np.uint64(bits)).astype(np.int64) if shard_bits else np.zeros(len(different), np.int64)
            start = np.flatnonzero(np.diff(shard, prepend=-1))
            columns[name] = different, counts, bits
            for i, j in zip(start.tolist(), np.append(start[1:], len(shard)).tolist(), strict=True):
                sent.setdefault(int(shard[i]), {})[name] = i, j
        out = {"shard": np.array(list(sent), np.int32), "part": np.full(len(sent), key[0].as_py(), np.int32)}
        for name, (different, counts, bits) in columns.items():
            spans = [(s, *spans.get(name, (0, 0))) for s, spans in sent.items()]
            out[f"n_{name}"] = np.array([j - i for _, i, j in spans], np.int32)
            # Ascending keys are sent as the steps between them, which have fewer bits.
            out[name] = pa.array([_pack(np.diff(different[i:j], prepend=np.uint64(s << bits if shard_bits else 0))) for s, i, j in spans], pa.binary())
            out[f"{name}_counts"] = pa.array([_pack(counts[i:j]) for _, i, j in spans], pa.binary())
        return pa.table(out)

    return count


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys that were learned, and the sum of each one's counts."""
    learned = counts > 0
    different, which = np.unique(keys[learned], return_inverse=True)
    return different, np.bincount(which, counts[learned], minlength=len(different)).astype(np.int64)


def _answer(shard_bits: int):
    """What a shard knows of the words and runs of each part, in the order of the part's own keys.

    Its first row also has its number of tokens and of different words.
    """
    def answer(shard: pa.Table) -> pa.Table:
        rows = shard.num_rows
        column = lambda name: zip(shard.column(name).to_pylist(), shard.column("n_" + name.split("_")[0]).to_numpy(), strict=True)
        asked = {name: [np.cumsum(_unpack(*x), dtype=np.uint64) for x in column(name)] for name in ("words", "ngrams")}
        words, counts = _sums(np.concatenate(asked["words"]), np.concatenate([_unpack(*x) for x in column("words_counts")]))
        keys, of_keys = _sums(np.concatenate(asked["ngrams"]), np.concatenate([_unpack(*x) for x in column("ngrams_counts")]))
        trie = NgramTrie.build(keys, of_keys, WORD_BITS, _key_bits(shard_bits)["ngrams"] - WORD_BITS)
        out = {"words": [], "contexts": [], "ngrams": []}
        for own, runs in zip(asked["words"], asked["ngrams"], strict=True):
            at = np.searchsorted(words, own)
            at[at == len(words)] = 0
            out["words"].append(_pack(np.where(words[at] == own, counts[at], 0) if len(words) else np.zeros(len(own), np.int64)))
            for name, found in zip(("contexts", "ngrams"), trie.look_up(runs), strict=True):
                out[name].append(_pack(found))
        once = np.arange(rows) == 0
        return pa.table({"part": shard.column("part"), "shard": shard.column("shard"), "total": once * counts.sum(), "distinct": once * len(words),
                         "n_words": shard.column("n_words"), "n_ngrams": shard.column("n_ngrams"), **{k: pa.array(v, pa.binary()) for k, v in out.items()}})

    return answer


def _score_part(common: bytes, shard_bits: int, total: int, distinct: int):
    """The scores of a part's texts, from the answers of all shards."""
    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        tokens, row = _part_tokens(part)
        ngrams, spread = _trigrams(tokens, row, common, shard_bits)

        def told(name: str, size: str) -> np.ndarray:
            return np.concatenate([_unpack(*x) for x in zip(answers.column(name).to_pylist(), answers.column(size).to_numpy(), strict=True)]).astype(np.float64)

        words = told("words", "n_words")[np.unique(tokens, return_inverse=True)[1]]
        which = np.unique(ngrams, return_inverse=True)[1]
        pairs, triples = (told(name, "n_ngrams")[which] for name in ("contexts", "ngrams"))
        pairs[spread] = triples[len(tokens) :]
        first = np.flatnonzero(np.diff(row, prepend=-1))
        before = np.roll(words, 1)
        before[first] = words[np.append(first[1:], len(row)) - 1]  # as many texts start as end
        base = (words + 0.5) / (total + 0.5 * (distinct + 1))
        p = (pairs[: len(tokens)] + PRIOR[0] * base) / (before + PRIOR[0])
        later = np.flatnonzero(row[1:] == row[:-1]) + 1
        p[later] = (triples[later - 1] + PRIOR[1] * p[later]) / (pairs[later - 1] + PRIOR[1])
        by_text = lambda x: np.bincount(row, x, minlength=part.num_rows)
        return pa.table({
            "doc_id": part.column("id"), "n_tokens": by_text(np.ones(len(row))).astype(np.int64), "n_known": by_text(words > 0).astype(np.int64),
            "train_tokens": np.full(part.num_rows, total), "base_score": by_text(np.log10(base)), "score": by_text(np.log10(p)),
        }).filter(part.column("scored"))

    return score


def score_texts(docs: DataFrame, training: DataFrame | Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of `docs` by a model of the texts in `training`.

    `training` is a table, or a condition that tells which rows of `docs` to learn
    from; then every text is read and counted only once.

    Returns doc_id, n_tokens (words and one end), n_known (those that occur in
    training), train_tokens, base_score (log10 probability by smoothed word
    frequencies) and score (by the n-gram model). A null or empty text is its end
    alone. Rows that repeat an id get the scores of their own texts. Without
    training texts, all tokens are unknown and equally likely.

    The probability of a word after others is its share of what followed them in
    training, drawn towards its probability after one word less. Counts above about
    twenty are kept to within 4 %, except those of single words. The session needs a
    checkpoint folder, to which the shards' answers are written.
    """
    kind = docs.schema[id_col].dataType
    same = isinstance(training, Column)
    learns = F.coalesce(training, F.lit(False)) if same else F.lit(False)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learns.alias("learns"), F.lit(True).alias("scored"))
    if not same:
        own = F.col(id_col) if id_col in training.columns else F.lit(None)
        texts = texts.unionByName(training.select(own.cast(kind).alias("id"), F.col(text_col).alias("text"), F.lit(True).alias("learns"), F.lit(False).alias("scored")))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n, shard_bits = 1 + size // PART_BYTES, (size // SHARD_BYTES).bit_length()
    common = _common_contexts(texts)
    parts = texts.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int")).repartition(n, "part")
    sent = parts.groupBy("part").applyInArrow(
        _count_part(common, shard_bits), "shard int, part int, n_words int, words binary, words_counts binary, n_ngrams int, ngrams binary, ngrams_counts binary")
    answers = sent.groupBy("shard").applyInArrow(
        _answer(shard_bits), "part int, shard int, total long, distinct long, n_words int, n_ngrams int, words binary, contexts binary, ngrams binary")
    path = scratch_path(docs.sparkSession, "language-model")
    answers.write.parquet(path)
    answers = docs.sparkSession.read.schema(answers.schema).parquet(path)
    total, distinct = (x or 0 for x in answers.agg(F.sum("total"), F.sum("distinct")).first())
    return parts.groupBy("part").cogroup(answers.repartition(n, "part").groupBy("part")).applyInArrow(
        _score_part(common, shard_bits, total, distinct),
        f"doc_id {kind.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
