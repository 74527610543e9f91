"""Runs of words that repeat with a fixed period, such as looped boilerplate or the output of a stuck generator.

A run is a stretch of consecutive words in which words one period apart are
equal, no shorter period does it, and no neighbouring word continues it. Every
run of a period holds, at that lag, two equal word windows of a guaranteed
length. So the windows of a text are indexed, each is paired with its next
occurrence, and such a seed is extended along its lag. A table of how far each
lag is covered keeps further seeds of the same run from being extended again.
Windows double in length for longer periods, and only those that recur go on,
so the work stays near proportional to the text, also where one word fills it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import CASED, Words, constants, mix, slices, split_words, text_buffers

LEAST_WORDS = 24
LEAST_REPEATS = 3


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All runs of every whole text, and the text with each run cut to its first period.

    Returns doc_id, n_words, runs (start, length and period in words, by start, then
    period) and collapsed (the words that stay, joined by one blank). A run has at
    least `least_words` words and `least_repeats` (3 or more) periods. Case counts.
    Null and empty texts have no words and no runs. Each row stands for itself,
    repeated and null ids included; other columns are ignored; no rows give none.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), values=CASED)
            found = _runs_of(words, least_words, least_repeats)
            first = words.rows[:-1]
            row = np.searchsorted(first, found[:, 0], side="right") - 1
            order = np.lexsort((found[:, 2], found[:, 0]))
            fields = [pa.array(a[order]) for a in (found[:, 0] - first[row], found[:, 1], found[:, 2])]
            per_row = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(first)))]).astype(np.int32)
            runs = pa.ListArray.from_arrays(pa.array(per_row), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts()), runs, _without_repeats(batch.column("text"), words, found)],
                                             ["doc_id", "n_words", "runs", "collapsed"])

    schema = (f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_words long, "
              "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most often, and checksums of runs and collapsed text.

    The run with the greatest length / period counts (compared exactly; the first, then
    the shortest period on ties), with exponent_milli, its repeats in thousandths.
    """
    # Runs come by start, then period, so a later run must repeat more often to take the place.
    strongest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(r.length * best.period > best.length * r.period, r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("top", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def _runs_of(words: Words, least_words: int, least_repeats: int) -> np.ndarray:
    """Start, length and period of all runs, as rows; starts count over all texts."""
    hashes, end_of_row = words.hashes, np.repeat(words.rows[1:], words.counts())
    salt = mix(words.row_of().astype(np.uint64))  # equal windows of different texts are no pair
    # A run of period q has two equal windows of max(least_words - q, (least_repeats - 1) * q) words or more.
    k = -(-least_words * (least_repeats - 1) // least_repeats)
    n = max(len(hashes) - k + 1, 0)
    at = np.flatnonzero(np.arange(k, k + n) <= end_of_row[:n])
    windows = np.zeros(len(hashes), np.uint64)
    for i, c in enumerate(constants(k, 91)):
        windows[:n] += hashes[i : i + n] * c
    found, least_lag, (left, right) = [], 1, constants(2, 92)
    while len(at):
        windows[at] = mix(windows[at])
        keys = windows[at] ^ salt[at]
        order = np.argsort(keys, kind="stable")
        keys, ordered = keys[order], at[order]
        again = np.flatnonzero(keys[1:] == keys[:-1])
        here, following = ordered[again], ordered[again + 1]
        lag = following - here
        # A window no shorter than the period recurs next after exactly one period.
        fits = np.flatnonzero((lag >= least_lag) & (lag <= k))
        fits = fits[np.argsort(here[fits])]
        found += _extended(hashes, end_of_row, here[fits].tolist(), lag[fits].tolist(), k)
        recurs = np.zeros(len(hashes), bool)
        recurs[here] = recurs[following] = True
        at = np.flatnonzero(recurs)
        at = at[at + 2 * k <= end_of_row[at]]
        at = at[recurs[at + k]]  # both halves of a longer window that recurs do so too
        windows[at] = windows[at] * left + windows[at + k] * right
        least_lag, k = k + 1, 2 * k
    runs = np.array(found, np.int64).reshape(-1, 3)
    return runs[runs[:, 1] >= np.maximum(least_words, least_repeats * runs[:, 2])]


def _extended(hashes: np.ndarray, end_of_row: np.ndarray, starts: list[int], lags: list[int], k: int) -> list[tuple[int, int, int]]:
    covered: dict[int, int] = {}
    runs = []
    for start, lag in zip(starts, lags, strict=True):
        if start < covered.get(lag, 0):
            continue
        # Seeds come in order, and the first word of a run begins one, so a run grows to the right only.
        at, most, step = start + k, int(end_of_row[start]) - lag, 64
        while at < most:
            differ = np.flatnonzero(hashes[at : min(at + step, most)] != hashes[at + lag : min(at + step, most) + lag])
            if len(differ):
                at += int(differ[0])
                break
            at, step = min(at + step, most), 2 * step
        covered[lag] = at
        runs.append((start, at - start + lag, lag))
    return runs


def _without_repeats(texts: pa.Array, words: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words, joined by one blank, but for those after the first period of a run."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    stays = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    row = words.row_of()[stays]
    data, at = text_buffers(texts)
    # The byte before a word that isn't its text's first separates it from the word before, and becomes the blank.
    joined = stays[1:][row[1:] == row[:-1]]
    out = data.copy()
    out[words.starts[joined] - 1] = ord(" ")
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.starts[stays]] = 1
    edge[words.ends[stays]] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    inside[words.starts[joined] - 1] = True
    offsets = np.concatenate([[0], np.cumsum(inside)])[at].astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(out[inside]))
