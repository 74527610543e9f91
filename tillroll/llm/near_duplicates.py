"""Near-duplicate documents by SuperMinHash, banding, verification and union-find.

1. Each text becomes its set of distinct word shingles, a fingerprint of the
   whole set, and a SuperMinHash signature cut into bands.
2. Texts with equal sets are one class from here on, so copies cost one row each.
3. Classes that share a band are candidates; chains of candidates form clusters.
4. The full sets of each cluster are compared exactly, all against all, as a
   matrix product. A cluster too large for one task is cut into blocks, and each
   pair of blocks is a task of its own. Only a spanning forest leaves a task.
5. Connected components of the confirmed links give the groups.

With 128 slots in bands of 4, a pair at similarity 0.8 is missed with a
probability below 1e-7, and no bucket or cluster is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import superminhash
from tillroll.llm.components import components, salted_join
from tillroll.llm.words import slices, split_words, window_hashes

ROWS_PER_BAND = 4
BLOCK_SHINGLES = 300_000
BLOCK_TEXTS = 800


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `k` words; a text with fewer words is one run."""
    words = split_words(texts)
    hashes, first = window_hashes(words, k)
    at = np.searchsorted(first, words.rows)
    out = [np.unique(hashes[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)]
    for i in np.flatnonzero((words.counts() > 0) & (words.counts() < k)):
        run = words.hashes[words.rows[i] : words.rows[i + 1]]
        out[i] = np.frombuffer(blake2b(run.tobytes(), digest_size=8).digest(), np.uint64)
    return out


def _signer(k: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), k)
            sizes = np.array([len(s) for s in sets], np.int64)
            rows = np.concatenate([[0], np.cumsum(sizes)])
            keys = superminhash.band_keys(superminhash.signatures(np.concatenate(sets), rows), ROWS_PER_BAND).view(np.int64)
            ends = np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(sizes),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1))),
            ], ["id", "n_shingles", "set_key", "bands"])

    return sign


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it reaches over links, comparing all sets exactly.

    Two sets are linked if 100 * |intersection| >= percent * |union|.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    _, shingle, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = found > 1
    number = np.cumsum(shared) - 1
    owner, shingle = owner[shared[shingle]], number[shingle[shared[shingle]]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((n, n), np.float32)
    width = max(64, min(4096, (1 << 22) // n))
    for start in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(shingle, [start, start + width])
        has = np.zeros((n, width), np.float32)
        has[owner[i:j], shingle[i:j] - start] = 1
        common += has @ has.T
    linked = 100 * common.astype(np.float64) >= percent * (sizes[:, None] + sizes[None, :] - common)
    root = np.full(n, -1)
    for i in range(n):
        if root[i] < 0:
            root[i], reached = i, [i]
            while reached:
                fresh = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
                root[fresh] = i
                reached = fresh.tolist()
    return root


def _verifier(k: int, percent: int):
    def links(ids: list[int], texts: list[str]) -> list[tuple[int, int]]:
        sets = [s for b in slices(iter([pa.record_batch({"text": pa.array(texts, pa.string())})])) for s in shingle_sets(b.column("text"), k)]
        return [(ids[i], ids[r]) for i, r in enumerate(linked_roots(sets, percent)) if i != r]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted by their group, which may run over several batches.
        group, ids, texts = None, [], []
        for batch in batches:
            found = []
            for g, i, text in zip(*(batch.column(c).to_pylist() for c in ("task", "id", "text")), strict=True):
                if g != group:
                    found += links(ids, texts) if len(ids) > 1 else []
                    group, ids, texts = g, [], []
                ids.append(i)
                texts.append(text)
            yield _pairs(found)
        yield _pairs(links(ids, texts) if len(ids) > 1 else [])

    return verify


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _candidate_clusters(classes: DataFrame) -> DataFrame:
    """(id, cluster): classes that are chained by shared bands; those that share none are left out."""
    rows = classes.select("id", F.explode("bands").alias("band"))
    first = rows.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    links = salted_join(rows, first, "band", "id").where("id != first").select("id", "first")
    found = components(links)
    return found.select(F.col("node").alias("id"), F.col("component").alias("cluster")).unionByName(
        found.select(F.col("component").alias("id"), F.col("component").alias("cluster")).distinct())


def _verification_tasks(members: DataFrame) -> DataFrame:
    """(id, task): every two members of a cluster meet in at least one task, and tasks are of bounded size."""
    size = members.groupBy("cluster").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    dealt = salted_join(members, size, "cluster", "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("block"))))
    return (dealt.withColumn("other", other)
            .select("id", F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("task")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` / 100 or more, also over chains.

    Returns (doc_id, n_shingles, component_id, kept), one row per row of `docs`:
    the size of the text's set, the least id that it reaches, and whether that is
    its own. Null and empty texts, and those without a word, have an empty set and
    are linked with nothing. Rows that repeat an id count as linked. Rows with a
    null id are left out, as they can't be named in a result. Other columns of
    `docs` are ignored. The session needs a checkpoint folder.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    signed = texts.mapInArrow(_signer(shingle_words), "id long, n_shingles long, set_key binary, bands array<long>").checkpoint()
    copies = (signed.where("n_shingles > 0").groupBy("set_key")
              .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("n")))
    clusters = _candidate_clusters(copies)
    members = clusters.join(copies.select("id", "n_shingles"), "id")
    tasks = _verification_tasks(members).join(texts, "id")
    links = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_verifier(shingle_words, percent), "a long, b long")
    groups = components(links)
    of_set = (copies.select("set_key", F.col("id").alias("node"), "n").join(groups, "node", "left")
              .where("n > 1 OR component IS NOT NULL").select("set_key", F.coalesce("component", "node").alias("component")))
    return (salted_join(signed.drop("bands"), of_set, "set_key", "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
