"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three neighbouring letters
are bound into one vector by multiplying the first one's, rotated twice, the
second one's, rotated once, and the third one's. A text's vector bundles (adds up)
those of all its letter triples, a language's prototype those of all its texts,
and a text has the language whose prototype has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import GOLDEN, mix, slices

DIMENSIONS = 512
UNKNOWN = "und"
_BITS = np.uint64(21)
_TRIPLES, _TEXTS = 8192, 512  # at a time, which bounds the memory


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point of the basic plane, its lower-case letter, or 0 if it is no letter."""
    return _lower_case(range(1 << 16))


def _lower_case(points: Iterable[int]) -> np.ndarray:
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in points], np.uint32)


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(1 << 20) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(mix(seeds + np.uint64(GOLDEN))).view(np.uint8).reshape(len(letters), -1), axis=1)
    return bits.astype(np.float32) * 2 - 1


def _bind(triples: np.ndarray) -> np.ndarray:
    """The vector of each packed letter triple."""
    out = np.ones((len(triples), DIMENSIONS), np.float32)
    for turns, shift in ((2, 42), (1, 21), (0, 0)):
        letters, which = np.unique(triples >> np.uint64(shift) & np.uint64((1 << 21) - 1), return_inverse=True)
        out *= np.roll(_letter_vectors(letters), turns, axis=1)[which]
    return out


def letter_triples(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All letter triples, packed, and the text that each belongs to; other characters count as one gap between letters."""
    known = _letters()
    points = np.frombuffer("".join(f"\0{t or ''}\0" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t or "") + 2 for t in texts])
    letters = known[np.minimum(points, len(known) - 1)].astype(np.uint64)
    beyond = np.flatnonzero(points >= len(known))
    if len(beyond):
        rare, which = np.unique(points[beyond], return_inverse=True)
        letters[beyond] = _lower_case(rare.tolist())[which]
    kept = letters > 0
    kept[:1] = True
    kept[1:] |= (letters[:-1] > 0) | (row[1:] != row[:-1])  # the first of several gaps stays, also before the first letter
    letters, row = letters[kept], row[kept]
    if len(letters) < 3:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    same = row[:-2] == row[2:]
    return ((letters[:-2] << _BITS | letters[1:-1]) << _BITS | letters[2:])[same], row[:-2][same]


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The bundled vector of each text; zeros for a text without letters."""
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(texts), _TEXTS):
        some = total[first : first + _TEXTS]
        triples, row = letter_triples(texts[first : first + _TEXTS])
        distinct, which = np.unique(triples, return_inverse=True)
        for start in range(0, len(distinct), _TRIPLES):
            bound = _bind(distinct[start : start + _TRIPLES])
            here = slice(None) if len(bound) == len(distinct) else (which >= start) & (which < start + len(bound))
            counts = np.bincount(row[here] * len(bound) + which[here] - start, minlength=len(some) * len(bound)).reshape(len(some), -1)
            some += counts.astype(np.float32) @ bound
    return total


def learn_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Each language's prototype, from all documents that name a language.

    Tasks send one vector per language, which are added up on the executors; one
    vector per language reaches the driver.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            langs = np.array(batch.column("lang").to_pylist())
            texts = np.array([*batch.column("text").to_pylist(), None], object)[:-1]
            for lang in set(langs.tolist()):
                triples, count = np.unique(letter_triples(texts[langs == lang].tolist())[0], return_counts=True)
                for i in range(0, len(triples), _TRIPLES):
                    total[lang] = total.get(lang, 0) + count[i : i + _TRIPLES].astype(np.float64) @ _bind(triples[i : i + _TRIPLES])
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))], ["lang", "v"])

    sums = (docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
            .mapInArrow(bundle, "lang string, v array<double>").groupBy("lang").agg(vector_to_array(Summarizer.sum(array_to_vector("v"))).alias("v")))
    found = {r["lang"]: np.array(r["v"], np.float32) for r in sums.collect()}
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if v.any()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add `lang_pred` and `score`, the cosine with that language's prototype, to `docs`.

    They replace columns of these names. A null text, or one without a letter, is
    `und` with score 0, as is every text if there are no prototypes.
    """
    languages = [UNKNOWN, *prototypes]
    profiles = np.array([np.zeros(DIMENSIONS), *prototypes.values()], np.float32)
    kept = docs.drop("lang_pred", "score")
    schema = kept.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            vectors = text_vectors(batch.column(text_col).to_pylist())
            size = np.linalg.norm(vectors, axis=1)
            cosine = vectors @ profiles.T / np.maximum(size, 1e-9)[:, None]
            cosine[:, 0] = np.where(size > 0, -2.0 if len(languages) > 1 else 0.0, 2.0)
            best = cosine.argmax(axis=1)
            score = np.where(best > 0, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([languages[i] for i in best], pa.string()), pa.array(score)], schema.names)

    return kept.mapInArrow(identify, schema)
