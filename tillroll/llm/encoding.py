"""Token ids of whole texts by a tokenizer of the `tokenizers` library.

A byte-level BPE tokenizer never joins a blank before a word to what precedes
it, so a text's ids are those of its pieces, which begin at such blanks. The different
pieces of a batch are found on Arrow buffers. Each task remembers the ids of the pieces
it has met, and of the words and marks within them, and asks the library's model for new
ones only. With any other kind of tokenizer, and where a text holds a special token, the
library encodes the text in one go.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property, lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillroll.llm.words import text_buffers

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallel units

REMEMBERED = 1_000_000

# The split pattern of byte-level BPE, for the letters and digits of Latin-1; text with other characters is left to the library.
_LETTER, _DIGIT = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾"
_LATIN = re.compile(" [!-~¡-ÿ][\t\n!-~¡-ÿ]*")
_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^\s{_LETTER}{_DIGIT}]+|\s+(?!\S)|\s+")

_BYTE = np.arange(256)
# Bytes that begin no white space in UTF-8; those that begin some and other characters as well are left out.
_NO_SPACE = (_BYTE > 32) & ~np.isin(_BYTE, [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
# Byte-level BPE writes each byte as one character: printable ones of Latin-1 as themselves, the others as those from 256 on.
_PRINTABLE = (_BYTE > 32) & (_BYTE < 127) | (_BYTE > 160) & (_BYTE != 173)
_WRITTEN = np.where(_PRINTABLE, _BYTE, 255 + np.cumsum(~_PRINTABLE)).astype("<u2")
_ID = attrgetter("id")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the library does."""

    def __init__(self, definition: str):
        self.definition = definition
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.by_piece = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                         and not before.get("add_prefix_space") and not parts.get("normalizer"))
        self.special = [t["content"] for t in parts.get("added_tokens") or []]
        self.known: dict[str, bytes] = {}  # ids of pieces and words

    @cached_property
    def of_texts(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; null counts as empty."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.string())
        if not self.by_piece:
            return self._whole([t or "" for t in texts.to_pylist()])
        special = np.zeros(len(texts), bool)
        for token in self.special:
            special |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
        if special.any():
            listed, at = texts.to_pylist(), np.flatnonzero(special).tolist()
            whole = self._whole([listed[i] for i in at])
            for i in at:
                listed[i] = None
            found = self.encode(pa.array(listed, texts.type))
            for i, ids in zip(at, whole, strict=True):
                found[i] = ids
            return found
        pieces, rows = _pieces(texts)
        if not len(pieces):
            return [b""] * len(texts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        different = pieces.dictionary_encode()
        names = different.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, names))
        self._learn([p for p, known in zip(names, ids, strict=True) if known is None])
        ids = [self.known[p] if known is None else known for p, known in zip(names, ids, strict=True)]
        _, offsets, data = pa.array(ids, pa.large_binary()).take(different.indices).buffers()
        ends, data = np.frombuffer(offsets, np.int64)[rows].tolist(), memoryview(data)
        return [bytes(data[i:j]) for i, j in zip(ends, ends[1:], strict=False)]

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.of_texts.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, fresh: list[str]) -> None:
        plain = [p for p in fresh if _LATIN.fullmatch(p)]
        if len(plain) < len(fresh):
            other = list(set(fresh).difference(plain))
            self.known.update(zip(other, self._whole(other), strict=True))
        if not plain:
            return
        # Plain pieces hold a blank at their start alone, so in a joined text a word with a blank begins a piece.
        words = _WORD.findall("".join(plain))
        self._learn_words(list(set(words).difference(self.known)))
        ids = list(map(self.known.__getitem__, words))
        at = [i for i, w in enumerate(words) if w[0] == " "]
        for piece, i, j in zip(plain, at, [*at[1:], len(words)], strict=True):
            if j > i + 1:
                self.known[piece] = b"".join(ids[i:j])

    def _learn_words(self, fresh: list[str]) -> None:
        # No word of a plain piece holds a carriage return.
        written = _WRITTEN[np.frombuffer("\r".join(fresh).encode(), np.uint8)].tobytes().decode("utf-16-le")
        tokenize, ids, ends = self.of_texts.model.tokenize, array("I"), [0]
        for word in written.split(chr(_WRITTEN[13])) if fresh else []:
            ids.extend(map(_ID, tokenize(word)))
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        self.known.update((w, data[i:j]) for w, i, j in zip(fresh, ends, ends[1:], strict=False))


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each blank that a word or mark follows; text i has the pieces from rows[i] to rows[i + 1]."""
    data, at = text_buffers(texts)
    first = data == 32
    first[:-1] &= _NO_SPACE[data[1:]]
    first[at[at > 0] - 1] = False  # what follows is another text
    first[at[at < len(data)]] = True
    starts = np.flatnonzero(first)
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)), np.searchsorted(starts, at)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def encoder_of(definition: Broadcast) -> TextEncoder:
    """The encoder of this worker process, built once from the broadcast definition."""
    return _encoder(definition.value)


def share_tokenizer(spark: SparkSession, path: str | None = None, name: str = "byte_bpe_50k.json") -> Broadcast:
    """Send a tokenizer's definition, a file of a few MB, to the executors.

    `path` names the file; by default it is `name` in the folder TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
