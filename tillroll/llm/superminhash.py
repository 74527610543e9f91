"""SuperMinHash signatures of sets of 64-bit hashes.

Each element visits the slots of the signature in the order of its own
permutation, and its k-th visit offers a value between k and k + 1; a slot keeps
the least value offered. One element thus never has low values in all slots, and
signatures vary less than with independent hash functions. As soon as every slot
of a set holds a value below k, later visits cannot change it, so large sets end
after one or two visits of each element.

Slots are a power of two, and a permutation is an odd step from a random start.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.words import GOLDEN, constants, mix

SLOTS = 128
_VALUE_BITS = 56


def signatures(elements: np.ndarray, rows: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """One signature of `slots` unsigned integers per set; set i has the elements from rows[i] to rows[i + 1].

    Repeated elements change nothing. An empty set has the largest value in every slot.
    """
    if slots & (slots - 1) or slots > 256:
        raise ValueError("slots must be a power of two, 256 at most")
    sets = len(rows) - 1
    least = np.full((sets, slots), np.iinfo(np.uint64).max, np.uint64)
    flat = least.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(rows))
    order = mix(elements ^ np.uint64(GOLDEN))
    slot = order & np.uint64(slots - 1)
    step = (order >> np.uint64(20)) | np.uint64(1)
    for visit in range(slots):
        value = mix(elements + np.uint64(visit * GOLDEN & (1 << 64) - 1)) >> np.uint64(64 - _VALUE_BITS)
        np.minimum.at(flat, owner * slots + slot.astype(np.int64), value | np.uint64(visit << _VALUE_BITS))
        open_sets = least.max(axis=1) >= np.uint64((visit + 1) << _VALUE_BITS) if visit < slots - 1 else np.zeros(sets, bool)
        going = open_sets[owner]
        if not going.any():
            break
        if not going.all():
            elements, owner, slot, step = elements[going], owner[going], slot[going], step[going]
        slot = (slot + step) & np.uint64(slots - 1)
    return least


def band_keys(least: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One 64-bit key per band of `rows_per_band` neighbouring slots; keys of different bands differ."""
    sets, slots = least.shape
    bands = slots // rows_per_band
    parts = least.reshape(sets, bands, rows_per_band) * constants(rows_per_band, 5)
    return mix(parts.sum(axis=2, dtype=np.uint64) + constants(bands, 9))
