"""Static binary-fuse filters over 64-bit keys.

A filter answers "surely absent" or "perhaps present" from about nine bits per
key (Graf and Lemire, 2022). It is built once for a fixed key set. A key is
present if its fingerprint equals the exclusive or of three slots, which lie
in three neighbouring segments of the table.
"""

from __future__ import annotations

import math

import numpy as np

MIX = np.uint64(0xBF58476D1CE4E5B9)
ARITY = 3


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = (keys + np.uint64(seed)) * MIX
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _slots(hashes: np.ndarray, segment: int, size: int) -> np.ndarray:
    """The three slots of each hash, as rows."""
    first = ((hashes >> np.uint64(32)) * np.uint64(size - (ARITY - 1) * segment)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((hashes >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (hashes & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))).astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slots) in which each slot belongs to just that key; None if some keys never come free."""
    keys = np.arange(slots.shape[1])
    uses = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)  # exclusive or of the keys that still use a slot
    np.bitwise_xor.at(owner, slots.ravel(), np.tile(keys, ARITY))
    rounds, left, free = [], len(keys), np.flatnonzero(uses == 1)
    while len(free):
        peeled, first = np.unique(owner[free], return_index=True)
        rounds.append((peeled, free[first]))
        left -= len(peeled)
        touched = slots[:, peeled].ravel()
        np.subtract.at(uses, touched, 1)
        np.bitwise_xor.at(owner, touched, np.tile(peeled, ARITY))
        touched = np.unique(touched)
        free = touched[uses[touched] == 1]
    return None if left else rounds


def build(keys: np.ndarray) -> tuple[int, int, bytes]:
    """The seed, segment length and table of a filter over the keys."""
    keys = np.unique(keys)
    n = max(2, len(keys))
    segment = 1 << max(2, min(18, math.floor(math.log(n) / math.log(3.33) + 2.25)))
    spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(n * spare / segment) - (ARITY - 1))
    size = (segments + ARITY - 1) * segment
    for seed in range(1, 1000):
        hashes = _mixed(keys, seed)
        slots = _slots(hashes, segment, size)
        rounds = _peel(slots, size)
        if rounds is None:
            continue
        table, marks = np.zeros(size, np.uint8), _fingerprints(hashes)
        for peeled, own in reversed(rounds):
            table[own] = marks[peeled] ^ np.bitwise_xor.reduce(table[slots[:, peeled]], axis=0)
        return seed, segment, table.tobytes()
    raise RuntimeError("no seed separates the keys of this filter")


def contains(keys: np.ndarray, seed: int, segment: int, table: bytes) -> np.ndarray:
    """Whether each key is perhaps present; False is certain."""
    hashes, slots = _mixed(keys, seed), np.frombuffer(table, np.uint8)
    return _fingerprints(hashes) == np.bitwise_xor.reduce(slots[_slots(hashes, segment, len(slots))], axis=0)
