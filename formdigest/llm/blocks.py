"""Blocks of documents whose words or tokens are numbered once per block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


class Numbering:
    """Numbers for 64-bit keys, given in the order in which the keys come."""

    def __init__(self):
        self.keys, self.numbers = np.empty(0, np.int64), np.empty(0, np.int64)

    def number(self, wanted: np.ndarray) -> np.ndarray:
        new = np.setdiff1d(wanted, self.keys)
        numbers = np.append(self.numbers, len(self.keys) + np.arange(len(new)))
        keys = np.append(self.keys, new)
        order = np.argsort(keys, kind="stable")
        self.keys, self.numbers = keys[order], numbers[order]
        return self.numbers[np.searchsorted(self.keys, wanted)]

    def listed(self) -> np.ndarray:
        """All keys by number."""
        return self.keys[np.argsort(self.numbers)]


def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in one array, and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def slices(batch: pa.RecordBatch, column: str, values: int) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about so many list values."""
    filled = np.cumsum(batch[column].value_lengths().to_numpy()) // values
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
