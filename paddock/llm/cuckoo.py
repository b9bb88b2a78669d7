"""A cuckoo filter: a compact set of keys that also forgets, with rare false hits and no misses."""

from __future__ import annotations

import numpy as np

_SLOTS = 4
_KICKS = 500
_SPREAD = np.uint64(0xC6A4A7935BD1E995)


def _mark(keys: np.ndarray) -> np.ndarray:
    return ((keys >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)


def _other(bucket: np.ndarray, marks: np.ndarray, size: int) -> np.ndarray:
    return bucket ^ (((marks.astype(np.uint64) * _SPREAD) >> np.uint64(20)) & np.uint64(size - 1))


class CuckooFilter:
    """Holds 16-bit marks of 64-bit keys in tables of four-slot buckets; a full table gets a larger one beside it."""

    def __init__(self, capacity: int = 1000, tables: list[np.ndarray] | None = None) -> None:
        self.tables = tables or [self._table(capacity)]

    @staticmethod
    def _table(capacity: int) -> np.ndarray:
        return np.zeros((1 << max(4, int(np.ceil(np.log2(capacity / _SLOTS / 0.8 + 1)))), _SLOTS), np.uint16)

    @classmethod
    def from_bytes(cls, stored: list[bytes]) -> CuckooFilter:
        return cls(tables=[np.frombuffer(part, np.uint16).reshape(-1, _SLOTS).copy() for part in stored])

    def to_bytes(self) -> list[bytes]:
        return [table.tobytes() for table in self.tables]

    def _buckets(self, keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = _mark(keys)
        first = keys & np.uint64(len(table) - 1)
        return marks, first, _other(first, marks, len(table))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            marks, first, second = self._buckets(keys, table)
            found |= (table[first] == marks[:, None]).any(axis=1) | (table[second] == marks[:, None]).any(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        for key in keys:
            self._add(key)

    def _add(self, key: np.uint64) -> None:
        table = self.tables[-1]
        marks, first, second = self._buckets(np.array([key], np.uint64), table)
        mark, moves = marks[0], []
        for bucket in (int(first[0]), int(second[0])):
            if (free := np.flatnonzero(table[bucket] == 0)).size:
                table[bucket, free[0]] = mark
                return
        bucket = int(second[0])
        for turn in range(_KICKS):
            slot = turn % _SLOTS
            moves.append((bucket, slot, table[bucket, slot]))
            mark, table[bucket, slot] = table[bucket, slot], mark
            bucket = int(_other(np.array([bucket], np.uint64), np.array([mark]), len(table))[0])
            if (free := np.flatnonzero(table[bucket] == 0)).size:
                table[bucket, free[0]] = mark
                return
        for bucket, slot, before in reversed(moves):
            table[bucket, slot] = before
        self.tables.append(np.zeros((2 * len(table), _SLOTS), np.uint16))
        self._add(key)

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were added before; removing others may drop keys that share their mark."""
        for key in keys:
            for table in reversed(self.tables):
                marks, first, second = self._buckets(np.array([key], np.uint64), table)
                at = next(((b, s[0]) for b in (int(first[0]), int(second[0])) if (s := np.flatnonzero(table[b] == marks[0])).size), None)
                if at:
                    table[at] = 0
                    break
