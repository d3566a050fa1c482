"""A cuckoo filter over 64-bit hashes that adds and removes whole arrays at once."""

from __future__ import annotations

import numpy as np

from chronoflow.llm.text import mix

SLOTS = 4
#: Passes over the entries still without a slot before a table counts as full.
PASSES = 500


class CuckooFilter:
    """Approximate set of hashes: no false absence, about one false presence in 8,000, and exact removal.

    Each hash leaves a 16-bit mark in one of two buckets, and either bucket follows from the other and
    the mark.  When a table is full the filter continues in a further one, so it never loses an entry.
    Add a hash once; remove only hashes that were added.
    """

    def __init__(self, capacity: int = 1024, data: bytes | None = None):
        self.buckets = 1 << max(4, int(capacity / (0.8 * SLOTS)).bit_length())
        self.tables = [np.zeros((self.buckets, SLOTS), np.uint16)]
        if data is not None:
            self.buckets = int(np.frombuffer(data, np.int64, 1)[0])
            self.tables = list(np.frombuffer(data, np.uint16, offset=8).reshape(-1, self.buckets, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return np.int64(self.buckets).tobytes() + b"".join(t.tobytes() for t in self.tables)

    def _marks(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype(np.uint16)
        return np.where(marks == 0, np.uint16(1), marks), (mix(hashes) % np.uint64(self.buckets)).astype(np.int64)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(marks.astype(np.uint64)) % np.uint64(self.buckets)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, bucket = self._marks(hashes)
        other, found = self._other(bucket, marks), np.zeros(len(hashes), bool)
        for table in self.tables:
            found |= (table[bucket] == marks[:, None]).any(axis=1) | (table[other] == marks[:, None]).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        marks, bucket = self._marks(hashes)
        marks, bucket = self._place(self.tables[-1], marks, bucket)
        while len(marks):
            self.tables.append(np.zeros((self.buckets, SLOTS), np.uint16))
            marks, bucket = self._place(self.tables[-1], marks, bucket)

    def _place(self, table: np.ndarray, marks: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Seat entries, moving earlier ones to their other bucket; returns those without a seat."""
        for turn in range(PASSES):
            if not len(marks):
                break
            order = np.argsort(bucket, kind="stable")
            marks, bucket = marks[order], bucket[order]
            start = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
            rank = np.arange(len(bucket)) - np.repeat(start, np.diff(np.append(start, len(bucket))))
            free = table[bucket] == 0
            seated = rank < free.sum(axis=1)
            slot = np.argmax(np.cumsum(free, axis=1) == (rank + 1)[:, None], axis=1)
            table[bucket[seated], slot[seated]] = marks[seated]
            marks, bucket, rank = marks[~seated], bucket[~seated], rank[~seated]
            # The first one left in a full bucket takes a seat there; whom it ousts, and all others, try elsewhere.
            first = np.concatenate([[True], bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, bool)
            at, seat = bucket[first], (turn + bucket[first]) % SLOTS
            marks[first], table[at, seat] = table[at, seat].copy(), marks[first].copy()
            bucket = self._other(bucket, marks)
        return marks, bucket

    def remove(self, hashes: np.ndarray) -> None:
        marks, bucket = self._marks(hashes)
        for mark, one, two in zip(marks, bucket, self._other(bucket, marks)):
            for table, at in ((t, b) for t in self.tables for b in (one, two)):
                held = np.flatnonzero(table[at] == mark)
                if len(held):
                    table[at, held[0]] = 0
                    break
