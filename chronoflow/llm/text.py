"""Vectorised hashing of Arrow text columns: words, word shingles and character n-grams.

Everything works on the UTF-8 bytes of a bounded piece of a batch, so memory follows
``PIECE_BYTES`` (or one text, if it is longer), not the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 500_000
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
#: ASCII letters and digits, and every byte of a non-ASCII character, make up words.
_WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices whose texts hold about ``limit`` bytes (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry than texts); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _prefix(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums from which the hash of any byte range follows, and the powers that align it."""
    global _powers
    if len(_powers[0]) <= len(data):
        size = 1 << int(len(data)).bit_length()
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]))
                        for b in (_BASE, _INVERSE))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[0][:len(data)], out=sums[1:])
    return sums, _powers[1]


def word_hashes(texts: pa.Array, lower: Callable[[pa.Array], pa.Array] = pc.utf8_lower,
                word_bytes: np.ndarray = _WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words; each text's first word index; byte start and end of each word.

    ``word_bytes`` tells for every byte value whether it belongs to a word.
    """
    data, offsets = text_bytes(lower(texts))
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | fresh))
    ends = np.flatnonzero(before & (~inside | fresh))
    sums, align = _prefix(data)
    hashes = mix((sums[ends] - sums[starts]) * align[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets), starts, ends


def shingles(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each text's first shingle index.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    n = np.diff(first)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    begin = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], counts)
    left = np.repeat(first[1:], counts) - at
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * _BASE + np.where(left > k, padded[at + k], np.uint64(0))
    return mix(out), begin


def char_ngrams(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` bytes within a text, and each text's first run index."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(begin[-1]) + np.repeat(offsets[:-1] - begin[:-1], counts)
    sums, align = _prefix(data)
    return mix((sums[at + size] - sums[at]) * align[at] + np.uint64(size)), begin


def sums_by_text(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Sum of each text's run of values (0 for texts without any), along the first axis."""
    out = np.zeros((len(begin) - 1, *values.shape[1:]), np.float64)
    some = np.flatnonzero(np.diff(begin))
    if len(some):
        out[some] = np.add.reduceat(values, begin[some], axis=0, dtype=np.float64)
    return out
