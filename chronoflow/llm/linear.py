"""Hashed n-gram features and training helpers shared by the text classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoflow.llm.text import char_ngrams, mix, pieces, text_bytes, word_hashes

BUCKETS = 1 << 16
#: Stands for any word that repeats the one before it.
REPEATED = np.uint64(1)
#: So many passages, evenly spaced, stand for a training text that is too long.
PASSAGES = 5


def excerpt(text: Column, most: int) -> Column:
    """The text, or passages from all over it with ``most`` characters together if it is longer than that."""
    size, length = most // PASSAGES, F.char_length(text)
    starts = [F.floor((length - size) * (k / (PASSAGES - 1))).cast("int") + 1 for k in range(PASSAGES)]
    return F.when(length <= most, text).otherwise(F.concat_ws("\n", *(text.substr(start, F.lit(size)) for start in starts)))


def features(texts: pa.Array, sizes: tuple[int, ...], words: bool, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every character n-gram (by byte sizes) and, if asked, word; and each text's first feature."""
    data, offsets = text_bytes(pc.utf8_lower(texts) if lower else texts)
    parts = [char_ngrams(data, offsets, size) for size in sizes]
    if words:
        hashes, first, _, _ = word_hashes(texts)
        again = np.zeros(len(hashes) + 1, bool)
        again[1:-1] = hashes[1:] == hashes[:-1]
        again[first] = False
        parts.append((np.where(again[:-1], REPEATED, mix(hashes + np.uint64(1))), first))
    counts = sum(np.diff(begin) for _, begin in parts)
    begin = np.concatenate([[0], np.cumsum(counts)])
    out, used = np.zeros(begin[-1], np.int64), begin[:-1].copy()
    for hashes, own in parts:
        n = np.diff(own)
        out[np.arange(own[-1]) + np.repeat(used - own[:-1], n)] = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        used += n
    return out, begin


def hashed_share(key: Column, share: float | Column) -> Column:
    """True for about this share of the keys, and for the same ones on a rerun."""
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < F.lit(share) * (1 << 30)


def scatter(buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` that fall in each bucket."""
    return np.stack([np.bincount(buckets, column, BUCKETS) for column in values.T], axis=1)


def counted_features(rows: pa.Table, sizes: tuple[int, ...], words: bool, lower: bool = False) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per training text: its distinct features and their shares of the text.  Works on small pieces to save memory."""
    out = []
    for piece in pieces(rows.to_batches(), "text", 250_000):
        found, begin = features(piece.column("text"), sizes, words, lower)
        for a, b in zip(begin, begin[1:]):
            buckets, times = np.unique(found[a:b], return_counts=True)
            out.append((buckets.astype(np.int32), (times / max(1, b - a)).astype(np.float32)))
    return out


def minibatches(counted: list[tuple[np.ndarray, np.ndarray]], size: int, epochs: int, seed: int = 3):
    """Texts in random order, in batches: (text numbers, their features, owner of each feature, its share of the text)."""
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(counted))
        for start in range(0, len(order), size):
            texts = order[start:start + size]
            runs = [counted[t] for t in texts]
            yield (texts, np.concatenate([r[0] for r in runs]), np.repeat(np.arange(len(texts)), [len(r[0]) for r in runs]),
                   np.concatenate([r[1] for r in runs]))
