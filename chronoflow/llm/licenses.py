"""Finding license texts and notices in documents.

Templates and documents are cut into overlapping windows of word shingles.  A window's MinHash values, one per
band, look up the templates that may occur there: windows that agree in half their shingles collide with a
chance of 1 - 0.5^8, over 99 %, and equal ones always.  Each retrieved template is then verified by its exact
containment: the share of its shingles that the text around the window holds.  Templates too short for a shingle
are looked up as a whole.  Of the templates that explain the same words, the one that explains most gives the name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chronoflow.llm.license_notices import WORD, notices
from chronoflow.llm.text import SHINGLE_WORDS, mix, pieces, shingles, word_hashes
from chronoflow.sources.tables import read_table

BANDS = 8
CONTAINMENT = 0.8

#: Public license notices and characteristic paragraphs: (license, text).  Those of fewer words than a shingle are apart.
_ALL = notices()
TEMPLATES = [(name, text) for name, text in _ALL if len(WORD.findall(text)) >= SHINGLE_WORDS]
SHORT_TEMPLATES = [(name, text) for name, text in _ALL if len(WORD.findall(text)) < SHINGLE_WORDS]


def window_minima(hashes: np.ndarray, length: int, band: int) -> np.ndarray:
    """Smallest of one band's hash values in each window of ``length`` (a power of 2) shingles, at every position."""
    low = mix(hashes + np.uint64(band * 0x9E3779B97F4A7C15 % 2**64))
    step = 1
    while step < length:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    return low


class Templates:
    """License templates, indexed by the MinHash bands of their windows."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        words, first = word_hashes(pa.array([text for _, text in templates], pa.string()))[:2]
        hashes, begin = shingles(words, first)
        found = [np.unique(hashes[a:b], return_index=True) for a, b in zip(begin, begin[1:])]
        self.sets, self.places = [f[0] for f in found], [f[1] for f in found]
        #: Templates of fewer words than a shingle, by their number of words and the hash of all of them.
        self.short: dict[int, dict[int, list[int]]] = {}
        for t in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE_WORDS)):
            size = int(first[t + 1] - first[t])
            whole = int(shingles(words[first[t]:first[t + 1]], np.array([0, size]), size)[0][0])
            self.short.setdefault(size, {}).setdefault(whole, []).append(int(t))
        self.sizes = np.where(np.diff(first) >= SHINGLE_WORDS, np.diff(begin), 0)
        self.bands: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        # Windows half apart: one always lies within an occurrence of one and a half times their length.
        lengths = np.array([1 << max(0, int(2 * (n + 1) / 3).bit_length() - 1) for n in self.sizes])
        for length in sorted(set(lengths[self.sizes > 0].tolist())):
            own = np.flatnonzero((lengths == length) & (self.sizes > 0))
            self.bands[length] = []
            for band in range(BANDS if length > 1 else 1):
                found = [np.unique(window_minima(hashes[begin[t]:begin[t + 1]], length, band)) for t in own]
                values, of = np.concatenate(found), np.repeat(own, [len(f) for f in found])
                order = np.argsort(values, kind="stable")
                self.bands[length].append((values[order], of[order]))

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """(position, template) of every window that shares a band value with a template."""
        out = set()
        for length, bands in self.bands.items():
            if len(hashes) < length:
                continue
            step = max(1, length // 2)
            for band, (values, of) in enumerate(bands):
                low = window_minima(hashes, length, band)[::step]
                first = np.searchsorted(values, low)
                for at in np.flatnonzero(values[np.minimum(first, len(values) - 1)] == low):
                    last = np.searchsorted(values, low[at], "right")
                    out.update((int(at) * step, int(t)) for t in of[first[at]:last])
        return out

    def occurrences(self, hashes: np.ndarray, template: int) -> Iterator[tuple[np.ndarray, float]]:
        """Places of the template's shingles in each verified copy within ``hashes``, and the copy's containment."""
        own, reach = self.sets[template], int(self.sizes[template]) + SHINGLE_WORDS - 1
        at = np.flatnonzero(np.isin(hashes, own))
        which = np.searchsorted(own, hashes[at])
        # Shingles of one copy agree on where it begins, up to the words that it adds or leaves out.
        start = at - self.places[template][which]
        order = np.argsort(start, kind="stable")
        at, which, start = at[order], which[order], start[order]
        ends, i = np.searchsorted(start, start + reach), 0
        while i < len(at):
            share = len(np.unique(which[i:ends[i]])) / len(own) if ends[i] - i >= CONTAINMENT * len(own) else 0.0
            if share < CONTAINMENT:
                i += 1
                continue
            by_place = np.argsort(at[i:ends[i]])
            places, held = at[i:ends[i]][by_place], which[i:ends[i]][by_place]
            # Shingles at either end that the copy holds again further in are not part of it.
            times, low, high = np.bincount(held), 0, len(held) - 1
            while times[held[low]] > 1:
                times[held[low]] -= 1
                low += 1
            while times[held[high]] > 1:
                times[held[high]] -= 1
                high -= 1
            yield places[low:high + 1], share
            i = int(ends[i])

    def verified(self, hashes: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, int, float]]:
        """(text, template, words held, length of what agrees, containment) of every copy of the templates that have shingles."""
        near = defaultdict(list)
        for at, template in sorted(self.candidates(hashes)):
            text = int(np.searchsorted(begin, at, "right")) - 1
            reach = int(self.sizes[template]) + 2
            low, high = max(int(begin[text]), at - reach), min(int(begin[text + 1]), at + 2 * reach)
            parts = near[text, template]
            if parts and low <= parts[-1][1]:
                parts[-1][1] = max(high, parts[-1][1])
            else:
                parts.append([low, high])
        for (text, template), parts in near.items():
            for low, high in parts:
                for places, share in self.occurrences(hashes[low:high], template):
                    words = np.unique(places[:, None] + np.arange(SHINGLE_WORDS)) + low - int(begin[text])
                    yield text, template, words, round(share * len(self.sets[template])) + SHINGLE_WORDS - 1, share

    def short_notices(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, int, float]]:
        """The same for templates of fewer words than a shingle, which have to occur as they are."""
        for size, templates in self.short.items():
            hashes, begin = shingles(words, first, size)
            for at in np.flatnonzero(np.isin(hashes, np.array(list(templates), np.uint64))):
                text = int(np.searchsorted(begin, at, "right")) - 1
                for template in templates[int(hashes[at])]:
                    yield text, template, np.arange(size) + int(at - begin[text]), size, 1.0

    def matches(self, hashes: np.ndarray, begin: np.ndarray, words: np.ndarray | None = None,
                first: np.ndarray | None = None) -> list[tuple[int, int, int, int, float]]:
        """Verified occurrences: (text, template, first word, last word, containment), all of each template.

        ``words`` and ``first`` are needed for templates of fewer words than a shingle.  Of occurrences that share
        words, those that agree at the greatest length count, then those with the greatest containment; equally
        good ones count once per license.
        """
        found = [*self.verified(hashes, begin), *(self.short_notices(words, first) if words is not None else ())]
        holders: dict[tuple[int, int], tuple[tuple[int, float], set[str]]] = {}
        kept = []
        for text, template, held, length, share in sorted(found, key=lambda x: (-x[3], -x[4], x[0], x[1], x[2][0])):
            rank, name, places = (length, share), self.names[template], [(text, w) for w in held.tolist()]
            others = [holders[p] for p in places if p in holders]
            if any(best != rank or name in names for best, names in others):
                continue
            for _, names in others:
                names.add(name)
            own = (rank, {name})
            for p in places:
                holders.setdefault(p, own)
            kept.append((text, template, int(held[0]), int(held[-1]), share))
        return sorted(kept)


def license_matches(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES + SHORT_TEMPLATES) -> DataFrame:
    """License texts found in whole documents: (doc_id, license, template, containment, passage), one row per occurrence and row.

    ``template`` numbers the entry of ``templates``; ``passage`` is the text from the first to the last shared word.
    Null and empty texts have no matches, and equal rows have equal ones.
    """
    def run(batches):
        index = Templates(templates)
        for piece in pieces(batches, "text"):
            words, first, _, _ = word_hashes(piece.column("text"))
            hashes, begin = shingles(words, first)
            rows, found = [], index.matches(hashes, begin, words, first)
            for text, template, a, b, share in found:
                whole = piece.column("text")[text].as_py()
                spans = [m.span() for m in WORD.finditer(whole)]
                rows.append((text, index.names[template], template, share, whole[spans[a][0]:spans[min(b, len(spans) - 1)][1]]))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int32()),
                 pa.array(columns[3], pa.float64()), pa.array(columns[4], pa.string())], ["doc_id", "license", "template", "containment", "passage"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, license string, template int, containment double, passage string")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return license_matches(read_table(spark, root, "documents"))
