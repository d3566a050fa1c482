"""Encoding text with a SentencePiece BPE vocabulary, and decoding it again.

The words of a batch are put in a row and indexed by a suffix array.  A binary search finds, for every
piece of the vocabulary, the range of suffixes that begin with it, so one pass yields every occurrence
of every piece.  Sorted by position these are the edges of a graph from each word's start to its end.
Relaxing them from left to right keeps, for each position, the one edge that can be the last piece
there: a sequence is what merging pairs by rank yields exactly if each two neighbours in it are what
merging yields from their own text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from chronoflow.llm.text import pieces as text_pieces
from chronoflow.llm.text import text_bytes
from chronoflow.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Stands between words in the index; no piece holds it.
GAP = "\U0010fffe"
#: Words kept from one batch to the next.
REMEMBERED = 600_000
#: Kinds of bytes: within a word, a space before one, and characters that no piece holds.
INNER, BLANK, ALONE = range(3)


def ragged(begin: np.ndarray, times: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... (times[0] numbers), then begin[1], ..."""
    return np.repeat(begin - np.cumsum(times) + times, times) + np.arange(times.sum())


class Vocabulary:
    """Pieces and merge ranks of a BPE model with byte fallback, and its encoder and decoder."""

    def __init__(self, model: str | bytes):
        from sentencepiece import SentencePieceProcessor

        held = SentencePieceProcessor(model_proto=model) if isinstance(model, bytes) else SentencePieceProcessor(model_file=model)
        numbers = range(held.get_piece_size())
        plain = [i for i in numbers if not (held.is_byte(i) or held.is_control(i) or held.is_unknown(i) or held.is_unused(i))]
        self.ids = {held.id_to_piece(i): i for i in plain}
        self.scores = {held.id_to_piece(i): held.get_score(i) for i in plain}
        self.bytes = {int(held.id_to_piece(i)[1:-1], 16): i for i in numbers if held.is_byte(i)}
        self.unknown = held.unk_id()
        self.texts = [b""] * len(numbers)
        for piece, i in self.ids.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        self.texts[self.unknown] = " ⁇ ".encode()
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces that go on after a space are not supported")
        self.width = max(map(len, self.ids)) + 1
        self.sorted = np.array(sorted(self.ids), f"U{self.width}")
        self.kinds = np.full(256, INNER, np.uint8)
        self.kinds[ord(" ")] = BLANK
        self.kinds[[ord(c) for c in "\n\t\r" if not any(c in p for p in self.ids)]] = ALONE
        self.text_data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.text_begin = np.cumsum([0, *map(len, self.texts)])
        self.beyond = np.char.add(self.sorted, "\U0010ffff").astype(f"U{self.width}")
        self.lengths = np.char.str_len(self.sorted)
        self._index_merges()
        self.stay_apart = lru_cache(1 << 16)(self._stay_apart)
        self._forget()

    def merged(self, text: str, seen: list[tuple[float, str, str]] | None = None) -> list[str]:
        """The pieces that merging the best pair again and again leaves, leftmost first among equals.

        ``seen`` collects the score of each merge, and the first and last part after it.
        """
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(ranks)
            if best == -np.inf:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if seen is not None:
                seen.append((best, parts[0], parts[-1]))
        return parts

    def _index_merges(self) -> None:
        """Record how the first and the last part of each piece grow while it is merged, and which pairs merge."""
        names = self.sorted.tolist()
        place, n = {p: k for k, p in enumerate(names)}, len(names)
        self.grown = np.zeros((2, n, self.width), np.int32)
        self.growth = np.full((2, n, self.width), -np.inf, np.float32)
        self.irregular = np.zeros(n + 1, bool)
        joins = {}
        for k, name in enumerate(names):
            for cut in range(1, len(name)):
                left, right = place.get(name[:cut]), place.get(name[cut:])
                if left is not None and right is not None:
                    joins[left * n + right] = self.scores[name]
            seen: list[tuple[float, str, str]] = []
            whole = self.merged(name, seen) == [name] and name[0] in place and name[-1] in place
            if not whole or any(a[0] < b[0] for a, b in zip(seen, seen[1:])):
                self.irregular[k] = True
                continue
            for side, part in enumerate((name[0], name[-1])):
                stage = 0
                self.grown[side, k, 0] = place[part]
                for score, *ends in seen:
                    if ends[side] != part:
                        part = ends[side]
                        self.growth[side, k, stage] = score
                        stage += 1
                        self.grown[side, k, stage] = place[part]
        self.pairs = np.array(sorted(joins), np.int64)
        self.pair_scores = np.array([joins[p] for p in self.pairs.tolist()], np.float32)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of these two pieces (or of the second, if nothing comes before) leaves them."""
        parts = [str(self.sorted[k]) for k in (left, right) if k < len(self.sorted)]
        return self.merged("".join(parts)) == parts

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each two pieces as they are; the left one may be missing (the number of pieces).

        Both pieces grow in the order of their merges' scores.  They stay apart unless, at some stage, the last part
        of the left and the first part of the right merge before either grows.  Pieces whose own merges are not in
        the order of their scores are merged in full instead.
        """
        n, good = len(self.sorted), np.ones(len(left), bool)
        odd = self.irregular[left] | self.irregular[right]
        for k in np.flatnonzero(odd).tolist():
            good[k] = self.stay_apart(int(left[k]), int(right[k]))
        at = np.flatnonzero(~odd & (left < n))
        left, right = left[at], right[at]
        i, j = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        while len(at):
            pair = self.grown[1, left, i].astype(np.int64) * n + self.grown[0, right, j]
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            score = np.where(self.pairs[found] == pair, self.pair_scores[found], -np.inf)
            of_left, of_right = self.growth[1, left, i], self.growth[0, right, j]
            joined = (score > of_left) & (score >= of_right)
            good[at[joined]] = False
            on = ~joined & (np.maximum(of_left, of_right) > -np.inf)
            first = of_left >= of_right
            at, left, right, i, j = at[on], left[on], right[on], (i + first)[on], (j + ~first)[on]
        return good

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End, length and piece of every occurrence of every piece in the joined words."""
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, self.width)).view(f"U{self.width}")[:, 0]
        order = np.argsort(suffixes)
        ranked = suffixes[order]
        low = np.searchsorted(ranked, self.sorted)
        times = np.searchsorted(ranked, self.beyond, "right") - low
        piece = np.repeat(np.arange(len(times)), times)
        begin = order[ragged(low, times)]
        return begin + self.lengths[piece], self.lengths[piece], piece

    def _learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        text = np.array([GAP.join(words).replace(" ", SPACE) + GAP * self.width]).view(np.uint32)
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes + 1) - sizes - 1
        ends, lengths, piece = self._edges(text)
        none = len(self.sorted)
        last, back = np.full(len(text) + 1, none), np.ones(len(text) + 1, np.int64)
        depth = ends - np.repeat(starts, sizes + 1)[ends - 1]
        order = np.argsort(depth, kind="stable")
        steps = np.searchsorted(depth[order], np.arange(1, sizes.max() + 2))
        for a, b in zip(steps, steps[1:]):
            at = order[a:b]
            good = at[self.fits(last[ends[at] - lengths[at]], piece[at])]
            last[ends[good]], back[ends[good]] = piece[good], lengths[good]
        # Walk back from the end of every word; what is passed, in order of position, are the pieces.
        passed, at, first_places = np.zeros(len(text) + 1, bool), starts + sizes, np.zeros(len(text) + 1, bool)
        first_places[starts] = True
        while len(at):
            passed[at] = True
            at = at - back[at]
            at = at[~first_places[at]]
        found = np.flatnonzero(passed)
        rows = last[found]
        strange = rows == none
        for char in set(text[found[strange] - 1].tolist()).difference(self.strange):
            self.strange[char] = len(self.begin) - 1
            numbers = [self.bytes.get(b, self.unknown) for b in chr(char).encode()] if self.bytes else [self.unknown]
            self.flat, self.begin = np.append(self.flat, numbers).astype(np.int32), np.append(self.begin, self.begin[-1] + len(numbers))
        rows[strange] = [self.strange[c] for c in text[found[strange] - 1].tolist()]
        times = np.diff(self.begin)[rows]
        per_word = np.bincount(np.searchsorted(starts, found, "left") - 1, times, len(words)).astype(np.int64)
        first = len(self.begin) - 1
        self.flat = np.concatenate([self.flat, self.flat[ragged(self.begin[rows], times)]])
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(per_word)])
        self.known.update(zip(words, range(first, first + len(words))))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words of all texts in a row, each with the spaces before it, and where each text's begin.

        Every text but an empty one gets a space in front.  Characters that no piece holds stand alone.
        """
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
        none, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(blank, texts, none)))
        kind = self.kinds[data]
        before = np.concatenate([[ALONE], kind[:-1]])[:len(kind)]
        begins = (kind == ALONE) | ((kind == BLANK) & (before != BLANK)) | ((kind == INNER) & (before == ALONE))
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        return pa.LargeStringArray.from_buffers(len(starts), ends, pa.py_buffer(np.ascontiguousarray(data))), np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts in a row, and where each text's begin; null and empty texts have none."""
        if len(self.known) > REMEMBERED:
            self._forget()
        words, first = self.split(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if new:
            self._learn(new)
        rows = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        times = self.begin[rows + 1] - self.begin[rows]
        total = np.concatenate([[0], np.cumsum(times)])
        return self.flat[ragged(self.begin[rows], times)], total[first]

    def _forget(self) -> None:
        """Keep only the single pieces: entry k is piece k of the sorted vocabulary."""
        self.known, self.strange = {}, {}
        self.flat = np.array([self.ids[p] for p in self.sorted.tolist()], np.int32)
        self.begin = np.arange(len(self.flat) + 1)

    def decode(self, numbers: np.ndarray, begin: np.ndarray) -> pa.Array:
        """The bytes of each text from its piece numbers, without the space that encoding puts in front."""
        sizes = self.text_begin[numbers + 1] - self.text_begin[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])[begin]
        some = np.diff(ends) > 0
        data = np.delete(self.text_data[ragged(self.text_begin[numbers], sizes)], ends[:-1][some])
        ends[1:] -= np.cumsum(some)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(data)])


_held: dict[int, Vocabulary] = {}


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode whole texts and decode them again: (doc_id, pieces, n_pieces, restored), one row per row of ``docs``.

    ``model`` is a SentencePiece BPE model file, by default the one in the folder that TOKENIZER_DIR names.
    ``restored`` tells whether decoding gives the text back; the model itself writes its space mark U+2581 as a
    space.  Null and empty texts have no pieces.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        content = file.read()
    shared, number = docs.sparkSession.sparkContext.broadcast(content), hash(content)

    def run(batches):
        if number not in _held:  # a worker process runs many tasks
            _held.clear()
            _held[number] = Vocabulary(shared.value)
        vocabulary = _held[number]
        for piece in text_pieces(batches, "text"):
            found, begin = vocabulary.encode(piece.column("text"))
            text = pc.replace_substring(pc.fill_null(piece.column("text"), ""), SPACE, " ")
            same = pc.equal(vocabulary.decode(found, begin), text.cast(pa.large_string()).cast(pa.large_binary()))
            lists = pa.ListArray.from_arrays(begin.astype(np.int32), pa.array(found))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), lists, pa.array(np.diff(begin)), same],
                                             ["doc_id", "pieces", "n_pieces", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, pieces array<int>, n_pieces bigint, restored boolean")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece numbers of every document."""
    return encoded(read_table(spark, root, "documents"))
