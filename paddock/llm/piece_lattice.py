"""Encode text into the pieces of a SentencePiece vocabulary, best segmentations first, and decode it again."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNKS_KEPT = 400_000
LONG_CHUNK = 64
SPACE = "▁"
_ENCODED = "n_pieces long, score double, ids array<int>, alternatives array<struct<score double, edits array<struct<at int, length int, ids array<int>>>>>"


def _hash_step(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    hashes = (hashes + codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(31))


def _hash(piece: str) -> int:
    value = np.zeros(1, np.uint64)
    for character in piece:
        value = _hash_step(value, np.array([ord(character)], np.uint64))
    return int(value[0])


class Pieces:
    """A vocabulary: piece strings with ids and log-probabilities, and byte pieces for all other characters."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        self.bytes_ = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
        names = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in names}
        if all(s == int(s) for s in scores.values()):
            # A merge list: its scores are ranks, and a piece's share of a text falls with its rank (Zipf's law).
            total = math.log(sum(1 / (2 - s) for s in scores.values()))
            scores = {i: -math.log(2 - s) - total for i, s in scores.items()}
        self.ids = {model.id_to_piece(i).replace(SPACE, " "): (i, scores[i]) for i in names}
        self.names = {i: piece for piece, (i, _) in self.ids.items()}
        self.byte_score = min(scores.values()) - 2
        self.longest = max(map(len, self.ids))
        hashed = sorted((_hash(piece), *self.ids[piece]) for piece in self.ids)
        self.hashes = np.array([h[0] for h in hashed], np.uint64)
        self.hashed_ids = np.array([h[1] for h in hashed], np.int32)
        self.hashed_scores = np.array([h[2] for h in hashed])
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.hashes >> np.uint64(44)] = True
        self.starts = {piece[:n] for piece in self.ids for n in range(1, len(piece) + 1)}
        crossing = any(re.search(r"[^ ] |.\n|\n.", piece, re.S) for piece in self.ids)
        #: No piece lies across the ends of a chunk, so chunks can be segmented one by one.
        self.chunks = re.compile(r".+" if crossing else r" *[^ \n]+| +|\n", re.S)

    def segmentations(self, chunk: str, count: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``count`` most likely segmentations with their scores; of equal ones, that with the shorter last piece leads.

        A forward pass finds the best score up to each position. It is the
        exact remaining cost of the search that then runs backward from the
        end, which so completes segmentations in order of their scores. No
        position is left more than ``count`` times: further ways from it to the
        end can't be among the best. So the work grows with the chunk's length,
        however many segmentations are equally good.
        """
        ids, starts, end = self.ids, self.starts, len(chunk)
        best = [0.0] + [-math.inf] * end
        into: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(end + 1)]
        via = [0] * (end + 1)  # the best edge into each position

        def add(i: int, j: int, gain: float, raw: tuple[int, ...]) -> None:
            if best[i] + gain >= best[j]:
                best[j], via[j] = best[i] + gain, len(into[j])
            into[j].append((i, gain, raw))

        for i in range(end):
            single = False
            for j in range(i + 1, end + 1):
                part = chunk[i:j]
                if part not in starts:
                    break
                if found := ids.get(part):
                    single |= j == i + 1
                    add(i, j, found[1], found[:1])
            if not single:
                raw = self.raw(chunk[i])
                add(i, i + 1, self.byte_score * len(raw), raw)
        tail, at = (), end
        while at:
            at, _, raw = into[at][via[at]]
            tail = (raw, tail)
        found, queue, left, order = [(best[end], _flat(tail))], [(-best[end], 0, (), end, 0.0)], [0] * (end + 1), 0
        while queue and len(found) < count:
            cost, _, tail, at, score = heapq.heappop(queue)
            if not at:
                if (flat := _flat(tail)) != found[0][1]:
                    found.append((-cost, flat))
                continue
            left[at] += 1
            if left[at] <= count:
                for i, gain, raw in into[at]:
                    order -= 1  # the newest of equals goes on, straight to the start
                    heapq.heappush(queue, (-(best[i] + gain + score), order, (raw, tail), i, score + gain))
        return found

    def raw(self, character: str) -> tuple[int, ...]:
        """The byte pieces of a character that has no piece."""
        return tuple(self.bytes_[b] for b in character.encode())

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        raw = {i: bytes([b]) for b, i in self.bytes_.items()}
        return b"".join(raw[i] if i in raw else self.names[i].encode() for i in ids).decode()[1:]


def _flat(tail: tuple) -> tuple[int, ...]:
    ids: list[int] = []
    while tail:
        ids += tail[0]
        tail = tail[1]
    return tuple(ids)


class _Lattice:
    """All edges of many chunks of one length, by piece length and start: ids and scores, with -inf where no piece fits."""

    def __init__(self, pieces: Pieces, chunks: list[str]) -> None:
        self.size, self.many = len(chunks[0]), len(chunks)
        codes = np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(self.many, self.size).T.astype(np.uint64)
        self.spans = range(1, min(self.size, pieces.longest) + 1)
        self.scores, self.ids = {}, {}
        hashes = np.zeros((self.size, self.many), np.uint64)
        for span in self.spans:
            hashes = _hash_step(hashes[: self.size - span + 1], codes[span - 1 :])
            score, ids = np.full(hashes.shape, -np.inf), np.full(hashes.shape, -1, np.int32)
            at = np.nonzero(pieces.likely[hashes >> np.uint64(44)])
            wanted = hashes[at]
            place = np.minimum(np.searchsorted(pieces.hashes, wanted), len(pieces.hashes) - 1)
            real = pieces.hashes[place] == wanted
            at = tuple(axis[real] for axis in at)
            score[at], ids[at] = pieces.hashed_scores[place[real]], pieces.hashed_ids[place[real]]
            if span == 1:
                utf8 = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
                score = np.where(ids < 0, utf8 * pieces.byte_score, score)
            self.scores[span], self.ids[span] = score, ids

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best score up to each position, and per path step from the end backward, the length of its piece and its start."""
        ahead = np.zeros((self.size + 1, self.many))
        via = np.zeros((self.size + 1, self.many), np.int32)
        for end in range(1, self.size + 1):
            ahead[end] = -np.inf
            for span in range(1, min(end, len(self.spans)) + 1):
                score = ahead[end - span] + self.scores[span][end - span]
                better = score > ahead[end]
                ahead[end][better], via[end][better] = score[better], span
        lengths, starts, at = [], [], np.full(self.many, self.size)
        while at.any():
            lengths.append(via[at, np.arange(self.many)])
            at = at - lengths[-1]
            starts.append(at)
        return ahead, np.array(lengths), np.array(starts)

    def gaps(self, ahead: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """What the second best path loses: it has an edge off the best path, so the best path through such an edge is it."""
        behind = np.zeros((self.size + 1, self.many))
        for start in range(self.size - 1, -1, -1):
            behind[start] = np.max([self.scores[n][start] + behind[start + n] for n in self.spans if start + n <= self.size], axis=0)
        second = np.full(self.many, -np.inf)
        for span in self.spans:
            through = ahead[: self.size - span + 1] + self.scores[span] + behind[span:]
            step, chunk = np.nonzero(lengths == span)
            through[starts[step, chunk], chunk] = -np.inf
            second = np.maximum(second, through.max(axis=0))
        return np.maximum(ahead[-1] - second, 0)


class Encoder:
    """Encodes texts chunk by chunk; keeps what it knows of chunks, up to a bounded number.

    ``places`` numbers the chunks. By that number, ``scores`` has the score of
    the best segmentation, ``gaps`` what the second best loses, and ``ends``
    where the chunk's ids end in ``ids``.
    """

    def __init__(self, pieces: Pieces, count: int) -> None:
        self.pieces, self.count = pieces, count
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.others: dict[str, list[tuple[float, tuple[int, ...]]]] = {}
        self.scores, self.gaps, self.ends, self.ids = np.empty(0), np.empty(0), np.zeros(1, np.int64), np.empty(0, np.int32)

    def learn(self, chunks: set[str]) -> None:
        """Segment new chunks: those of one length together, long ones one by one."""
        by_size: dict[int, list[str]] = {}
        scores, gaps, sizes, ids = [self.scores], [self.gaps], [], [self.ids]
        for chunk in chunks:
            if len(chunk) <= LONG_CHUNK:
                by_size.setdefault(len(chunk), []).append(chunk)
                continue
            found = self.pieces.segmentations(chunk, min(self.count, 2))
            self.places[chunk] = len(self.places)
            scores.append([found[0][0]])
            gaps.append([found[0][0] - found[1][0] if len(found) > 1 else math.inf])
            sizes.append([len(found[0][1])])
            ids.append(np.array(found[0][1], np.int32))
        for own in by_size.values():
            lattice = _Lattice(self.pieces, own)
            ahead, lengths, starts = lattice.best()
            path = np.full(lengths.shape, -1, np.int32)
            for span in lattice.spans:
                at = np.nonzero(lengths == span)
                path[at] = lattice.ids[span][starts[at], at[1]]
            path, starts_, taken = path[::-1].T, starts[::-1].T, lengths[::-1].T > 0
            flat, size = path[taken], taken.sum(axis=1)
            if (flat < 0).any():
                chunk_of = np.repeat(np.arange(len(own)), size)
                raw = [(k,) if k >= 0 else self.pieces.raw(own[c][i]) for k, c, i in zip(flat.tolist(), chunk_of.tolist(), starts_[taken].tolist(), strict=True)]
                size = np.bincount(chunk_of, [len(r) for r in raw], len(own)).astype(np.int64)
                flat = np.array([k for r in raw for k in r], np.int32)
            self.places.update(zip(own, range(len(self.places), len(self.places) + len(own)), strict=True))
            scores.append(ahead[-1])
            gaps.append(lattice.gaps(ahead, lengths, starts) if self.count > 1 else np.full(len(own), np.inf))
            sizes.append(size)
            ids.append(flat)
        if sizes:
            self.scores, self.gaps, self.ids = np.concatenate(scores), np.concatenate(gaps), np.concatenate(ids)
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, float, list[dict]]]:
        """For each text, ids and score of the best segmentation, and each further one as edits of the best."""
        split = [self.pieces.chunks.findall(" " + text) if text else [] for text in texts]
        if len(self.places) > CHUNKS_KEPT or len(self.ids) > 10 * CHUNKS_KEPT:
            self._forget()
        self.learn(set().union(*split) - self.places.keys())
        return [self._encoded(chunks) for chunks in split]

    def _encoded(self, chunks: list[str]) -> tuple[np.ndarray, float, list[dict]]:
        places = np.fromiter(map(self.places.__getitem__, chunks), np.int64, len(chunks))
        sizes = self.ends[places + 1] - self.ends[places]
        at = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.ends[places] - at[:-1], sizes) + np.arange(at[-1])]
        score = float(self.scores[places].sum())
        if self.count < 2 or not chunks:
            return ids, score, []
        # The next best texts differ from the best one only in the chunks whose second choices lose least.
        gaps = self.gaps[places]
        few = np.argpartition(gaps, self.count - 2)[: self.count - 1] if len(gaps) >= self.count else np.arange(len(gaps))
        few = sorted(few[gaps[few] < math.inf].tolist())
        options = [self._others(chunks[n], float(self.scores[places[n]]), ids[at[n] : at[n + 1]]) for n in few]
        combined = [(0.0, ())]
        for own in options:
            losses = [0.0, *(loss for loss, _ in own)]
            combined = sorted((loss + more, (*picks, k)) for loss, picks in combined for k, more in enumerate(losses))[: self.count]
        others = [
            {"score": score - loss, "edits": [{"at": int(at[n]), "length": int(sizes[n]), "ids": own[k - 1][1]} for n, own, k in zip(few, options, picks, strict=True) if k]}
            for loss, picks in combined[1:]
        ]
        return ids, score, others

    def _others(self, chunk: str, score: float, ids: np.ndarray) -> list[tuple[float, tuple[int, ...]]]:
        """Losses and ids of the next best segmentations of one chunk."""
        if chunk not in self.others:
            best = tuple(ids.tolist())
            found = [(max(0.0, score - s), other) for s, other in self.pieces.segmentations(chunk, self.count) if other != best]
            self.others[chunk] = found[: self.count - 1]
        return self.others[chunk]


def encode(docs: DataFrame, model_file: str, count: int = 3) -> DataFrame:
    """Encode ``docs(doc_id, text)`` with the ``count`` most likely segmentations of each whole text.

    Returns one row per row: ``doc_id``, ``n_pieces``, ``score``
    (log-probability), ``ids``, and ``alternatives``, the next best
    segmentations from better to worse. An alternative lists ``edits`` of
    ``ids``: at position ``at``, ``length`` ids give way to others. A null or
    empty text has no ids, a score of 0 and no alternatives. Characters
    outside the vocabulary become byte pieces, so decoding always gives back
    the text.

    The vocabulary is read from ``model_file`` where the job is started and
    travels with it.
    """
    pieces = Pieces(model_file)
    kind = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces, count)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                sizes = np.array([len(r[0]) for r in rows], np.int64)
                offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([r[0] for r in rows])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array([r[1] for r in rows], pa.float64()), ids, pa.array([r[2] for r in rows], kind)],
                    ["doc_id", "n_pieces", "score", "ids", "alternatives"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {_ENCODED}")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts, ``doc_id, text``, of a table with ``doc_id`` and ``ids``; null ids give a null text."""
    pieces = Pieces(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids.as_py() is None else pieces.decode(ids.as_py()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
