"""Encoding texts with the pieces of a SentencePiece model, and decoding them, in numpy batches.

Texts are split before each space, as no piece continues across one, and every distinct word is segmented
once per task. Words of equal length are segmented together. A hash of any substring, looked up among the
sorted hashes of all pieces, tells whether the substring is a piece and how it scores.

Models of the unigram kind take the segmentation with the highest total score, found position by position
with back-pointers. Models of the byte-pair kind are defined by merging the best neighbouring pair first;
the highest total score would give other pieces than the model's own, so their words are merged instead.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import map_texts
from quarry.plans import read

SPACE = "▁"  # how a piece writes a space
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Words above this length are merged one by one, with a queue.
LONG_WORD = 256
# Words whose ids a task remembers; beyond that it starts afresh. About 200 bytes each.
REMEMBERED_WORDS = 500_000
TEXTS_AT_ONCE = 2000
FACTOR = 0x9E3779B97F4A7C15
NEVER = -np.inf


class PieceTable:
    """The pieces and scores of a model, and the segmentation of words by them.

    ``pieces`` lists each id's text and ``scores`` its score. ``byte_ids`` are the ids of the 256 bytes,
    which write what no piece covers; ``merging`` marks models of the byte-pair kind.
    """

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], special: set[int], merging: bool):
        self.merging, self.byte_ids = merging, np.array(byte_ids, dtype=np.int32)
        usual = [i for i in range(len(pieces)) if i not in special and i not in set(byte_ids)]
        self.longest = max(len(pieces[i]) for i in usual)
        steps = max(LONG_WORD, self.longest) + 2
        self.up, self.down = (np.cumprod(np.array([1, *[f] * (steps - 1)], dtype=np.uint64))
                              for f in (FACTOR, pow(FACTOR, -1, 2 ** 64)))
        keys = np.array([self.sums(np.array([[*map(ord, pieces[i])]], dtype=np.uint64))[0, -1] for i in usual], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(usual, dtype=np.int32)[order]
        self.scores = np.array(scores)[self.ids]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces have the same hash or text")
        self.by_text = {pieces[i]: (scores[i], i) for i in usual}
        self.written = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for i in special:
            self.written[i] = b""
        for value, i in enumerate(byte_ids):
            self.written[i] = bytes([value])
        self.known: dict[str, bytes] = {}

    def sums(self, letters: np.ndarray) -> np.ndarray:
        """Running hashes of words given as rows of character codes."""
        return np.cumsum(np.pad((letters + np.uint64(1)) * self.up[:letters.shape[1]], ((0, 0), (1, 0))), axis=1, dtype=np.uint64)

    def look_up(self, sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and place in the piece table of each substring; no piece scores minus infinity."""
        rows = np.arange(len(sums))[:, None]
        key = (sums[rows, ends] - sums[rows, begins]) * self.down[begins]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.scores[at], NEVER), at

    def merge(self, sums: np.ndarray) -> list[list[int]]:
        """Boundaries of the pieces of equally long words, merging the best pair of each in every round."""
        n, length = len(sums), sums.shape[1] - 1
        done: list[list[int]] = [[]] * n
        row, edges = np.arange(n), np.tile(np.arange(length + 1), (n, 1))
        pairs = self.look_up(sums, edges[:, :-2], edges[:, 2:])[0] if length > 1 else np.zeros((n, 0))
        while len(row):
            best = pairs.argmax(axis=1) if pairs.shape[1] else np.zeros(len(row), dtype=int)
            more = pairs[np.arange(len(row)), best] > NEVER if pairs.shape[1] else np.zeros(len(row), dtype=bool)
            for i in np.flatnonzero(~more):
                done[row[i]] = edges[i].tolist()
            row, edges, pairs, best = row[more], edges[more], pairs[more], best[more]
            if not len(row):
                break
            own = np.arange(len(row))
            keep = np.ones(edges.shape, dtype=bool)
            keep[own, best + 1] = False
            edges = edges[keep].reshape(len(row), -1)
            pairs = pairs[keep[:, 1:-1]].reshape(len(row), -1)
            for shift in (-1, 0):  # the merged piece's pairs with its neighbours are new
                at = best + shift
                ok = np.flatnonzero((at >= 0) & (at < pairs.shape[1]))
                if len(ok):
                    pairs[ok, at[ok]] = self.look_up(sums[row[ok]], edges[ok, at[ok]][:, None], edges[ok, at[ok] + 2][:, None])[0][:, 0]
        return done

    def likeliest(self, sums: np.ndarray) -> list[list[int]]:
        """Boundaries of the pieces with the highest total score, for equally long words."""
        n, length = len(sums), sums.shape[1] - 1
        total = np.full((n, length + 1), NEVER)
        total[:, 0] = 0
        back = np.zeros((n, length + 1), dtype=np.int64)
        unknown = self.scores.min() - 10
        for end in range(1, length + 1):
            begins = np.arange(max(0, end - self.longest), end)
            score = self.look_up(sums, np.tile(begins, (n, 1)), np.full((n, 1), end))[0]
            score[:, -1] = np.maximum(score[:, -1], unknown)  # a single character can always be written in bytes
            candidates = total[:, begins] + score
            best = candidates.argmax(axis=1)
            total[:, end], back[:, end] = candidates[np.arange(n), best], begins[best]
        found = []
        for steps in back.tolist():
            edges = [length]
            while edges[-1]:
                edges.append(steps[edges[-1]])
            found.append(edges[::-1])
        return found

    def merge_long(self, word: str) -> list[int]:
        """Boundaries of the pieces of one long word: best pairs come from a queue, stale ones are skipped."""
        after, before, alive = list(range(1, len(word) + 1)), list(range(-1, len(word))), [True] * len(word)
        queue: list[tuple[float, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and after[a] < len(word):
                end = after[after[a]]
                if end - a <= self.longest and (hit := self.by_text.get(word[a:end])):
                    heapq.heappush(queue, (-hit[0], a, end))

        for a in range(len(word)):
            offer(a)
        while queue:
            _, a, end = heapq.heappop(queue)
            if alive[a] and after[a] < len(word) and after[after[a]] == end:
                alive[after[a]], after[a], before[end] = False, end, a
                offer(before[a])
                offer(a)
        return [*(a for a in range(len(word)) if alive[a]), len(word)]

    def ids_of(self, word: str, edges: list[int]) -> bytes:
        """The ids between boundaries, four bytes each; characters that are no piece are written in bytes."""
        ids = array("i")
        for a, b in pairwise(edges):
            if hit := self.by_text.get(word[a:b]):
                ids.append(hit[1])
            else:
                ids.extend(self.byte_ids[list(word[a:b].encode())].tolist())
        return ids.tobytes()

    def learn(self, words: set[str]) -> None:
        """Segment the words not remembered yet, equally long ones together."""
        new = {word for word in words if word not in self.known}
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = words
        by_length: dict[int, list[str]] = {}
        for word in new:
            by_length.setdefault(len(word), []).append(word)
        for length, same in by_length.items():
            if length > LONG_WORD and self.merging:
                edges = map(self.merge_long, same)
            else:
                self.extend(length)
                some = max(1, 2_000_000 // (length * (1 if self.merging else self.longest)))
                edges = chain.from_iterable(
                    (self.merge if self.merging else self.likeliest)(self.sums(
                        np.frombuffer("".join(same[i:i + some]).encode("utf-32-le"), dtype=np.uint32)
                        .reshape(-1, length).astype(np.uint64))) for i in range(0, len(same), some))
            self.known.update((word, self.ids_of(word, e)) for word, e in zip(same, edges))

    def extend(self, length: int) -> None:
        """Have enough powers for words of this length."""
        if length + 2 > len(self.up):
            self.up, self.down = (np.cumprod(np.array([1, *[f] * (2 * length)], dtype=np.uint64))
                                  for f in (FACTOR, pow(FACTOR, -1, 2 ** 64)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        words = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.learn(set(chain.from_iterable(words)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), dtype=np.int32) for own in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some piece ids, without the space that encoding puts first."""
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def load_pieces(path: str, merging: bool) -> PieceTable:
    """The piece table of a model file, loaded once per Python process."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    return PieceTable([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                      [i for i in ids if model.is_byte(i)], special, merging)


def encode_pieces(docs: DataFrame, model: str, merging: bool = True, keep: tuple[str, ...] = ("doc_id",),
                  text: str = "text") -> DataFrame:
    """The ``keep`` columns of every document, its ``ids``, and whether decoding them gives the text (``restored``).

    ``model`` is a model file that every executor has at that path; environment variables in it are
    resolved there. ``merging`` says that the model is of the byte-pair kind. No begin or end pieces are
    added. A null or empty text has no ids. A text that itself holds the sign that pieces use for a space
    reads back with a space there. Repeated rows and null ids are encoded like any other row; an empty
    table gives an empty result; extra columns are ignored.
    """
    def make():
        table = load_pieces(os.path.expandvars(model), merging)

        def both(texts: list[str | None]) -> list[tuple]:
            done = []
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                some = [t or "" for t in texts[i:i + TEXTS_AT_ONCE]]
                done += [(ids, table.decode(ids) == t) for ids, t in zip(table.encode(some), some)]
            return done
        return both

    return map_texts(docs, "ids array<int>, restored boolean", make, keep, text)


def document_pieces(spark: SparkSession, root: str, model: str = "$TOKENIZER_DIR/piece_bpe_32k.model") -> DataFrame:
    """Every document as piece ids, their number, and whether they decode to the same text."""
    return encode_pieces(read(spark, root, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "restored", "ids")
