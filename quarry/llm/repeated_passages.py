"""Removing passages of 100 bytes or more that occur earlier in the corpus, exactly and byte by byte.

A passage can only repeat where a short string inside it does. Of the 69 strings of 32 bytes in a window of
100, the one with the smallest hash is the window's anchor: equal windows have equal anchors, at the same
place. So all windows of a text are cut into stretches with a common anchor, stretches meet by the anchor's
hash, and most of the text is settled there: an anchor found once has no repeats, and of equal stretches all
but the earliest are repeats. What is left, different stretches around the same anchor, is dealt into
shards. Each shard sorts its suffixes, and common prefixes show which windows occur earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.suffix_array import first_occurrences
from quarry.plans import read
from quarry.sinks.files import stored

WINDOW = 100
ANCHOR = 32
CHUNK_BYTES = 1 << 20
SHARD_BYTES = 2 << 20
# Different stretches around one anchor that are compared in one shard; more are split over shards.
STRETCHES_PER_SHARD = 4096
SEEN = 1 << 20  # stretches that a task remembers

BASE = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 32) - 1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with all bits depending on all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=4)
def powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    made = []
    for factor in (base, pow(base, -1, 2 ** 64)):
        steps = np.full(n, factor, dtype=np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps))
    return made[0], made[1]


class Hashes:
    """Hashes of any stretch of a byte array that depend on its bytes alone."""

    def __init__(self, text: np.ndarray, base: int = BASE):
        up, self.down = powers(1 << max(16, int(len(text)).bit_length()), base)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[:len(text)])])

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[begins]) * self.down[begins])


class Seen:
    """The earliest places at which a task met recent stretches, in a table of fixed size.

    A passage found in many documents then leaves each task a few times, not once per document. A stretch that
    another one has pushed out of the table is only sent again.
    """

    def __init__(self, size: int = SEEN):
        self.rows = np.full((size, 4), np.iinfo(np.int64).max)

    def earlier(self, key: np.ndarray, content: np.ndarray, doc: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Whether each of some different stretches was met at an earlier place; the others are remembered."""
        slot = (mixed(key ^ content) % np.uint64(len(self.rows))).astype(np.int64)
        new = np.column_stack([key.view(np.int64), content.view(np.int64), doc, low])
        old = self.rows[slot]
        before = (old[:, 2] < doc) | ((old[:, 2] == doc) & (old[:, 3] < low))
        found = (old[:, :2] == new[:, :2]).all(axis=1) & before
        self.rows[slot[~found]] = new[~found]
        return found


def stretches(docs: np.ndarray, begins: np.ndarray, texts: list[bytes], seen: Seen) -> dict[str, np.ndarray]:
    """The stretches of some texts: document, first and last window, anchor and content hashes.

    A text can be a part of its document's; ``begins`` says where in it each one starts.

    ``settled`` stretches equal an earlier one of the same call or in ``seen``; neighbouring ones are joined.
    """
    text = np.frombuffer(b"".join(texts), dtype=np.uint8)
    size = np.array([len(t) for t in texts])
    end = np.cumsum(size)
    hashes = Hashes(text)
    n = len(text) - ANCHOR + 1
    grams = mixed((hashes.sums[ANCHOR:] - hashes.sums[:n]) * hashes.down[:n])
    # The hash above and the place below, so that the leftmost of equal strings counts as the smallest.
    least = (grams & ~PLACE) | np.arange(n, dtype=np.uint64)
    reach, width = WINDOW - ANCHOR + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[:width - reach], least[reach - width:])
    anchor = (least & PLACE).astype(np.int64)
    full = size >= WINDOW
    window_doc = np.repeat(np.flatnonzero(full), size[full] - WINDOW + 1)
    before = np.cumsum(np.where(full, size - WINDOW + 1, 0)) - np.where(full, size - WINDOW + 1, 0)
    start = np.arange(len(window_doc)) - before[window_doc] + (end - size)[window_doc]
    anchor = anchor[start]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (window_doc[1:] != window_doc[:-1])])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    doc, low, high = window_doc[first], start[first], start[last]
    key, content = grams[anchor[first]], hashes.of(low, high + WINDOW)
    place = (end - size - begins)[doc]
    earliest = np.unique(key ^ (content * np.uint64(BASE)), return_index=True, return_inverse=True)
    same = earliest[1][earliest[2]]
    settled = (docs[doc] != docs[doc[same]]) | (low - place != low[same] - place[same])
    one = np.flatnonzero(~settled)
    settled[one] = seen.earlier(key[one], content[one], docs[doc[one]], (low - place)[one])
    # Joined stretches get a hash of their own, which keeps them apart and spreads them evenly.
    head = ~settled | np.concatenate([[True], ~settled[:-1] | (doc[1:] != doc[:-1])])
    tail = np.append(np.flatnonzero(head)[1:], len(head)) - 1
    own = mixed(key + docs[doc].astype(np.uint64) * np.uint64(BASE) + (low - place).astype(np.uint64))
    return {"doc": docs[doc][head], "low": (low - place)[head], "high": high[tail] - place[head],
            "key": np.where(settled, own, key)[head].view(np.int64), "content": content[head].view(np.int64),
            "settled": settled[head]}


STRETCH = pa.schema([("doc", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("key", pa.int64()),
                     ("content", pa.int64()), ("settled", pa.bool_())])


def find_stretches(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """The stretches of all texts of at least one window, some texts at a time.

    Long texts are cut into parts that share the bytes of one window but the last, so each window is in one part.
    """
    seen = Seen()
    for batch in batches:
        whole = sorted((d, t.encode()) for d, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        texts = [(d, begin, t[begin:begin + chunk_bytes + WINDOW - 1]) for d, t in whole
                 for begin in range(0, len(t) - WINDOW + 1, chunk_bytes)]
        while texts:
            size = np.cumsum([len(t) for *_, t in texts])
            some = max(1, int(np.searchsorted(size, chunk_bytes)))
            chunk, texts = texts[:some], texts[some:]
            found = stretches(*(np.array([c[i] for c in chunk], dtype=np.int64) for i in (0, 1)), [t for *_, t in chunk], seen)
            yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in STRETCH], schema=STRETCH)


def compare_stretches(shard: pd.DataFrame) -> pd.DataFrame:
    """Repeats among a shard's stretches, and for ``split`` anchors the windows that are first here.

    The former have no ``one`` and ``two``; the latter have two hashes of their bytes there, by which they
    meet the first windows of other shards.
    """
    shard = shard.drop_duplicates(["doc", "low"]).sort_values(["doc", "low"])
    text = np.frombuffer(b"".join(shard["bytes"]), dtype=np.uint8)
    size = shard["bytes"].str.len().to_numpy()
    count = size - WINDOW + 1
    begin = np.cumsum(size) - size
    row = np.repeat(np.arange(len(shard)), count)
    within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    windows = begin[row] + within
    is_first = first_occurrences(text.astype(np.int64), windows, WINDOW) == windows
    doc, low = shard["doc"].to_numpy()[row], shard["low"].to_numpy()[row] + within
    # Runs of repeated windows of one stretch become one row.
    repeat = np.flatnonzero(~is_first)
    head = np.flatnonzero(np.concatenate([[True], (np.diff(repeat) != 1) | (np.diff(row[repeat]) != 0)])[:len(repeat)])
    tail = np.append(head[1:], len(repeat))[:len(head)] - 1
    repeats = pd.DataFrame({"doc": doc[repeat[head]], "low": low[repeat[head]], "high": low[repeat[tail]]})
    open_ = np.flatnonzero(is_first & shard["split"].to_numpy()[row])
    if not len(open_):
        return repeats.assign(one=pd.NA, two=pd.NA)
    hashes = [Hashes(text, base).of(windows[open_], windows[open_] + WINDOW).view(np.int64) for base in (BASE, BASE + 2)]
    return pd.concat([repeats, pd.DataFrame({"doc": doc[open_], "low": low[open_], "high": low[open_],
                                             "one": hashes[0], "two": hashes[1]})]).astype({"one": "Int64", "two": "Int64"})


def cut_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of each document's listed stretches."""
    for batch in batches:
        rows = [(doc, s["low"], s["key"], text[s["low"]:s["high"] + WINDOW])
                for doc, text, listed in zip(batch["doc"], batch["text"].str.encode("utf-8"), batch["listed"]) for s in listed]
        yield pd.DataFrame(rows, columns=["doc", "low", "key", "bytes"])


def repeated_windows(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc, low, high``: runs of windows of ``docs`` (``doc, text``) whose bytes occur earlier."""
    long_enough = docs.where(F.col("doc").isNotNull() & (F.octet_length("text") >= WINDOW))
    found = long_enough.mapInArrow(
        lambda batches: find_stretches(batches, chunk_bytes), "doc long, low long, high long, key long, content long, settled boolean")
    anchor, equal = Window.partitionBy("key"), Window.partitionBy("key", "content")
    met = found.withColumn("contested", F.min("content").over(anchor) != F.max("content").over(anchor)) \
        .withColumn("repeat", F.col("settled") | (F.struct("doc", "low") != F.min(F.struct("doc", "low")).over(equal)))
    met = stored(met.where("repeat or contested").drop("content", "settled", "contested"), "stretches")
    open_ = met.where("not repeat")

    crowded = open_.groupBy("key").agg(F.ceil(F.count("*") / STRETCHES_PER_SHARD).alias("parts")).where("parts > 1")
    shards = 1 + open_.agg(F.coalesce(F.sum(F.col("high") - F.col("low") + WINDOW), F.lit(0))).first()[0] // SHARD_BYTES
    listed = open_.groupBy("doc").agg(F.collect_list(F.struct("low", "high", "key")).alias("listed"))
    pieces = long_enough.join(listed, "doc").mapInPandas(cut_stretches, "doc long, low long, key long, bytes binary")
    part = F.pmod(F.xxhash64("doc"), F.coalesce("parts", F.lit(1)))
    sharded = pieces.join(crowded, "key", "left").select(
        "doc", "low", "bytes", F.col("parts").isNotNull().alias("split"),
        F.pmod(F.xxhash64("key", part), F.lit(shards)).alias("shard"))
    compared = stored(sharded.groupBy("shard").applyInPandas(
        compare_stretches, "doc long, low long, high long, one long, two long"), "repeats")
    place = F.struct("doc", "low")
    across = compared.where("one is not null").withColumn(
        "first", F.min(place).over(Window.partitionBy("one", "two"))).where(place != F.col("first"))
    return met.where("repeat").select("doc", "low", "high").unionByName(
        compared.where("one is null").select("doc", "low", "high")).unionByName(across.select("doc", "low", "high"))


def without_runs(text: bytes, runs) -> tuple[bytes, int]:
    """``text`` without the bytes of the windows in ``runs``, and the number of unbroken stretches removed."""
    kept, spans, done = [], 0, -1
    for low, high in sorted((r["low"], r["high"] + WINDOW) for r in runs):
        if low > done:
            kept.append(text[max(done, 0):low])
            spans += 1
        done = max(done, high)
    return b"".join([*kept, text[max(done, 0):]]), spans


def remove_repeats(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every row of ``docs`` (``doc_id`` long, ``text``).

    Removes each byte covered by 100 bytes that also start earlier: in a document with a smaller id, or
    further ahead in the same one. ``kept`` holds the other bytes; a cut can split a character. Null texts
    count as empty. Rows with a null id are kept whole and compared with nothing; rows that repeat an id
    count as one document, and what is removed from one is removed from all. An empty table gives an empty
    result; extra columns are ignored. ``chunk_bytes`` of text are searched at once, which bounds the memory.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_windows(docs, chunk_bytes).groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, texts, runs = (batch.column(n) for n in ("doc", "text", "runs"))
            rows = [(len(raw), *without_runs(raw, r or ()))
                    for raw, r in zip((t.encode() for t in texts.to_pylist()), runs.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array([n for n, _, _ in rows], pa.int64()), pa.array([n - len(k) for n, k, _ in rows], pa.int64()),
                 pa.array([s for _, _, s in rows], pa.int64()), pa.array([k for _, k, _ in rows], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(runs, "doc", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from every document as repeated text, and the checksum of what is kept."""
    return remove_repeats(read(spark, root, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
