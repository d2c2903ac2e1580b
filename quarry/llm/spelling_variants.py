"""Spelling variants: which words of a corpus are one edit away from a much more frequent word.

Words one edit apart share either their first half or their second, so words are grouped by each half. In a
group, the sorted list of words is searched for all of its words at once. The band of the edit matrix that can
still give one edit is computed once for each distinct prefix, however many adjacent words share it, and the
range of words behind a prefix that is already two edits away is skipped. Second halves are searched in the same
way, with the words reversed.

A half that very many words share is split by what remains of them once one letter is left out: words one edit
apart agree in that, and few others do.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import bounded_broadcast
from quarry.sinks.files import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
# A word is taken for a variant of a near one that occurs at least this many times as often.
RATIO = 10
# Words that share a half and are searched in one task.
LARGEST_GROUP = 20_000
END = np.uint32(0xFFFFFFFF)


def count_words(docs: DataFrame, letters: str = LETTERS, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the runs of ``letters`` in all texts (``text``), A to Z in lower case, and how often each occurs.

    Shorter and rarer words are left out. Null and empty texts have no words.
    """
    pattern = re.compile(f"[{letters}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                if text:  # bytes.lower changes A to Z only
                    found.update(pattern.findall(text.encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                             ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_pairs(group: np.ndarray, texts: list[str], asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(asking, found)`` of distinct texts of one group that are exactly one edit apart.

    ``texts`` are sorted within each group, and only those marked in ``asks`` are looked up.
    """
    letters = np.append(np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32), END)
    length = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    begin = np.cumsum(length) - length

    def letter(text: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        inside = (place >= 0) & (place < length[text])
        return np.where(inside, letters[np.where(inside, begin[text] + place, -1)], END)

    # How many letters each text shares with the one before it; less than none for the first of a group.
    shared = np.where(np.append(True, group[1:] != group[:-1]), -1, 0)
    same, depth = np.flatnonzero(shared == 0), 0
    while len(same):
        same = same[(letter(same, depth) == letter(same - 1, depth)) & (depth < length[same])]
        depth += 1
        shared[same] = depth

    # A prefix stands for the range of texts that begin with it, given by the first of them in `firsts`.
    firsts = np.flatnonzero(shared < 0)
    query = np.flatnonzero(asks)
    prefix = np.searchsorted(firsts, query, side="right") - 1
    # Edits between the prefix and the query's first depth - 1, depth and depth + 1 letters; 2 means two or more.
    row = np.tile(np.array([[2], [0], [1]], dtype=np.int8), len(query))
    longer, depth, asking, found = np.arange(len(texts)), 0, [], []
    while len(query):
        first = firsts[prefix]
        over = length[query] - depth + 1
        ends = np.flatnonzero((length[first] == depth) & (over >= 0) & (over <= 2))
        ends = ends[row[over[ends], ends] == 1]
        asking.append(query[ends])
        found.append(first[ends])

        longer = longer[length[longer] > depth]
        after = np.append(firsts, len(texts))[prefix + 1]
        firsts = longer[shared[longer] <= depth]
        low, high = np.searchsorted(firsts, first), np.searchsorted(firsts, after)
        came = np.repeat(np.arange(len(query)), high - low)
        prefix = np.arange(len(came)) - np.repeat(np.cumsum(high - low) - high, high - low)
        query, old = query[came], row[:, came]
        added = letter(firsts[prefix], depth)
        row = np.empty_like(old)
        row[0] = np.minimum(old[0] + (letter(query, depth - 1) != added), old[1] + 1)
        row[1] = np.minimum(np.minimum(old[1] + (letter(query, depth) != added), old[2] + 1), row[0] + 1)
        row[2] = np.minimum(old[2] + (letter(query, depth + 1) != added), row[1] + 1)
        np.minimum(row, 2, out=row)
        alone = (firsts[prefix] == query) & (np.append(firsts, len(texts))[prefix + 1] == query + 1)
        on = (row.min(axis=0) < 2) & ~alone
        prefix, query, row, depth = prefix[on], query[on], row[:, on], depth + 1
    return np.concatenate([*asking, query]), np.concatenate([*found, query])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, near, near_n`` for rows ``part, text, word, n, asks`` sorted by part and text."""
    def pairs(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        group, asks = table["part"].to_numpy(), table["asks"].to_numpy()
        asking, found = near_pairs(group, table["text"].to_pylist(), asks)
        # texts of equal length find each other; of two different lengths only the shorter one asks
        once = ~asks[found]
        word, near = np.append(asking, found[once]), np.append(found, asking[once])
        return pa.RecordBatch.from_arrays([table["word"].take(word).combine_chunks(), table["word"].take(near).combine_chunks(),
                                           table["n"].take(near).combine_chunks()], ["word", "near", "near_n"])

    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, table]) if waiting else table
        part = waiting["part"].to_numpy()
        whole = int(np.searchsorted(part, part[-1])) if len(part) else 0  # the last group may go on
        if whole:
            yield pairs(waiting.slice(0, whole))
            waiting = waiting.slice(whole)
    if waiting:
        yield pairs(waiting)


def near_words(words: DataFrame, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """``word, near, near_n``: every ordered pair of words (``word, n``) exactly one edit apart, once."""
    size = F.length("word")
    halves = []
    for shorter in (size, size - 1):  # the length of the pair's shorter word
        half = F.floor(shorter / 2).cast("int")
        for text, shares in ((F.col("word"), half), (F.reverse("word"), shorter - half)):
            first = len(halves) % 2 == 0
            halves.append(F.struct(F.xxhash64(F.lit(first), shorter, F.substring(text, F.lit(1), shares)).alias("part"),
                                   text.alias("text"), (size == shorter).alias("asks")))
    placed = words.select("word", "n", F.explode(F.array(*halves)).alias("half")).select("half.*", "word", "n")
    crowded = stored(placed.groupBy("part").count().where(F.col("count") > largest_group).select("part"), "crowded-halves")
    crowded = bounded_broadcast(crowded)
    # Without one letter, texts of equal length agree in the place of that letter too; a longer one becomes the shorter.
    places = F.sequence(F.lit(1), F.length("text"))
    without = F.transform(places, lambda i: F.concat(F.substring("text", F.lit(1), i - 1), F.substring(F.col("text"), i + 1, F.length("text"))))
    keys = F.when(F.col("asks"), F.concat(F.array(F.xxhash64("part", "text")), F.transform(
        without, lambda rest, i: F.xxhash64("part", rest, i)))).otherwise(F.transform(without, lambda rest: F.xxhash64("part", rest)))
    split = placed.join(crowded, "part", "left_semi").withColumn("part", F.explode(F.array_distinct(keys)))
    groups = placed.join(crowded, "part", "left_anti").unionByName(split)
    found = groups.repartition("part").sortWithinPartitions("part", "text").mapInArrow(_search, "word string, near string, near_n long")
    return found.repartition("word").dropDuplicates(["word", "near"])


def spelling_variants(words: DataFrame, ratio: int = RATIO, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of a vocabulary (``word`` string, ``n`` long).

    ``n_near`` counts the words that differ by exactly one inserted, deleted or replaced letter. ``form`` is the
    most frequent of them (of equally frequent ones the first in code point order) if it occurs at least ``ratio``
    times as often as the word, else null. ``root`` is where forms lead in the end: the word itself without one.
    Words must be distinct and not null. An empty vocabulary gives an empty result; extra columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    words = stored(words.select("word", "n"), "vocabulary")
    best = near_words(words, largest_group).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), "near")).alias("best"))
    often = -F.col("best.fewer") >= ratio * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.fewer")).alias("form_n")), "forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio from form to form, which bounds the length of a chain; each turn doubles the steps taken.
    most = formed.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of ``docs`` (``text``)."""
    return spelling_variants(count_words(docs))
