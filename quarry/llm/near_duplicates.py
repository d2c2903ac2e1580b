"""Near-duplicate documents: a similarity join on the Jaccard index of their five-word shingles.

Candidates come from chosen paths. Every text has a sketch of random shingles (minimum hashes). A run
splits all texts by one position of the sketch: texts that share the shingle there fall into one bucket.
Buckets that are still large are split again, by positions drawn for that bucket, and small ones are
compared pair by pair. Similar texts share most positions and so meet in some run with high probability;
the number of runs follows from the wanted recall. Texts that candidates connect form a family, and within
families the exact index of every pair decides.

Equal shingle sets are joined to one representative first, so that a text with any number of copies costs
as much as one. Inside a family only counts and one link per text leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import map_texts
from quarry.operators.groups import connected_groups
from quarry.plans import read
from quarry.sinks.files import stored

SHINGLE_WORDS = 5
# Two texts are near duplicates when the index is at least SIMILAR[0] / SIMILAR[1].
SIMILAR = (4, 5)
RECALL = 0.9999
SKETCH = 64
# Sketches that agree in fewer positions than this cannot belong to near duplicates: with an index of 0.8
# the number of agreeing positions is below it once in about a million pairs.
AGREEING = 35
SMALL_BUCKET = 32
DEPTH = 2
BRANCHES = 2
FAMILY_BLOCK = 512
SKETCHED_AT_ONCE = 8192  # bounds the memory for long texts

MIXED = np.random.default_rng(5).integers(1, 2 ** 63, size=(SKETCH, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> np.ndarray:
    """The distinct hashes of all runs of five words, sorted; a shorter text is one shingle, no words none."""
    words = np.fromiter(map(crc32, text.encode().split()), dtype=np.uint64)
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = (runs + words[i:len(words) - size + 1 + i] + np.uint64(1)) * FACTOR
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The minimum of the shingles' hashes under each of ``SKETCH`` hash functions."""
    least = np.full(SKETCH, 2 ** 31, dtype=np.uint64)
    for start in range(0, len(hashes), SKETCHED_AT_ONCE):
        np.minimum(least, ((hashes[start:start + SKETCHED_AT_ONCE] * MIXED) >> np.uint64(33)).min(axis=1), out=least)
    return least


def describe(text: str | None) -> tuple:
    """Two checksums of the shingle set, its size and its sketch."""
    hashes = shingles(text or "")
    if not len(hashes):
        return None, None, 0, None
    return (int(hashes.sum().view(np.int64)), int((hashes * (hashes >> np.uint64(7))).sum().view(np.int64)),
            len(hashes), sketch(hashes).astype(np.int32).tolist())


def links_within(sets: list[np.ndarray], weights: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set the summed ``weights`` of the sets similar to it, and the index of its linked group's first set.

    With ``left`` neither all true nor all false, only pairs across the two sides count.
    """
    size = np.array([len(s) for s in sets])
    tokens, index = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = np.bincount(index, minlength=len(tokens)) > 1
    position = np.cumsum(shared) - 1
    owner, index = owner[shared[index]], position[index[shared[index]]]
    order = np.argsort(index, kind="stable")
    owner, index = owner[order], index[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(index, [start, start + width])
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[owner[a:b], index[a:b] - start] = 1
        common += present @ present.T
    either = size[:, None] + size - common
    linked = SIMILAR[1] * common >= SIMILAR[0] * either
    np.fill_diagonal(linked, False)
    if left.any() and not left.all():
        linked &= left[:, None] != left
    group = np.arange(len(sets))
    while True:  # each set takes the smallest group among its neighbours'
        least = np.minimum(group, np.where(linked, group, len(sets)).min(axis=1))
        if (least == group).all():
            return linked @ weights, group
        group = least


def candidate_links(texts: DataFrame, runs: int) -> DataFrame:
    """Links ``a, b`` between representatives (``rep, sketch``) that may be similar."""
    first = F.explode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.xxhash64(
        run, F.element_at("sketch", run + 1))))
    placed = texts.select("rep", first.alias("bucket"))
    found = []
    for depth in range(DEPTH + 1):
        # Stored, as adaptive execution can split a join on a common bucket but not an aggregation inside it.
        sizes = stored(placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("rep").alias("least")).where("n > 1"), "bucket-sizes")
        crowded = stored(placed.join(sizes, "bucket"), "buckets")
        small = crowded.where(F.col("n") <= SMALL_BUCKET).join(texts, "rep").groupBy("bucket").agg(
            F.collect_list(F.struct("rep", "sketch")).alias("texts"))
        found.append(small.mapInPandas(compare_small, "a long, b long"))
        large = crowded.where(F.col("n") > SMALL_BUCKET)
        if depth == DEPTH:  # they share every shingle on their path: one family, to be compared exactly
            found.append(large.select(F.col("rep").alias("a"), F.col("least").alias("b")))
            break
        at = lambda branch: F.pmod(F.xxhash64("bucket", branch), F.lit(SKETCH)).cast("int")
        placed = large.join(texts, "rep").select("rep", F.explode(F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.lit(BRANCHES)),
            lambda branch: F.xxhash64("bucket", at(branch), F.element_at("sketch", at(branch) + 1))))).alias("bucket"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def compare_small(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each bucket, a link from every text to the first one whose sketch agrees enough."""
    for batch in batches:
        links = []
        for texts in batch["texts"]:
            reps = np.array([t["rep"] for t in texts])
            sketches = np.array([t["sketch"] for t in texts])
            alike = (sketches[:, None, :] == sketches).sum(axis=2) >= AGREEING
            group = np.arange(len(reps))
            while True:
                least = np.minimum(group, np.where(alike, group, len(reps)).min(axis=1))
                if (least == group).all():
                    break
                group = least
            links += [(a, b) for a, b in zip(reps, reps[group]) if a != b]
        yield pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def compare_families(members: DataFrame, docs: DataFrame) -> DataFrame:
    """``rep, links, nearest``: weighted similar texts found in each comparison, and a link to their group.

    ``members`` has ``rep, doc_id, sum, copies, family``: a document with the text and the first checksum of its
    shingles, as other documents may have the same id. Families above ``FAMILY_BLOCK`` texts are cut into blocks, and
    each pair of blocks is compared by itself; small families share a task.
    """
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("blocks"))
    tasks = 1 + members.count() // FAMILY_BLOCK
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.join(sizes, "family").withColumn("block", block).withColumn("other", other)
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks)))
                         .otherwise(F.xxhash64("family", "low", "high"))))
    # The number of members grows with the corpus, so they are never broadcast.
    texts = docs.select("doc_id", "text").join(dealt.hint("merge"), "doc_id")

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in task.groupby(["family", "low", "high"], sort=False):
            found = [shingles(t or "") for t in part["text"]]
            own = np.array([s.sum(dtype=np.uint64) for s in found]).view(np.int64) == part["sum"].to_numpy()
            part = part.assign(at=range(len(part)))[own].drop_duplicates("rep").sort_values("rep")
            sets, reps = [found[i] for i in part["at"]], part["rep"].to_numpy()
            links, group = links_within(sets, part["copies"].to_numpy(), (part["block"] == part["low"]).to_numpy())
            out.append(pd.DataFrame({"rep": reps, "links": links, "nearest": reps[group]}))
        return pd.concat(out)

    return texts.groupBy("task").applyInPandas(compare, "rep long, links long, nearest long")


def near_duplicate_groups(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """``doc_id, class_id, n_links`` of every row of ``docs`` (``doc_id`` long, ``text``).

    ``n_links`` counts the other documents with an index of at least 0.8, copies included. ``class_id`` is
    the smallest id that such links lead to, the document's own if it has none. Texts without words (null
    and empty ones too) have no links. A text of fewer than five words is similar to its copies only. Rows
    that repeat an id count as documents of their own; rows with a null id take no part, with a null class
    and no links. An empty table gives an empty result; extra columns are ignored.
    """
    described = stored(map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                                 "sum long, product long, n long, sketch array<int>",
                                 lambda: lambda texts: [describe(t) for t in texts]), "sketches")
    key = ["sum", "product", "n"]
    copies = stored(described.where("n > 0 and doc_id is not null").groupBy(*key).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).withColumn("rep", F.monotonically_increasing_id()), "copies")
    texts = stored(described.join(copies.select("rep", *key, F.col("doc_id").alias("first")), key).where("doc_id = first")
                   .dropDuplicates(["rep"]).select("rep", "sketch"), "representatives")
    runs = min(SKETCH, math.ceil(math.log(1 - recall) / math.log(1 - SIMILAR[0] / SIMILAR[1])) + 2)
    families = connected_groups(candidate_links(texts, runs)).select(F.col("member").alias("rep"), F.col("smallest").alias("family"))
    members = stored(families.join(copies.select("rep", "doc_id", "sum", "copies"), "rep"), "families")
    compared = stored(compare_families(members, docs), "compared")
    grouped = stored(connected_groups(compared.select(F.col("rep").alias("a"), F.col("nearest").alias("b")))
                     .withColumnRenamed("member", "rep"), "classes")
    least = grouped.join(copies.select("rep", "doc_id"), "rep").groupBy("smallest").agg(F.min("doc_id").alias("class_id"))
    classes = grouped.join(least, "smallest").select("rep", "class_id")
    found = compared.groupBy("rep").agg(F.sum("links").alias("links")).join(classes, "rep", "left")
    groups = copies.join(found, "rep", "left").select(
        *key, F.coalesce("class_id", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = F.col("doc_id").isNotNull()
    return described.drop("sketch").join(groups, key, "left").select(
        "doc_id", F.when(known, F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_links"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays.

    Rows with a null id stay; rows that repeat an id stay or go together.
    """
    gone = near_duplicate_groups(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates and its number of links."""
    return near_duplicate_groups(read(spark, root, "documents"))
