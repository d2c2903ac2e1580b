"""Ranked full-text search with exact results, over an index of documents grouped by length.

What a term adds to a document's score depends on how often it occurs there and on the document's length alone.
The index therefore puts documents of equal length normaliser into one stratum, where each term's postings are
sorted by that frequency. A search computes what a frequency is worth once for each stratum, bounds what any of
its documents can score, visits the strata in the order of these bounds, and leaves out those that can no longer
enter the best documents of an item.

A stratum with many documents is kept in several blocks, so that a common length does not become one large row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import bounded_broadcast
from quarry.plans import read
from quarry.sinks.files import stored

# A term is a run of ASCII letters and digits and of all characters beyond ASCII; only A to Z lose their case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Documents of average length have a normaliser of 100; this share of it follows the length.
LENGTH_PERCENT = 75
SCALE, TF_WEIGHT, LENGTH_WEIGHT = 1_000_000_000, 1000, 8
BEST = 10
BLOCK_DOCUMENTS = 1024
# Terms of the items that are searched together, and blocks whose bounds are compared at once.
PACK_TERMS = 20_000
PACK_BLOCKS = 256
BLOCK_DDL = "m long, docs array<long>, terms array<string>, holders array<int>, tfs array<int>, members array<int>"


@dataclass(frozen=True)
class Index:
    """Blocks of documents of equal length normaliser ``m``, and the number of documents that have terms."""
    blocks: DataFrame
    documents: int


def count_terms(text: str | None) -> tuple[int, list[bytes], list[int]]:
    """The number of terms in a text, its different terms, and how often each occurs."""
    terms = (text or "").encode().translate(TERM_BYTES).split()
    counts = Counter(terms)
    return len(terms), list(counts), list(counts.values())


def term_counts(texts: DataFrame, key: str) -> DataFrame:
    """``key`` (as long), ``n, terms, tfs``: each text's number of terms, its different terms and how often each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):  # the terms take many times the memory of the texts
                part = batch.slice(start, 256)
                n, terms, tfs = zip(*map(count_terms, part["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([part[key], pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.string())),
                                                  pa.array(tfs, pa.list_(pa.int32()))], [key, "n", "terms", "tfs"])

    return texts.select(F.col(key).cast("long").alias(key), "text").mapInArrow(run, f"{key} long, n long, terms array<string>, tfs array<int>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block for each run of rows ``m, part, doc_id, terms, tfs`` with equal ``m`` and ``part``."""
    for batch in batches:
        m, part = batch["m"].to_numpy(), batch["part"].to_numpy()
        borders = np.flatnonzero(np.append(True, (m[1:] != m[:-1]) | (part[1:] != part[:-1]))) if len(m) else []
        for low, high in zip(borders, [*borders[1:], len(m)]):
            docs = batch.slice(low, high - low)
            member = np.repeat(np.arange(len(docs)), pc.list_value_length(docs["terms"]).to_numpy())
            coded = docs["terms"].flatten().dictionary_encode()
            term, tf = coded.indices.to_numpy(), docs["tfs"].flatten().to_numpy()
            order = np.lexsort((member, -tf, term))
            lists = [docs["doc_id"], coded.dictionary, np.bincount(term, minlength=len(coded.dictionary)), tf[order], member[order]]
            arrays = [pa.array([m[low]], pa.int64())]
            for values, kind in zip(lists, (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32())):
                arrays.append(pa.ListArray.from_arrays([0, len(values)], pa.array(values).cast(kind)))
            yield pa.RecordBatch.from_arrays(arrays, ["m", "docs", "terms", "holders", "tfs", "members"])


def build_index(docs: DataFrame, block_documents: int = BLOCK_DOCUMENTS) -> Index:
    """The stored index of ``docs`` (``doc_id`` long, ``text``) for any number of searches.

    Texts without terms, null and empty ones among them, and rows with a null id are not part of it. Rows that
    repeat an id are documents of their own. Extra columns are ignored.
    """
    counted = stored(term_counts(docs.where("doc_id is not null"), "doc_id").where("n > 0"), "document-terms")
    documents, terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    m = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {documents}L) div {terms}L")
    sized = counted.select(m.alias("m"), "doc_id", "terms", "tfs")
    parts = sized.groupBy("m").agg(F.ceil(F.count("*") / block_documents).alias("parts"))
    # Dealt by stratum and not by ranges of m, as ranges would put all long documents into one task.
    blocks = (sized.join(bounded_broadcast(parts), "m").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
              .select("m", "part", "doc_id", "terms", "tfs").repartition("m", "part").sortWithinPartitions("m", "part")
              .mapInArrow(_blocks, BLOCK_DDL))
    return Index(stored(blocks, "search-index"), documents)


def weighted_terms(index: Index, items: DataFrame) -> DataFrame:
    """``item_id, term, weight``: each item's terms that documents hold, rarer ones weighing more, repeats added up."""
    wanted = stored(term_counts(items, "item_id").select("item_id", F.explode(F.arrays_zip("terms", "tfs")).alias("t"))
                    .groupBy("item_id", F.col("t.terms").alias("term")).agg(F.sum("t.tfs").alias("times")), "item-terms")
    held = index.blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(
        F.col("t.terms").alias("term"), F.col("t.holders").alias("holders"))
    df = held.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("df"))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * index.documents + 2) / (2 * F.col("df") + 1))).cast("long")
    return wanted.join(df, "term").select("item_id", "term", (F.col("times") * rarity).alias("weight"))


def spread(low: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions ``low[i]`` to ``low[i] + count[i] - 1`` for all ``i`` in turn, and each position's ``i``."""
    owner = np.repeat(np.arange(len(low)), count)
    return np.arange(len(owner)) + np.repeat(low - np.cumsum(count) + count, count), owner


class Searcher:
    """The best documents so far for each item of a pack, while a task goes through its blocks."""

    def __init__(self, pack: pd.DataFrame, best: int):
        """``pack`` has ``item`` (from 0), ``term`` and ``weight``."""
        pack = pack.sort_values("term", kind="stable")
        self.vocabulary, counts = np.unique(pack["term"].to_numpy(dtype=object), return_counts=True)
        self.low, self.count = np.cumsum(counts) - counts, counts
        self.item, self.weight = pack["item"].to_numpy(), pack["weight"].to_numpy()
        self.items, self.best = int(self.item.max()) + 1, best
        self.floor = np.ones(self.items, dtype=np.int64)  # a document with a lower score can't be among the best
        self.found = np.empty((3, 0), dtype=np.int64)  # item, score, document

    def visit(self, blocks: pa.RecordBatch) -> None:
        """Search all blocks of a batch, those that can hold the highest scores first."""
        opened = [self.open(blocks, i) for i in range(len(blocks))]
        bounds = np.zeros((len(blocks), self.items), dtype=np.int64)
        for bound, (_, term, start, _, worth, _) in zip(bounds, opened):
            at, which = spread(self.low[term], self.count[term])
            np.add.at(bound, self.item[at], self.weight[at] * worth[start][which])
        for i in np.argsort(-bounds.max(axis=1), kind="stable"):
            wanted = bounds[i] >= self.floor
            if wanted.any():
                self.score(wanted, *opened[i])

    def open(self, blocks: pa.RecordBatch, i: int) -> tuple[np.ndarray, ...]:
        """A block's documents; the items' terms in it with first posting and number; what postings are worth; their members."""
        docs, terms, holders, tf, member = (blocks[name][i].values for name in ("docs", "terms", "holders", "tfs", "members"))
        code = pc.index_in(terms, pa.array(self.vocabulary, pa.string())).fill_null(-1).to_numpy()
        known, count = code >= 0, holders.to_numpy().astype(np.int64)
        start = (np.cumsum(count) - count)[known]
        values, place = np.unique(tf.to_numpy().astype(np.int64), return_inverse=True)
        worth = SCALE * values // (TF_WEIGHT * values + LENGTH_WEIGHT * blocks["m"][i].as_py())
        return docs.to_numpy(), code[known], start, count[known], worth[place], member.to_numpy()

    def score(self, wanted: np.ndarray, docs: np.ndarray, term: np.ndarray, start: np.ndarray, count: np.ndarray,
              worth: np.ndarray, member: np.ndarray) -> None:
        """Add up the scores of a block's documents for the ``wanted`` items and keep the best."""
        column = np.cumsum(wanted) - 1
        scores = np.zeros((int(wanted.sum()), len(docs)), dtype=np.int64)
        at, which = spread(self.low[term], self.count[term])
        open_ = wanted[self.item[at]]
        at, which = at[open_], which[open_]
        for low in range(0, len(at), 256):  # bounds the memory for terms that many documents and items share
            some, of = at[low:low + 256], which[low:low + 256]
            posting, pair = spread(start[of], count[of])
            np.add.at(scores, (column[self.item[some]][pair], member[posting]), self.weight[some][pair] * worth[posting])
        row, doc = np.nonzero(scores >= self.floor[wanted][:, None])
        new = np.stack([np.flatnonzero(wanted)[row], scores[row, doc], docs[doc]])
        item, score, doc_id = found = np.concatenate([self.found, new], axis=1)
        order = np.lexsort((doc_id, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.found = found[:, order[rank < self.best]]
        last = order[rank == self.best - 1]
        self.floor[found[0, last]] = found[1, last]


def search(index: Index, items: DataFrame, best: int = BEST, pack_terms: int = PACK_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``best`` documents with a score above 0 (all, if fewer).

    ``items`` has ``item_id`` and ``text``. Ranks start at 1, and of equal scores the smaller id comes first.
    Items without a term that a document holds give no rows; rows that repeat an ``item_id`` are one item with
    all their terms. Every document of the index takes part.
    """
    weighted = stored(weighted_terms(index, items), "weighted-terms")
    packs = 1 + weighted.count() // pack_terms
    found = None
    for number in range(packs):
        rows = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(packs)) == number).toPandas()
        if rows.empty:
            continue
        ids = rows["item_id"].drop_duplicates()
        pack = rows.assign(item=pd.factorize(rows["item_id"], use_na_sentinel=False)[0]).drop(columns="item_id")
        some = index.blocks.mapInArrow(_search_with(pack, [None if pd.isna(i) else int(i) for i in ids], best),
                                       "item_id long, doc_id long, score long")
        found = some if found is None else found.unionByName(some)
    if found is None:
        return items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def _search_with(pack: pd.DataFrame, ids: list[int | None], best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(pack, best)
        for batch in batches:
            for start in range(0, len(batch), PACK_BLOCKS):
                searcher.visit(batch.slice(start, PACK_BLOCKS))
        item, score, doc_id = searcher.found
        yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in item], pa.int64()), pa.array(doc_id), pa.array(score)],
                                         ["item_id", "doc_id", "score"])
    return run


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(build_index(read(spark, root, "documents")), read(spark, root, "benchmark"))
