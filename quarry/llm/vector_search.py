"""Exact search for the vectors with the largest inner products, by distances to pivots.

Adding one coordinate to every vector turns the largest inner product into the smallest distance, for which
the triangle inequality holds. The index keeps each vector with its nearest pivot and its distance to it,
sorted and cut into blocks, so a block is an annulus around a pivot. A query visits the annuli around each
pivot from its own distance outwards and stops where no vector can be near enough to beat its best so far.

Neighbouring annuli form a ring and queries form packs. A task compares one ring with some packs that may find
answers in it, so its memory is bounded whatever the number of vectors, queries or equal vectors. Only the
bounds of rings and the list of tasks, a few numbers for some ten thousand vectors, are sent to all executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans import read
from quarry.sinks.files import stored

PIVOTS = 64
# Vectors that give every query a first lower bound of its k-th best score.
PROBES = 2048
BLOCK_VECTORS = 1024
PACK_QUERIES = 128
# Annuli and packs that meet in one task.
ANNULI_PER_RING = 64
PACKS_PER_TASK = 64


@dataclass(frozen=True)
class Space:
    """The added coordinate and the pivots. ``reach`` is the largest squared length of any vector."""

    width: int
    reach: float
    pivots: np.ndarray

    def matrix(self, vectors) -> np.ndarray:
        """Whole-number vectors as rows, shorter ones filled up with zeros.

        No inner product exceeds ``reach``, so below 2**53 floating-point arithmetic is exact and used. Beyond it
        whole numbers of 64 bits are, which hold any score that is itself one.
        """
        rows = np.zeros((len(vectors), self.width), dtype=float if self.reach < 2 ** 53 else np.int64)
        for row, vector in zip(rows, vectors):
            row[:len(vector)] = vector
        return rows

    def added(self, rows: np.ndarray) -> np.ndarray:
        """The added coordinate of indexed vectors; that of queries is zero."""
        return np.sqrt(np.maximum(0.0, self.reach - (rows.astype(float) ** 2).sum(axis=1)))

    def to_pivots(self, rows: np.ndarray, added: np.ndarray | float) -> np.ndarray:
        """The distance of each row to each pivot."""
        own = (rows.astype(float) ** 2).sum(axis=1) + np.square(added)
        crossed = rows.astype(float) @ self.pivots.T.astype(float) + np.multiply.outer(
            np.broadcast_to(added, len(rows)), self.added(self.pivots))
        return np.sqrt(np.maximum(0.0, own[:, None] + self.reach - 2 * crossed))

    def radius(self, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The distance from each query within which all vectors scoring at least ``least`` lie."""
        square = (rows.astype(float) ** 2).sum(axis=1) + self.reach - 2 * least
        return np.sqrt(np.maximum(0.0, square)) + 1e-6 * (1 + np.sqrt(self.reach))


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id, vector`` of the rows that take part: an id, and a vector without null parts."""
    whole = F.forall("vector", lambda x: x.isNotNull())
    return (table.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & whole)
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def make_space(vectors: DataFrame) -> tuple[Space, np.ndarray, np.ndarray]:
    """The space of ``vectors``, and the ids and rows of the probes. Both samples are those of lowest hash."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    size = vectors.agg(F.max(F.size("vector")).alias("width"), F.max(square).alias("reach")).first()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).collect()
    space = Space(size["width"] or 0, size["reach"] or 0.0, np.zeros((0, size["width"] or 0)))
    rows = space.matrix([r["vector"] for r in sample])
    return Space(space.width, space.reach, rows[:PIVOTS]), np.array([r["vec_id"] for r in sample], dtype=np.int64), rows


def build_index(vectors: DataFrame, space: Space) -> DataFrame:
    """One row per annulus: ``pivot``, ``ring``, its distances ``low`` to ``high``, and its vectors' ids and values."""
    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = space.matrix(batch["vector"])
            distances = space.to_pivots(rows, space.added(rows))
            nearest = distances.argmin(axis=1) if len(rows) else np.zeros(0, dtype=int)
            yield batch.assign(pivot=nearest.astype("int32"), distance=distances[np.arange(len(rows)), nearest])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = []
            for pivot, cell in batch.groupby("pivot", sort=True):
                for i in range(0, len(cell), BLOCK_VECTORS):
                    part = cell.iloc[i:i + BLOCK_VECTORS]
                    blocks.append((pivot, part["distance"].min(), part["distance"].max(),
                                   part["vec_id"].to_numpy(np.int64).tobytes(), space.matrix(part["vector"]).tobytes()))
            yield pd.DataFrame(blocks, columns=["pivot", "low", "high", "ids", "vectors"])

    keyed = vectors.mapInPandas(key, "vec_id long, vector array<long>, pivot int, distance double")
    ordered = keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    annuli = ordered.mapInPandas(cut, "pivot int, low double, high double, ids binary, vectors binary")
    # Annuli are numbered in order within each partition, so neighbours share a ring.
    return stored(annuli.withColumn("ring", F.expr(f"monotonically_increasing_id() div {ANNULI_PER_RING}")), "annuli")


NOTHING = -2 ** 62  # below any score


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row and their ids, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def pack_queries(queries: DataFrame, space: Space, probe_ids: np.ndarray, probes: np.ndarray, k: int) -> DataFrame:
    """Packs of queries with the annuli they must visit: one row per pack and pivot, distances ``near`` to ``far``."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packs = []
            for i in range(0, len(batch), PACK_QUERIES):
                part = batch.iloc[i:i + PACK_QUERIES]
                ids, rows = part["vec_id"].to_numpy(np.int64), space.matrix(part["vector"])
                scores = np.where(ids[:, None] == probe_ids, NOTHING, (rows @ probes.T).astype(np.int64))
                least = np.sort(scores, axis=1)[:, -k] if len(probe_ids) >= k else np.full(len(ids), NOTHING, np.int64)
                distances, radius = space.to_pivots(rows, 0.0), space.radius(rows, least)
                packs += [(int(ids[0]), pivot, (distances[:, pivot] - radius).min(), (distances[:, pivot] + radius).max(),
                           distances[:, pivot].mean(), ids.tobytes(), rows.tobytes(), least.tobytes())
                          for pivot in range(len(space.pivots))]
            yield pd.DataFrame(packs, columns=["pack", "pivot", "near", "far", "at", "query_ids", "queries", "least"])

    return queries.mapInPandas(pack, "pack long, pivot int, near double, far double, at double, query_ids binary, "
                                     "queries binary, least binary")


class Pack:
    """The best vectors found so far for a pack of queries."""

    def __init__(self, row, space: Space, kind: type, k: int):
        self.space, self.k = space, k
        self.ids = np.frombuffer(row.query_ids, dtype=np.int64)
        self.queries = np.frombuffer(row.queries, dtype=kind).reshape(len(self.ids), space.width)
        self.least = np.frombuffer(row.least, dtype=np.int64).copy()
        self.distances = space.to_pivots(self.queries, 0.0)
        self.scores = np.full((len(self.ids), k), NOTHING, np.int64)
        self.found = np.full((len(self.ids), k), -1, np.int64)

    def visit(self, pivot: int, low: float, high: float, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare an annulus with the queries whose possible answers it can hold."""
        radius, at = self.space.radius(self.queries, self.least), self.distances[:, pivot]
        near = np.flatnonzero((at - radius <= high) & (low <= at + radius))
        if not len(near):
            return
        scores = (self.queries[near] @ vectors.T).astype(np.int64)
        scores[self.ids[near][:, None] == ids] = NOTHING
        worth = np.flatnonzero((scores >= np.maximum(self.least[near], NOTHING + 1)[:, None]).any(axis=0))
        if not len(worth):
            return
        self.scores[near], self.found[near] = best(
            np.hstack([self.scores[near], scores[:, worth]]),
            np.hstack([self.found[near], np.broadcast_to(ids[worth], (len(near), len(worth)))]), self.k)
        self.least = np.maximum(self.least, self.scores[:, -1])

    def result(self) -> pd.DataFrame:
        query, rank = np.nonzero(self.scores > NOTHING)
        return pd.DataFrame({"query_id": self.ids[query], "vec_id": self.found[query, rank],
                             "score": self.scores[query, rank]})


def top_inner_products(table: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
                       vector: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query with all other rows.

    ``vector`` holds whole numbers; ``is_query`` selects the queries by ``vec_id``. Ties go to the smaller
    id; with fewer than ``k`` other rows all are returned. Rows with a null id, a null vector or a null part take no
    part. Rows that repeat an id count as one, with the smallest of their vectors.
    Components may have any size for which the scores between different rows fit a long.
    A shorter vector counts as filled up with zeros. An empty table gives an empty result.
    """
    vectors = stored(usable_vectors(table, vec_id, vector), "vectors")
    space, probe_ids, probes = make_space(vectors)
    kind = float if space.reach < 2 ** 53 else np.int64
    annuli = build_index(vectors, space)
    packs = stored(pack_queries(vectors.where(is_query), space, probe_ids, probes, k), "packs")
    parts = 1 + packs.where("pivot = 0").count() // PACKS_PER_TASK
    rings = annuli.groupBy("pivot", "ring").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    visits = (packs.withColumn("part", F.pmod(F.xxhash64("pack"), F.lit(parts))).join(F.broadcast(rings), "pivot")
              .where((F.col("near") <= F.col("high")) & (F.col("low") <= F.col("far"))).drop("low", "high"))
    task = ["pivot", "ring", "part"]
    wanted = visits.select(*[F.col(c).alias(f"in_{c}") for c in task]).distinct()
    visited = F.broadcast(wanted).join(annuli.withColumnsRenamed({"pivot": "in_pivot", "ring": "in_ring"}),
                                       ["in_pivot", "in_ring"])

    def search(packs: pd.DataFrame, annuli: pd.DataFrame) -> pd.DataFrame:
        low, high = annuli["low"].to_numpy(), annuli["high"].to_numpy()
        ids = [np.frombuffer(i, dtype=np.int64) for i in annuli["ids"]]
        blocks = [np.frombuffer(v, dtype=kind).reshape(len(i), space.width) for i, v in zip(ids, annuli["vectors"])]
        found = []
        for row in packs.itertuples(index=False):
            pack = Pack(row, space, kind, k)
            outwards = np.argsort(np.maximum(np.maximum(low - row.at, row.at - high), 0.0), kind="stable")
            for i in outwards:
                pack.visit(row.pivot, low[i], high[i], ids[i], blocks[i])
            found.append(pack.result())
        return pd.concat(found)

    found = visits.groupBy(*task).cogroup(visited.groupBy(*wanted.columns)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings most similar to every fiftieth one, components in whole 256ths."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    known = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = read(spark, root, "embeddings").select("vec_id", F.when(known, scaled).alias("vector"))
    return top_inner_products(table, F.col("vec_id") % 50 == 0)
