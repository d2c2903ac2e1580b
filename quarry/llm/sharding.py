"""Dealing documents into output shards that are balanced in bytes, words and rows together.

Documents with equal texts form a group that is placed as one item. Items are packed as vectors: each goes
to the shard whose residual capacity has the largest dot product with the item. Groups too large for a cell
are packed first, over the whole shards. The other documents are dealt into many cells, and every cell fills
the capacity left in all shards evenly by itself, so no task ever sees more than a cell and the number of
cells grows with the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import word_count
from quarry.plans import read
from quarry.sinks.files import stored

ROWS_PER_CELL = 2048
# Groups with more than this share of all rows or bytes are packed over the whole shards. At most twice its
# inverse can exist, which bounds what is packed at once and broadcast. Smaller ones fit into a cell, as do
# those below a quarter of a shard's part of a cell.
LARGE_SHARE = 1 / 16_384
PARTS_PER_CELL_SHARD = 4
# The rows of a large group are spread over cells in pieces below this part of a cell.
PIECES_PER_CELL = 64
# A large group must leave its shard room of much the same mix of bytes, words and rows as the others have,
# or ordinary documents could not fill it: kinds may differ by this part of a shard.
UNEVEN_ROOM = 0.5


def fractions(items: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Sizes as fractions of their column's total, so that every kind of size weighs the same."""
    return items / np.where(totals > 0, totals, 1)


def pack(items: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The shard of each item, largest items first; both arguments have a row of fractions per item or shard.

    Residual capacity counts relative to a shard's ``room``, so that a shard with little room gets its part of
    long and short texts too. An item that fits nowhere goes where most is left.
    """
    residual, scale = room.copy(), 1 / np.maximum(room, 1e-9)
    placed = np.zeros(len(items), dtype=np.int32)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        fits = (residual >= items[i]).all(axis=1)
        best = int(np.argmax(np.where(fits, (residual * scale) @ items[i], -1) if fits.any() else residual @ items[i]))
        residual[best] -= items[i]
        placed[i] = best
    return placed


def pack_whole(items: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each large item, -1 where none can hold it, and the room left in each shard.

    Room is in fractions of what all shards have left.
    """
    room = np.full((shards, items.shape[1]), 1 / shards)
    placed = np.full(len(items), -1, dtype=np.int32)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        left = room - items[i]
        fits = (left.min(axis=1) >= 0) & (np.ptp(left - room.mean(axis=0), axis=1) <= UNEVEN_ROOM / shards)
        if fits.any():
            best = int(np.argmax(np.where(fits, room @ items[i], -1)))
            room[best] = left[best]
            placed[i] = best
    total = room.sum(axis=0)
    return placed, np.where(total > 0, fractions(room, total), 1 / shards)


def shard_documents(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``size`` (bytes of text plus one), ``text_crc32``, ``shard`` and ``slot``.

    Slots number each shard's rows from 0 without gaps. Equal texts share a shard, except for groups that
    no shard can hold without losing its balance; those are split. A null text counts as empty and has size 1.
    Repeated rows each get a slot of their own; an empty table gives an empty result; extra columns are
    ignored. Placement depends on the rows alone, not on their order or partitions.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = stored(docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), (F.octet_length(whole) + 1).cast("long").alias("size"),
        word_count(whole).alias("n_words"), F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.xxhash64(whole).alias("text_hash")), "shard-rows")
    total = rows.agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("size", "n_words")]).first()
    cells = 1 + total["n"] // ROWS_PER_CELL

    group = ["text_hash", "text_crc32", "size"]
    share = F.greatest(F.col("n") / max(total["n"], 1), F.col("n") * F.col("size") / max(total["size"], 1))
    least = max(LARGE_SHARE, 1 / (PARTS_PER_CELL_SHARD * shards * cells))
    large = (rows.groupBy(*group).agg(F.count("*").alias("n"), F.sum("n_words").alias("words")).where(share > least)
             .select(*group, "n", "words", F.ceil(share * cells * PIECES_PER_CELL).alias("pieces"))
             .orderBy(*group).toPandas())
    sizes = np.column_stack([large["n"] * large["size"], large["words"], large["n"]]).astype(float)
    large["whole"], room = pack_whole(fractions(sizes, np.array([total["size"], total["n_words"], total["n"]])), shards)
    large = docs.sparkSession.createDataFrame(
        large[[*group, "pieces", "whole"]], "text_hash long, text_crc32 long, size long, pieces long, whole int")
    piece = F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1)))
    celled = (rows.join(F.broadcast(large), group, "left").withColumn("piece", piece)
              .withColumn("whole", F.coalesce("whole", F.lit(-1)))
              .withColumn("cell", F.pmod(F.xxhash64("text_hash", "piece"), F.lit(cells))))

    def place(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["text_hash", "piece", "doc_id"], kind="stable").reset_index(drop=True)
        cell["shard"] = cell["whole"].astype("int32")
        rest = cell[cell["whole"] < 0]
        if len(rest):
            item = rest.groupby(["text_hash", "text_crc32", "size", "piece"], sort=True).ngroup().to_numpy()
            sizes = np.zeros((item.max() + 1, 3))
            np.add.at(sizes, item, np.column_stack([rest["size"], rest["n_words"], np.ones(len(rest))]))
            # Cells start at different shards, so that their small leftovers cancel out.
            first = int(rest["cell"].iloc[0]) % shards
            packed = pack(fractions(sizes, sizes.sum(axis=0)), np.roll(room, -first, axis=0))
            cell.loc[rest.index, "shard"] = ((packed[item] + first) % shards).astype("int32")
        cell["slot"] = cell.groupby("shard").cumcount()
        return cell[["doc_id", "size", "text_crc32", "cell", "shard", "slot"]]

    id_type = rows.schema["doc_id"].dataType.simpleString()
    placed = stored(celled.select("doc_id", "size", "n_words", "text_crc32", "text_hash", "piece", "whole", "cell")
                    .groupBy("cell").applyInPandas(
        place, f"doc_id {id_type}, size long, text_crc32 long, cell long, shard int, slot long"), "shard-cells")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("cell", "shard").agg(F.count("*").alias("n")).select(
        "cell", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return placed.join(first, ["cell", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal size; adding a shard means dealing anew (``grown_shard`` is null)."""
    return shard_documents(read(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
