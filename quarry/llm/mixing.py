"""Mixing document sources to target weights by blocks of words.

Each source's texts form one long stream of words, cut into blocks of fixed length. The mix has a slot for
every block it takes. A source's slots run through its blocks in a pseudorandom order, pass after pass, so
no block is taken again before all others were. Slots are drawn into output shards independently, which
makes each shard's source counts multinomial while every source's total stays at its target. Everything is
a function of the rows and the seed: reruns and retries give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import word_count
from quarry.llm.texts import WORD_PATTERN
from quarry.plans import read
from quarry.sinks.files import stored

BLOCK_WORDS = 1024
SLOTS_PER_SHARD = 4096
DOCS_PER_BUCKET = 4096
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
# Rounds of the swap-or-not shuffle behind the block order.
SHUFFLE_ROUNDS = 32


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source, source_size``) with ``source_no`` and ``target``, the words to take from each.

    Sources in code-point order, null last, take the weights in turn and share the total size by them. No
    target exceeds ``repeats`` times its source; what is cut off goes to the others by weight. With the
    sources ordered by how soon they reach their limit, the common level of the others is the largest of
    the levels found when all before a source are at their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, onwards = (by_limit.rowsBetween(Window.unboundedPreceding, -1),
                       by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*map(F.lit, weights))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) \
        / F.sum("weight").over(onwards)
    return (sources.withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * repeats)
            .withColumn("level", level)
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_no", "source_size", "target"))


def shuffled_index(index: Column, n: Column, *key: Column) -> Column:
    """``index`` in a pseudorandom permutation of ``0..n-1`` chosen by ``key``.

    Each round pairs every index with its mirror image around a random point and swaps half of the pairs,
    which is a bijection for any ``n``.
    """
    def round_(x: Column, r: Column) -> Column:
        mirrored = F.pmod(F.pmod(F.xxhash64(r, *key), n) - x, n)
        swap = F.pmod(F.xxhash64(r, F.greatest(x, mirrored), *key), F.lit(2)) == 1
        return F.when(swap, mirrored).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), round_)


def draw_slots(targets: DataFrame, seed: int, block: int) -> DataFrame:
    """One row per block that the mix takes: ``source_no, pass, block, take`` (words) and its ``out_shard``."""
    words = F.round("target").cast("long")
    planned = targets.where(words > 0).select(
        "source_no", "source_size", words.alias("words"), F.ceil(F.col("source_size") / block).alias("blocks"),
        F.expr(f"source_size div {block}").alias("full"))
    passes = F.expr("words div source_size")
    slots = passes * F.col("blocks") + F.ceil(F.pmod("words", "source_size") / block)
    planned = planned.withColumn("slots", slots).withColumn(
        "out_shards", F.ceil(F.sum("slots").over(Window.partitionBy(F.lit(0))) / SLOTS_PER_SHARD))
    # Two steps, so that a source with a large share of all slots is unrolled by many tasks.
    runs = planned.withColumn("run", F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOTS_PER_SHARD})"))) \
        .repartition("source_no", "run")
    first = F.col("run") * SLOTS_PER_SHARD
    slot = runs.withColumn("slot", F.explode(F.sequence(first, F.least(first + SLOTS_PER_SHARD, "slots") - 1)))
    turn, at = F.expr("slot div blocks"), F.pmod("slot", "blocks")
    # A source's last, shorter block ends each pass, so full blocks always fill their slots.
    chosen = F.when(at < F.col("full"), shuffled_index(at, F.col("full"), F.lit(seed), F.col("source_no"), turn)) \
        .otherwise(at)
    left = F.col("words") - turn * F.col("source_size") - at * block
    return slot.select(
        "source_no", turn.alias("pass"), chosen.alias("block"), F.least(left, F.lit(block)).alias("take"),
        F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.col("out_shards")).alias("out_shard"))


def place_in_streams(docs: DataFrame, weights: tuple[int, ...], repeats: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` (with ``source``, ``size`` and ``row_key``) placed in their source's stream, and the targets.

    A row's place is the size of all rows before it. Sources are summed by buckets first, so that the
    running sums of a large source are spread over many tasks.
    """
    n = docs.select("source").count()
    bucketed = docs.withColumn("bucket", F.pmod(F.xxhash64("row_key"), F.lit(1 + n // DOCS_PER_BUCKET)))
    buckets = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, repeats)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = buckets.select(F.col("source").alias("in_source"), F.col("bucket").alias("in_bucket"),
                            F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("first"))
    named = targets.withColumnRenamed("source", "named_source")
    firsts = firsts.join(named, F.col("in_source").eqNullSafe(F.col("named_source"))).drop("named_source")
    within = Window.partitionBy("source_no", "bucket").orderBy("row_key")
    placed = bucketed.join(firsts, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("bucket") == F.col("in_bucket"))) \
        .drop("in_source", "in_bucket") \
        .withColumn("row_no", F.row_number().over(within)) \
        .withColumn("start", F.col("first") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
                    - F.col("size"))
    return placed, targets


def taken_ranges(placed: DataFrame, targets: DataFrame, seed: int, block: int) -> DataFrame:
    """The word ranges the mix takes: ``source_no, bucket, row_no, pass, out_shard, begin, end`` within the text."""
    last = F.col("start") + F.col("size") - 1
    pieces = placed.where("size > 0").select(
        "source_no", "bucket", "row_no", "start", "size",
        F.explode(F.sequence(F.expr(f"start div {block}"), F.floor(last / block))).alias("block"))
    slots = draw_slots(targets, seed, block)
    begin = F.greatest(F.lit(0), F.col("block") * block - F.col("start"))
    end = F.least(F.col("size"), F.col("block") * block + F.col("take") - F.col("start"))
    return pieces.join(slots, ["source_no", "block"]).select(
        "source_no", "bucket", "row_no", "pass", "out_shard", begin.alias("begin"), end.alias("end")) \
        .where("end > begin")


def taken_whole(placed: DataFrame, targets: DataFrame, seed: int, block: int) -> DataFrame:
    """The passes that take a row's first word: ``source_no, bucket, row_no, pass``."""
    at = F.col("start") - F.col("block") * block
    return placed.where("size > 0").withColumn("block", F.expr(f"start div {block}")) \
        .join(draw_slots(targets, seed, block), ["source_no", "block"]).where(at < F.col("take")) \
        .select("source_no", "bucket", "row_no", "pass")


def read_rows(docs: DataFrame) -> DataFrame:
    """The id, source and size in words of each row, and what identifies it: its id and a hash of its text."""
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                       F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key"))


def mix_sizes(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS, seed: int = 0,
              block: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target`` (its source's) and ``taken``, all in words.

    ``out_shards`` lists which output shards take how many of its words. A document repeated by the mix
    counts its words each time, at most ``repeats`` times. Null and empty texts have no words and none
    taken; a null source is a source of its own, the last. Repeated rows and null ids are documents like
    any other; an empty table gives an empty result; extra columns are ignored.
    """
    placed, targets = place_in_streams(stored(read_rows(docs), "mix-rows"), weights, repeats)
    placed = stored(placed, "mix-streams")
    key = ["source_no", "bucket", "row_no"]
    taken = (taken_ranges(placed, targets, seed, block)
             .groupBy(*key, "out_shard").agg(F.sum(F.col("end") - F.col("begin")).alias("words"))
             .groupBy(*key).agg(F.sum("words").alias("taken"),
                                F.sort_array(F.collect_list(F.struct("out_shard", "words"))).alias("out_shards")))
    return placed.join(taken, key, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "out_shards")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS, seed: int = 0,
                  block: int = BLOCK_WORDS, whole: bool = False) -> DataFrame:
    """The mix as documents, with the columns of ``docs``: a row for each unbroken range of words that a pass takes.

    A range that is not the whole text has the white space after its words. With ``whole``, texts are never
    cut: a pass takes all of a text if it takes its first word. A source then misses its target by as much as
    its texts reach over the edges of blocks. Texts without words are never taken. Other cases are as in
    :func:`mix_sizes`.
    """
    placed, targets = place_in_streams(stored(read_rows(docs), "mix-rows"), weights, repeats)
    placed = stored(placed, "mix-streams")
    key = ["source_no", "bucket", "row_no"]
    if whole:
        ranges = taken_whole(placed, targets, seed, block).withColumn(
            "range", F.lit(None).cast("struct<begin: long, end: long>"))
    else:
        # The ranges of a pass do not overlap, so an unbroken one begins where no other ends.
        ranges = taken_ranges(placed, targets, seed, block).groupBy(*key, "pass").agg(
            F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")).select(
            *key, F.explode(F.arrays_zip(F.sort_array(F.array_except("begins", "ends")).alias("begin"),
                                         F.sort_array(F.array_except("ends", "begins")).alias("end"))).alias("range"))
    mixed = ranges.join(placed.select(*key, "size", "row_key"), key).select(
        F.struct(F.col("row_key.doc_id").alias("mixed_id"), F.col("row_key.text_hash").alias("mixed_hash"),
                 "size", "range").alias("mixed"))
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")) \
        .withColumn("id", F.col("doc.doc_id")).withColumn("text_hash", F.xxhash64("doc.text")) \
        .dropDuplicates(["id", "text_hash"])
    both = texts.join(mixed, F.col("id").eqNullSafe(F.col("mixed.mixed_id")) & (F.col("text_hash") == F.col("mixed.mixed_hash")))
    words = F.regexp_extract_all("doc.text", F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), F.lit(0))
    begin, end = F.col("mixed.range.begin"), F.col("mixed.range.end")
    part = F.array_join(F.slice(words, (begin + 1).cast("int"), (end - begin).cast("int")), "")
    text = F.when(end - begin < F.col("mixed.size"), part).otherwise(F.col("doc.text"))
    return both.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources by weights 1, 2, 3 takes."""
    return mix_sizes(read(spark, root, "documents"))
