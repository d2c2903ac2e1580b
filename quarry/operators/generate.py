"""Stand-in call records drawn from a subscriber table, for bulk-load runs.

Draws are hashes of (seed, call id, field), so the same inputs give the same rows on any cluster size.
Subscribers get a dense index first; callers and callees are drawn as indexes and joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calls import CALL_COLUMNS

DAY_SECONDS = 86_400

# 2026-03-01T00:00:00Z, the default start of generated call times.
DEFAULT_START_MS = 1_772_323_200_000


@dataclass(frozen=True)
class IndexedSubscribers:
    frame: DataFrame  # idx, impi, location
    count: int


def index_subscribers(subscribers: DataFrame, buckets: int = 1024) -> IndexedSubscribers:
    """Give every subscriber a dense index ``0..m-1`` that does not depend on partitioning.

    Rows are spread over ``buckets`` hash buckets and numbered by number inside each bucket; bucket
    offsets come from the per-bucket counts (a table of at most ``buckets`` rows).
    """
    subs = subscribers.select("impi", "location").withColumn(
        "_bucket", F.pmod(F.xxhash64("impi"), F.lit(buckets)).cast("int"))
    numbered = subs.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy("impi", "location")))
    sizes = subs.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    offsets = offsets.select("_bucket", F.coalesce("_off", F.lit(0)).alias("_off"))
    total = sizes.agg(F.sum("_n")).first()[0] or 0
    frame = (numbered.join(F.broadcast(offsets), "_bucket")
             .select((F.col("_off") + F.col("_rn") - 1).alias("idx"), "impi", "location"))
    return IndexedSubscribers(frame, int(total))


def generate_calls(spark: SparkSession, subscribers: DataFrame, n: int = 1_000_000,
                   start_ms: int = DEFAULT_START_MS, seed: int = 42, partitions: int | None = None,
                   max_broadcast_rows: int = 5_000_000) -> DataFrame:
    """``n`` calls between subscribers: caller and callee drawn independently (self-calls allowed), the
    caller's location, a duration in ``[0, 1000)`` and a time within 30 days after ``start_ms``."""
    indexed = index_subscribers(subscribers)
    m = indexed.count
    if m == 0:
        raise ValueError("cannot draw calls from an empty subscriber table")
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)

    def draw(field: int, size: int):
        return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), F.lit(size))

    drawn = ids.select(
        draw(1, m).alias("_from"), draw(2, m).alias("_to"),
        (F.lit(start_ms).cast("long") + draw(3, 30 * DAY_SECONDS) * 1000).alias("call_time"),
        draw(4, 1000).cast("int").alias("call_duration"))
    # the exact subscriber count is known, so it decides the broadcast without another job
    subs = F.broadcast(indexed.frame) if m <= max_broadcast_rows else indexed.frame
    callers = subs.select(F.col("idx").alias("_from"), F.col("impi").alias("impi_from"),
                          F.col("location").alias("impi_from_location"))
    callees = subs.select(F.col("idx").alias("_to"), F.col("impi").alias("impi_to"))
    return drawn.join(callers, "_from").join(callees, "_to").select(*CALL_COLUMNS)
