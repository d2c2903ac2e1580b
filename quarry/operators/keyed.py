"""Keyed aggregations over (key, value) rows: all values, sum, max and max of per-bucket sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_values(df: DataFrame, key: str, value: str, out: str = "values") -> DataFrame:
    """``key, values``: every non-null value of each key, repeats kept, sorted ascending.

    Values are first counted per (key, value) so the shuffle into one row per key carries each
    distinct value once; the list is expanded back from the counts after sorting.
    """
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    packed = pairs.groupBy(key).agg(
        F.sort_array(F.collect_list(
            F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
        ).alias("_packed"))
    return packed.select(
        key,
        F.flatten(F.transform("_packed", lambda x: F.array_repeat(x["v"], x["n"].cast("int")))).alias(out))


def max_of_partial_sums(df: DataFrame, key: str, value: str | None, bucket: str, out: str = "max_count") -> DataFrame:
    """``key, max_count``: sum the values (or count rows) within each bucket, then take the largest.

    With the partition id as bucket this is the per-partition sum followed by a maximum across
    partitions; with a data column the result does not depend on partitioning.
    """
    measure = F.count(F.lit(1)) if value is None else F.sum(value)
    partial = df.groupBy(key, bucket).agg(measure.alias("_partial"))
    return partial.groupBy(key).agg(F.max("_partial").alias(out))
