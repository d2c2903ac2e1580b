"""File and catalog reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import bounded_broadcast


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, line``: every line of the text files under ``path`` with the file it comes from.

    The word-statistics operators take this directly; line breaks (``\n``, ``\r\n`` or ``\r``) are removed.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def numbered_lines(spark: SparkSession, path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``path, line_no, line``: every line of the text files under ``path``, numbered from 1 in each file.

    A line ends at a line feed, a carriage return or both. ``keep`` names partition columns of the folder to
    return as well. Large files are read in parallel: the lines of each split of a file are counted first, and a
    line's number follows from the splits before its own and its place in it.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("begin"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"), *keep)
    splits = lines.groupBy("path", "begin").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "begin", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset"))
    return lines.join(bounded_broadcast(offsets), ["path", "begin"]).select(
        "path", (F.col("row") + F.col("offset")).cast("int").alias("line_no"), "line", *keep)


def scan_table_fresh(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table re-listed from storage, so files other writers added since the last read show."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, sql: str, replace: bool = True) -> DataFrame:
    """Register ``df`` as session view ``view`` and run ``sql`` over it.

    ``replace=False`` fails when the name is already taken.
    """
    if replace:
        df.createOrReplaceTempView(view)
    else:
        df.createTempView(view)
    return spark.sql(sql)
