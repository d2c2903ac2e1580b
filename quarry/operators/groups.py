"""Connected groups of a graph given as a table of links, and circles of numbers that call each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sinks.files import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``member, smallest``: every linked id and the smallest id it is connected with, itself included.

    ``links`` has the columns ``a`` and ``b``. In turn, every id passes its smallest neighbour on to its
    larger and to its smaller neighbours, until all links of a group lead to its smallest id. The number
    of links never grows, and the number of turns grows with the logarithm of the longest chain.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Each link runs from its larger id a to its smaller id b.
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    now, before = state(links), None
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        upwards = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = upwards.groupBy("a").agg(F.min("b").alias("least"))
        joined = upwards.join(least, "a")
        downwards = joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(downwards.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("member"), F.col("b").alias("smallest")).unionByName(
        links.select(F.col("b").alias("member"), F.col("b").alias("smallest")).distinct())


def calling_circles(calls: DataFrame) -> DataFrame:
    """``impi, circle, members``: numbers linked by calls in both directions, with the smallest number of their circle.

    Calls to oneself and calls with an unknown party link nothing. Each direction of a pair is counted once
    before the pairs meet, so a number with many calls costs one row per number it calls.
    """
    known = calls.where("impi_from <> impi_to").select("impi_from", "impi_to").distinct()
    mutual = known.groupBy(F.least("impi_from", "impi_to").alias("a"), F.greatest("impi_from", "impi_to").alias("b")).count().where("count = 2")
    members = stored(connected_groups(mutual.select("a", "b")), "circles")
    sizes = members.groupBy("smallest").agg(F.count("*").alias("members"))
    return members.join(sizes, "smallest").select(F.col("member").alias("impi"), F.col("smallest").alias("circle"), "members")
