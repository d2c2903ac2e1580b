"""Licence-plate lottery: how many times over each winner was entered in a draw.

An applicant who enters a draw several times holds several entries in it. For winners since a given
month, an applicant's multiplier is the largest number of entries they held in any one draw, counted
once per qualifying win row, so two qualifying wins double it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def qualifying_wins(winners: DataFrame, since: str) -> DataFrame:
    """Win rows per applicant code for draws at or after ``since`` (plain string comparison)."""
    return (winners
            .where((F.col("batchNum") >= F.lit(since)) & F.col("carNum").isNotNull())
            .groupBy("carNum")
            .agg(F.count(F.lit(1)).alias("wins")))


def applicant_multipliers(applications: DataFrame, winners: DataFrame, since: str = "201601") -> DataFrame:
    """``carNum, multiplier`` for every applicant with a qualifying win.

    Pairing each application row with each qualifying win row and counting pairs per draw equals
    (application rows in the draw) x (qualifying wins). Both sides are counted first, so an applicant
    reaches the join with one row per draw, however many entries they hold, and it never fans out.
    Codes match exactly; null codes never match.
    """
    wins = qualifying_wins(winners, since)
    per_draw = (applications.where(F.col("carNum").isNotNull())
                .groupBy("carNum", "batchNum")
                .agg(F.count(F.lit(1)).alias("rows")))
    return (per_draw.join(wins, "carNum")
            .groupBy("carNum")
            .agg(F.max(F.col("rows") * F.col("wins")).alias("multiplier")))


def multiplier_histogram(multipliers: DataFrame) -> DataFrame:
    """``multiplier, cnt``: how many applicants have each multiplier, by multiplier ascending."""
    return (multipliers.groupBy("multiplier")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy("multiplier"))


def entries_per_draw(applications: DataFrame) -> DataFrame:
    """``batchNum, entries, applicants`` per draw month value, taken verbatim."""
    return (applications.groupBy("batchNum")
            .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("carNum").alias("applicants")))


def win_rates(applications: DataFrame, winners: DataFrame, since: str = "201601") -> DataFrame:
    """``multiplier, entrants, winners, win_rate`` over the draws at or after ``since``.

    An entrant is an applicant in one draw, whose multiplier is their number of entries in it.
    """
    draw = ["carNum", "batchNum"]
    entrants = (applications.where((F.col("batchNum") >= F.lit(since)) & F.col("carNum").isNotNull())
                .groupBy(draw).agg(F.count(F.lit(1)).alias("multiplier")))
    won = winners.select(draw).distinct().withColumn("won", F.lit(True))
    return (entrants.join(won, draw, "left").groupBy("multiplier")
            .agg(F.count(F.lit(1)).alias("entrants"), F.count("won").alias("winners"))
            .withColumn("win_rate", F.col("winners") / F.col("entrants")))


def irregular_wins(winners: DataFrame, applications: DataFrame) -> DataFrame:
    """``carNum, batchNum, copies, entered, earlier_win, later_entries`` of every win that looks irregular.

    A win is irregular if it is listed more than once, had no entry in its draw, follows an earlier win of the
    same code, or is followed by later entries. Codes lose surrounding spaces and months their hyphens first.
    A null code is a win of its own that matches no other row.

    Entries are counted per code and draw before they meet the wins, so a code costs one row per draw.
    """
    def cleaned(rows: DataFrame) -> DataFrame:
        draw = [F.trim("carNum").alias("carNum"), F.replace("batchNum", F.lit("-"), F.lit("")).alias("batchNum")]
        return rows.groupBy(*draw).agg(F.count(F.lit(1)).alias("n"))

    wins = cleaned(winners).withColumnRenamed("n", "copies")
    first = Window.partitionBy("carNum")
    wins = wins.withColumn("first", F.min("batchNum").over(first)).withColumn(
        "earlier_win", F.when(F.col("carNum").isNotNull() & (F.col("first") < F.col("batchNum")), F.col("first"))).drop("first")
    entries = cleaned(applications).withColumnRenamed("batchNum", "draw")
    met = wins.join(entries, "carNum", "left").groupBy("carNum", "batchNum", "copies", "earlier_win").agg(
        F.coalesce(F.max(F.col("draw") == F.col("batchNum")), F.lit(False)).alias("entered"),
        F.coalesce(F.sum(F.when(F.col("draw") > F.col("batchNum"), F.col("n"))), F.lit(0)).alias("later_entries"))
    return met.where("copies > 1 OR NOT entered OR earlier_win IS NOT NULL OR later_entries > 0").select(
        "carNum", "batchNum", "copies", "entered", "earlier_win", "later_entries")
