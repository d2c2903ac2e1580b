"""Licence-plate lottery reports over ``plate_applications`` and ``plate_winners``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import lottery
from quarry.plans import read

SINCE = "201601"

LOTTERY_MULTIPLIER_HISTOGRAM_SQL = """
WITH lucky AS (SELECT carNum FROM plate_winners WHERE batchNum >= '201601'),
pairs AS (SELECT a.carNum, a.batchNum FROM plate_applications a JOIN lucky l ON a.carNum = l.carNum),
entries AS (SELECT carNum, batchNum, count(*) AS entries FROM pairs GROUP BY carNum, batchNum),
mult AS (SELECT carNum, max(entries) AS multiplier FROM entries GROUP BY carNum)
SELECT CAST(multiplier AS BIGINT) AS multiplier, CAST(count(*) AS BIGINT) AS cnt
FROM mult GROUP BY multiplier ORDER BY multiplier
"""

LOTTERY_APPLICANT_MULTIPLIER_SQL = """
WITH lucky AS (SELECT carNum FROM plate_winners WHERE batchNum >= '201601'),
pairs AS (SELECT a.carNum, a.batchNum FROM plate_applications a JOIN lucky l ON a.carNum = l.carNum),
entries AS (SELECT carNum, batchNum, count(*) AS entries FROM pairs GROUP BY carNum, batchNum)
SELECT carNum, CAST(max(entries) AS BIGINT) AS multiplier FROM entries GROUP BY carNum
"""

LOTTERY_ENTRIES_PER_DRAW_SQL = """
SELECT batchNum, CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT carNum) AS BIGINT) AS applicants
FROM plate_applications GROUP BY batchNum
"""

LOTTERY_WIN_RATE_BY_MULTIPLIER_SQL = """
WITH e AS (SELECT carNum, batchNum, count(*) AS multiplier FROM plate_applications
           WHERE batchNum >= '201601' AND carNum IS NOT NULL GROUP BY carNum, batchNum),
w AS (SELECT multiplier, (carNum, batchNum) IN (SELECT (carNum, batchNum) FROM plate_winners
                                                WHERE carNum IS NOT NULL AND batchNum IS NOT NULL) AS won FROM e)
SELECT CAST(multiplier AS BIGINT) AS multiplier, CAST(count(*) AS BIGINT) AS entrants,
       CAST(count(*) FILTER (won) AS BIGINT) AS winners, count(*) FILTER (won) / count(*) AS win_rate
FROM w GROUP BY multiplier
"""

LOTTERY_WINNER_AUDIT_SQL = """
WITH a AS (SELECT trim(carNum, ' ') AS c, replace(batchNum, '-', '') AS b FROM plate_applications),
w AS (SELECT trim(carNum, ' ') AS c, replace(batchNum, '-', '') AS b, count(*) AS copies FROM plate_winners GROUP BY ALL),
r AS (SELECT c, b, copies, EXISTS (SELECT 1 FROM a WHERE a.c = w.c AND a.b = w.b) AS entered,
             (SELECT min(o.b) FROM w o WHERE o.c = w.c AND o.b < w.b) AS earlier_win,
             (SELECT count(*) FROM a WHERE a.c = w.c AND a.b > w.b) AS later_entries FROM w)
SELECT c AS carNum, b AS batchNum, copies, entered, earlier_win, later_entries FROM r
WHERE copies > 1 OR NOT entered OR earlier_win IS NOT NULL OR later_entries > 0
"""


def lottery_multiplier_histogram(spark: SparkSession, root: str, since: str = SINCE) -> DataFrame:
    """How many winning applicants since ``since`` had each multiplier, by multiplier ascending."""
    mult = lottery.applicant_multipliers(read(spark, root, "plate_applications"), read(spark, root, "plate_winners"),
                                         since)
    return lottery.multiplier_histogram(mult)


def lottery_applicant_multiplier(spark: SparkSession, root: str, since: str = SINCE) -> DataFrame:
    """Each winning applicant's multiplier since ``since``."""
    return lottery.applicant_multipliers(read(spark, root, "plate_applications"), read(spark, root, "plate_winners"),
                                         since)


def lottery_entries_per_draw(spark: SparkSession, root: str) -> DataFrame:
    """Entries and distinct applicants per draw month."""
    return lottery.entries_per_draw(read(spark, root, "plate_applications"))


def lottery_win_rate_by_multiplier(spark: SparkSession, root: str, since: str = SINCE) -> DataFrame:
    """Whether more entries win more often: entrants, winners and win rate per multiplier."""
    return lottery.win_rates(read(spark, root, "plate_applications"), read(spark, root, "plate_winners"), since)


def lottery_winner_audit(spark: SparkSession, root: str) -> DataFrame:
    """Wins that look irregular: not entered, listed or won more than once, or entered again afterwards."""
    return lottery.irregular_wins(read(spark, root, "plate_winners"), read(spark, root, "plate_applications"))
