"""Traffic and network reports over landed calls (``call_history``), the message topic and ``subscribers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.calls import POSITION
from quarry.operators import groups, traffic
from quarry.operators.calls import unique_good_calls
from quarry.operators.parallel import spread_if_narrow
from quarry.plans import read
from quarry.plans.calls import UNIQUE_CALLS_SQL

PEAK_CONCURRENT_CALLS_SQL = """
WITH c AS (SELECT DISTINCT impi_from, impi_to, call_time, call_duration, impi_from_location FROM call_history
           WHERE call_time <> 0 AND call_time BETWEEN -62135596800000 AND 253402300799999 AND call_duration > 0),
e AS (SELECT upper(trim(impi_from_location, ' ')) AS location, call_time AS t, 1 AS change FROM c UNION ALL
      SELECT upper(trim(impi_from_location, ' ')), call_time + 1000 * CAST(call_duration AS BIGINT), -1 FROM c),
s AS (SELECT location, t, sum(change) AS change FROM e GROUP BY ALL),
l AS (SELECT location, t, sum(change) OVER (PARTITION BY location ORDER BY t) AS level FROM s)
SELECT location, t AS peak_start, CAST(level AS BIGINT) AS peak_calls FROM l
QUALIFY row_number() OVER (PARTITION BY location ORDER BY level DESC, t) = 1
"""

CLONED_NUMBER_CALLS_SQL = UNIQUE_CALLS_SQL + """,
c AS (SELECT topic, "partition", "offset", impi_from, call_time, upper(trim(impi_from_location, ' ')) AS location FROM u
      WHERE impi_from IS NOT NULL AND trim(impi_from_location, ' ') <> '' AND call_time <> 0)
SELECT a.topic, a."partition", a."offset", a.impi_from, a.call_time, a.location,
       list_sort(list(DISTINCT b.location)) AS other_locations
FROM c a JOIN c b ON a.impi_from = b.impi_from AND b.location <> a.location
     AND b.call_time BETWEEN a.call_time - 1800000 AND a.call_time
GROUP BY ALL
"""

SUBSCRIBER_PROFILES_SQL = """
WITH c AS (SELECT DISTINCT impi_from, impi_to, call_time, call_duration, impi_from_location FROM call_history),
s AS (SELECT impi_from AS impi, impi_to AS other, 1 AS made, 0 AS received, call_duration AS d, call_time AS t FROM c UNION ALL
      SELECT impi_to, impi_from, 0, 1, CASE WHEN impi_from = impi_to THEN 0 ELSE call_duration END, call_time FROM c),
p AS (SELECT impi, sum(made) AS made, sum(received) AS received, sum(d) AS d, max(nullif(t, 0)) AS t FROM s GROUP BY impi),
k AS (SELECT impi, other, count(*) AS n FROM s WHERE other <> impi GROUP BY impi, other),
b AS (SELECT impi, count(*) AS contacts, first(other ORDER BY n DESC, other) AS top FROM k GROUP BY impi)
SELECT impi, CAST(coalesce(made, 0) AS BIGINT) AS calls_made, CAST(coalesce(received, 0) AS BIGINT) AS calls_received,
       CAST(coalesce(d, 0) AS BIGINT) AS total_duration, t AS last_call, coalesce(contacts, 0) AS contacts, top AS top_contact
FROM subscribers LEFT JOIN p USING (impi) LEFT JOIN b USING (impi)
"""

CALLING_CIRCLES_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT impi_from AS a, impi_to AS b FROM call_history WHERE impi_from <> impi_to),
l AS (SELECT a, b FROM d WHERE (b, a) IN (SELECT (a, b) FROM d)),
r AS (SELECT a AS impi, a AS reached FROM l UNION SELECT impi, b FROM r JOIN l ON reached = a)
SELECT impi, min(reached) AS circle, count(*) AS members FROM r GROUP BY impi
"""


def peak_concurrent_calls(spark: SparkSession, root: str) -> DataFrame:
    """The largest number of calls in progress at one moment per province, to plan line capacity."""
    return traffic.peak_concurrent_calls(read(spark, root, "call_history"))


def cloned_number_calls(spark: SparkSession, root: str, window_ms: int = 1_800_000) -> DataFrame:
    """Calls made from one province shortly after the same number called from another."""
    messages = spread_if_narrow(read(spark, root, "call_messages"), keys=POSITION)
    return traffic.calls_from_two_places(unique_good_calls(messages), window_ms)


def subscriber_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One calling profile per subscriber, silent ones included."""
    return traffic.subscriber_profiles(read(spark, root, "subscribers"), read(spark, root, "call_history"))


def calling_circles(spark: SparkSession, root: str) -> DataFrame:
    """Groups of numbers linked by calls in both directions, to find families, teams and fraud rings."""
    return groups.calling_circles(read(spark, root, "call_history"))
