"""Call analytics over the raw message topic (``call_messages``), landed history (``call_history``) and
``subscribers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.calls import CALL_COLUMNS, POSITION
from quarry.operators import calls as ops
from quarry.operators.parallel import spread_if_narrow
from quarry.plans import read
from quarry.session import scratch_path
from quarry.sinks.files import write_split

# A message decoded by the rules of the call decoder: every field read as text, absent numbers
# defaulted to 0, numbers truncated toward zero, and the message bad unless it is a JSON object whose
# number fields convert within range.
DECODED_MESSAGES_SQL = """
WITH m AS (
  SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM call_messages
), v AS (
  SELECT *, CASE WHEN is_obj THEN value ELSE '{}' END AS obj FROM m
), d AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, is_obj,
    json_extract_string(obj, '$.impiFrom') AS impi_from,
    json_extract_string(obj, '$.impiTo') AS impi_to,
    TRY_CAST(trunc(TRY_CAST(coalesce(json_extract_string(obj, '$.callTime'), '0') AS DECIMAL(38, 18))) AS BIGINT)
      AS call_time,
    TRY_CAST(trunc(TRY_CAST(coalesce(json_extract_string(obj, '$.callDuration'), '0') AS DECIMAL(38, 18)))
      AS INTEGER) AS call_duration,
    json_extract_string(obj, '$.impiFromLocation') AS impi_from_location
  FROM v
)
SELECT *, NOT (is_obj AND call_time IS NOT NULL AND call_duration IS NOT NULL) AS is_bad FROM d
"""

_GOOD = "WITH dm AS (" + DECODED_MESSAGES_SQL + "), good AS (SELECT * FROM dm WHERE NOT is_bad)"
# The good calls as "u", one per topic position.
UNIQUE_CALLS_SQL = _GOOD + """, u AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM good ORDER BY topic, "partition", "offset")"""

DECODE_CALL_MESSAGES_SQL = _GOOD + """
SELECT impi_from, impi_to, call_time, call_duration, impi_from_location FROM good
"""

CALL_MESSAGE_REJECTS_SQL = "WITH dm AS (" + DECODED_MESSAGES_SQL + """)
SELECT topic, "partition", "offset", value FROM dm WHERE is_bad
"""

CALLS_PER_LOCATION_SQL = UNIQUE_CALLS_SQL + """
SELECT impi_from_location AS location, CAST(count(*) AS BIGINT) AS calls FROM u GROUP BY impi_from_location
"""

CALLER_DURATION_STATS_SQL = UNIQUE_CALLS_SQL + """
SELECT impi_from, CAST(count(*) AS BIGINT) AS calls, CAST(sum(call_duration) AS BIGINT) AS total_duration,
       sum(call_duration) / count(*) AS avg_duration
FROM u WHERE impi_from IS NOT NULL GROUP BY impi_from
"""

TOP_CALLERS_SQL = UNIQUE_CALLS_SQL + """
SELECT impi_from, CAST(count(*) AS BIGINT) AS calls FROM u WHERE impi_from IS NOT NULL
GROUP BY impi_from ORDER BY calls DESC, impi_from LIMIT 10
"""

LATE_CALL_MESSAGES_SQL = UNIQUE_CALLS_SQL + """
SELECT topic, "partition", "offset", impi_from, call_time,
       CAST(epoch_us("timestamp") // 1000 - call_time AS BIGINT) AS lateness_ms
FROM u WHERE call_time <> 0 AND epoch_us("timestamp") // 1000 - call_time > 3600000
"""

DEDUPE_CALL_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", key, value
FROM call_messages ORDER BY topic, "partition", "offset"
"""

TOPIC_PARTITION_SUMMARY_SQL = "WITH dm AS (" + DECODED_MESSAGES_SQL + """),
p AS (SELECT topic, "partition", "offset", count(*) AS copies, max(CAST(is_bad AS INTEGER)) AS bad
      FROM dm GROUP BY topic, "partition", "offset")
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(count(*) AS BIGINT) AS records, CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       CAST(sum(bad) AS BIGINT) AS bad
FROM p GROUP BY topic, "partition"
"""

SCAN_TOPIC_SQL = 'SELECT topic, "partition", "offset", "timestamp", key, value FROM call_messages'

LONGEST_CALL_PER_CALLER_SQL = """
SELECT impi_from, max(call_duration) AS max_duration FROM call_history WHERE impi_from IS NOT NULL GROUP BY impi_from
"""

CALLEES_PER_CALLER_SQL = """
SELECT impi_from, coalesce(list_sort(list(impi_to) FILTER (WHERE impi_to IS NOT NULL)), []) AS callees
FROM call_history WHERE impi_from IS NOT NULL GROUP BY impi_from
"""

CALLS_BETWEEN_LOCATIONS_SQL = """
SELECT h.impi_from_location AS from_location, s.location AS to_location, CAST(count(*) AS BIGINT) AS calls
FROM call_history h JOIN subscribers s ON h.impi_to = s.impi GROUP BY 1, 2
"""

DAILY_CALLS_PER_LOCATION_SQL = """
SELECT CAST(epoch_ms(call_time) AS DATE) AS day, impi_from_location AS location, CAST(count(*) AS BIGINT) AS calls,
       CAST(sum(call_duration) AS BIGINT) AS total_duration
FROM call_history WHERE call_time <> 0 GROUP BY 1, 2
"""

DEDUPE_CALL_HISTORY_SQL = """
SELECT DISTINCT impi_from, impi_to, call_time, call_duration, impi_from_location FROM call_history
"""

BUSIEST_HOUR_PER_CALLER_SQL = """
WITH c AS (SELECT DISTINCT impi_from, impi_to, call_time, call_duration, impi_from_location FROM call_history
           WHERE impi_from IS NOT NULL AND call_time <> 0),
h AS (SELECT impi_from, call_time, count(*) OVER (PARTITION BY impi_from ORDER BY call_time
                                                 RANGE BETWEEN CURRENT ROW AND 3599999 FOLLOWING) AS n FROM c)
SELECT impi_from, call_time AS peak_start, CAST(n AS BIGINT) AS peak_calls FROM h
QUALIFY row_number() OVER (PARTITION BY impi_from ORDER BY n DESC, call_time) = 1
"""

ENCODE_CALLS_JSON_SQL = """
SELECT '{' || concat_ws(',',
  CASE WHEN impi_from IS NOT NULL THEN '"impiFrom":' || CAST(to_json(impi_from) AS VARCHAR) END,
  CASE WHEN impi_to IS NOT NULL THEN '"impiTo":' || CAST(to_json(impi_to) AS VARCHAR) END,
  CASE WHEN call_time IS NOT NULL THEN '"callTime":' || CAST(call_time AS VARCHAR) END,
  CASE WHEN call_duration IS NOT NULL THEN '"callDuration":' || CAST(call_duration AS VARCHAR) END,
  CASE WHEN impi_from_location IS NOT NULL THEN '"impiFromLocation":' || CAST(to_json(impi_from_location) AS VARCHAR) END
) || '}' AS value FROM call_history
"""


CALLS_TO_UNKNOWN_NUMBERS_SQL = """
SELECT h.impi_from_location AS location, CAST(count(*) AS BIGINT) AS calls FROM call_history h
WHERE h.impi_to IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.impi = h.impi_to)
GROUP BY h.impi_from_location
"""

LOCATION_SPELLINGS_SQL = """
SELECT impi_from_location AS raw, upper(trim(impi_from_location, ' ')) AS normalized, CAST(count(*) AS BIGINT) AS calls
FROM call_history GROUP BY impi_from_location
"""


CALLS_PER_HOUR_SQL = """
SELECT CAST((call_time % 86400000 + 86400000) % 86400000 // 3600000 AS INTEGER) AS hour,
       impi_from_location AS location, CAST(count(*) AS BIGINT) AS calls,
       CAST(sum(call_duration) AS BIGINT) AS total_duration
FROM call_history WHERE call_time <> 0 GROUP BY 1, 2
"""

CALLER_HOME_MISMATCHES_SQL = """
SELECT h.impi_from_location AS recorded, s.location AS home, CAST(count(*) AS BIGINT) AS calls
FROM call_history h JOIN subscribers s ON h.impi_from = s.impi
WHERE upper(trim(h.impi_from_location, ' ')) IS DISTINCT FROM upper(trim(s.location, ' '))
GROUP BY 1, 2
"""


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return spread_if_narrow(read(spark, root, "call_messages"), keys=POSITION)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "call_history")


def decode_call_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode every message; good calls and the quarantine are written in one pass, good calls returned.

    ``out`` receives ``status=good`` (the call rows) and ``status=bad`` (topic, partition, offset and
    raw value of each bad message) from a single scan and decode of the topic.
    """
    out = out or scratch_path(spark, "decoded-calls")
    decoded = ops.decode_messages(_messages(spark, root), keep=POSITION, keep_value=True)
    write_split(decoded, out)
    return spark.read.orc(out).where("status = 'good'").select(*CALL_COLUMNS)


def call_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The messages that cannot be decoded, with their topic positions."""
    return ops.rejected_messages(ops.decode_messages(_messages(spark, root), keep=POSITION, keep_value=True))


def decode_call_messages_strict(spark: SparkSession, root: str) -> DataFrame:
    """Decoded calls, failing the job at the first undecodable message."""
    return ops.fail_on_bad(ops.decode_messages(_messages(spark, root), keep=POSITION))


def dedupe_call_messages(spark: SparkSession, root: str) -> DataFrame:
    """One message per topic position."""
    return ops.unique_positions(_messages(spark, root))


def calls_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Calls per caller province, each delivered record once."""
    return ops.calls_per_location(ops.unique_good_calls(_messages(spark, root)))


def caller_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Calls, total and average duration per caller."""
    return ops.caller_duration_stats(ops.unique_good_calls(_messages(spark, root)))


def top_callers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` callers with the most calls."""
    return ops.top_callers(ops.unique_good_calls(_messages(spark, root)), k)


def late_call_messages(spark: SparkSession, root: str, threshold_ms: int = 3_600_000) -> DataFrame:
    """Messages that reached the topic more than ``threshold_ms`` after their call."""
    return ops.late_messages(ops.unique_good_calls(_messages(spark, root), keep=("timestamp",)), threshold_ms)


def topic_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Offset range, records, redeliveries and bad records per topic partition."""
    return ops.topic_partition_summary(_messages(spark, root))


def longest_call_per_caller(spark: SparkSession, root: str) -> DataFrame:
    """Each caller's longest call."""
    return ops.longest_call_per_caller(_history(spark, root))


def callees_per_caller(spark: SparkSession, root: str) -> DataFrame:
    """Every number each caller called, repeats kept, sorted."""
    return ops.callees_per_caller(_history(spark, root))


def calls_between_locations(spark: SparkSession, root: str) -> DataFrame:
    """Calls by caller province and callee's home province."""
    return ops.calls_between_locations(_history(spark, root), read(spark, root, "subscribers"))


def daily_calls_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Calls and total duration per UTC day and caller province."""
    return ops.daily_calls_per_location(_history(spark, root))


def approx_distinct_callers_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct callers per caller province."""
    return ops.distinct_callers_estimate(_history(spark, root))


def approx_call_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile duration per caller province."""
    return ops.duration_quantiles(_history(spark, root))


def dedupe_call_history(spark: SparkSession, root: str) -> DataFrame:
    """Landed call rows without the copies written by replayed loads."""
    return _history(spark, root).select(*CALL_COLUMNS).distinct()


def encode_calls_json(spark: SparkSession, root: str) -> DataFrame:
    """Every landed call as the JSON message the producer sends."""
    return ops.encode_calls(_history(spark, root))


def calls_to_unknown_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Calls per caller province to numbers that are not in the subscriber table."""
    return ops.calls_to_unknown_numbers(_history(spark, root), read(spark, root, "subscribers"))


def location_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Each spelling of the caller province in landed calls, with its normalised form and count."""
    return ops.location_spellings(_history(spark, root))


def calls_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Calls and total duration by UTC hour of day and caller province."""
    return ops.calls_per_hour(_history(spark, root))


def caller_home_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Calls whose recorded caller province disagrees with the caller's home province."""
    return ops.caller_home_mismatches(_history(spark, root), read(spark, root, "subscribers"))


def busiest_hour_per_caller(spark: SparkSession, root: str) -> DataFrame:
    """Each caller's largest number of calls within any 60 minutes, which shows automatic diallers."""
    return ops.busiest_hours(_history(spark, root))
