"""Warehouse reads and writes of call history, subscribers, text lines and messages.

Each job writes to a new table name and folder under the session's shared checkpoint folder, then
returns what it wrote as read back from storage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calls import CALL_COLUMNS, CALL_DDL, encode_call_json
from quarry.operators.generate import DEFAULT_START_MS, generate_calls
from quarry.plans import read
from quarry.session import scratch_path, unique_name
from quarry.sinks import files, tables
from quarry.sinks.topic import as_messages, publish
from quarry.sources.files import scan_table_fresh
from quarry.sources.topic import FileTopic, KafkaTopic, landed_topic, read_topic

log = logging.getLogger(__name__)

CALL_HISTORY_SQL = "SELECT impi_from, impi_to, call_time, call_duration, impi_from_location FROM call_history"

HIVE_INSERT_BY_POSITION_SQL = """
SELECT impi_from AS caller, impi_to AS location, impi_from_location AS callee FROM call_history
"""

READ_TABLE_FRESH_COUNT_SQL = """
SELECT CAST(r AS INTEGER) AS read_no, CAST(r * (SELECT count(*) FROM call_history) AS BIGINT) AS cnt
FROM range(1, 4) t(r)
"""

SAVE_LINES_TEXT_COMPRESSED_SQL = """
SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM article_lines
"""

SNAPSHOT_RELOAD_SQL = 'SELECT topic, "partition", "offset", "timestamp", key, value FROM call_messages'

SCAN_TOPIC_SQL = SNAPSHOT_RELOAD_SQL



PUBLISH_CALLS_SQL = """
SELECT '' AS key, '{' || concat_ws(',',
  CASE WHEN impi_from IS NOT NULL THEN '"impiFrom":' || CAST(to_json(impi_from) AS VARCHAR) END,
  CASE WHEN impi_to IS NOT NULL THEN '"impiTo":' || CAST(to_json(impi_to) AS VARCHAR) END,
  CASE WHEN call_time IS NOT NULL THEN '"callTime":' || CAST(call_time AS VARCHAR) END,
  CASE WHEN call_duration IS NOT NULL THEN '"callDuration":' || CAST(call_duration AS VARCHAR) END,
  CASE WHEN impi_from_location IS NOT NULL THEN '"impiFromLocation":' || CAST(to_json(impi_from_location) AS VARCHAR) END
) || '}' AS value FROM call_history
"""


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "call_history").select(*CALL_COLUMNS)


def append_calls_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Append call history, columns in another order, to an ORC table matched by column name."""
    name = unique_name("calls_by_name")
    tables.create_orc_table(spark, name, CALL_DDL, scratch_path(spark, name))
    shuffled = _history(spark, root).select(
        "call_duration", "impi_from_location", "impi_to", "call_time", "impi_from")
    tables.append_by_name(shuffled, name)
    return spark.table(name)


def append_calls_orc_files(spark: SparkSession, root: str, files_per_write: int = 1,
                           path: str | None = None) -> DataFrame:
    """Append call history to an ORC folder as exactly ``files_per_write`` new files."""
    path = path or scratch_path(spark, "calls-orc")
    files.append_orc(_history(spark, root), path, files=files_per_write)
    return spark.read.orc(path)


def compress_call_history_table(spark: SparkSession, root: str, codec: str = "snappy") -> DataFrame:
    """Write call history as a new ORC table whose files use ``codec``."""
    name = unique_name("calls_compressed")
    tables.write_table_compressed(_history(spark, root), name, codec, scratch_path(spark, name))
    return spark.table(name)


def partition_call_history_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Append call history to a table partitioned by caller province, each row routed by its value.

    The partition column ``location_key`` is ``partition_key`` of the province, which itself is stored as it is.
    """
    name = unique_name("calls_by_location")
    tables.create_orc_table(spark, name, f"{CALL_DDL}, location_key STRING", scratch_path(spark, name),
                            partitioned_by=["location_key"])
    keyed = _history(spark, root).withColumn("location_key", tables.partition_key(F.col("impi_from_location")))
    tables.append_partitioned(keyed, name, ["location_key"])
    return spark.table(name).select(*CALL_COLUMNS)


def hive_insert_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Append positional columns ``_1, _2, _3`` to an existing three-column table, then read it back."""
    name = unique_name("calls_positional")
    tables.create_orc_table(spark, name, "caller STRING, location STRING, callee STRING", scratch_path(spark, name))
    rows = _history(spark, root).select(F.col("impi_from").alias("_1"), F.col("impi_to").alias("_2"),
                                        F.col("impi_from_location").alias("_3"))
    tables.insert_by_position(rows, name)
    return spark.table(name)


def read_table_fresh_count(spark: SparkSession, root: str, reads: int = 3) -> DataFrame:
    """Count a table ``reads`` times while another writer appends files straight into its folder.

    Before every count after the first, call history is appended again as ORC files under the table's
    location, bypassing the catalog; the table's file listing is refreshed before each count.
    """
    name = unique_name("calls_fresh")
    location = scratch_path(spark, name)
    history = _history(spark, root)
    tables.create_orc_table(spark, name, CALL_DDL, location)
    tables.insert_by_position(history, name)
    counts = []
    for read_no in range(1, reads + 1):
        if read_no > 1:
            files.append_orc(history, location)
        counts.append((read_no, scan_table_fresh(spark, name).count()))
    return spark.createDataFrame(counts, "read_no int, cnt bigint")


def save_lines_text_compressed(spark: SparkSession, root: str, codec: str = "snappy",
                               path: str | None = None) -> DataFrame:
    """Write every text line as ``codec``-compressed text, then read the lines back."""
    path = path or scratch_path(spark, "lines-text")
    files.write_text(read(spark, root, "article_lines").select("line"), path, compression=codec)
    return spark.read.text(path).select(F.col("value").alias("line"))


def snapshot_reload(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the message table to storage and reload it with its types."""
    path = path or scratch_path(spark, "messages-snapshot")
    files.snapshot(read(spark, root, "call_messages"), path)
    return spark.read.parquet(path)


def scan_topic(spark: SparkSession, root: str) -> DataFrame:
    """The landed call topic's raw messages as a table, from the earliest position."""
    return read_topic(spark, landed_topic(spark, root, "call_messages.parquet"))


@dataclass(frozen=True)
class BulkLoad:
    table: str
    rows: int
    elapsed_ms: int


BULK_ROUTES = ("orc_path", "insert_into", "view_insert")


def bulk_load_calls(spark: SparkSession, subscribers: DataFrame, route: str, n: int = 1_000_000,
                    start_ms: int = DEFAULT_START_MS, seed: int = 42, table: str | None = None,
                    location: str | None = None) -> BulkLoad:
    """Generate ``n`` calls, make sure the ORC table exists, and append them by one of three routes.

    ``orc_path`` writes files under the table's folder, ``insert_into`` inserts by position through the
    catalog and ``view_insert`` runs an SQL insert from a session view. The calls are generated and
    checkpointed before the clock starts, so the elapsed time covers the write alone.
    """
    if route not in BULK_ROUTES:
        raise ValueError(f"route must be one of {BULK_ROUTES}")
    table = table or unique_name(f"bulk_calls_{route}")
    location = location or scratch_path(spark, table)
    tables.create_orc_table(spark, table, CALL_DDL, location)
    calls = generate_calls(spark, subscribers, n, start_ms, seed).checkpoint(eager=True)
    if route == "orc_path":
        elapsed = tables.timed(lambda: files.append_orc(calls, location))
        spark.catalog.refreshTable(table)
    elif route == "insert_into":
        elapsed = tables.timed(lambda: tables.insert_by_position(calls, table))
    else:
        view = unique_name("bulk_calls_view")
        elapsed = tables.timed(lambda: tables.insert_select(spark, calls, table, view))
        spark.catalog.dropTempView(view)
    log.info("bulk load %s of %d calls into %s took %d ms", route, n, table, elapsed)
    return BulkLoad(table, n, elapsed)


def _bulk(spark: SparkSession, root: str, route: str, n: int) -> DataFrame:
    load = bulk_load_calls(spark, read(spark, root, "subscribers"), route, n)
    return spark.table(load.table)


def bulk_load_calls_orc_path(spark: SparkSession, root: str, n: int = 1_000_000) -> DataFrame:
    """Generate calls and append them as ORC files under a table's folder; returns the rows added."""
    return _bulk(spark, root, "orc_path", n)


def bulk_load_calls_insert_into(spark: SparkSession, root: str, n: int = 1_000_000) -> DataFrame:
    """Generate calls and insert them by position into an ORC table; returns the rows added."""
    return _bulk(spark, root, "insert_into", n)


def bulk_load_calls_view_insert(spark: SparkSession, root: str, n: int = 1_000_000) -> DataFrame:
    """Generate calls and append them through a session view and SQL insert; returns the rows added."""
    return _bulk(spark, root, "view_insert", n)


def generate_calls_from_subscribers(spark: SparkSession, root: str, n: int = 1_000_000,
                                    start_ms: int = DEFAULT_START_MS, seed: int = 42) -> DataFrame:
    """``n`` stand-in calls drawn from the subscriber table."""
    return generate_calls(spark, read(spark, root, "subscribers"), n, start_ms, seed)




def publish_calls(spark: SparkSession, root: str, target: KafkaTopic | FileTopic | None = None,
                  key_col: str | None = None) -> DataFrame:
    """Publish every landed call as a JSON message, then read the topic back as ``key, value``.

    Without a Kafka target the messages land in a new topic folder under the shared checkpoint folder.
    """
    target = target or FileTopic(scratch_path(spark, "published-calls"))
    history = _history(spark, root)
    encoded = history.select(*([key_col] if key_col else []), encode_call_json().alias("value"))
    publish(as_messages(encoded, key_col=key_col), target)
    if isinstance(target, KafkaTopic):
        return read_topic(spark, target).select("key", "value")
    return spark.read.parquet(target.path).select("key", "value")
