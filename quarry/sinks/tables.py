"""Catalog table writes: create, insert by position, append by name, SQL insert, partitioned append.

Tables are created with an explicit location when one is given, so their files live in a folder the
caller chooses (and that other writers can append to directly).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ORC's setting for the columns that get no dictionary.
DIRECT = "orc.column.encoding.direct"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_orc_table(spark: SparkSession, name: str, columns_ddl: str, location: str | None = None,
                     partitioned_by: Sequence[str] = (), compression: str | None = None,
                     direct: Sequence[str] = ()) -> None:
    """Create an ORC table unless one of that name exists (an existing table is left as it is).

    ``direct`` names text columns of mostly different values, which are stored without trying a dictionary first.
    """
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    chosen = {"compression": compression, DIRECT: ",".join(direct)}
    options = ", ".join(f"{key} {_quote(value)}" for key, value in chosen.items() if value)
    options = f" OPTIONS ({options})" if options else ""
    where = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING orc{parts}{options}{where}")


def insert_by_position(df: DataFrame, name: str, files: int | None = None) -> None:
    """Append to an existing table matching columns by position; column names are ignored."""
    (df.repartition(files) if files else df).write.insertInto(name)


def append_by_name(df: DataFrame, name: str, files: int | None = None, fmt: str = "orc") -> None:
    """Append matching columns by name, creating the table if it does not exist."""
    (df.repartition(files) if files else df).write.mode("append").format(fmt).saveAsTable(name)


def insert_select(spark: SparkSession, df: DataFrame, name: str, view: str) -> None:
    """Register ``df`` as a session view and append it with ``INSERT INTO name SELECT * FROM view``."""
    df.createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {name} SELECT * FROM {view}")


def allow_dynamic_partitions(spark: SparkSession, max_partitions: int = 100_000, max_files: int = 100_000) -> None:
    """Session settings that let inserts into Hive-format tables create partitions from row values.

    Data-source tables (``USING orc``, as created here) route rows to partitions without them.
    """
    settings = {
        "hive.exec.dynamic.partition": "true",
        "hive.exec.dynamic.partition.mode": "nonstrict",
        "hive.exec.max.dynamic.partitions": str(max_partitions),
        "hive.exec.max.dynamic.partitions.pernode": str(max_partitions),
        "hive.exec.max.created.files": str(max_files),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)


def partition_key(value: Column) -> Column:
    """The text to partition by so that every ``value`` can be told apart and read back.

    A partition folder cannot hold an empty text (it reads back as null), so values get a prefix. Null
    stays null. Keep the value itself as an ordinary column, and filter on the key to prune.
    """
    return F.concat(F.lit("v_"), value)


def append_partitioned(df: DataFrame, name: str, keys: Sequence[str]) -> None:
    """Append rows routed to partitions by the values of ``keys``, with no static partition value.

    Append only: existing partitions are never replaced. Rows are first gathered by ``keys``, so the number
    of files follows the data and not tasks times partitions; adaptive execution splits large partitions.
    """
    others = [c for c in df.columns if c not in keys]
    df.select(*others, *keys).hint("rebalance", *map(F.col, keys)).write.insertInto(name, overwrite=False)


def replace_partitions(df: DataFrame, name: str, key: str, values: Sequence[str]) -> None:
    """Replace the partitions of an ORC table in which ``key``, its only partition column, has one of ``values``.

    ``df`` holds their new rows; other rows of it are ignored. All new files are written first, and then each
    partition is pointed to its own, in one step of the catalog. A run that fails leaves every partition as it was
    or fully replaced, and can be repeated. A partition without new rows ends up empty. The files replaced stay in
    storage, for reads still under way; the table's owner clears them. Appends to these partitions must wait.
    A table whose rows are not in catalog partitions, as a stream's file writer leaves them, is refused.
    """
    spark, values = df.sparkSession, sorted(set(values))
    if not spark.sql(f"SHOW PARTITIONS {name}").take(1) and not spark.table(name).isEmpty():
        raise ValueError(f"{name} has rows outside the catalog's partitions")
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    folder = f"{detail}/replaced-{uuid.uuid4().hex[:12]}"
    columns = [c for c in spark.table(name).columns if c != key]
    kind = spark.table(name).schema[key].dataType
    chosen = df.where(F.col(key).isin([F.lit(v).cast(kind) for v in values]))
    for value in values:  # every folder exists, also without rows
        spark.createDataFrame([], chosen.select(*columns).schema).write.orc(f"{folder}/{key}={value}")
    chosen.select(*columns, key).hint("rebalance", F.col(key)).write.mode("append").partitionBy(key).orc(folder)
    for value in values:
        partition = f"PARTITION ({key} = {_quote(value)})"
        there = spark.sql(f"SHOW PARTITIONS {name} {partition}").take(1)
        change = f"{partition} SET" if there else f"ADD {partition}"
        spark.sql(f"ALTER TABLE {name} {change} LOCATION {_quote(f'{folder}/{key}={value}')}")
    spark.catalog.refreshTable(name)


def write_table_compressed(df: DataFrame, name: str, codec: str, location: str | None = None) -> None:
    """Write ``df`` as a new ORC table whose files use ``codec`` (for example snappy, zlib, lzo, zstd)."""
    writer = df.write.format("orc").option("compression", codec)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def timed(action) -> int:
    """Run ``action`` and return its elapsed wall time in milliseconds."""
    start = time.perf_counter()
    action()
    return int(round((time.perf_counter() - start) * 1000))
