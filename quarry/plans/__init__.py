"""End-to-end jobs over a folder of Parquet tables.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` holds one ``<table>.parquet`` per
input table. Jobs whose result can be stated in SQL keep that SQL next to them as a constant; it runs in
DuckDB over the same files (one view per table) and is what the tests compare the job with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))
