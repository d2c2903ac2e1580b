"""Path writes: ORC and text files, snapshots and the decoded/quarantine split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.calls import CALL_COLUMNS, POSITION
from quarry.operators.calls import BAD
from quarry.session import scratch_path
from quarry.sinks.tables import DIRECT


def append_orc(df: DataFrame, path: str, files: int | None = None, compression: str | None = None,
               direct: Sequence[str] = ()) -> None:
    """Append ``df`` as ORC files under ``path``, bypassing any catalog.

    ``files`` bounds the number of new files: the rows are spread round-robin over that many tasks,
    each writing one file. Leave it unset at scale so every upstream task writes its own file.
    ``direct`` is as in :func:`quarry.sinks.tables.create_orc_table`.
    """
    out = df.repartition(files) if files else df
    writer = out.write.mode("append")
    if compression:
        writer = writer.option("compression", compression)
    if direct:
        writer = writer.option(DIRECT, ",".join(direct))
    writer.orc(path)


def write_text(df: DataFrame, path: str, compression: str | None = None) -> None:
    """One line per row of a single string column; fails if ``path`` exists."""
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def snapshot(df: DataFrame, path: str) -> None:
    """Save ``df`` with its schema (timestamps at microsecond precision) for a later reload."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back.

    Later steps then read the table instead of repeating the work behind it, also after an executor is
    lost. The folder belongs to the session's owner, who clears it when its results are no longer read.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_split(decoded: DataFrame, path: str) -> None:
    """Write decoded messages once, as ``status=good`` call rows and ``status=bad`` quarantine rows.

    Good rows keep their topic position and the call columns; bad rows keep their position and raw
    payload. One scan and one decode feed both outputs.
    """
    good = ~F.col(BAD)
    rows = decoded.select(
        *POSITION,
        F.when(~good, F.col("value")).alias("value"),
        *[F.when(good, F.col(c)).alias(c) for c in CALL_COLUMNS],
        F.when(good, F.lit("good")).otherwise(F.lit("bad")).alias("status"))
    rows.write.mode("errorifexists").partitionBy("status").orc(path)
