"""Work that belongs to the partition: where a row was processed, and delivery to outside systems.

Delivery is the slow path: each task streams Arrow batches to a Python worker. Use it only for side effects
that Spark has no writer for.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

# Functions of this module run in Python workers; ship them by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Client(Protocol):
    """A connection to an outside system."""

    def send(self, batch: pa.RecordBatch) -> None: ...

    def close(self) -> None: ...


class LogClient:
    """Writes every row to the log of the executor that holds it."""

    def send(self, batch: pa.RecordBatch) -> None:
        sys.stderr.writelines(f"{row}\n" for row in batch.to_pylist())

    def close(self) -> None:
        sys.stderr.flush()


def hash_words_per_partition(words: DataFrame, word_col: str = "word") -> DataFrame:
    """``word, hash, partition_id``: MD5 of each word and the index of the partition that computed it."""
    return words.select(F.col(word_col).alias("word"), F.md5(word_col).alias("hash"),
                        F.spark_partition_id().alias("partition_id"))


def deliver(df: DataFrame, connect: Callable[[], Client]) -> DataFrame:
    """Send every row to the system that ``connect`` opens, once per partition, on the executors.

    Returns ``partition_id, delivered`` for each partition, stored, so reading it sends nothing again. A task
    that Spark retries sends its rows again: the receiving system should take repeats.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client, delivered = connect(), 0
        try:
            for batch in batches:
                client.send(batch)
                delivered += batch.num_rows
        finally:
            client.close()
        yield pa.RecordBatch.from_pydict({"partition_id": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          "delivered": pa.array([delivered], pa.int64())})

    checkpoint_root(df.sparkSession)
    return df.mapInArrow(run, "partition_id int, delivered long").checkpoint()
