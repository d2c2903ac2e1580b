"""A running count of calls per caller province over the message stream.

A redelivered message repeats its topic position. The count remembers every position it has counted, one bit
each, so messages may arrive in any order and however late. Positions are kept by range of offsets: a range
is a state of its own, which also spreads a busy topic partition over many tasks. Each micro-batch's new
messages are reduced to counts per province before they leave the operator.

The province totals are a small state (one row per province). Bad messages go to a quarantine written
by a second, stateless query with its own checkpoint.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.functions.calls import POSITION
from quarry.operators.calls import decode_messages, good_calls, rejected_messages
from quarry.sinks.versions import publish_version

# The stateful function runs in Python workers; ship this module by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Offsets remembered together, in a state of an eighth as many bytes.
OFFSETS_PER_STATE = 65_536


@dataclass
class RunningCounts:
    counts: StreamingQuery
    quarantine: StreamingQuery

    def await_termination(self) -> None:
        self.counts.awaitTermination()
        self.quarantine.awaitTermination()

    def stop(self) -> None:
        self.counts.stop()
        self.quarantine.stop()


def _not_yet_counted(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per range of offsets: count the messages whose offset was not seen before."""
    seen = np.unpackbits(np.frombuffer(state.get[0], dtype=np.uint8)).astype(bool) if state.exists \
        else np.zeros(OFFSETS_PER_STATE, dtype=bool)
    for pdf in batches:
        pdf = pdf.drop_duplicates("offset")
        place = pdf["offset"].to_numpy() % OFFSETS_PER_STATE
        per_location = pdf[~seen[place]].groupby("impi_from_location", dropna=False).size()
        seen[place] = True
        yield pd.DataFrame({"location": list(per_location.index), "calls": per_location.to_numpy(dtype="int64")})
    state.update((np.packbits(seen).tobytes(),))


def _count_once(calls: DataFrame) -> DataFrame:
    deltas = (calls.select(*POSITION, "impi_from_location", F.expr(f"offset div {OFFSETS_PER_STATE}").alias("offset_range"))
              .groupBy("topic", "partition", "offset_range")
              .applyInPandasWithState(_not_yet_counted, "location string, calls long", "seen binary",
                                      "append", GroupStateTimeout.NoTimeout))
    return deltas.groupBy("location").agg(F.sum("calls").alias("calls"))


def running_calls_per_location(messages: DataFrame, results: str, versions: str, checkpoint: str, quarantine: str,
                               interval_s: int = 20, available_now: bool = False, spread: bool = False) -> RunningCounts:
    """Start the count; after every micro-batch the view ``results`` shows the full ``location, calls`` table.

    The tables are stored in the folder ``versions``, and the view changes from one to the next in one step.

    ``spread`` deals the messages over the cluster's task slots before decoding, for sources that
    arrive in very few partitions (a landed file is one): decoding then runs on every task slot at the
    price of one more shuffle of the raw messages. A Kafka source with many partitions is better
    decoded where it is read, so leave it off there.
    """
    if spread:
        messages = messages.repartition(messages.sparkSession.sparkContext.defaultParallelism)
    decoded = decode_messages(messages, keep=POSITION + ("timestamp",), keep_value=True)
    counts = _count_once(good_calls(decoded, keep=POSITION))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch, results, versions)

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime=f"{interval_s} seconds")

    counts_query = trigger(counts.writeStream.outputMode("complete").foreachBatch(publish)
                           .option("checkpointLocation", f"{checkpoint}/counts")).start()
    quarantine_query = trigger(rejected_messages(decoded).writeStream.format("parquet")
                               .option("path", quarantine)
                               .option("checkpointLocation", f"{checkpoint}/quarantine")).start()
    return RunningCounts(counts_query, quarantine_query)
