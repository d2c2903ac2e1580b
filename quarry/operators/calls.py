"""Call messages and call records: decoding, quarantine, deduplication and per-caller statistics.

Messages carry their topic position (topic, partition, offset). A redelivered message repeats its
position with identical content, so "each delivered record once" means one row per position. Decoding
runs map-side and only the narrow decoded columns are shuffled for deduplication; the raw payload (which
can be kilobytes) never crosses a shuffle unless the output needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.calls import (
    CALL_COLUMNS, POSITION, decoded_call_columns, encode_call_json, ends_as_object, is_bad_call, parse_call_json)
from quarry.operators.keyed import group_values

BAD = "is_bad"
_MS_PER_DAY = 86_400_000
# Epoch milliseconds of the years 1 to 9999, the dates that a table can hold.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = POSITION, value_col: str = "value",
                    keep_value: bool = False) -> DataFrame:
    """``keep`` columns, the five call columns and ``is_bad`` for every message.

    With ``keep_value`` the raw payload is kept too, for writing rejects. Each payload is parsed once:
    the parse sits in a one-row-per-message generator, which later filters on the decoded fields
    cannot be folded into (without it the optimizer would repeat the JSON parse inside every
    predicate that reads a field).
    """
    parsed = messages.select(*keep, *([value_col] if value_col not in keep else []),
                             F.explode(F.array(parse_call_json(value_col))).alias("_msg"))
    calls = parsed.select("*", *decoded_call_columns(F.col("_msg")))
    bad = is_bad_call(F.col("_msg"), F.col("call_time"), F.col("call_duration")) | ~ends_as_object(F.col(value_col))
    flagged = calls.withColumn(BAD, F.coalesce(bad, F.lit(True)))
    drop = ["_msg"] if keep_value or value_col in keep else ["_msg", value_col]
    return flagged.drop(*drop)


def good_calls(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the decoded messages that are calls: ``keep`` columns then the five call columns."""
    return decoded.where(~F.col(BAD)).select(*keep, *CALL_COLUMNS)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """The quarantine rows: ``topic, partition, offset, value`` of every bad message."""
    return decoded.where(F.col(BAD)).select(*POSITION, "value")


def fail_on_bad(decoded: DataFrame) -> DataFrame:
    """The good calls, or a failing job naming the position of a bad message.

    The check is an expression in the same pass as the decoding, so a bad message stops the job on the
    executor that meets it and nothing downstream (a write included) commits.
    """
    message = F.concat(F.lit("undecodable call message at topic="), F.coalesce(F.col("topic"), F.lit("null")),
                       F.lit(" partition="), F.coalesce(F.col("partition").cast("string"), F.lit("null")),
                       F.lit(" offset="), F.coalesce(F.col("offset").cast("string"), F.lit("null")))
    checked = decoded.withColumn("_ok", F.when(F.col(BAD), F.raise_error(message)).otherwise(F.lit(True)))
    return checked.where("_ok").select(*CALL_COLUMNS)


def unique_positions(messages: DataFrame) -> DataFrame:
    """One message per topic position, all columns kept."""
    return messages.dropDuplicates(list(POSITION))


def unique_good_calls(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good calls with each topic position counted once: position, ``keep`` columns and call columns."""
    cols = POSITION + tuple(c for c in keep if c not in POSITION)
    return good_calls(decode_messages(messages, keep=cols), keep=cols).dropDuplicates(list(POSITION))


def calls_per_location(calls: DataFrame) -> DataFrame:
    """``location, calls`` by exact caller province (null is a group)."""
    return calls.groupBy(F.col("impi_from_location").alias("location")).agg(F.count(F.lit(1)).alias("calls"))


def caller_duration_stats(calls: DataFrame) -> DataFrame:
    """``impi_from, calls, total_duration, avg_duration`` per non-null caller."""
    return (calls.where(F.col("impi_from").isNotNull()).groupBy("impi_from")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("call_duration").cast("bigint").alias("total_duration"))
            .withColumn("avg_duration", F.col("total_duration") / F.col("calls")))


def top_callers(calls: DataFrame, k: int = 10) -> DataFrame:
    """``impi_from, calls`` for the ``k`` callers with the most calls, ties by number ascending."""
    counts = (calls.where(F.col("impi_from").isNotNull()).groupBy("impi_from")
              .agg(F.count(F.lit(1)).alias("calls")))
    return counts.orderBy(F.desc("calls"), F.asc("impi_from")).limit(k)


def longest_call_per_caller(calls: DataFrame) -> DataFrame:
    """``impi_from, max_duration`` per non-null caller."""
    return (calls.where(F.col("impi_from").isNotNull()).groupBy("impi_from")
            .agg(F.max("call_duration").alias("max_duration")))


def calls_between_locations(calls: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``from_location, to_location, calls``: calls by caller province and the callee's home province.

    Calls are first counted per (caller province, callee), which collapses repeated and hot callers
    before the join; only those pair counts meet the subscriber table.
    """
    pairs = (calls.where(F.col("impi_to").isNotNull())
             .groupBy(F.col("impi_from_location").alias("from_location"), "impi_to")
             .agg(F.count(F.lit(1)).alias("n")))
    subs = subscribers.select(F.col("impi").alias("impi_to"), F.col("location").alias("to_location"))
    return (pairs.join(subs, "impi_to")
            .groupBy("from_location", "to_location")
            .agg(F.sum("n").cast("bigint").alias("calls")))


def calls_to_unknown_numbers(calls: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``location, calls``: calls per caller province whose callee is not a subscriber.

    Calls are counted per (province, callee) before the anti join, so a much-called number costs one
    row per province.
    """
    pairs = (calls.where(F.col("impi_to").isNotNull())
             .groupBy(F.col("impi_from_location").alias("location"), "impi_to")
             .agg(F.count(F.lit(1)).alias("n")))
    known = subscribers.select(F.col("impi").alias("impi_to"))
    return (pairs.join(known, "impi_to", "left_anti")
            .groupBy("location").agg(F.sum("n").cast("bigint").alias("calls")))


def location_spellings(calls: DataFrame) -> DataFrame:
    """``raw, normalized, calls``: each caller-province spelling, its upper-cased trimmed form and its use."""
    return (calls.groupBy(F.col("impi_from_location").alias("raw"))
            .agg(F.count(F.lit(1)).alias("calls"))
            .select("raw", F.upper(F.trim("raw")).alias("normalized"), "calls"))


def calls_per_hour(calls: DataFrame) -> DataFrame:
    """``hour, location, calls, total_duration``: calls by UTC hour of day and caller province.

    Calls without a known time (``call_time`` 0) are left out.
    """
    hour = (F.pmod(F.col("call_time"), F.lit(_MS_PER_DAY)) / F.lit(3_600_000)).cast("int")
    return (calls.where(F.col("call_time") != 0)
            .groupBy(hour.alias("hour"), F.col("impi_from_location").alias("location"))
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("call_duration").cast("bigint").alias("total_duration")))


def caller_home_mismatches(calls: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``recorded, home, calls``: calls whose caller province, trimmed and upper-cased, differs from the
    caller's home province in the subscriber table (trimmed and upper-cased the same way).

    Calls are counted per (caller, recorded province) before the join, so a caller with many calls
    meets the subscriber table once per spelling it used.
    """
    per_caller = (calls.where(F.col("impi_from").isNotNull())
                  .groupBy("impi_from", F.col("impi_from_location").alias("recorded"))
                  .agg(F.count(F.lit(1)).alias("n")))
    homes = subscribers.select(F.col("impi").alias("impi_from"), F.col("location").alias("home"))
    joined = per_caller.join(homes, "impi_from")
    differs = ~F.upper(F.trim("recorded")).eqNullSafe(F.upper(F.trim("home")))
    return joined.where(differs).groupBy("recorded", "home").agg(F.sum("n").cast("bigint").alias("calls"))


def known_time(epoch_ms: str) -> Column:
    """True for epoch milliseconds other than 0 (time unknown) in the years 1 to 9999."""
    return (F.col(epoch_ms) != 0) & F.col(epoch_ms).between(_FIRST_MS, _LAST_MS)


def utc_day(epoch_ms: str) -> F.Column:
    """UTC calendar date of epoch milliseconds in any session time zone; null outside the years 1 to 9999."""
    ms = F.col(epoch_ms)
    days = ((ms - F.pmod(ms, F.lit(_MS_PER_DAY))) / F.lit(_MS_PER_DAY)).cast("int")
    return F.when(ms.between(_FIRST_MS, _LAST_MS), F.date_from_unix_date(days))


def daily_calls_per_location(calls: DataFrame) -> DataFrame:
    """``day, location, calls, total_duration`` for calls with a known time; impossible times have a null day."""
    return (calls.where(F.col("call_time") != 0)
            .groupBy(utc_day("call_time").alias("day"), F.col("impi_from_location").alias("location"))
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("call_duration").cast("bigint").alias("total_duration")))


def late_messages(calls_with_position: DataFrame, threshold_ms: int = 3_600_000) -> DataFrame:
    """Calls that reached the topic more than ``threshold_ms`` after the call time they record.

    A lateness too large for a 64-bit number (from a corrupt time) is given as the largest one.
    """
    ts_ms = F.floor(F.unix_micros("timestamp") / F.lit(1000)).cast("bigint")
    lateness = F.coalesce(F.try_subtract(ts_ms, F.col("call_time")), F.when(F.col("call_time") < 0, F.lit(2 ** 63 - 1)))
    return (calls_with_position.where(F.col("call_time") != 0)
            .select(*POSITION, "impi_from", "call_time", lateness.alias("lateness_ms"))
            .where(F.col("lateness_ms") > F.lit(threshold_ms)))


def distinct_callers_estimate(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``location, callers``: HyperLogLog estimate of distinct callers per province (mergeable per task)."""
    return calls.groupBy(F.col("impi_from_location").alias("location")).agg(
        F.approx_count_distinct("impi_from", rsd).alias("callers"))


def duration_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``location, p50, p90, p99`` of call duration per province from a mergeable quantile sketch."""
    q = F.percentile_approx("call_duration", [0.5, 0.9, 0.99], accuracy)
    return (calls.groupBy(F.col("impi_from_location").alias("location")).agg(q.alias("_q"))
            .select("location", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def callees_per_caller(calls: DataFrame) -> DataFrame:
    """``impi_from, callees``: every non-null callee of each caller, repeats kept, sorted ascending.

    Calls are counted per (caller, callee) first, so the shuffle into one row per caller carries each
    distinct callee once even for a caller who makes a large share of all calls.
    """
    return group_values(calls.where(F.col("impi_from").isNotNull()), "impi_from", "impi_to", out="callees")


def topic_partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, redeliveries and bad records."""
    decoded = decode_messages(messages, keep=POSITION)
    per_offset = (decoded.groupBy(*POSITION)
                  .agg(F.count(F.lit(1)).alias("copies"), F.max(F.col(BAD).cast("int")).alias("bad")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("records"),
                 (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
                 F.sum("bad").cast("bigint").alias("bad")))


def encode_calls(calls: DataFrame) -> DataFrame:
    """``value``: each call as its JSON message."""
    return calls.select(encode_call_json().alias("value"))


def busiest_hours(calls: DataFrame, span_ms: int = 3_600_000) -> DataFrame:
    """``impi_from, peak_start, peak_calls``: each caller's largest number of calls within ``span_ms``.

    The span starts at one of the caller's calls, the earliest if several reach the peak. Replayed rows count
    once; rows without caller or time are left out. Callers are split by day, so that one with many calls is
    spread over tasks; calls early in a day also count for spans that began the day before.
    """
    day = 24 * span_ms
    time = F.col("call_time")
    at = (calls.select(*CALL_COLUMNS).where(F.col("impi_from").isNotNull() & (time != 0)).distinct()
          .groupBy("impi_from", "call_time").agg(F.count(F.lit(1)).alias("n")))
    # Times are counted from the start of their day, which keeps corrupt ones within 64 bits.
    since = F.pmod(time, F.lit(day))
    number = F.expr(f"call_time div {day}L") - F.when(time % day < 0, 1).otherwise(0)
    days = F.array_compact(F.array(F.struct(number.alias("day"), since.alias("since")),
                                   F.when(since < span_ms - 1, F.struct((number - 1).alias("day"), (since + day).alias("since")))))
    span = Window.partitionBy("impi_from", "day").orderBy("since").rangeBetween(0, span_ms - 1)
    counted = at.select("*", F.inline(days)).withColumn("calls", F.sum("n").over(span))
    peak = F.min(F.struct((-F.col("calls")).alias("fewer"), "call_time"))
    return (counted.where(F.col("since") < day).groupBy("impi_from").agg(peak.alias("peak"))
            .select("impi_from", F.col("peak.call_time").alias("peak_start"), (-F.col("peak.fewer")).alias("peak_calls")))
