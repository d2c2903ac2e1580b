"""Call message decoding, quarantine and per-caller statistics on hand-made messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.calls import CALL_DDL, TOPIC_SCHEMA
from quarry.operators import calls as ops

TS = dt.datetime(2026, 3, 1, 12, 0, 0)


def messages(spark, values, start=0, ts=TS):
    rows = [("calls.raw", 0, start + i, ts, "", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


# Made-up payloads covering each decoding rule.
GOOD = {
    "{}": (None, None, 0, 0, None),
    '{"callDuration":null}': (None, None, 0, 0, None),
    '{"callDuration":"12"}': (None, None, 0, 12, None),
    '{"callDuration":1.9}': (None, None, 0, 1, None),
    '{"callDuration":-1.9}': (None, None, 0, -1, None),
    '{"impiFrom":13,"other":1}': ("13", None, 0, 0, None),
    ' {\n  "impiFromLocation" : " henan",\n  "impiTo":"1"\n} ': (None, "1", 0, 0, " henan"),
    '{"callTime":"1700000000000","impiFrom":"13000000001"}': ("13000000001", None, 1700000000000, 0, None),
}
BAD = ['{"callDuration":"x"}', '{"callDuration":3000000000}', "{oops", "[]", "null", "", None,
       '{"callTime":99999999999999999999}', '{"impiFrom":"a"} trailing', "{'impiFrom':'a'}",
       '{"impiFrom":"a"}\u2028', '{"impiFrom":"a"}\u0085']


def test_decode_rules(spark):
    decoded = ops.decode_messages(messages(spark, list(GOOD) + BAD), keep_value=True)
    rows = {r.value: r for r in decoded.collect()}
    for value, expected in GOOD.items():
        r = rows[value]
        assert not r.is_bad, value
        assert (r.impi_from, r.impi_to, r.call_time, r.call_duration, r.impi_from_location) == expected
    bad_rows = [r for r in decoded.collect() if r.is_bad]
    assert len(bad_rows) == len(BAD)


def test_bad_message_never_becomes_zeros_and_every_row_lands_once(spark):
    df = messages(spark, list(GOOD) + BAD)
    decoded = ops.decode_messages(df, keep_value=True)
    good = ops.good_calls(decoded).count()
    rejected = ops.rejected_messages(decoded).collect()
    assert good + len(rejected) == df.count()
    assert {r.value for r in rejected} == set(BAD)
    assert all(r.offset is not None for r in rejected)


def test_strict_decode_names_the_position(spark):
    df = messages(spark, ['{"impiFrom":"1"}', "{oops"], start=40)
    with pytest.raises(Exception) as err:
        ops.fail_on_bad(ops.decode_messages(df)).collect()
    assert "partition=0 offset=41" in str(err.value)


def test_strict_decode_passes_clean_input(spark):
    df = messages(spark, ['{"impiFrom":"1","callDuration":3}'])
    assert [tuple(r) for r in ops.fail_on_bad(ops.decode_messages(df)).collect()] == [("1", None, 0, 3, None)]


def test_encode_then_decode_round_trips(spark):
    calls = spark.createDataFrame(
        [("13000000001", "13000000002", 1700000000123, 61, "HENAN"), ("1", None, 0, 0, None),
         ("é \"q\"", "\\", -5, 2147483647, "北京")],
        "impi_from string, impi_to string, call_time bigint, call_duration int, impi_from_location string")
    encoded = ops.encode_calls(calls)
    assert encoded.first().value == ('{"impiFrom":"13000000001","impiTo":"13000000002","callTime":1700000000123,'
                                     '"callDuration":61,"impiFromLocation":"HENAN"}')
    msgs = encoded.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                          F.monotonically_increasing_id().alias("offset"), F.lit(TS).alias("timestamp"),
                          F.lit("").alias("key"), "value")
    back = ops.good_calls(ops.decode_messages(msgs))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, calls.collect()), key=repr)


def test_redelivered_positions_count_once(spark):
    base = messages(spark, ['{"impiFrom":"1","impiFromLocation":"A"}', '{"impiFrom":"2","impiFromLocation":"a"}'])
    df = base.union(base.limit(1))
    got = sorted(map(tuple, ops.calls_per_location(ops.unique_good_calls(df)).collect()))
    assert got == [("A", 1), ("a", 1)]


def test_late_messages_exclude_unknown_and_future_times(spark):
    ts_ms = int(TS.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    vals = [f'{{"callTime":{ts_ms - 7_200_000}}}', f'{{"callTime":{ts_ms - 60_000}}}', '{"callTime":0}',
            f'{{"callTime":{ts_ms + 9_000_000}}}']
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = ops.late_messages(ops.unique_good_calls(messages(spark, vals), keep=("timestamp",))).collect()
    assert [(r.offset, r.lateness_ms) for r in got] == [(0, 7_200_000)]


def test_callees_sorted_with_repeats_and_empty_lists(spark):
    df = spark.createDataFrame([("a", "3"), ("a", "1"), ("a", "3"), ("b", None), (None, "9")],
                               "impi_from string, impi_to string")
    got = {r.impi_from: r.callees for r in ops.callees_per_caller(df).collect()}
    assert got == {"a": ["1", "3", "3"], "b": []}


def test_quantiles_are_group_values_within_rank_tolerance(spark):
    import math
    rows = [("L", d) for d in range(1000)] + [("L", 5)] * 300 + [(None, 7)]
    df = spark.createDataFrame(rows, "impi_from_location string, call_duration int")
    got = {r.location: r for r in ops.duration_quantiles(df).collect()}
    values = sorted(d for loc, d in rows if loc == "L")
    n = len(values)
    for q, v in ((0.5, got["L"].p50), (0.9, got["L"].p90), (0.99, got["L"].p99)):
        exact = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(r - exact) <= 0.01 * n for r in ranks)
    assert got["L"].p50 <= got["L"].p90 <= got["L"].p99
    assert (got[None].p50, got[None].p99) == (7, 7)


def test_distinct_callers_estimate_within_five_percent(spark):
    rows = [("L", str(i % 5000)) for i in range(20000)] + [("M", None)]
    df = spark.createDataFrame(rows, "impi_from_location string, impi_from string")
    got = {r.location: r.callers for r in ops.distinct_callers_estimate(df).collect()}
    assert abs(got["L"] - 5000) <= 250
    assert got["M"] == 0


def test_calls_between_locations_drops_unknown_callees(spark):
    calls = spark.createDataFrame([("A", "1"), ("A", "1"), ("B", "2"), ("A", None), (None, "1")],
                                  "impi_from_location string, impi_to string")
    subs = spark.createDataFrame([("1", "X"), ("3", "Y")], "impi string, location string")
    got = sorted(map(tuple, ops.calls_between_locations(calls, subs).collect()), key=repr)
    assert got == sorted([("A", "X", 2), (None, "X", 1)], key=repr)


def test_daily_counts_use_utc_days_and_skip_unknown_times(spark):
    df = spark.createDataFrame([(86_400_000 - 1, 5, "A"), (86_400_000, 7, "A"), (0, 9, "A"), (-1, 1, None)],
                               "call_time bigint, call_duration int, impi_from_location string")
    got = sorted(map(tuple, ops.daily_calls_per_location(df).collect()), key=repr)
    assert got == sorted([(dt.date(1970, 1, 1), "A", 1, 5), (dt.date(1970, 1, 2), "A", 1, 7),
                          (dt.date(1969, 12, 31), None, 1, 1)], key=repr)


def test_topic_summary_counts_redeliveries_and_bad_records(spark):
    base = messages(spark, ['{"impiFrom":"1"}', "{oops", "{}"])
    df = base.union(base.where("offset = 1"))
    row = ops.topic_partition_summary(df).first()
    assert (row.first_offset, row.last_offset, row.records, row.redelivered, row.bad) == (0, 2, 3, 1, 1)


def test_hot_caller_with_a_third_of_all_calls(spark):
    n = 300_000
    # made-up call rows: one caller makes every third call
    calls = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("c"), (F.col("id") % 997).cast("string")))
        .alias("impi_from"),
        F.concat(F.lit("t"), (F.col("id") % 1009).cast("string")).alias("impi_to"),
        F.col("id").alias("call_time"), (F.col("id") % 100).cast("int").alias("call_duration"),
        F.lit("HENAN").alias("impi_from_location")).repartition(8)
    stats = {r.impi_from: r for r in ops.caller_duration_stats(calls).collect()}
    assert stats["HOT"].calls == n // 3
    assert sum(r.calls for r in stats.values()) == n
    lists = {r.impi_from: r.callees for r in ops.callees_per_caller(calls).collect()}
    hot = lists["HOT"]
    assert len(hot) == n // 3 and hot == sorted(hot)
    expected = {r.impi_to: r["count"] for r in calls.where("impi_from = 'HOT'").groupBy("impi_to").count().collect()}
    from collections import Counter
    assert Counter(hot) == Counter(expected)
    top = ops.top_callers(calls, 3).collect()
    assert top[0].impi_from == "HOT" and top[0].calls == n // 3


def test_text_after_a_message_makes_it_bad(spark):
    from quarry.operators.calls import decode_messages, good_calls
    # made-up broken messages, and a whole one with white space after it
    values = ['{"impiFrom":"1"} junk}', '{"impiFrom":"1"}{"impiFrom":"2"}', '{"impiFrom":"1"},{"impiFrom":"2"}',
              '{"impiFrom":"1"}],[{"impiFrom":"2"}', '{"impiFrom":"1"},"b":{"c":2}', '{"impiFrom":"3"} \n']
    messages = spark.createDataFrame([("t", 0, i, None, None, v) for i, v in enumerate(values)],
                                     "topic string, partition int, offset long, timestamp timestamp, key string, value string")
    good = good_calls(decode_messages(messages))
    assert [r["impi_from"] for r in good.collect()] == ["3"]


def test_busiest_hour_crosses_midnight_and_takes_the_earliest_peak(spark):
    from quarry.operators.calls import busiest_hours
    hour, day = 3_600_000, 86_400_000
    # made-up calls: three around midnight, one of them exactly an hour after the first, and a replayed row
    times = [("a", day - 10), ("a", day + 5), ("a", day - 10 + hour), ("a", day + 5), ("b", 3 * day), ("b", 0)]
    rows = [(who, "x", t, 1, None) for who, t in times]
    df = spark.createDataFrame(rows, "impi_from string, impi_to string, call_time long, call_duration int, "
                                     "impi_from_location string")
    assert sorted(map(tuple, busiest_hours(df).collect())) == [("a", day - 10, 2), ("b", 3 * day, 1)]


def test_reports_survive_impossible_times(spark):
    """Made-up calls with the smallest and largest possible times and one in nanoseconds."""
    least, most, nanos = -2 ** 63, 2 ** 63 - 1, 1_772_323_200_000_000_000
    rows = [("a", "b", t, 5, "X") for t in (least, least + 1, most, most - 3_599_999, nanos, 1000)] + [("c", "b", -1, 5, "X"), ("c", "b", 3_599_998, 5, "X")]
    calls = spark.createDataFrame(rows, CALL_DDL)
    daily = {r.day: r.calls for r in ops.daily_calls_per_location(calls).collect()}
    assert daily == {None: 5, dt.date(1970, 1, 1): 2, dt.date(1969, 12, 31): 1}
    assert sorted(map(tuple, ops.busiest_hours(calls).collect())) == [("a", least, 2), ("c", -1, 2)]
    placed = calls.selectExpr("'t' AS topic", "0 AS partition", "call_time AS offset", "timestamp_millis(5000000) AS timestamp", "*")
    late = {r.call_time: r.lateness_ms for r in ops.late_messages(placed).collect()}
    assert late == {least: most, least + 1: most, 1000: 4_999_000, -1: 5_000_001}
