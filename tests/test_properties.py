"""Property checks on random inputs: tokenizing and the JSON encode/decode round trip."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import calls as ops
from quarry.operators import text

LINE_CHARS = st.sampled_from(list("ab Zé世\t\r,.|&#-") + [" ", " ", " "])
LINES = st.lists(st.text(LINE_CHARS, max_size=30), min_size=1, max_size=25)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(LINES)
def test_tokens_equal_python_split_on_single_spaces(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no int, line string")
    got = sorted((r.line_no, r.pos, r.token)
                 for r in text.tokenize(df, keep=("line_no",), with_position=True).collect())
    want = sorted((i, p, tok) for i, line in enumerate(lines) for p, tok in enumerate(line.split(" ")))
    assert got == want


@SETTINGS
@given(LINES)
def test_word_counts_equal_brute_force(spark, lines):
    from collections import Counter
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r.word: r.cnt for r in text.word_counts(df).collect()}
    want = Counter(tok for line in lines for tok in line.split(" ") if tok != "")
    assert got == dict(want)


TEXT = st.one_of(st.none(), st.text(st.characters(blacklist_categories=("Cs",)), max_size=12))
CALLS = st.lists(st.tuples(TEXT, TEXT, st.integers(-2**63, 2**63 - 1), st.integers(-2**31, 2**31 - 1), TEXT),
                 min_size=1, max_size=20)


@SETTINGS
@given(CALLS)
def test_encode_then_decode_is_identity(spark, rows):
    calls = spark.createDataFrame(
        rows, "impi_from string, impi_to string, call_time bigint, call_duration int, impi_from_location string")
    msgs = ops.encode_calls(calls).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(dt.datetime(2026, 3, 1)).alias("timestamp"), F.lit("").alias("key"), "value")
    back = ops.decode_messages(msgs)
    assert back.where("is_bad").count() == 0
    got = sorted(map(tuple, back.select("impi_from", "impi_to", "call_time", "call_duration",
                                        "impi_from_location").collect()), key=repr)
    assert got == sorted(rows, key=repr)
