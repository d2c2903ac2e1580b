"""Generated calls follow their rules and do not depend on partitioning."""

from pyspark.sql import functions as F

from quarry.operators.generate import DAY_SECONDS, generate_calls, index_subscribers


def subscribers(spark):
    # made-up subscriber numbers and provinces for the test
    rows = [(f"1{i:010d}", ["HENAN", "hebei ", None][i % 3]) for i in range(50)]
    return spark.createDataFrame(rows, "impi string, location string")


def test_dense_index(spark):
    idx = index_subscribers(subscribers(spark), buckets=7)
    assert idx.count == 50
    assert sorted(r.idx for r in idx.frame.collect()) == list(range(50))


def test_rules_and_repeatability(spark):
    subs = subscribers(spark)
    start = 1_700_000_000_000
    calls = generate_calls(spark, subs, n=5000, start_ms=start, seed=7)
    rows = calls.collect()
    assert len(rows) == 5000
    home = {r.impi: r.location for r in subs.collect()}
    assert all(r.impi_from in home and r.impi_to in home for r in rows)
    assert all(r.impi_from_location == home[r.impi_from] for r in rows)
    assert all(0 <= r.call_duration < 1000 for r in rows)
    assert all(start <= r.call_time < start + 30 * DAY_SECONDS * 1000 and (r.call_time - start) % 1000 == 0
               for r in rows)
    again = generate_calls(spark, subs.repartition(5), n=5000, start_ms=start, seed=7, partitions=3).collect()
    assert sorted(rows) == sorted(again)
    other = generate_calls(spark, subs, n=5000, start_ms=start, seed=8).collect()
    assert sorted(rows) != sorted(other)


def test_callers_spread_over_subscribers(spark):
    calls = generate_calls(spark, subscribers(spark), n=20000, seed=1)
    per = calls.groupBy("impi_from").count().agg(F.min("count"), F.max("count"), F.count("*")).first()
    assert per[2] == 50 and per[0] > 250 and per[1] < 550
