"""Table and file writes: matching by position or name, partition routing, codecs and reloads."""

import glob
import re
import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.functions.calls import CALL_DDL
from quarry.session import local_path
from quarry.sinks import files, tables
from quarry.sources.files import scan_table_fresh, sql_over_view
from tests.conftest import plan_text

# made-up call rows: a repeat, an empty record and a padded lower-case province
CALLS = [("1", "2", 10, 5, "HENAN"), ("1", "2", 10, 5, "HENAN"), (None, None, 0, 0, None), ("3", None, 7, 1, "beijing ")]


@pytest.fixture()
def calls(spark):
    return spark.createDataFrame(CALLS, CALL_DDL)


def name():
    return f"t_{uuid.uuid4().hex[:10]}"


def test_insert_by_position_ignores_names(spark, tmp_path):
    t = name()
    tables.create_orc_table(spark, t, "caller STRING, location STRING, callee STRING", str(tmp_path / t))
    src = spark.createDataFrame([("first", "second", "third")], "_3 string, _1 string, _2 string")
    tables.insert_by_position(src, t)
    assert [tuple(r) for r in spark.table(t).collect()] == [("first", "second", "third")]
    tables.insert_by_position(src, t)
    assert spark.table(t).count() == 2


def test_append_by_name_matches_names(spark, tmp_path, calls):
    t = name()
    tables.create_orc_table(spark, t, CALL_DDL, str(tmp_path / t))
    permuted = calls.select("call_duration", "impi_from_location", "impi_to", "call_time", "impi_from")
    tables.append_by_name(permuted, t)
    assert sorted(map(tuple, spark.table(t).collect()), key=repr) == sorted(CALLS, key=repr)


def test_create_leaves_existing_table(spark, tmp_path, calls):
    t = name()
    tables.create_orc_table(spark, t, CALL_DDL, str(tmp_path / t))
    tables.insert_by_position(calls, t)
    tables.create_orc_table(spark, t, CALL_DDL, str(tmp_path / t))
    assert spark.table(t).count() == len(CALLS)


def test_sql_insert_from_view(spark, tmp_path, calls):
    t = name()
    tables.create_orc_table(spark, t, CALL_DDL, str(tmp_path / t))
    tables.insert_select(spark, calls, t, name())
    assert spark.table(t).count() == len(CALLS)


def test_partitioned_append_routes_by_value_and_prunes(spark, tmp_path, calls):
    t = name()
    tables.create_orc_table(spark, t, CALL_DDL, str(tmp_path / t), partitioned_by=["impi_from_location"])
    tables.append_partitioned(calls, t, ["impi_from_location"])
    tables.append_partitioned(calls, t, ["impi_from_location"])
    back = spark.table(t)
    assert back.count() == 2 * len(CALLS)
    one = back.where(F.col("impi_from_location") == "beijing ")
    assert one.count() == 2
    plan = plan_text(one)
    assert re.search(r"PartitionFilters: \[isnotnull\(impi_from_location#\d+\), \(impi_from_location#\d+ = beijing \)\]",
                     plan)
    assert back.where(F.col("impi_from_location").isNull()).count() == 2


def test_partition_key_keeps_every_province(spark, tmp_path):
    t = name()
    provinces = [None, "", " ", "hebei", "HEBEI", "HEBEI ", "v_", "a=b/c"]  # made up, to be told apart
    tables.create_orc_table(spark, t, "n INT, province STRING, k STRING", str(tmp_path / t), partitioned_by=["k"])
    rows = spark.createDataFrame(list(enumerate(provinces)), "n int, province string")
    many = rows.unionAll(rows).unionAll(rows).repartition(8)
    tables.append_partitioned(many.withColumn("k", tables.partition_key(F.col("province"))), t, ["k"])
    back = spark.table(t)
    assert sorted(map(tuple, back.select("n", "province").collect())) == sorted(3 * list(enumerate(provinces)))
    one = back.where(F.col("k") == tables.partition_key(F.lit("")))
    assert [r.n for r in one.collect()] == [1, 1, 1]
    assert re.search(r"PartitionFilters: \[isnotnull\(k#\d+\), \(k#\d+ = v_\)\]", plan_text(one))
    assert len(back.inputFiles()) == len(provinces)


def test_bounded_number_of_files(spark, tmp_path, calls):
    path = str(tmp_path / "orc")
    files.append_orc(calls, path, files=1)
    files.append_orc(calls.union(calls), path, files=2)
    assert len(glob.glob(os.path.join(path, "part-*.orc"))) == 3
    assert spark.read.orc(path).count() == 3 * len(CALLS)


@pytest.mark.parametrize("codec,suffix", [("snappy", ".snappy.orc"), ("lzo", ".lzo.orc"), ("zlib", ".zlib.orc")])
def test_table_codec(spark, tmp_path, calls, codec, suffix):
    t = name()
    tables.write_table_compressed(calls, t, codec, str(tmp_path / t))
    assert glob.glob(str(tmp_path / t / f"*{suffix}"))
    assert spark.table(t).count() == len(CALLS)


def test_text_snappy_round_trip_and_refuses_existing(spark, tmp_path):
    lines = ["", "a\tb", "héllo 世界", "ends\r", " lead"]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    path = str(tmp_path / "text")
    files.write_text(df, path, compression="snappy")
    assert glob.glob(os.path.join(path, "*.snappy"))
    back = sorted(r.value for r in spark.read.text(path).collect())
    assert back == sorted(["", "a\tb", "héllo 世界", "ends", " lead"])
    with pytest.raises(Exception):
        files.write_text(df, path)


def test_snapshot_keeps_types(spark, tmp_path):
    import datetime as dt
    from quarry.functions.calls import TOPIC_SCHEMA
    ts = dt.datetime(2026, 3, 1, 1, 2, 3, 456789)
    df = spark.createDataFrame([("t", 1, 2, ts, None, "x" * 5000)], TOPIC_SCHEMA)
    path = str(tmp_path / "snap")
    files.snapshot(df, path)
    back = spark.read.parquet(path)
    assert back.schema == df.schema
    assert back.first().timestamp == ts


def test_fresh_scan_sees_outside_appends(spark, tmp_path, calls):
    t = name()
    loc = str(tmp_path / t)
    tables.create_orc_table(spark, t, CALL_DDL, loc)
    tables.insert_by_position(calls, t)
    assert spark.table(t).count() == len(CALLS)
    files.append_orc(calls, loc)
    assert scan_table_fresh(spark, t).count() == 2 * len(CALLS)


def test_strict_view_registration_fails_on_taken_name(spark, calls):
    v = name()
    sql_over_view(spark, calls, v, f"select * from {v}", replace=False)
    with pytest.raises(Exception):
        sql_over_view(spark, calls, v, f"select * from {v}", replace=False)
    assert sql_over_view(spark, calls, v, f"select * from {v}").count() == len(CALLS)


def test_local_path_strips_scheme():
    assert local_path("file:/tmp/x") == "/tmp/x" and local_path("/tmp/x") == "/tmp/x"


def test_dynamic_partition_settings(spark):
    tables.allow_dynamic_partitions(spark, max_partitions=500)
    assert spark.conf.get("hive.exec.dynamic.partition.mode") == "nonstrict"
    assert spark.conf.get("hive.exec.max.dynamic.partitions") == "500"


def test_topic_scan_reads_a_folder_or_a_single_file(spark, tmp_path):
    import datetime as dt
    import shutil
    from quarry.functions.calls import TOPIC_SCHEMA
    from quarry.plans import warehouse
    rows = [("calls.raw", 0, i, dt.datetime(2026, 3, 1), "", "{}") for i in range(3)]
    folder_root = tmp_path / "folder"
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(str(folder_root / "call_messages.parquet"))
    assert warehouse.scan_topic(spark, str(folder_root)).count() == 3
    file_root = tmp_path / "file"
    file_root.mkdir()
    part = next((folder_root / "call_messages.parquet").glob("part-*.parquet"))
    shutil.copyfile(part, file_root / "call_messages.parquet")
    assert warehouse.scan_topic(spark, str(file_root)).count() == 3
