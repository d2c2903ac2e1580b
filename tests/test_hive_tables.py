"""Positional and partitioned inserts into Hive-format tables, in a separate Hive-enabled process."""

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent('''
    import json, sys
    from pyspark.sql import SparkSession
    from quarry.sinks import tables
    d = sys.argv[1]
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.warehouse.dir", d + "/wh")
             .config("spark.driver.extraJavaOptions", "-Dderby.system.home=" + d)
             .config("javax.jdo.option.ConnectionURL", "jdbc:derby:;databaseName=" + d + "/metastore;create=true")
             .enableHiveSupport().getOrCreate())
    spark.sql("CREATE TABLE pos_t (caller STRING, location STRING, callee STRING) STORED AS ORC")
    src = spark.createDataFrame([("first", "second", "third")], "_3 string, _1 string, _2 string")
    tables.insert_by_position(src, "pos_t")
    tables.insert_by_position(src, "pos_t")
    spark.sql("CREATE TABLE part_t (impi_from STRING, call_duration INT) PARTITIONED BY (loc STRING) STORED AS ORC")
    tables.allow_dynamic_partitions(spark)
    df = spark.createDataFrame([("1", 5, "HENAN"), ("2", 6, "beijing "), ("3", 7, None)],
                               "impi_from string, call_duration int, loc string")
    tables.append_partitioned(df, "part_t", ["loc"])
    tables.append_partitioned(df, "part_t", ["loc"])
    out = {
        "pos": [list(r) for r in spark.table("pos_t").collect()],
        "part": sorted([list(r) for r in spark.table("part_t").collect()], key=repr),
        "partitions": sorted(r[0] for r in spark.sql("SHOW PARTITIONS part_t").collect()),
    }
    print("RESULT " + json.dumps(out))
    spark.stop()
''')


def test_hive_format_inserts(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    proc = subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path)], capture_output=True, text=True,
                          timeout=600, env=env, cwd=str(tmp_path))
    lines = [line for line in proc.stdout.splitlines() if line.startswith("RESULT ")]
    assert lines, proc.stderr[-2000:]
    out = json.loads(lines[-1][len("RESULT "):])
    assert out["pos"] == [["first", "second", "third"]] * 2
    assert out["part"] == sorted([["1", 5, "HENAN"], ["2", 6, "beijing "], ["3", 7, None]] * 2, key=repr)
    assert out["partitions"] == sorted(["loc=HENAN", "loc=beijing ", "loc=__HIVE_DEFAULT_PARTITION__"])
