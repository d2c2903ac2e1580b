"""Traffic reports, calling circles and numbered lines against plain computations on made-up rows."""

import datetime as dt
import random
import uuid

import pytest

from quarry.functions.calls import CALL_DDL
from quarry.operators import groups
from quarry.sources.files import numbered_lines, scan_text_lines

HOUR = 3_600_000


def test_circles_of_long_chains_and_busy_numbers(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(70)]
    star = [("hub", f"s{i}") for i in range(50)]
    both = chain + star
    one_way = [("s1", "c000"), ("x", "y"), ("x", "x"), (None, "x"), ("x", None)]
    rows = [(a, b, 1, 1, "X") for a, b in both + [(b, a) for a, b in both] + one_way + both[:3]]
    got = {r.impi: (r.circle, r.members) for r in groups.calling_circles(spark.createDataFrame(rows, CALL_DDL)).collect()}
    assert got == {f"c{i:03}": ("c000", 71) for i in range(71)} | {n: ("hub", 51) for n in ["hub", *(f"s{i}" for i in range(50))]}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_numbers_of_files_read_in_many_splits(spark, tmp_path, end):
    texts = {f"f{i}.txt": [f"{i} line {j}\t" * (j % 4) for j in range(i * 400)] for i in range(4)}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("".join(line + end for line in lines).encode())
    want = sorted((name, j, line) for name, lines in texts.items() for j, line in enumerate(lines, 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = numbered_lines(spark, str(tmp_path))
        assert sorted((r.path.rsplit("/", 1)[1], r.line_no, r.line) for r in got.collect()) == want
        assert sorted((r.path.rsplit("/", 1)[1], r.line) for r in scan_text_lines(spark, str(tmp_path)).collect()) == sorted((n, t) for n, _, t in want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
