"""The command-line entry point lists and runs jobs."""

import os

from quarry import cli


def test_run_writes_the_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "top")
    assert cli.main(["run", "top_words", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_list_prints_every_job(capsys):
    assert cli.main(["list"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(cli.jobs())
