"""The command-line runner lists the jobs and writes a job's result."""

import os

from mentionflow.__main__ import jobs, main
from mentionflow.plans import daily
from tests.conftest import data_root
from tests.oracle import rows_of_spark


def test_list_names_every_plan_job(capsys):
    assert main(["list"]) == 0
    listed = dict(line.split("\t", 1) for line in capsys.readouterr().out.splitlines())
    for name in ("daily_top_topics", "merge_records", "rolling_hour_counts", "segment_landing_delay"):
        assert name in listed and listed[name]
    assert set(listed) == set(jobs())


def test_run_writes_the_job_result(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "daily_top")
    assert main(["run", "daily_top_topics", "--input", base, "--output", out]) == 0
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(daily.daily_top_topics(spark, base))
