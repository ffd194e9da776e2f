"""The command-line entry lists every job and refuses an unknown one."""

from __future__ import annotations

import pytest

from weatherlake.__main__ import available_jobs, main


def test_lists_the_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "hourly_means" in listed and "stream_ingest" in listed
    assert set(listed) == set(available_jobs())


def test_rejects_an_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/in", "/out"])


def test_runs_a_job_and_writes_parquet(spark, sf0001, scratch):
    out = f"{scratch}/hourly"
    assert main(["hourly_means", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
