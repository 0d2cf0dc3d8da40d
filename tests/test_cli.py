"""The command-line runner."""

import pytest

from ledgerspark.__main__ import JOBS, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "whale_alerts" in listed and len(listed) == len(JOBS)


def test_runs_a_job_into_a_new_folder(spark, sf0001, scratch):
    out = f"{scratch}/largest"
    assert main(["largest_transfers", "--tables", sf0001, "--output", out, "--param", "n=3"]) == 0
    assert spark.read.parquet(out).count() == 3
    with pytest.raises(Exception):
        main(["largest_transfers", "--tables", sf0001, "--output", out])  # never overwrites
