import os
import tempfile

from tallyframe.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs())
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_run_writes_the_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "counts")
    assert main(["run", "loans.overdue_counts_by_status", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["is_closed", "n_loans", "n_overdue", "total_shortfall"]


def test_unknown_job_is_refused():
    assert main(["run", "loans.no_such_job", "/nowhere"]) == 2
