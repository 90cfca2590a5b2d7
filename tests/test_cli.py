"""The command line reports checks and signals failures through its exit status."""

import os

from normspark import cli
from normspark.session import run_dir


def test_refresh_exits_2_when_a_check_fails_and_stored_checks_can_pass(spark, data_root, capsys):
    out = run_dir(spark, "test-cli")
    data = os.path.join(data_root, "sf0.001")
    assert cli.main(["refresh", "--data", data, "--out", out]) == cli.FAILED_EXIT
    report = capsys.readouterr().out
    assert "fail  staging_jobs   stg_job_id_duplicates" in report
    assert cli.main(["checks", "--out", out, "--stored", "--suite", "schema"]) == 0
