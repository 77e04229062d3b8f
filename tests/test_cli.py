"""The command line runs a job over a folder and stores results where asked."""

from __future__ import annotations

from sparkfolio.__main__ import available_jobs, main


def test_lists_batch_jobs():
    jobs = available_jobs()
    assert {"vaccination_coverage", "clean_housing", "settle_trades", "table_profile"} <= set(jobs)


def test_runs_flagship_with_output(spark, small, tmp_path, capsys):
    out = str(tmp_path / "coverage")
    assert main(["vaccination_coverage", small, "--output", out], spark=spark) == 0
    assert "vaccination_coverage:" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == spark.table("percent_population_vaccinated").count() > 0
