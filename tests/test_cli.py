"""The command-line job runner."""

from __future__ import annotations

from tessera.__main__ import available_jobs, main


def test_lists_every_plan_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert "sales.discount_savings_report: Money each customer name saved through line discounts." in listed
    assert len(listed) == len(available_jobs()) > 80


def test_runs_a_job_into_a_new_folder(spark, sf_small, tmp_path):
    out = str(tmp_path / "savings")
    main(["sales.discount_savings_report", sf_small, out])
    assert spark.read.parquet(out).count() > 0
