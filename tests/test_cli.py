"""The command-line runner."""

from __future__ import annotations

from sentinela.__main__ import available_jobs, main

from .conftest import tables_dir


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(available_jobs()) and all(": " in line and line.split(": ", 1)[1] for line in printed)


def test_runs_a_job_and_writes_it(spark, data_root, tmp_path):
    out = str(tmp_path / "saida")
    assert main(["covid_exam_counts", tables_dir(data_root, "sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["de_exame", "quantidade"]
