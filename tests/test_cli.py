"""The command-line runner."""

from __future__ import annotations

from tradeflow.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(jobs()) and all(": " in line for line in lines)


def test_run_writes_the_result(spark, small_root, scratch):
    main(["run", "symbol_total_volume", "--root", small_root, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").columns == ["symbol", "total_volume"]
