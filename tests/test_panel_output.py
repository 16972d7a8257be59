"""The written panel and raw CSV files with preambles. All values are made up for the tests."""

from __future__ import annotations

from panelwright.plans import jobs
from panelwright.sources.csv import csv_promote_header, csv_scan_skip


def test_a_later_run_replaces_the_written_panel(spark, data_dir, tmp_path):
    path = str(tmp_path / "panel")
    first = jobs.assemble_panel(spark, f"{data_dir}/sf0.001", path)
    rows = sorted(first.collect())
    again = jobs.assemble_panel(spark.newSession(), f"{data_dir}/sf0.001", path)
    assert sorted(first.collect()) == rows == sorted(again.collect())
    written = spark.read.option("header", True).csv(path)
    assert written.columns == first.columns and written.count() == len(rows)


def test_preambles_of_several_files_are_skipped(spark, tmp_path):
    for k in range(3):
        lines = ["made up, for the test", "", "Poll Name,Year,Share %", *[f'"poll {k}, {i}",{2000 + i},{i}.5' for i in range(50)]]
        (tmp_path / f"file{k}.csv").write_text("\n".join(lines) + "\n")
    expected = sorted((f"poll {k}, {i}", str(2000 + i)) for k in range(3) for i in range(50))
    skipped = csv_scan_skip(spark, str(tmp_path), 2, keep_positions=[1, 2])
    assert sorted(map(tuple, skipped.collect())) == expected and skipped.columns == ["poll_name", "year"]
    promoted = csv_promote_header(spark, str(tmp_path), 3)
    assert sorted((r[0], r[1]) for r in promoted.collect()) == expected
