"""CSV import: odd values stay as they are, broken lines are set aside. All answers are made up for the tests."""

from __future__ import annotations

import pytest

from stratum.plans.item_scores import EXPORT_TYPES, run_item_import_job
from stratum.sources.io import MissingColumnError, scan_csv

TYPES = {"id": "bigint", "a": "string", "b": "string"}


def test_values_stay_as_they_are(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        'B,Id,extra,A\n,1,x,""\n" NA ",2,,nan\n"say ""hi"", \\n",3,, edge \n"two\nlines\r\nhere",4,,\\\n-,,,1.0\n', newline=""
    )
    rows = scan_csv(spark, str(tmp_path), TYPES).collect()
    assert [tuple(r) for r in rows] == [
        (1, "", None, None), (2, "nan", " NA ", None), (3, " edge ", 'say "hi", \\n', None), (4, "\\", "two\nlines\r\nhere", None),
        (None, "1.0", "-", None),
    ]


def test_broken_lines_are_set_aside(spark, tmp_path):
    names = [*EXPORT_TYPES]
    good, short = ["7", "2018", *["1"] * (len(names) - 2)], ["8", "2018", "1"]
    wrong, long = ["nine", *good[1:]], [*good, "more"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x.csv").write_text("\n".join(",".join(r) for r in ([n.upper() for n in names], good, short, wrong, long)) + "\n")
    paths = run_item_import_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [r.seriala for r in spark.read.parquet(paths["items"]).collect()] == [7]
    broken = {r.broken_line.strip() for r in spark.read.parquet(paths["broken"]).collect()}
    assert broken == {",".join(r) for r in (short, wrong, long)}


def test_absent_columns_fail(spark, tmp_path):
    (tmp_path / "x.csv").write_text("id,a\n1,2\n")
    with pytest.raises(MissingColumnError, match="b"):
        scan_csv(spark, str(tmp_path), TYPES)
