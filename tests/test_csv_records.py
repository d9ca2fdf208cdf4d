"""CSV round trip of the police reports, and type inference on small files."""

from __future__ import annotations

import os

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from roadrisk.sources.csv_records import infer_types, inferred_column_types, read_records
from roadrisk.sources.schemas import RECORD_COLUMNS
from roadrisk.sources.tables import read_reports


def test_round_trip_keeps_every_record(spark, sf_small, tmp_path):
    reports = read_reports(spark, sf_small).select(*RECORD_COLUMNS, "report_id")
    path = str(tmp_path / "reports_csv")
    (reports.write.option("header", True).option("escape", '"').option("nullValue", "NA")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    back = read_records(spark, path)
    assert back.columns == list(RECORD_COLUMNS) + ["report_id"]
    expected = reports.select(*RECORD_COLUMNS, F.col("report_id").cast("string"))
    assert rows_of(back) == rows_of(expected)


def test_tokens_and_look_alikes(spark, tmp_path):
    # A made-up file with missing-value tokens and ordinary look-alikes.
    path = tmp_path / "tokens.csv"
    path.write_text("a,b\nNA,na\nNone,Unknown\n,x\n\"He said \"\"hi\"\", ok\",y\n")
    rows = [tuple(r) for r in read_records(spark, str(path)).collect()]
    assert rows == [(None, "na"), (None, "Unknown"), (None, "x"), ('He said "hi", ok', "y")]


def test_inferred_types(spark, tmp_path):
    path = tmp_path / "types.csv"
    path.write_text("i,f,g,b,t,s,e\n1,1.5,2,True,7:05:00,x,NA\n2,2,,false,8:00:00, 3,NA\n")
    df = read_records(spark, str(path))
    assert inferred_column_types(df) == {"i": "bigint", "f": "double", "g": "double",
                                         "b": "boolean", "t": "string", "s": "string",
                                         "e": "double"}
    typed = infer_types(df)
    assert dict(typed.dtypes) == {"i": "bigint", "f": "double", "g": "double", "b": "boolean",
                                  "t": "string", "s": "string", "e": "double"}
    assert [tuple(r) for r in typed.select("i", "b").collect()] == [(1, True), (2, False)]
    assert os.path.exists(path)


def _files(folder, **texts):
    folder.mkdir()
    for name, text in texts.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def test_files_with_other_headers_are_refused(spark, tmp_path):
    same = _files(tmp_path / "same", one="a,b\n1,x\n", two="a,b\n2,y\n")
    assert rows_of(read_records(spark, same)) == [("1", "x"), ("2", "y")]
    mixed = _files(tmp_path / "mixed", one="a,b\n1,x\n", two="b,a\ny,2\n")
    with pytest.raises(Exception, match="header"):
        read_records(spark, mixed).collect()


def test_surplus_fields_are_refused_and_missing_ones_are_null(spark, tmp_path):
    short = _files(tmp_path / "short", one="a,b\n1\n2,y\n")
    assert rows_of(read_records(spark, short)) == [("1", None), ("2", "y")]
    surplus = _files(tmp_path / "surplus", one="a,b\n1,x,surplus\n")
    for run in (lambda df: df.collect(), lambda df: df.select("a").collect(), lambda df: df.count()):
        with pytest.raises(Exception, match="more fields than the header"):
            run(read_records(spark, surplus))


def test_unnamed_column(spark, tmp_path):
    path = _files(tmp_path / "unnamed", one=",b\n0,x\n")
    assert [tuple(r) for r in read_records(spark, path).collect()] == [("0", "x")]


def test_line_breaks_inside_quotes(spark, tmp_path):
    path = _files(tmp_path / "breaks", one='a,b\n1,"two\nlines"\n')
    assert rows_of(read_records(spark, path, multiline=True)) == [("1", "two\nlines")]


def test_long_digit_strings_stay_text(spark, tmp_path):
    path = _files(tmp_path / "long", one="a,b\n123456789012345678901,1\n2,2\n")
    typed = infer_types(read_records(spark, path))
    assert dict(typed.dtypes) == {"a": "string", "b": "bigint"}
    assert rows_of(typed) == [("123456789012345678901", 1), ("2", 2)]
