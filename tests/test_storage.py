"""CSV round trips, ragged-line detection, and the year-partitioned clean table."""

import os
import tempfile

import pytest

from blotter import schema
from blotter.plans import cleaning
from blotter.sources import files
from tests.test_rules import _raw, _row


def test_csv_keeps_awkward_cells(spark):
    # Made-up cells with commas, doubled quotes, edge spaces and non-ASCII text.
    rows = [
        _row(JURIS_DESC='POLICE, "CITY"', PARKS_NM="  Parc Été  ", PD_DESC=" ", HADEVELOPT='""'),
        _row(JURIS_DESC="", PARKS_NM=None),
        tuple(schema.COLUMNS),
    ]
    df = _raw(spark, rows)
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    files.write_csv(df, path)
    back = files.read_csv(spark, path, schema.RAW_SCHEMA).collect()
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back), key=str) == sorted(expected, key=str)


def test_csv_keeps_line_breaks_with_multi_line(spark):
    # Made-up cell with a line break and a carriage return inside.
    rows = [_row(PD_DESC="first line\nsecond line", PREM_TYP_DESC="a\r\nb"), _row()]
    df = _raw(spark, rows)
    path = tempfile.mkdtemp(prefix="csvnl-", dir="/tmp") + "/out"
    files.write_csv(df, path)
    back = files.read_csv(spark, path, schema.RAW_SCHEMA, multi_line=True).collect()
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back), key=str) == sorted(expected, key=str)


def test_complaints_are_scanned_as_stored(spark, small_root):
    from blotter.sources import tables

    plan = tables.complaints(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.slow
def test_pipeline_outputs_match_jobs(spark, small_root):
    from blotter.plans import pipeline, reports
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    out = tempfile.mkdtemp(prefix="pipeline-", dir="/tmp") + "/run"
    summary = {r["output"]: r for r in pipeline.run_analysis_reports(spark, small_root, out).collect()}
    assert summary["clean"]["rows"] == cleaning.clean_frame(spark, small_root).count()
    by_offense = files.read_csv(
        spark, summary["complaints_by_offense"]["path"],
        StructType([StructField("offense", StringType()), StructField("n", LongType())]),
    )
    expected = reports.complaints_by_offense(spark, small_root)
    assert sorted(map(tuple, by_offense.collect())) == sorted(map(tuple, expected.collect()))
    assert [r["step"] for r in sorted(summary.values(), key=lambda r: r["step"])] == list(range(1, len(summary) + 1))


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 10)
    df = _raw(spark, [_row(CMPLNT_NUM=str(i), PD_DESC="a\nb") for i in range(35)]).coalesce(1)
    files.write_csv(df, f"{tmp_path}/csv")
    back = files.read_csv(spark, f"{tmp_path}/csv", schema.RAW_SCHEMA, multi_line=True)
    assert len(back.inputFiles()) == 4
    assert sorted(int(r[0]) for r in back.select("CMPLNT_NUM").collect()) == list(range(35))
