"""Forecasts, near repeats and repairs on rows with known answers."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blotter import schema
from blotter.plans import cleaning


def clean_rows(spark, rows):
    """A clean table of made-up rows; columns not given are NULL."""
    given = spark.createDataFrame(
        rows, "CMPLNT_NUM long, OFNS_DESC string, BORO_NM string, CMPLNT_FR_DT date, RPT_DT date, X_COORD_CD long, Y_COORD_CD long"
    )
    return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.CLEAN_SCHEMA])


def test_repairs_fill_from_related_cells(spark, tmp_path):
    def row(number, **cells):
        return tuple(({"CMPLNT_NUM": str(number), "KY_CD": "7", "ADDR_PCT_CD": "1"} | cells).get(c) for c in schema.COLUMNS)

    rows = [
        row(1, OFNS_DESC="THEFT", LAW_CAT_CD="FELONY", BORO_NM="QUEENS"),
        row(2, OFNS_DESC="ARSON", LAW_CAT_CD="FELONY", BORO_NM="QUEENS"),  # a tie: ARSON comes first
        row(3, KY_CD="007", BORO_NM="queens"),
        row(4, KY_CD="8"),  # no class known for the code: the row stays unusable
        row(5, OFNS_DESC="OTHER", KY_CD="9", ADDR_PCT_CD="2"),
    ]
    spark.createDataFrame(rows, schema.RAW_SCHEMA).write.parquet(f"{tmp_path}/complaints.parquet")
    got = {r["CMPLNT_NUM"]: r for r in cleaning.repair_complaints(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 2, 3, 5}
    assert got[1]["repaired"] == [] == got[5]["repaired"]
    assert got[3]["repaired"] == ["BORO_NM", "LAW_CAT_CD", "OFNS_DESC"]
    assert (got[3]["OFNS_DESC"], got[3]["LAW_CAT_CD"], got[3]["BORO_NM"]) == ("ARSON", "FELONY", "QUEENS")
    assert got[5]["BORO_NM"] is None
