"""Deliveries that correct earlier complaints: merging them twice, and past states."""

import pytest
from pyspark.sql import functions as F

from blotter import schema
from blotter.plans import history


def raw(spark, rows):
    """Made-up complaints: (delivery, number, report date, level)."""
    columns = dict.fromkeys(schema.COLUMNS, F.lit(None).cast("string"))
    columns |= {"KY_CD": F.lit("101"), "OFNS_DESC": F.lit("ARSON"), "ADDR_PCT_CD": F.lit("7")}
    columns |= {"CMPLNT_NUM": F.col("number"), "RPT_DT": F.col("day"), "LAW_CAT_CD": F.col("level")}
    table = spark.createDataFrame(rows, "delivery string, number string, day string, level string")
    return table.select("delivery", *[c.alias(name) for name, c in columns.items()])


def test_history(spark):
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.CLEAN_SCHEMA if f.name not in ("CMPLNT_NUM", "LAW_CAT_CD")]
    # number 1 is repeated, corrected, skipped once and set back; number 2 stays; both rows of 3 end together
    rows = [(1, "A", 1), (1, "A", 1), (1, "A", 2), (1, "B", 3), (1, "A", 5), (2, None, 2), (2, None, 4), (3, "A", 1), (3, "B", 1), (3, "C", 4)]
    table = spark.createDataFrame(rows, "CMPLNT_NUM long, LAW_CAT_CD string, delivery int").select("*", *columns)
    kept = history.complaint_history(table)
    found = sorted((tuple(r) for r in kept.select("CMPLNT_NUM", "LAW_CAT_CD", "valid_from", "valid_to").collect()), key=str)
    assert found == [
        (1, "A", 1, 3), (1, "A", 5, None), (1, "B", 3, 5), (2, None, 2, None), (3, "A", 1, 4), (3, "B", 1, 4), (3, "C", 4, None),
    ]
    for delivery in range(1, 6):
        latest = {}
        for number, _, d in rows:
            if d <= delivery:
                latest[number] = max(latest.get(number, 0), d)
        expected = {(n, level) for n, level, d in rows if latest.get(n) == d}
        state = [tuple(r) for r in history.as_of(kept, delivery).select("CMPLNT_NUM", "LAW_CAT_CD").collect()]
        assert set(state) == expected and len(state) == len(expected)


def test_history_shuffles_its_rows_once(spark):
    rows = spark.createDataFrame([], schema.CLEAN_SCHEMA).withColumn("delivery", F.lit(1))
    rows = rows.unionByName(spark.range(9).selectExpr("id AS CMPLNT_NUM", "1 AS delivery"), allowMissingColumns=True)
    plan = history.complaint_history(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
