"""Approximate jobs against exact answers computed by brute force."""

import math
import os

import pytest
from pyspark.sql import functions as F
from blotter.plans import cleaning, reports


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_top_offenses_bounds(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    exact = {r["offense"]: r["n"] for r in reports.complaints_by_offense(spark, root).collect()}
    total = sum(exact.values())
    got = {r["offense"]: r["n_est"] for r in reports.approx_top_offenses(spark, root).collect()}
    for offense, n in exact.items():
        if n / total >= 0.02:
            assert offense in got
        if n / total < 0.01:
            assert offense not in got
    for offense, est in got.items():
        assert abs(est - exact[offense]) <= 0.005 * total


def test_approx_distinct_per_precinct(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = reports.approx_distinct_numbers_by_precinct(spark, root)
    dated = reports.dated_frame(spark, root, None)
    exact = dated.groupBy(F.col("ADDR_PCT_CD").alias("precinct"), "year").agg(
        F.countDistinct("CMPLNT_NUM").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    rows = got.join(exact, ["precinct", "year"]).collect()
    assert len(rows) == got.count() == exact.count()
    close = sum(abs(r["distinct_est"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
    assert close >= 0.95 * len(rows)
    assert all(r["distinct_est"] <= r["n_rows"] == r["rows"] for r in rows)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_per_column(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    raw = cleaning.tables.complaints(spark, root)
    got = {r["column_name"]: r["distinct_est"] for r in cleaning.approx_distinct_per_column(spark, root).collect()}
    exact = raw.agg(*[F.countDistinct(c).alias(c) for c in raw.columns]).first().asDict()
    assert set(got) == set(exact)
    close = sum(abs(got[c] - exact[c]) <= 0.05 * max(exact[c], 1) for c in exact)
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_delay_quantiles_rank_error(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    delays = reports.delay_frame(spark, root, None).filter(F.col("BORO_NM").isNotNull())
    per_borough = {}
    for r in delays.select("BORO_NM", "delay").collect():
        per_borough.setdefault(r[0], []).append(r[1])
    got = reports.report_delay_quantiles(spark, root).collect()
    assert {r["borough"] for r in got} == set(per_borough)
    for r in got:
        values = sorted(per_borough[r["borough"]])
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = r[name]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
