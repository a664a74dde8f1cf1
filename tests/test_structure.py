"""Hot spots, the delivery merge, known answers, ordering, and plan shape."""

import math
import os
from collections import deque

import pytest
from pyspark.sql import functions as F

from blotter import schema
from blotter.operators import records, summaries
from blotter.plans import cleaning, reports
from tests.test_rules import _raw


def _components(cells):
    """Brute-force 8-connected components of a set of cells."""
    seen, out = set(), []
    for start in sorted(cells):
        if start in seen:
            continue
        comp, todo = [], deque([start])
        seen.add(start)
        while todo:
            x, y = todo.popleft()
            comp.append((x, y))
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    nb = (x + dx, y + dy)
                    if nb in cells and nb not in seen:
                        seen.add(nb)
                        todo.append(nb)
        out.append(sorted(comp))
    return sorted(out)


def quality_clean(spark, rows):
    from blotter.operators import quality

    return quality.clean(_raw(spark, rows), schema.complaint_rules(), schema.REQUIRED)


def test_repeated_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (3, None), (3, None)], "k long, v string")
    got = sorted(tuple(r) for r in records.repeated_keys(df, F.col("k"), "key").collect())
    assert got == [(1, 3, 2), (3, 2, 1)]


def test_unemployment_mean_known_answer(spark):
    rates = [5.3, 5.3, 5.2, 5.2, 5.2, 5.3, 5.4, 5.4, 5.3, 5.2, 5.0, 4.9]
    df = spark.createDataFrame([(2016, m + 1, r) for m, r in enumerate(rates)], "year int, month int, rate double")
    assert abs(df.groupBy("year").agg(F.avg("rate")).first()[1] - 5.225) < 1e-9


def test_top_k_breaks_ties_by_smaller_key(spark):
    counts = spark.createDataFrame(
        [("B", "x", 5), ("B", "a", 5), ("B", "m", 9), ("Q", "z", 1)], "borough string, offense string, n long"
    )
    ranked = summaries.rank_within(counts, ["borough"], [F.col("n").desc(), F.col("offense").asc()], 2)
    assert sorted(tuple(r) for r in ranked.collect()) == [("B", "a", 5, 2), ("B", "m", 9, 1), ("Q", "z", 1, 1)]


def test_daily_counts_are_in_date_order(spark, small_root):
    days = [r["day"] for r in reports.daily_counts_2016(spark, small_root).collect()]
    assert days == sorted(days) and len(days) > 0


def test_trailing_sum_brute_force(spark):
    import datetime as dt

    base = dt.date(2012, 1, 1)
    daily = [(base + dt.timedelta(days=d), n) for d, n in [(0, 2), (1, 1), (5, 4), (9, 7), (10, 1)]]
    df = spark.createDataFrame(daily, "day date, n long")
    got = {r["day"]: (r["n"], r["n_7d"]) for r in summaries.trailing_sum(summaries.fill_days(df), 7, out="n_7d").collect()}
    counts = dict(daily)
    assert len(got) == 11
    for i in range(11):
        d = base + dt.timedelta(days=i)
        window = sum(counts.get(d - dt.timedelta(days=k), 0) for k in range(7))
        assert got[d] == (counts.get(d, 0), window)


def test_weekday_days():
    import datetime as dt

    days = summaries.weekday_days(dt.date(2006, 1, 1), dt.date(2016, 12, 31))
    assert sum(days.values()) == 4018 and set(days.values()) == {574}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.month_by_year, reports.year_by_borough, reports.top_offenses_per_borough,
     reports.borough_level_rollup, reports.complaints_by_year],
)
def test_reports_scan_once_without_python(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, small_root):
    plan = _plan(reports.complaints_by_year(spark, small_root))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for needed in ("CMPLNT_NUM", "KY_CD", "OFNS_DESC", "ADDR_PCT_CD", "RPT_DT"):
        assert needed in read_schema
    for unused in ("PD_DESC", "Lat_Lon", "JURIS_DESC", "BORO_NM"):
        assert unused not in read_schema


def test_results_do_not_depend_on_partitioning(spark, small_root):
    a = sorted(map(tuple, reports.top_five_offenses_per_year(spark, small_root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, reports.top_five_offenses_per_year(spark, small_root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_kept_plus_rejected_is_input(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    raw = cleaning.tables.complaints(spark, root).count()
    kept = cleaning.clean_frame(spark, root).count()
    dropped = cleaning.quarantine_rejected_rows(spark, root).count()
    assert kept + dropped == raw
    profile = {r["column_name"]: r for r in cleaning.profile_columns(spark, root).collect()}
    assert all(r["n_missing"] + r["n_invalid"] <= raw for r in profile.values())
    assert math.isclose(sum(r["n"] for r in reports.complaints_by_offense(spark, root).collect()), kept)


def test_top_k_plans_avoid_full_sorts(spark, small_root):
    top = _plan(reports.top_five_offenses(spark, small_root))
    assert "TakeOrderedAndProject" in top
    per_group = reports.top_offenses_per_borough(spark, small_root)
    per_group.collect()
    assert "WindowGroupLimit" in _plan(per_group)
