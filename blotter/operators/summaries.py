"""Grouped counts, cross-tabs, rankings and time-series summaries.

Everything here is a hash aggregate with partial aggregation in each task
before the shuffle, so a hot key (one offense class or precinct holding a large
share of rows) costs one partial row per task rather than a skewed partition.
Rankings and windows run only on those aggregated counts, whose size is bounded
by the number of distinct keys, never on raw rows.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_calendar(df: DataFrame, date_col: str = "RPT_DT") -> DataFrame:
    """Add ``year``, ``month`` (int) and ``day`` (the date itself) from a date column.

    A table stored partitioned by year already has ``year``; it is kept, so a
    filter on it prunes partitions.
    """
    d = F.col(date_col)
    cols = {"month": F.month(d).cast("int"), "day": d}
    if "year" not in df.columns:
        cols = {"year": F.year(d).cast("int"), **cols}
    return df.withColumns(cols)


#: A table of counts has its number of original rows here; the functions below add it up.
ROWS = "n_rows"


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """How many original rows (that meet ``condition``) a group of ``df`` stands for."""
    rows = F.col(ROWS) if ROWS in df.columns else F.lit(1)
    if condition is None:
        return F.sum(rows).cast("bigint") if ROWS in df.columns else F.count(rows)
    return F.coalesce(F.sum(F.when(condition, rows)), F.lit(0)).cast("bigint")


def count_by(df: DataFrame, keys: Mapping[str, Column | str], n: str = "n") -> DataFrame:
    """Row count per key combination; NULL keys form their own group."""
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in keys.items()]
    return df.groupBy(*cols).agg(count_rows(df).alias(n))


def crosstab(
    df: DataFrame,
    row_key: Column | str,
    row_name: str,
    col_key: Column | str,
    values: Sequence,
    names: Sequence[str],
    *,
    complete_only: bool = False,
) -> DataFrame:
    """Counts with one row per ``row_key`` and one column per listed ``col_key`` value.

    Built as conditional counts in a single aggregate (one shuffle) rather than
    a pivot, which needs a second aggregation, or a join per column. Absent
    cells are 0. Rows whose column value is not listed are not counted.
    ``complete_only`` keeps only rows where every listed value occurs.
    """
    rk = F.col(row_key) if isinstance(row_key, str) else row_key
    ck = F.col(col_key) if isinstance(col_key, str) else col_key
    aggs = [
        count_rows(df, ck == F.lit(v)).alias(name)
        for v, name in zip(values, names)
    ]
    out = df.groupBy(rk.alias(row_name)).agg(*aggs)
    if complete_only:
        out = out.filter(_all_positive(names))
    return out


def _all_positive(names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for name in names:
        cond = cond & (F.col(name) > 0)
    return cond


def rank_within(
    counts: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``; ranks 1..k, no ties.

    Spark plans this as a per-group limit before the window, so each group's
    sort holds at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def top_k(counts: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a top-k sort, not a full sort)."""
    return counts.orderBy(*order).limit(k)


def fill_days(daily: DataFrame, day: str = "day", n: str = "n") -> DataFrame:
    """Every calendar day from the first to the last day present, with 0 for gaps.

    The calendar is generated from a one-row min/max aggregate, so its size is
    the span in days, whatever the input size.
    """
    span = daily.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    calendar = span.select(
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 DAY"))).alias(day)
    )
    return calendar.join(daily, day, "left").select(
        day, F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
    )


def trailing_sum(
    daily: DataFrame, days: int, day: str = "day", n: str = "n", out: str = "n_window"
) -> DataFrame:
    """Sum of ``n`` over each day and the ``days - 1`` calendar days before it.

    Each daily count is sent to the ``days`` days whose window contains it and
    summed there: a distributed shift-and-aggregate instead of a window over the
    whole, unpartitioned series. Missing days count as 0.
    """
    shifted = daily.select(
        F.explode(
            F.sequence(F.col(day), F.date_add(F.col(day), days - 1), F.expr("INTERVAL 1 DAY"))
        ).alias(day),
        F.col(n).alias("_n"),
    )
    sums = shifted.groupBy(day).agg(F.sum("_n").cast("bigint").alias(out))
    return daily.join(sums, day, "left").select(
        day, n, F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out)
    )


def previous_period(
    counts: DataFrame,
    group: Sequence[str],
    period: str,
    n: str = "n",
    *,
    first_period: int | None = None,
    prev: str = "prev_n",
    change: str = "change",
) -> DataFrame:
    """Each row's count next to the count of the same group one period earlier.

    ``prev`` is 0 where the earlier period has no row and NULL at
    ``first_period``; ``change`` is the relative change, NULL when ``prev`` is
    NULL or 0. The previous row of the group counts only if it is exactly one
    period earlier, so a gap counts as 0. The window is partitioned by the
    group and holds one row per period, on already aggregated counts.
    """
    w = Window.partitionBy(*group).orderBy(period)
    earlier = F.lag(F.col(period)).over(w)
    prev_col = F.when(earlier == F.col(period) - 1, F.lag(F.col(n)).over(w)).otherwise(F.lit(0))
    prev_col = prev_col.cast("bigint")
    if first_period is not None:
        prev_col = F.when(F.col(period) != F.lit(first_period), prev_col)
    out = counts.withColumn(prev, prev_col)
    ratio = (F.col(n) - F.col(prev)).cast("double") / F.col(prev).cast("double")
    return out.select(
        *group,
        period,
        n,
        prev,
        F.when(F.col(prev) > 0, ratio).alias(change),
    )


def rollup_counts(
    df: DataFrame,
    outer: tuple[str, Column],
    inner: tuple[str, Column],
    outer_total: str,
    inner_total: str,
    n: str = "n",
) -> DataFrame:
    """Counts per (outer, inner), subtotals per outer and a grand total.

    NULL keys are ordinary groups; the total flags tell them apart from the
    NULLs a subtotal row carries.
    """
    o_name, o_col = outer
    i_name, i_col = inner
    return (
        df.select(o_col.alias(o_name), i_col.alias(i_name), *([ROWS] if ROWS in df.columns else []))
        .rollup(o_name, i_name)
        .agg(
            count_rows(df).alias(n),
            F.grouping(o_name).alias("_go"),
            F.grouping(i_name).alias("_gi"),
        )
        .select(
            o_name,
            i_name,
            (F.col("_go") == 1).alias(outer_total),
            (F.col("_gi") == 1).alias(inner_total),
            n,
        )
    )


def weekday_days(first: date, last: date) -> dict[int, int]:
    """Number of calendar days per ISO weekday (1 = Monday) in an inclusive range."""
    total = (last - first).days + 1
    out = {w: total // 7 for w in range(1, 8)}
    for i in range(total % 7):
        out[(first + timedelta(days=i)).isoweekday()] += 1
    return out
