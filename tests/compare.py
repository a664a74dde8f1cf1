"""Compare a Spark result with an SQL restatement run in DuckDB.

Rows are compared as multisets (order ignored), floats with a relative
tolerance, NaN treated as NULL.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("complaints", "borough_income", "borough_population", "unemployment", "weather")


class Duck:
    def __init__(self):
        self._cons = {}

    def con(self, root: str):
        if root not in self._cons:
            con = duckdb.connect()
            for t in TABLES:
                path = os.path.join(root, f"{t}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            self._cons[root] = con
        return self._cons[root]

    def rows(self, root: str, sql: str):
        cur = self.con(root).execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, duck: Duck, root: str, sql: str, digits: int = 6):
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck.rows(root, sql)
    assert [n.lower() for n in s_names] == [n.lower() for n in d_names], (s_names, d_names)
    a = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}"
        )
    return s_rows
