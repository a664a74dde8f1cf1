"""The report run: complete, and the same from the table of counts as from all rows."""

import inspect

import pytest

from blotter.plans import cleaning, pipeline
from tests.compare import _norm


@pytest.fixture(scope="module")
def stored(spark, odd_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored"))
    cleaning.clean_frame(spark, odd_root).write.parquet(f"{path}/clean")
    clean = spark.read.parquet(f"{path}/clean")
    pipeline.table_of_counts(clean).write.parquet(f"{path}/counts")
    return clean, spark.read.parquet(f"{path}/counts")


@pytest.mark.parametrize("name", pipeline.COUNT_REPORTS)
def test_counts_give_the_same_report(spark, odd_root, stored, name):
    clean, counts = stored
    report = pipeline.COUNT_REPORTS[name]
    from_rows, from_counts = report(spark, odd_root, clean=clean), report(spark, odd_root, clean=counts)
    assert from_counts.dtypes == from_rows.dtypes
    rows = [sorted((tuple(_norm(v, 6) for v in r) for r in df.collect()), key=repr) for df in (from_rows, from_counts)]
    assert rows[0] == rows[1]
