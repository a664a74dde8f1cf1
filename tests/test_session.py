"""Stored intermediates and when they go."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter.plans import pipeline
from blotter.session import HUGE_METHOD, compiled_methods, intermediates, materialize


def _folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_only_intermediates_of_the_block_go(spark, tmp_path):
    before = materialize(spark.range(3))
    with intermediates(spark):
        inside = _folder(materialize(spark.range(4)))
        with intermediates(spark):
            nested = _folder(materialize(spark.range(5)))
        assert os.path.exists(inside) and not os.path.exists(nested)
        with ThreadPoolExecutor(1) as pool:
            elsewhere = pool.submit(materialize, spark.range(6)).result()
        spark.range(7).write.parquet(str(tmp_path / "result"))
    assert not os.path.exists(inside)
    after = materialize(spark.range(8))
    assert [before.count(), elsewhere.count(), after.count()] == [3, 6, 8]
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7


def test_intermediates_go_after_an_error(spark):
    with pytest.raises(ValueError), intermediates(spark):
        folder = _folder(materialize(spark.range(2)))
        raise ValueError
    assert not os.path.exists(folder)


@pytest.fixture
def plain_session(spark):
    """A session with Spark's own limit for generated methods."""
    session = spark.newSession()
    session.conf.set(HUGE_METHOD[0], "65535")
    return session


def test_a_session_gets_its_method_limit_back(plain_session):
    with pytest.raises(KeyError), compiled_methods(plain_session):
        assert plain_session.conf.get(HUGE_METHOD[0]) == HUGE_METHOD[1]
        raise KeyError
    assert plain_session.conf.get(HUGE_METHOD[0]) == "65535"


def test_the_report_run_cleans_with_compiled_methods(plain_session, odd_root, tmp_path, monkeypatch):
    found = []

    def store(clean, path):
        found.append(clean.sparkSession.conf.get(HUGE_METHOD[0]))
        raise InterruptedError

    monkeypatch.setattr(pipeline.storage, "store_clean_by_year", store)
    with pytest.raises(InterruptedError):
        pipeline.run_analysis_reports(plain_session, odd_root, str(tmp_path))
    assert found == [HUGE_METHOD[1]]
