"""Session set-up and the shared scratch folder for jobs that write.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach. Only
a local session with no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

#: Bytes of a generated method up to which the JVM compiles it.
HUGE_METHOD = ("spark.sql.codegen.hugeMethodLimit", "8000")

#: Folders that the running :func:`intermediates` block deletes at its end.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def get_session(
    app_name: str = "blotter", master: str | None = None, **conf: str
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``spark.sql.codegen.hugeMethodLimit`` is lowered to the JVM's JIT limit
    (8000 bytes of bytecode): the cleaning projections check all 24 columns
    in one stage, and a fused method above that limit would run interpreted.
    Past the limit Spark falls back to smaller, compiled expression code.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        HUGE_METHOD[0]: HUGE_METHOD[1],
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediates.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    temporary folder, which is then also set as its checkpoint folder; a
    cluster session without it is an error, since a machine-local folder would
    not be visible to other executors.
    """
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="blotter-")
        spark.sparkContext.setCheckpointDir(base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/blotter/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Store a small intermediate result in the shared folder and continue
    from the stored copy.

    For aggregated results that later steps read more than once, and for
    cutting the lineage of iterative jobs: the input is computed once (a plain
    ``checkpoint()`` of an unpersisted DataFrame computes it twice), and the
    stored copy survives the loss of an executor.
    """
    path = run_dir(df.sparkSession, name)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Run what the block writes without methods too large to compile, in any session.

    For jobs that check all columns of the complaint table. Sessions from
    :func:`get_session` are set so from the start; others get their own setting back.
    """
    key, limit = HUGE_METHOD
    before = spark.conf.get(key, None)
    spark.conf.set(key, limit)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`materialize` stores inside the block when the block ends.

    For jobs that have written their result elsewhere by then; DataFrames that
    still read those intermediates can't be used afterwards. Other folders are
    left alone, and so are intermediates of other threads.
    """
    stored: list[str] = []
    outer = _passing.set(stored)
    try:
        yield
    finally:
        _passing.reset(outer)
        for name in stored:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
