"""File sinks and sources: CSV text at the edges, Parquet between stages.

CSV options are set so that every cell survives a write and a read: quotes are
doubled inside quoted fields, white space is never trimmed (Spark's writer trims
by default), and NULL and the empty string both read back as NULL.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "_corrupt_record"
#: A CSV file whose cells may hold line breaks is read by one task, so none gets more rows than this.
ROWS_PER_FILE = 250_000

_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def write_csv(
    df: DataFrame,
    path: str,
    *,
    quote_all: bool = False,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Header CSV; ``quote_all`` quotes every field, not only those that need it."""
    writer = df.write.mode(mode).options(**_CSV_WRITE).option("maxRecordsPerFile", str(ROWS_PER_FILE))
    if quote_all:
        writer = writer.option("quoteAll", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    flag_ragged: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Header CSV with a declared schema; no type inference pass.

    With ``flag_ragged`` the result has a boolean ``_ragged`` column, true for
    lines with too few or too many fields. ``multi_line`` is needed only when
    quoted cells hold line breaks; it makes each file a single split.
    """
    reader = spark.read.options(**_CSV_READ).option("multiLine", str(multi_line).lower())
    if not flag_ragged:
        return reader.schema(schema).csv(path)
    with_corrupt = StructType(
        list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)]
    )
    df = reader.schema(with_corrupt).option(
        "columnNameOfCorruptRecord", CORRUPT_COLUMN
    ).csv(path)
    # Spark refuses to read the corrupt-record column alone, as a count of
    # flagged rows would, so the flag also looks at a data column.
    any_value = F.concat_ws("", F.col(schema.fields[0].name).cast("string")) >= ""
    return df.select(
        *[F.col(f.name) for f in schema.fields],
        (F.col(CORRUPT_COLUMN).isNotNull() & any_value).alias("_ragged"),
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV as text columns named by the header; cells may hold line breaks."""
    return spark.read.options(**_CSV_READ).option("multiLine", "true").csv(path)


def stream_csv(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int) -> DataFrame:
    """Header CSV files arriving under ``path``, as a stream with a declared schema."""
    reader = spark.readStream.options(**_CSV_READ).option("multiLine", "true").schema(schema)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).csv(path)


def count_csv_records(spark: SparkSession, path: str) -> int:
    """Records of a header CSV; one with line breaks in its cells counts once."""
    return spark.read.options(**_CSV_READ).option("multiLine", "true").csv(path).count()


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with names from the header and types from the values.

    Inference reads the data an extra time; use it for small, ad-hoc files.
    """
    return spark.read.options(**_CSV_READ).option("inferSchema", "true").csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """One CSV part for a small, bounded result such as a profile or report.

    The input must already be aggregated: ``coalesce(1)`` runs the final write
    in one task.
    """
    write_csv(df.coalesce(1), path)


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    replace_partitions: bool = False,
) -> None:
    """Parquet table; with ``replace_partitions`` an overwrite replaces only the
    partitions present in ``df`` and leaves the others alone."""
    writer = df.write.mode(mode)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
