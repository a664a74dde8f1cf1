"""Readers for the input tables, stored as Parquet files under one root folder.

Each table is ``<root>/<name>.parquet`` (a file or a folder of parts). Readers
declare the schema they rely on, so a job never depends on inference, and
Catalyst prunes the scan to the columns a report actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from blotter.schema import RAW_SCHEMA

INCOME_SCHEMA = StructType(
    [
        StructField("Borough", StringType(), True),
        StructField("year", IntegerType(), True),
        StructField("income", LongType(), True),
    ]
)

POPULATION_SCHEMA = StructType(
    [
        StructField("borough", StringType(), True),
        StructField("year", IntegerType(), True),
        StructField("population", LongType(), True),
    ]
)

UNEMPLOYMENT_SCHEMA = StructType(
    [
        StructField("year", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("unemployment_rate", DoubleType(), True),
        StructField("labor_force", StringType(), True),
        StructField("employed", StringType(), True),
        StructField("unemployed", StringType(), True),
    ]
)

WEATHER_SCHEMA = StructType(
    [
        StructField("STATION", StringType(), True),
        StructField("NAME", StringType(), True),
        StructField("DATE", DateType(), True),
        StructField("AWND", DoubleType(), True),
        StructField("TAVG", DoubleType(), True),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None
) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def complaints(spark: SparkSession, root: str) -> DataFrame:
    """Raw complaint records: 24 nullable text columns."""
    return read_table(spark, root, "complaints", RAW_SCHEMA)


def borough_income(spark: SparkSession, root: str) -> DataFrame:
    """Median household income per borough (title case) and year."""
    return read_table(spark, root, "borough_income", INCOME_SCHEMA)


def borough_population(spark: SparkSession, root: str) -> DataFrame:
    """Residents per borough (title case) and year; NULL where there is no estimate."""
    return read_table(spark, root, "borough_population", POPULATION_SCHEMA)


def unemployment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly unemployment rate with head counts as grouped text."""
    return read_table(spark, root, "unemployment", UNEMPLOYMENT_SCHEMA)


def weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily observations of one or more weather stations."""
    return read_table(spark, root, "weather", WEATHER_SCHEMA)
