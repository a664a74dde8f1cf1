"""Outside series, and how complaint counts move with them.

Three side tables describe the city over the same years: median household
income per borough and year, the monthly unemployment rate, and daily weather.
These jobs type and reshape them, pair them with clean complaint counts on the
shared calendar keys, and measure the relation (Pearson correlation, or a
least-squares line).

Both sides of every pairing are aggregated to calendar keys first, so each side
is at most one row per key (days, months or borough-years of the covered span)
and the join is between two small tables, whatever the volume of complaints.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schema
from blotter.functions.rules import grouped_integer
from blotter.operators import series, summaries
from blotter.plans import reports
from blotter.plans.reports import BOROUGH_COLUMNS, DAILY_YEAR, DATED, with_clean
from blotter.sources import tables

# ---------------------------------------------------------------- side tables


def typed_unemployment(spark: SparkSession, root: str) -> DataFrame:
    """The monthly unemployment table with head counts parsed to integers.

    '3,204,518' becomes 3204518; text that is not digits in comma groups of
    three becomes NULL.
    """
    u = tables.unemployment(spark, root)
    return u.select(
        "year",
        "month",
        F.col("unemployment_rate").alias("rate"),
        grouped_integer(F.col("labor_force")).alias("labor_force"),
        grouped_integer(F.col("employed")).alias("employed"),
        grouped_integer(F.col("unemployed")).alias("unemployed"),
    )


def _grouped_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,3}}(,[0-9]{{3}})*') "
        f"THEN CAST(replace({c}, ',', '') AS BIGINT) END"
    )


TYPED_UNEMPLOYMENT_SQL = (
    "SELECT year, month, unemployment_rate AS rate, "
    + ", ".join(f"{_grouped_sql(c)} AS {c}" for c in ("labor_force", "employed", "unemployed"))
    + " FROM unemployment"
)


def yearly_mean_rate(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly unemployment rate per covered year."""
    u = tables.unemployment(spark, root).filter(
        F.col("year").between(schema.FIRST_YEAR, schema.LAST_YEAR)
    )
    return u.groupBy("year").agg(F.avg("unemployment_rate").alias("mean_rate"))


def unemployment_yearly_mean(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of the monthly rates per year of the covered span."""
    return yearly_mean_rate(spark, root)


UNEMPLOYMENT_YEARLY_MEAN_SQL = (
    "SELECT year, avg(unemployment_rate) AS mean_rate FROM unemployment "
    f"WHERE year BETWEEN {schema.FIRST_YEAR} AND {schema.LAST_YEAR} GROUP BY year"
)


def income_per_borough_year(spark: SparkSession, root: str) -> DataFrame:
    """One income per upper-case borough and year: the largest given."""
    inc = tables.borough_income(spark, root).select(
        F.upper(F.col("Borough")).alias("borough"), "year", "income"
    )
    return series.largest_per_key(inc, ["borough", "year"], "income")


def income_by_borough_year(spark: SparkSession, root: str) -> DataFrame:
    """Incomes reshaped to one row per year and one column per borough (NULL if absent)."""
    inc = income_per_borough_year(spark, root)
    return inc.groupBy("year").agg(
        *[
            F.max(F.when(F.col("borough") == F.lit(b), F.col("income"))).alias(c)
            for b, c in BOROUGH_COLUMNS
        ]
    )


INCOME_BY_BOROUGH_YEAR_SQL = "SELECT year, " + ", ".join(
    f"max(CASE WHEN upper(Borough) = '{b}' THEN income END) AS {c}" for b, c in BOROUGH_COLUMNS
) + " FROM borough_income GROUP BY year"


def daily_wind_2016(spark: SparkSession, root: str) -> DataFrame:
    """The daily wind series as delivered: day and average wind speed, no filter."""
    return tables.weather(spark, root).select(
        F.col("DATE").alias("day"), F.col("AWND").alias("wind")
    )


DAILY_WIND_2016_SQL = "SELECT DATE AS day, AWND AS wind FROM weather"


# ---------------------------------------------------------------- alignment


def align_income(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Yearly clean complaint count next to median income, per borough and year."""
    dated = reports.dated_frame(spark, root, clean).filter(F.col("BORO_NM").isNotNull())
    counts = summaries.count_by(dated, {"borough": "BORO_NM", "year": "year"})
    return series.align(counts, income_per_borough_year(spark, root), ["borough", "year"])


_ALIGN_INCOME = f"""SELECT c.borough, c.year, CAST(c.n AS BIGINT) AS n, i.income
FROM (SELECT BORO_NM AS borough, year, count(*) AS n FROM {DATED}
      WHERE BORO_NM IS NOT NULL GROUP BY 1, 2) c
JOIN (SELECT upper(Borough) AS borough, year, max(income) AS income
      FROM borough_income GROUP BY 1, 2) i
  ON c.borough = i.borough AND c.year = i.year"""
ALIGN_INCOME_SQL = with_clean(_ALIGN_INCOME)


def pearson_income(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Correlation of yearly complaint count with income, per borough."""
    return series.correlate(align_income(spark, root, clean), "n", "income", ["borough"])


def _corr_sql(y: str, x: str) -> str:
    # NULL (not NaN) for fewer than two pairs or a constant side.
    return (
        f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


PEARSON_INCOME_SQL = with_clean(
    f"SELECT borough, CAST(regr_count(n, income) AS BIGINT) AS n_pairs, {_corr_sql('n', 'income')} AS r "
    f"FROM ({_ALIGN_INCOME}) GROUP BY borough"
)


def regress_counts_on_income(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Per borough, the least-squares line of yearly complaint count on income."""
    return series.fit_line(align_income(spark, root, clean), "n", "income", ["borough"])


REGRESS_COUNTS_ON_INCOME_SQL = with_clean(
    f"""SELECT borough, CAST(regr_count(n, income) AS BIGINT) AS n_pairs,
       CASE WHEN regr_sxx(n, income) > 0 THEN regr_sxy(n, income) / regr_sxx(n, income) END AS slope,
       CASE WHEN regr_sxx(n, income) > 0
            THEN regr_avgy(n, income) - regr_sxy(n, income) / regr_sxx(n, income) * regr_avgx(n, income) END AS intercept,
       CASE WHEN regr_sxx(n, income) > 0 AND regr_syy(n, income) > 0
            THEN regr_sxy(n, income) * regr_sxy(n, income) / (regr_sxx(n, income) * regr_syy(n, income)) END AS r2
FROM ({_ALIGN_INCOME}) GROUP BY borough"""
)


def complaints_per_capita(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean complaints per 100,000 residents, per borough and report year.

    Years without a population estimate are left out. Of several estimates for a
    borough and year the largest counts.
    """
    dated = reports.dated_frame(spark, root, clean).filter(F.col("BORO_NM").isNotNull())
    counts = summaries.count_by(dated, {"borough": "BORO_NM", "year": "year"})
    residents = tables.borough_population(spark, root).select(F.upper("borough").alias("borough"), "year", "population")
    residents = series.largest_per_key(residents.where("population > 0"), ["borough", "year"], "population")
    return series.align(counts, residents, ["borough", "year"]).withColumn(
        "per_100k", F.col("n") * 100_000 / F.col("population")
    )


COMPLAINTS_PER_CAPITA_SQL = with_clean(
    f"""SELECT c.borough, c.year, CAST(c.n AS BIGINT) AS n, p.population, c.n * 100000 / p.population::DOUBLE AS per_100k
FROM (SELECT BORO_NM AS borough, year, count(*) AS n FROM {DATED} GROUP BY 1, 2) c
JOIN (SELECT upper(borough) AS borough, year, max(population) AS population
      FROM borough_population GROUP BY 1, 2) p
  ON c.borough = p.borough AND c.year = p.year AND p.population > 0"""
)


def align_wind(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Daily clean complaint count of 2016 next to the day's average wind speed."""
    daily = reports.daily_counts(reports.clean_input(spark, root, clean), DAILY_YEAR)
    wind = tables.weather(spark, root).select(
        F.col("DATE").alias("day"), F.col("AWND").alias("wind")
    )
    lo, hi = dt.date(DAILY_YEAR, 1, 1), dt.date(DAILY_YEAR, 12, 31)
    wind = wind.filter(F.col("day").between(F.lit(lo), F.lit(hi)))
    return series.align(daily, wind, ["day"]).select("day", "n", "wind")


_ALIGN_WIND = f"""SELECT c.day, CAST(c.n AS BIGINT) AS n, w.AWND AS wind
FROM (SELECT day, count(*) AS n FROM {DATED} WHERE year = {DAILY_YEAR} GROUP BY day) c
JOIN weather w ON w.DATE = c.day"""
ALIGN_WIND_SQL = with_clean(_ALIGN_WIND)


def pearson_wind(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Correlation of daily complaint count with wind speed over every aligned day of 2016."""
    return series.correlate(align_wind(spark, root, clean), "n", "wind")


PEARSON_WIND_SQL = with_clean(
    f"SELECT CAST(regr_count(n, wind) AS BIGINT) AS n_pairs, {_corr_sql('n', 'wind')} AS r "
    f"FROM ({_ALIGN_WIND})"
)


def align_unemployment_monthly(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Monthly clean complaint count next to the month's unemployment rate."""
    counts = summaries.count_by(
        reports.dated_frame(spark, root, clean), {"year": "year", "month": "month"}
    )
    rates = tables.unemployment(spark, root).select(
        "year", "month", F.col("unemployment_rate").alias("rate")
    )
    return series.align(counts, rates, ["year", "month"])


ALIGN_UNEMPLOYMENT_MONTHLY_SQL = with_clean(
    f"""SELECT c.year, c.month, CAST(c.n AS BIGINT) AS n, u.unemployment_rate AS rate
FROM (SELECT year, month, count(*) AS n FROM {DATED} GROUP BY 1, 2) c
JOIN unemployment u ON u.year = c.year AND u.month = c.month"""
)


def pearson_unemployment(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Correlation of yearly clean complaint count with the yearly mean unemployment rate."""
    counts = reports.complaints_by_year(spark, root, clean)
    pairs = series.align(counts, yearly_mean_rate(spark, root), ["year"])
    return series.correlate(pairs, "n", "mean_rate")


PEARSON_UNEMPLOYMENT_SQL = with_clean(
    f"""SELECT CAST(regr_count(n, mean_rate) AS BIGINT) AS n_pairs, {_corr_sql('n', 'mean_rate')} AS r
FROM (SELECT year, count(*) AS n FROM {DATED} GROUP BY year) c
JOIN ({UNEMPLOYMENT_YEARLY_MEAN_SQL}) u USING (year)"""
)
