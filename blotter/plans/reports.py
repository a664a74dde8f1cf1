"""Reports over the clean complaint table.

Every report takes ``(spark, root)`` and reads the raw table under ``root``,
cleaning it in the same plan; pass ``clean=`` to run it on a clean table that is
already stored (for example the year-partitioned one), which skips validation
and lets a year filter prune partitions.

Counts are grouped aggregates with partial aggregation before the shuffle.
Rankings and windows run on those counts, never on raw rows. The calendar keys
come from the valid report date (``RPT_DT``); rows without one are left out of
calendar reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter import schema
from blotter.operators import sketches, summaries
from blotter.plans import sqltext as q
from blotter.plans.cleaning import clean_frame
from blotter.session import materialize, run_dir
from blotter.sources import files

YEARS = tuple(range(schema.FIRST_YEAR, schema.LAST_YEAR + 1))
YEAR_COLUMNS = tuple(f"y{y}" for y in YEARS)
# Cross-tab columns per borough, in the published column order.
BOROUGH_COLUMNS = (
    ("STATEN ISLAND", "staten_island"),
    ("QUEENS", "queens"),
    ("BRONX", "bronx"),
    ("MANHATTAN", "manhattan"),
    ("BROOKLYN", "brooklyn"),
)
INCOME_YEARS = (2009, 2016)
DAILY_YEAR = 2016


def clean_input(spark: SparkSession, root: str, clean: DataFrame | None) -> DataFrame:
    """The given clean table, or one built from the raw table under ``root``."""
    return clean if clean is not None else clean_frame(spark, root)


def dated_frame(spark, root, clean) -> DataFrame:
    """Clean rows with a valid report date, with year, month and day keys."""
    df = clean_input(spark, root, clean)
    return summaries.with_calendar(df.filter(F.col("RPT_DT").isNotNull()), "RPT_DT")


def with_clean(sql: str) -> str:
    """SQL over the clean table, with the clean table defined inline."""
    body = sql.lstrip()
    if body.upper().startswith("WITH "):
        return f"WITH clean AS (\n{q.clean_select()}\n),\n{body[5:]}"
    return f"WITH clean AS (\n{q.clean_select()}\n)\n{body}"


DATED = (
    "(SELECT *, CAST(year(RPT_DT) AS INTEGER) AS year, "
    "CAST(month(RPT_DT) AS INTEGER) AS month, RPT_DT AS day "
    "FROM clean WHERE RPT_DT IS NOT NULL)"
)

# ---------------------------------------------------------------- plain counts


def complaints_by_year(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean complaints per report year."""
    return summaries.count_by(dated_frame(spark, root, clean), {"year": "year"})


COMPLAINTS_BY_YEAR_SQL = with_clean(
    f"SELECT year, CAST(count(*) AS BIGINT) AS n FROM {DATED} GROUP BY year"
)


def complaints_by_borough(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean complaints per borough; one NULL row for a missing or invalid borough."""
    return summaries.count_by(clean_input(spark, root, clean), {"borough": "BORO_NM"})


COMPLAINTS_BY_BOROUGH_SQL = with_clean(
    "SELECT BORO_NM AS borough, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY 1"
)


def complaints_by_offense(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean complaints per exact offense-class text; near-duplicate labels stay apart."""
    return summaries.count_by(clean_input(spark, root, clean), {"offense": "OFNS_DESC"})


COMPLAINTS_BY_OFFENSE_SQL = with_clean(
    "SELECT OFNS_DESC AS offense, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY 1"
)


def complaints_by_level(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean complaints per offense level; one NULL row for a missing or invalid level."""
    return summaries.count_by(clean_input(spark, root, clean), {"level": "LAW_CAT_CD"})


COMPLAINTS_BY_LEVEL_SQL = with_clean(
    "SELECT LAW_CAT_CD AS level, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY 1"
)


def complaints_by_precinct(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean complaints per precinct, and how many of them lack a borough."""
    df = clean_input(spark, root, clean)
    return df.groupBy(F.col("ADDR_PCT_CD").alias("precinct")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("BORO_NM").isNull()).cast("bigint").alias("n_no_borough"),
    )


COMPLAINTS_BY_PRECINCT_SQL = with_clean(
    "SELECT ADDR_PCT_CD AS precinct, CAST(count(*) AS BIGINT) AS n, "
    "CAST(count(*) FILTER (WHERE BORO_NM IS NULL) AS BIGINT) AS n_no_borough FROM clean GROUP BY 1"
)


def precinct_year_counts(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Long-form clean complaint counts per precinct and report year; no zero rows."""
    return summaries.count_by(
        dated_frame(spark, root, clean), {"precinct": "ADDR_PCT_CD", "year": "year"}
    )


PRECINCT_YEAR_COUNTS_SQL = with_clean(
    f"SELECT ADDR_PCT_CD AS precinct, year, CAST(count(*) AS BIGINT) AS n FROM {DATED} GROUP BY 1, 2"
)


def complaints_by_hour(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean complaints per hour of the (repaired) start time; NULL for no valid time."""
    hour = F.substring(F.col("CMPLNT_FR_TM"), 1, 2).cast("int")
    return summaries.count_by(clean_input(spark, root, clean), {"hour": hour})


COMPLAINTS_BY_HOUR_SQL = with_clean(
    "SELECT CAST(substr(CMPLNT_FR_TM, 1, 2) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n "
    "FROM clean GROUP BY 1"
)


def complaints_by_weekday(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean complaints per weekday of the report date (1 = Monday), and the mean
    per calendar day of that weekday over the covered years."""
    days = summaries.weekday_days(
        dt.date(schema.FIRST_YEAR, 1, 1), dt.date(schema.LAST_YEAR, 12, 31)
    )
    per_weekday = F.create_map(*[x for w, n in days.items() for x in (F.lit(w), F.lit(n))])
    weekday = (F.weekday(F.col("day")) + 1).cast("int")
    counts = summaries.count_by(dated_frame(spark, root, clean), {"weekday": weekday})
    return counts.withColumn(
        "mean_per_day", F.col("n").cast("double") / per_weekday[F.col("weekday")]
    )


COMPLAINTS_BY_WEEKDAY_SQL = with_clean(
    f"""WITH days AS (
  SELECT CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS n_days
  FROM range(DATE '{schema.FIRST_YEAR}-01-01', DATE '{schema.LAST_YEAR + 1}-01-01', INTERVAL 1 DAY) t(d)
  GROUP BY 1
),
c AS (SELECT CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS n FROM {DATED} GROUP BY 1)
SELECT weekday, CAST(n AS BIGINT) AS n, n / n_days::DOUBLE AS mean_per_day
FROM c JOIN days USING (weekday)"""
)


# ---------------------------------------------------------------- calendar reports


def calendar_keys(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Distinct report year, month and day of the clean table."""
    return dated_frame(spark, root, clean).select("year", "month", "day").distinct()


CALENDAR_KEYS_SQL = with_clean(f"SELECT DISTINCT year, month, day FROM {DATED}")


def daily_counts(df: DataFrame, year: int) -> DataFrame:
    """Clean complaints per report day of one year; no zero rows, no order.

    Filters on a date range, so a stored clean table can skip row groups.
    """
    d = F.col("RPT_DT")
    in_year = d.between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    if "year" in df.columns:
        # A year-partitioned table: read only that year's folder.
        df = df.filter(F.col("year") == F.lit(year))
    return summaries.count_by(df.filter(in_year), {"day": d})


def daily_counts_2016(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean complaints per report day of 2016, ascending by day."""
    return daily_counts(clean_input(spark, root, clean), DAILY_YEAR).orderBy("day")


DAILY_COUNTS_2016_SQL = with_clean(
    f"SELECT day, CAST(count(*) AS BIGINT) AS n FROM {DATED} WHERE year = {DAILY_YEAR} "
    "GROUP BY day ORDER BY day"
)


def monthly_average(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean complaints per calendar month divided by the number of covered years.

    A year lacking the month counts as zero, so this is not the mean of the
    months that occur.
    """
    counts = summaries.count_by(dated_frame(spark, root, clean), {"month": "month"})
    return counts.select("month", (F.col("n") / F.lit(len(YEARS))).alias("average"))


MONTHLY_AVERAGE_SQL = with_clean(
    f"SELECT month, count(*) / {len(YEARS)}.0 AS average FROM {DATED} GROUP BY month"
)


def _month_by_year(spark, root, clean, complete_only: bool) -> DataFrame:
    return summaries.crosstab(
        dated_frame(spark, root, clean),
        "month",
        "month",
        "year",
        YEARS,
        YEAR_COLUMNS,
        complete_only=complete_only,
    )


def month_by_year(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Cross-tab: one row per calendar month, one count column per report year."""
    return _month_by_year(spark, root, clean, False)


def month_by_year_complete(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """The month-by-year cross-tab, keeping only months present in every year."""
    return _month_by_year(spark, root, clean, True)


_MONTH_BY_YEAR = f"SELECT month, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE year = {y}) AS BIGINT) AS y{y}" for y in YEARS
) + f" FROM {DATED} GROUP BY month"
MONTH_BY_YEAR_SQL = with_clean(_MONTH_BY_YEAR)
MONTH_BY_YEAR_COMPLETE_SQL = with_clean(
    f"SELECT * FROM ({_MONTH_BY_YEAR}) WHERE " + " AND ".join(f"y{y} > 0" for y in YEARS)
)


def year_by_borough_frame(dated: DataFrame) -> DataFrame:
    return summaries.crosstab(
        dated,
        "year",
        "year",
        "BORO_NM",
        [b for b, _ in BOROUGH_COLUMNS],
        [c for _, c in BOROUGH_COLUMNS],
    )


def year_by_borough(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Cross-tab: one row per report year, one count column per borough."""
    return year_by_borough_frame(dated_frame(spark, root, clean))


def year_by_borough_2009_2016(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """The year-by-borough cross-tab for the years with income data."""
    lo, hi = INCOME_YEARS
    dated = dated_frame(spark, root, clean).filter(F.col("year").between(lo, hi))
    return year_by_borough_frame(dated)


_YEAR_BY_BOROUGH = "SELECT year, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE BORO_NM = '{b}') AS BIGINT) AS {c}" for b, c in BOROUGH_COLUMNS
) + f" FROM {DATED} GROUP BY year"
YEAR_BY_BOROUGH_SQL = with_clean(_YEAR_BY_BOROUGH)
YEAR_BY_BOROUGH_2009_2016_SQL = with_clean(
    f"SELECT * FROM ({_YEAR_BY_BOROUGH}) WHERE year BETWEEN {INCOME_YEARS[0]} AND {INCOME_YEARS[1]}"
)


# ---------------------------------------------------------------- rankings


def _offense_order() -> list[Column]:
    return [F.col("n").desc(), F.col("offense").asc()]


def top_five_offenses(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """The five most frequent offense classes and their share of all clean rows.

    The total comes from the grouped counts (a scalar subquery that reuses
    their shuffle), taken before the limit.
    """
    counts = complaints_by_offense(spark, root, clean)
    total = counts.agg(F.sum("n"))
    top = summaries.top_k(counts, _offense_order(), 5)
    return top.select("offense", "n", (F.col("n") / total.scalar()).alias("share"))


TOP_FIVE_OFFENSES_SQL = with_clean(
    """SELECT OFNS_DESC AS offense, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(*) FROM clean)::DOUBLE AS share
FROM clean GROUP BY 1 ORDER BY n DESC, offense ASC LIMIT 5"""
)


def top_offenses_per_borough(spark, root, clean=None) -> DataFrame:
    """The five most frequent offense classes per borough, as a lazy plan."""
    df = clean_input(spark, root, clean).filter(F.col("BORO_NM").isNotNull())
    counts = summaries.count_by(df, {"borough": "BORO_NM", "offense": "OFNS_DESC"})
    ranked = summaries.rank_within(counts, ["borough"], _offense_order(), 5)
    return ranked.select("borough", "offense", "n", F.col("rank").cast("int").alias("rank"))


def top_five_offenses_per_borough(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """The five most frequent offense classes in each borough.

    Written as CSV with one output folder per borough, and returned read back.
    """
    ranked = top_offenses_per_borough(spark, root, clean)
    path = run_dir(spark, "top_offenses_per_borough")
    files.write_csv(ranked, path, partition_by=["borough"])
    back = files.read_csv(
        spark, path, ranked.select("offense", "n", "rank", "borough").schema, multi_line=True
    )
    return back.select("borough", "offense", "n", "rank")


TOP_FIVE_OFFENSES_PER_BOROUGH_SQL = with_clean(
    """SELECT borough, offense, n, rank FROM (
  SELECT BORO_NM AS borough, OFNS_DESC AS offense, CAST(count(*) AS BIGINT) AS n,
         CAST(row_number() OVER (PARTITION BY BORO_NM ORDER BY count(*) DESC, OFNS_DESC) AS INTEGER) AS rank
  FROM clean WHERE BORO_NM IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 5"""
)


def top_five_offenses_per_year(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """The five most frequent offense classes per report year, with their share of the year."""
    counts = summaries.count_by(dated_frame(spark, root, clean), {"year": "year", "offense": "OFNS_DESC"})
    with_total = counts.withColumn(
        "_total", F.sum("n").over(Window.partitionBy("year"))
    )
    ranked = summaries.rank_within(with_total, ["year"], _offense_order(), 5)
    return ranked.select(
        "year",
        F.col("rank").cast("int").alias("rank"),
        "offense",
        "n",
        (F.col("n") / F.col("_total")).alias("share"),
    )


TOP_FIVE_OFFENSES_PER_YEAR_SQL = with_clean(
    f"""SELECT year, rank, offense, n, share FROM (
  SELECT year, OFNS_DESC AS offense, CAST(count(*) AS BIGINT) AS n,
         count(*) / sum(count(*)) OVER (PARTITION BY year) AS share,
         CAST(row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, OFNS_DESC) AS INTEGER) AS rank
  FROM {DATED} GROUP BY 1, 2
) WHERE rank <= 5"""
)


def top_precincts_per_borough(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """The three precincts with the most clean complaints in each borough."""
    df = clean_input(spark, root, clean).filter(F.col("BORO_NM").isNotNull())
    counts = summaries.count_by(df, {"borough": "BORO_NM", "precinct": "ADDR_PCT_CD"})
    ranked = summaries.rank_within(
        counts, ["borough"], [F.col("n").desc(), F.col("precinct").asc()], 3
    )
    return ranked.select("borough", F.col("rank").cast("int").alias("rank"), "precinct", "n")


TOP_PRECINCTS_PER_BOROUGH_SQL = with_clean(
    """SELECT borough, rank, precinct, n FROM (
  SELECT BORO_NM AS borough, ADDR_PCT_CD AS precinct, CAST(count(*) AS BIGINT) AS n,
         CAST(row_number() OVER (PARTITION BY BORO_NM ORDER BY count(*) DESC, ADDR_PCT_CD) AS INTEGER) AS rank
  FROM clean WHERE BORO_NM IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 3"""
)


def borough_level_rollup(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Counts per borough and level, subtotals per borough, and a grand total."""
    return summaries.rollup_counts(
        clean_input(spark, root, clean),
        ("borough", F.col("BORO_NM")),
        ("level", F.col("LAW_CAT_CD")),
        "is_total_borough",
        "is_total_level",
    )


BOROUGH_LEVEL_ROLLUP_SQL = with_clean(
    """SELECT BORO_NM AS borough, LAW_CAT_CD AS level,
       grouping(BORO_NM) = 1 AS is_total_borough, grouping(LAW_CAT_CD) = 1 AS is_total_level,
       CAST(count(*) AS BIGINT) AS n
FROM clean GROUP BY ROLLUP (BORO_NM, LAW_CAT_CD)"""
)


# ---------------------------------------------------------------- consistency and timing


def attempted_share_by_offense(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Per offense class: rows with a known outcome, attempted ones, and their share."""
    status = F.col("CRM_ATPT_CPTD_CD")
    agg = clean_input(spark, root, clean).groupBy(F.col("OFNS_DESC").alias("offense")).agg(
        F.count_if(status.isin(*schema.ATTEMPT_STATUSES)).cast("bigint").alias("n_known"),
        F.count_if(status == F.lit("ATTEMPTED")).cast("bigint").alias("n_attempted"),
    )
    return agg.withColumn(
        "share",
        F.when(F.col("n_known") > 0, F.col("n_attempted") / F.col("n_known")),
    )


ATTEMPTED_SHARE_BY_OFFENSE_SQL = with_clean(
    """SELECT OFNS_DESC AS offense,
       CAST(count(*) FILTER (WHERE CRM_ATPT_CPTD_CD IN ('COMPLETED', 'ATTEMPTED')) AS BIGINT) AS n_known,
       CAST(count(*) FILTER (WHERE CRM_ATPT_CPTD_CD = 'ATTEMPTED') AS BIGINT) AS n_attempted,
       CASE WHEN n_known > 0 THEN n_attempted / n_known END AS share
FROM clean GROUP BY 1"""
)


def offense_code_conflicts(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Offense codes carrying more than one offense-class label.

    Counts per (code, label) first, so each code's label list holds its
    distinct labels only, never its rows.
    """
    pairs = summaries.count_by(
        clean_input(spark, root, clean), {"ky_cd": "KY_CD", "label": "OFNS_DESC"}
    )
    per_code = pairs.groupBy("ky_cd").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.sum("n").cast("bigint").alias("n"),
        F.sort_array(F.collect_list("label")).alias("labels"),
    )
    return per_code.filter(F.col("n_labels") >= 2)


OFFENSE_CODE_CONFLICTS_SQL = with_clean(
    """SELECT KY_CD AS ky_cd, CAST(count(DISTINCT OFNS_DESC) AS BIGINT) AS n_labels,
       CAST(count(*) AS BIGINT) AS n, list_sort(list(DISTINCT OFNS_DESC)) AS labels
FROM clean GROUP BY 1 HAVING count(DISTINCT OFNS_DESC) >= 2"""
)


def start_after_end(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Per report year: rows with both incident dates, and those ending before they start."""
    fr, to = F.col("CMPLNT_FR_DT"), F.col("CMPLNT_TO_DT")
    fr_t, to_t = F.col("CMPLNT_FR_TM"), F.col("CMPLNT_TO_TM")
    both = fr.isNotNull() & to.isNotNull()
    reversed_ = both & (
        (to < fr) | ((to == fr) & fr_t.isNotNull() & to_t.isNotNull() & (to_t < fr_t))
    )
    return dated_frame(spark, root, clean).groupBy("year").agg(
        F.count_if(both).cast("bigint").alias("n_both"),
        F.count_if(reversed_).cast("bigint").alias("n_reversed"),
    )


START_AFTER_END_SQL = with_clean(
    f"""SELECT year,
       CAST(count(*) FILTER (WHERE CMPLNT_FR_DT IS NOT NULL AND CMPLNT_TO_DT IS NOT NULL) AS BIGINT) AS n_both,
       CAST(count(*) FILTER (WHERE CMPLNT_FR_DT IS NOT NULL AND CMPLNT_TO_DT IS NOT NULL AND (
           CMPLNT_TO_DT < CMPLNT_FR_DT OR (CMPLNT_TO_DT = CMPLNT_FR_DT AND CMPLNT_FR_TM IS NOT NULL
           AND CMPLNT_TO_TM IS NOT NULL AND CMPLNT_TO_TM < CMPLNT_FR_TM))) AS BIGINT) AS n_reversed
FROM {DATED} GROUP BY year"""
)


def delay_frame(spark, root, clean) -> DataFrame:
    """Clean rows with a reporting delay: days from incident start to report."""
    df = clean_input(spark, root, clean)
    delay = F.datediff(F.col("RPT_DT"), F.col("CMPLNT_FR_DT"))
    return df.select("OFNS_DESC", "BORO_NM", delay.alias("delay")).filter(
        F.col("delay").isNotNull()
    )


def report_delay_by_offense(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Days from incident start to report, per offense class: mean, same-day share, negatives."""
    d = F.col("delay")
    return delay_frame(spark, root, clean).groupBy(F.col("OFNS_DESC").alias("offense")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(d).alias("mean_delay"),
        F.avg((d == 0).cast("double")).alias("same_day"),
        F.count_if(d < 0).cast("bigint").alias("negative"),
    )


REPORT_DELAY_BY_OFFENSE_SQL = with_clean(
    """SELECT OFNS_DESC AS offense, CAST(count(*) AS BIGINT) AS n,
       avg(RPT_DT - CMPLNT_FR_DT) AS mean_delay,
       avg(CASE WHEN RPT_DT = CMPLNT_FR_DT THEN 1.0 ELSE 0.0 END) AS same_day,
       CAST(count(*) FILTER (WHERE RPT_DT < CMPLNT_FR_DT) AS BIGINT) AS negative
FROM clean WHERE RPT_DT IS NOT NULL AND CMPLNT_FR_DT IS NOT NULL GROUP BY 1"""
)


def report_delay_quantiles(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reporting delay per borough.

    Each is a delay present in the borough whose rank is within 0.01% of n of
    the exact rank.
    """
    df = delay_frame(spark, root, clean).filter(F.col("BORO_NM").isNotNull())
    return sketches.approx_quantiles(
        df,
        [F.col("BORO_NM").alias("borough")],
        F.col("delay"),
        (0.5, 0.9, 0.99),
        ("p50", "p90", "p99"),
    )


# ---------------------------------------------------------------- time series


def rolling_7day_counts(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Daily counts over the whole report span (gaps as 0) with a trailing 7-day total."""
    # The daily series (one row per day) is stored once; the calendar span and
    # the shifted sums both read it instead of scanning the complaints again.
    daily = materialize(summaries.count_by(dated_frame(spark, root, clean), {"day": "day"}))
    filled = summaries.fill_days(daily)
    return summaries.trailing_sum(filled, 7, out="n_7d")


ROLLING_7DAY_COUNTS_SQL = with_clean(
    f"""WITH daily AS (SELECT day, count(*) AS n FROM {DATED} GROUP BY day),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(
          (SELECT min(day) FROM daily), (SELECT max(day) FROM daily) + INTERVAL 1 DAY,
          INTERVAL 1 DAY) t(d)),
filled AS (SELECT cal.day, coalesce(daily.n, 0) AS n FROM cal LEFT JOIN daily USING (day))
SELECT day, CAST(n AS BIGINT) AS n,
       CAST(sum(n) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS n_7d
FROM filled"""
)


def year_over_year_by_borough(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Yearly counts per borough with the previous calendar year's count and the change."""
    dated = dated_frame(spark, root, clean).filter(F.col("BORO_NM").isNotNull())
    counts = summaries.count_by(dated, {"borough": "BORO_NM", "year": "year"})
    return summaries.previous_period(
        counts, ["borough"], "year", first_period=schema.FIRST_YEAR
    )


YEAR_OVER_YEAR_BY_BOROUGH_SQL = with_clean(
    f"""WITH c AS (SELECT BORO_NM AS borough, year, count(*) AS n FROM {DATED}
               WHERE BORO_NM IS NOT NULL GROUP BY 1, 2)
SELECT c.borough, c.year, CAST(c.n AS BIGINT) AS n,
       CAST(CASE WHEN c.year = {schema.FIRST_YEAR} THEN NULL ELSE coalesce(p.n, 0) END AS BIGINT) AS prev_n,
       CASE WHEN c.year <> {schema.FIRST_YEAR} AND coalesce(p.n, 0) > 0
            THEN (c.n - p.n) / p.n::DOUBLE END AS change
FROM c LEFT JOIN c AS p ON p.borough = c.borough AND p.year = c.year - 1"""
)


# ---------------------------------------------------------------- approximate summaries


def approx_distinct_numbers_by_precinct(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Per precinct and report year: exact rows and estimated distinct complaint numbers."""
    return sketches.approx_distinct(
        dated_frame(spark, root, clean),
        {"precinct": F.col("ADDR_PCT_CD"), "year": F.col("year")},
        F.col("CMPLNT_NUM"),
    )


# A sketch of 4096 values errs by less than 0.25% of the clean rows, so reporting
# from 1.5% returns every class at 2% or more and none below 1%.
TRACKED_OFFENSES = 4096
FREQUENT_REPORT_SHARE = 0.015


def approx_top_offenses(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Offense classes above 2% of clean rows, found with bounded memory per task."""
    return sketches.frequent_values(
        clean_input(spark, root, clean),
        F.col("OFNS_DESC"),
        min_share=FREQUENT_REPORT_SHARE,
        tracked=TRACKED_OFFENSES,
        value_name="offense",
    )


# ---------------------------------------------------------------- further checks and series


def precinct_borough_conflicts(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Precincts recorded under more than one valid borough.

    Precincts nest in boroughs, so a precinct with two boroughs points at a
    miscoded borough or precinct. Counts per (precinct, borough) first, so each
    precinct's list holds its distinct boroughs only.
    """
    df = clean_input(spark, root, clean).filter(F.col("BORO_NM").isNotNull())
    pairs = summaries.count_by(df, {"precinct": "ADDR_PCT_CD", "borough": "BORO_NM"})
    per_precinct = pairs.groupBy("precinct").agg(
        F.count(F.lit(1)).alias("n_boroughs"),
        F.sum("n").cast("bigint").alias("n"),
        F.sort_array(F.collect_list("borough")).alias("boroughs"),
    )
    return per_precinct.filter(F.col("n_boroughs") >= 2)


PRECINCT_BOROUGH_CONFLICTS_SQL = with_clean(
    """SELECT ADDR_PCT_CD AS precinct, CAST(count(DISTINCT BORO_NM) AS BIGINT) AS n_boroughs,
       CAST(count(*) AS BIGINT) AS n, list_sort(list(DISTINCT BORO_NM)) AS boroughs
FROM clean WHERE BORO_NM IS NOT NULL GROUP BY 1 HAVING count(DISTINCT BORO_NM) >= 2"""
)


def borough_month_counts(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Long-form clean complaint counts per valid borough, report year and month; no zero rows."""
    dated = dated_frame(spark, root, clean).filter(F.col("BORO_NM").isNotNull())
    return summaries.count_by(
        dated, {"borough": "BORO_NM", "year": "year", "month": "month"}
    )


BOROUGH_MONTH_COUNTS_SQL = with_clean(
    f"""SELECT BORO_NM AS borough, year, month, CAST(count(*) AS BIGINT) AS n
FROM {DATED} WHERE BORO_NM IS NOT NULL GROUP BY 1, 2, 3"""
)


def complaints_by_premises(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean complaints per premises type (exact text); one NULL row for none given."""
    return summaries.count_by(clean_input(spark, root, clean), {"premises": "PREM_TYP_DESC"})


COMPLAINTS_BY_PREMISES_SQL = with_clean(
    "SELECT PREM_TYP_DESC AS premises, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY 1"
)


def precinct_share_of_borough(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Each precinct's share of its borough's clean complaints, per report year.

    Rows with NULL borough are left out. The borough-year total is a window
    over the aggregated (borough, year, precinct) counts, one row per precinct.
    """
    dated = dated_frame(spark, root, clean).filter(F.col("BORO_NM").isNotNull())
    counts = summaries.count_by(
        dated, {"borough": "BORO_NM", "year": "year", "precinct": "ADDR_PCT_CD"}
    )
    total = F.sum("n").over(Window.partitionBy("borough", "year"))
    return counts.withColumn("share", F.col("n") / total)


PRECINCT_SHARE_OF_BOROUGH_SQL = with_clean(
    f"""SELECT BORO_NM AS borough, year, ADDR_PCT_CD AS precinct, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY BORO_NM, year) AS share
FROM {DATED} WHERE BORO_NM IS NOT NULL GROUP BY 1, 2, 3"""
)
