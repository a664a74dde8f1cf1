"""The whole batch run: clean once, then every report from the stored clean table.

Order of work:

1. cleaning: the marked table, the column profile (one CSV file), the rejected
   rows, and the clean table partitioned by report year;
2. a table of counts by report date, borough, precinct, offense class and level;
3. every report and relation, each written to its own folder as header CSV.

Most reports only add up the table of counts, which is far smaller than the clean
table; the others scan that.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blotter import schema
from blotter.operators import quality, summaries
from blotter.plans import cleaning, findings, hotspots, labels, patrol, relations, reports, storage
from blotter.session import compiled_methods, intermediates, run_dir
from blotter.sources import files, side_files, tables

# The columns that most reports count by; the table of counts has one row per combination.
COUNTED = ("RPT_DT", "BORO_NM", "ADDR_PCT_CD", "OFNS_DESC", "LAW_CAT_CD")

# Reports computed from the table of counts.
COUNT_REPORTS = {
    "complaints_by_year": reports.complaints_by_year,
    "complaints_by_borough": reports.complaints_by_borough,
    "complaints_by_offense": reports.complaints_by_offense,
    "complaints_by_level": reports.complaints_by_level,
    "precinct_year_counts": reports.precinct_year_counts,
    "complaints_by_weekday": reports.complaints_by_weekday,
    "calendar_keys": reports.calendar_keys,
    "daily_counts_2016": reports.daily_counts_2016,
    "monthly_average": reports.monthly_average,
    "month_by_year": reports.month_by_year,
    "month_by_year_complete": reports.month_by_year_complete,
    "year_by_borough": reports.year_by_borough,
    "year_by_borough_2009_2016": reports.year_by_borough_2009_2016,
    "top_five_offenses": reports.top_five_offenses,
    "top_five_offenses_per_borough": reports.top_offenses_per_borough,
    "top_five_offenses_per_year": reports.top_five_offenses_per_year,
    "top_precincts_per_borough": reports.top_precincts_per_borough,
    "borough_level_rollup": reports.borough_level_rollup,
    "rolling_7day_counts": reports.rolling_7day_counts,
    "year_over_year_by_borough": reports.year_over_year_by_borough,
    "precinct_borough_conflicts": reports.precinct_borough_conflicts,
    "borough_month_counts": reports.borough_month_counts,
    "precinct_share_of_borough": reports.precinct_share_of_borough,
    "align_income": relations.align_income,
    "pearson_income": relations.pearson_income,
    "regress_counts_on_income": relations.regress_counts_on_income,
    "complaints_per_capita": relations.complaints_per_capita,
    "align_wind": relations.align_wind,
    "pearson_wind": relations.pearson_wind,
    "align_unemployment_monthly": relations.align_unemployment_monthly,
    "pearson_unemployment": relations.pearson_unemployment,
    "precinct_period_report": patrol.precinct_period_report,
    "unusual_days_by_borough": patrol.unusual_days_by_borough,
    "forecast_monthly_complaints": patrol.forecast_monthly_complaints,
    "level_shifts_by_borough": findings.level_shifts_by_borough,
    "wind_effect_adjusted": findings.wind_effect_adjusted,
}

# Reports that need other columns of the clean table.
CLEAN_REPORTS = {
    "complaints_by_precinct": reports.complaints_by_precinct,
    "complaints_by_hour": reports.complaints_by_hour,
    "complaints_by_premises": reports.complaints_by_premises,
    "attempted_share_by_offense": reports.attempted_share_by_offense,
    "offense_code_conflicts": reports.offense_code_conflicts,
    "start_after_end": reports.start_after_end,
    "report_delay_by_offense": reports.report_delay_by_offense,
    "report_delay_quantiles": reports.report_delay_quantiles,
    "approx_distinct_numbers_by_precinct": reports.approx_distinct_numbers_by_precinct,
    "approx_top_offenses": reports.approx_top_offenses,
    "near_repeats_by_offense": patrol.near_repeats_by_offense,
    "hotspot_clusters": hotspots.hotspot_clusters,
    "misplaced_complaints": findings.misplaced_complaints,
    "incident_hours_by_precinct": findings.incident_hours_by_precinct,
    "unify_offense_labels": labels.unify_offense_labels,
}

# Reports on the outside series alone.
SERIES_REPORTS = {
    "typed_unemployment": relations.typed_unemployment,
    "unemployment_yearly_mean": relations.unemployment_yearly_mean,
    "income_by_borough_year": relations.income_by_borough_year,
    "daily_wind_2016": relations.daily_wind_2016,
}

# The reports that a run from downloaded files publishes, besides the column profile.
PUBLISHED = (
    "complaints_by_year",
    "complaints_by_borough",
    "complaints_by_offense",
    "complaints_by_level",
    "daily_counts_2016",
    "monthly_average",
    "month_by_year",
    "year_by_borough",
    "year_by_borough_2009_2016",
    "top_five_offenses",
    "top_five_offenses_per_borough",
    "income_by_borough_year",
    "unemployment_yearly_mean",
    "daily_wind_2016",
    "align_income",
    "pearson_income",
    "align_wind",
    "pearson_wind",
)
# Numbers that say what a report's row is about.
LABELS = ("year", "month", "rank")

SUMMARY_SCHEMA = StructType(
    [
        StructField("step", LongType(), False),
        StructField("output", StringType(), False),
        StructField("path", StringType(), False),
        StructField("rows", LongType(), False),
    ]
)


def table_of_counts(clean: DataFrame) -> DataFrame:
    """Clean rows per combination of the COUNTED columns; reports take it as their clean table."""
    return summaries.count_by(clean, {c: c for c in COUNTED}, summaries.ROWS)


def _csv_safe(df: DataFrame) -> DataFrame:
    """Arrays become JSON text, since CSV holds only flat values."""
    return df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_reports(
    spark: SparkSession, root: str, clean: DataFrame, counts: DataFrame, paths: dict[str, str], parallel: int = 4
) -> dict[str, StructType]:
    """Write the named reports as header CSV, each to its path, and return their columns."""

    def write(name: str) -> StructType:
        with intermediates(spark):
            if name in COUNT_REPORTS:
                df = COUNT_REPORTS[name](spark, root, clean=counts)
            elif name in CLEAN_REPORTS:
                df = CLEAN_REPORTS[name](spark, root, clean=clean)
            else:
                df = SERIES_REPORTS[name](spark, root)
            files.write_csv(_csv_safe(df), paths[name])
            return df.schema

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(zip(paths, pool.map(write, paths)))


def reports_from_csv(spark: SparkSession, delivered: str, out: str, *, parallel: int = 4) -> DataFrame:
    """From the downloaded CSV files to the published report files, with nothing prepared before.

    ``delivered`` holds ``complaints.csv``, ``borough_income.csv``,
    ``unemployment.csv`` and ``weather.csv`` (files or folders). ``out`` receives
    the tables, the marked complaints, broken records and one CSV folder per
    report. Returns :func:`published_values` of the reports.
    """
    root = f"{out}/tables"
    clean = storage.clean_csv_delivery(spark, f"{delivered}/complaints.csv", root, f"{out}/broken")
    for name in ("borough_income", "unemployment", "weather"):
        files.write_parquet(side_files.read_side_table(spark, name, f"{delivered}/{name}.csv"), tables.table_path(root, name))
    files.write_parquet(cleaning.marked_frame(spark, root), f"{out}/marked")
    files.write_parquet(table_of_counts(clean), f"{out}/counts")
    paths = {name: f"{out}/reports/{name}" for name in PUBLISHED}
    profile = quality.profile(tables.complaints(spark, root), cleaning.RULES)
    files.write_csv(profile, f"{out}/reports/profile_columns")
    columns = write_reports(spark, root, clean, spark.read.parquet(f"{out}/counts"), paths, parallel)
    paths["profile_columns"], columns["profile_columns"] = f"{out}/reports/profile_columns", profile.schema
    return published_values(spark, paths, columns)


def published_values(spark: SparkSession, paths: dict[str, str], columns: dict[str, StructType]) -> DataFrame:
    """The numbers of written reports in one long table: report, item, measure, value.

    ``item`` joins what a row is about (its texts, dates, calendar numbers and
    rank) by '|'; every other column is a measure.
    """

    def long(name: str) -> DataFrame:
        is_label = lambda f: f.dataType.typeName() in ("string", "date") or f.name in LABELS
        labels = [F.coalesce(F.col(f.name).cast("string"), F.lit("")) for f in columns[name] if is_label(f)]
        measures = [
            F.struct(F.lit(f.name).alias("measure"), F.col(f.name).cast("double").alias("value"))
            for f in columns[name]
            if not is_label(f)
        ]
        table = files.read_csv(spark, paths[name], columns[name], multi_line=True)
        rows = table.select(F.concat_ws("|", *labels).alias("item"), F.explode(F.array(*measures)).alias("of"))
        return rows.select(F.lit(name).alias("report"), "item", "of.measure", "of.value")

    return reduce(DataFrame.unionAll, map(long, paths))


def run_analysis_reports(
    spark: SparkSession, root: str, out: str | None = None, *, parallel: int = 4
) -> DataFrame:
    """Run cleaning and every report over the tables under ``root``.

    Cleaning runs first; the reports then read the stored clean table and are
    submitted from ``parallel`` threads, so their many small jobs share the
    cluster instead of queueing one by one. Returns one row per written output:
    its step number, name, folder and row count (read back from storage).
    """
    out = out or run_dir(spark, "analysis")
    raw = tables.complaints(spark, root)

    cleaning_steps = [
        ("marked", f"{out}/marked"),
        ("profile_columns", f"{out}/profile_columns"),
        ("rejected", f"{out}/rejected"),
        ("clean", f"{out}/clean"),
        ("counts", f"{out}/counts"),
    ]
    with compiled_methods(spark):
        files.write_parquet(quality.mark(raw, cleaning.RULES), f"{out}/marked")
        files.write_single_csv(quality.profile(raw, cleaning.RULES), f"{out}/profile_columns")
        files.write_parquet(quality.rejected(raw, cleaning.RULES, schema.REQUIRED), f"{out}/rejected")
        storage.store_clean_by_year(cleaning.clean_frame(spark, root), f"{out}/clean")
    clean = storage.read_clean_by_year(spark, f"{out}/clean")
    files.write_parquet(table_of_counts(clean), f"{out}/counts")

    names = [*COUNT_REPORTS, *CLEAN_REPORTS, *SERIES_REPORTS]
    report_steps = [(name, f"{out}/reports/{name}") for name in names]
    write_reports(spark, root, clean, spark.read.parquet(f"{out}/counts"), dict(report_steps), parallel)

    def count_rows(step: tuple[str, str]) -> int:
        name, path = step
        if name in ("marked", "rejected", "clean", "counts"):
            return spark.read.parquet(path).count()
        return files.count_csv_records(spark, path)

    written = cleaning_steps + report_steps
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(count_rows, written))
    rows = [(i, name, path, n) for i, ((name, path), n) in enumerate(zip(written, counts), start=1)]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
