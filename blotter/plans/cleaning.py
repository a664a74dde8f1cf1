"""Cleaning jobs over the raw complaint table.

The raw table holds 24 text columns exactly as delivered. These jobs check
every cell against its column's rule, repair what can be repaired, report data
quality, and produce the typed clean table every report starts from. Checks are
built-in Column expressions in one projection, so a job is a single scan
pipelined through whole-stage codegen; the profiles add one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schema
from blotter.functions.rules import cell
from blotter.operators import quality, records, sketches
from blotter.plans import sqltext as q
from blotter.session import materialize, run_dir
from blotter.sources import files, tables

RULES = schema.complaint_rules()


def clean_frame(spark: SparkSession, root: str) -> DataFrame:
    """The typed clean complaint table, as a lazy plan over the raw table.

    Reports select from it; Catalyst prunes the scan to the columns they use
    plus the four required ones.
    """
    return quality.clean(tables.complaints(spark, root), RULES, schema.REQUIRED)


# ---------------------------------------------------------------- flags and statuses


def mark_missing(spark: SparkSession, root: str) -> DataFrame:
    """A ``<column>_missing`` flag per source column: NULL or the empty string."""
    return quality.missing_flags(tables.complaints(spark, root), schema.COLUMNS)


MARK_MISSING_SQL = "SELECT\n  " + ",\n  ".join(
    f"{q.missing(c)} AS {c}_missing" for c in schema.COLUMNS
) + "\nFROM complaints"


def _status_table(spark: SparkSession, root: str, columns) -> DataFrame:
    return quality.with_status(tables.complaints(spark, root), RULES, columns)


def _status_sql(columns) -> str:
    cols = ",\n  ".join(f"{c}, {q.status(c)} AS {c}_status" for c in columns)
    return f"SELECT\n  {cols}\nFROM complaints"


def validate_integers(spark: SparkSession, root: str) -> DataFrame:
    """Status of the six integer columns: optional minus, digits, fits 64 bits."""
    return _status_table(spark, root, schema.INTEGER_COLUMNS)


VALIDATE_INTEGERS_SQL = _status_sql(schema.INTEGER_COLUMNS)


def validate_reals(spark: SparkSession, root: str) -> DataFrame:
    """Status of latitude and longitude: optional minus, digits, point, digits."""
    return _status_table(spark, root, schema.REAL_COLUMNS)


VALIDATE_REALS_SQL = _status_sql(schema.REAL_COLUMNS)


def validate_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Status of the '(lat, lon)' text pair."""
    return _status_table(spark, root, schema.COORDINATE_COLUMNS)


VALIDATE_COORDINATES_SQL = _status_sql(schema.COORDINATE_COLUMNS)


def validate_enums(spark: SparkSession, root: str) -> DataFrame:
    """Status of the four closed-list columns, each judged on its own."""
    return _status_table(spark, root, schema.ENUM_COLUMNS)


VALIDATE_ENUMS_SQL = _status_sql(schema.ENUM_COLUMNS)


def validate_dates(spark: SparkSession, root: str) -> DataFrame:
    """Status and parsed value of the three dates, each checked on its own."""
    raw = tables.complaints(spark, root)
    out = []
    for c in schema.DATE_COLUMNS:
        r = RULES[c]
        out += [F.col(c), cell(r, c, "status").alias(f"{c}_status"), cell(r, c, "typed").alias(f"{c}_date")]
    return raw.select(*out)


VALIDATE_DATES_SQL = "SELECT\n  " + ",\n  ".join(
    f"{c}, {q.status(c)} AS {c}_status, {q.typed(c)} AS {c}_date" for c in schema.DATE_COLUMNS
) + "\nFROM complaints"


def validate_times(spark: SparkSession, root: str) -> DataFrame:
    """The midnight repair and status of the two time columns."""
    raw = tables.complaints(spark, root)
    out = []
    for c in schema.TIME_COLUMNS:
        r = RULES[c]
        out += [F.col(c), cell(r, c, "repaired").alias(f"{c}_repaired"), cell(r, c, "status").alias(f"{c}_status")]
    return raw.select(*out)


VALIDATE_TIMES_SQL = "SELECT\n  " + ",\n  ".join(
    f"{c}, CASE WHEN NOT {q.missing(c)} THEN {q.repaired(c)} END AS {c}_repaired, "
    f"{q.status(c)} AS {c}_status"
    for c in schema.TIME_COLUMNS
) + "\nFROM complaints"


# ---------------------------------------------------------------- marked and clean tables


def marked_frame(spark: SparkSession, root: str) -> DataFrame:
    """The marker-form table as a lazy plan (nothing written)."""
    return quality.mark(tables.complaints(spark, root), RULES)


def mark_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Every cell as its (repaired) value, 'null' when missing or 'invalid'.

    Writes the marked table to the shared folder and returns it read back.
    """
    path = run_dir(spark, "marked")
    files.write_parquet(marked_frame(spark, root), path)
    return files.read_parquet(spark, path, schema.RAW_SCHEMA)


MARK_COMPLAINTS_SQL = "SELECT\n  " + ",\n  ".join(
    f"{q.marked(c)} AS {c}" for c in schema.COLUMNS
) + "\nFROM complaints"


def marked_compat_frame(spark: SparkSession, root: str) -> DataFrame:
    """The compatibility-mode marker table as a lazy plan."""
    return quality.mark_compat(
        tables.complaints(spark, root),
        RULES,
        marked_missing=schema.COMPAT_MARKED_MISSING,
        date_order=schema.DATE_COLUMNS,
        position="LOC_OF_OCCUR_DESC",
        borough="BORO_NM",
    )


def mark_complaints_compat(spark: SparkSession, root: str) -> DataFrame:
    """Marker form with the legacy marking step's quirks, for comparing
    against counts published from it: column-name cells pass unchecked, four
    free-text columns are never marked missing, date checking stops at the
    first invalid date, and a missing position marks the borough missing."""
    return marked_compat_frame(spark, root)


def _compat_sql() -> str:
    names = ", ".join(repr(c) for c in schema.COLUMNS)

    def is_name(c: str) -> str:
        return f"coalesce({c} IN ({names}), FALSE)"

    def base(c: str) -> str:
        empty = "'null'" if c in schema.COMPAT_MARKED_MISSING else "''"
        return (
            f"CASE WHEN {q.missing(c)} THEN {empty} WHEN {is_name(c)} THEN {c} "
            f"WHEN {q.passes(c)} THEN {q.repaired(c)} ELSE 'invalid' END"
        )

    def flagged(c: str) -> str:
        return f"(NOT {q.missing(c)} AND NOT {is_name(c)} AND NOT {q.passes(c)})"

    fr, to, rp = schema.DATE_COLUMNS
    exprs = {c: base(c) for c in schema.COLUMNS}
    exprs[to] = f"CASE WHEN {flagged(fr)} AND NOT {q.missing(to)} THEN {to} ELSE {base(to)} END"
    exprs[rp] = (
        f"CASE WHEN ({flagged(fr)} OR {flagged(to)}) AND NOT {q.missing(rp)} THEN {rp} "
        f"ELSE {base(rp)} END"
    )
    pos = q.missing("LOC_OF_OCCUR_DESC")
    exprs["LOC_OF_OCCUR_DESC"] = f"CASE WHEN {pos} THEN '' ELSE {base('LOC_OF_OCCUR_DESC')} END"
    exprs["BORO_NM"] = f"CASE WHEN {pos} THEN 'null' ELSE {base('BORO_NM')} END"
    return "SELECT\n  " + ",\n  ".join(f"{exprs[c]} AS {c}" for c in schema.COLUMNS) + "\nFROM complaints"


MARK_COMPLAINTS_COMPAT_SQL = _compat_sql()


def clean_complaints(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job: write the marked table, then the typed clean table.

    A row is kept when its complaint number, offense code and precinct are
    valid integers and its offense class is present; every other cell may be
    missing or invalid and becomes NULL. Repeated rows are all kept. Both
    tables go to one run folder under the shared folder; the clean table is
    returned read back from storage.
    """
    out = run_dir(spark, "cleaning")
    files.write_parquet(marked_frame(spark, root), f"{out}/marked")
    files.write_parquet(clean_frame(spark, root), f"{out}/clean")
    return files.read_parquet(spark, f"{out}/clean")


CLEAN_COMPLAINTS_SQL = q.clean_select()


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows cleaning drops, unchanged, with the failing required columns.

    Written to their own table, so rejected records can be inspected and
    repaired; kept plus rejected rows equal the input.
    """
    raw = tables.complaints(spark, root)
    path = run_dir(spark, "rejected")
    files.write_parquet(quality.rejected(raw, RULES, schema.REQUIRED), path)
    return files.read_parquet(spark, path)


QUARANTINE_REJECTED_ROWS_SQL = (
    "SELECT *, list_filter(["
    + ", ".join(
        f"CASE WHEN NOT {q.valid(c)} THEN '{c}' END" for c in sorted(schema.REQUIRED)
    )
    + f"], lambda x: x IS NOT NULL) AS reasons\nFROM complaints\nWHERE NOT ({q.usable()})"
)


# ---------------------------------------------------------------- profiles


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Missing and invalid cell counts for all 24 columns, in one pass.

    The 24-row result is written as a single CSV file and returned read back.
    """
    prof = quality.profile(tables.complaints(spark, root), RULES)
    path = run_dir(spark, "profile")
    files.write_single_csv(prof, path)
    return files.read_csv(spark, path, prof.schema)


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({q.missing(c)}) AS BIGINT) AS n_missing, "
    f"CAST(count_if({q.invalid(c)}) AS BIGINT) AS n_invalid FROM complaints"
    for c in schema.COLUMNS
)


def report_year(c: str = "RPT_DT"):
    """Year of a valid report date, else NULL."""
    return F.year(cell(RULES[c], c, "typed")).cast("int")


def profile_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The column profile per report year (NULL year: no valid report date)."""
    return quality.profile_by(tables.complaints(spark, root), RULES, report_year(), "year")


PROFILE_BY_YEAR_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(year({q.typed('RPT_DT')}) AS INTEGER) AS year, '{c}' AS column_name, "
    f"CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count_if({q.missing(c)}) AS BIGINT) AS n_missing, "
    f"CAST(count_if({q.invalid(c)}) AS BIGINT) AS n_invalid FROM complaints GROUP BY 1"
    for c in schema.COLUMNS
)


def invalid_value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct invalid raw text per column with its count, to guide repairs."""
    return quality.invalid_values(tables.complaints(spark, root), RULES)


INVALID_VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS n "
    f"FROM complaints WHERE {q.invalid(c)} GROUP BY {c}"
    for c in schema.COLUMNS
    if q.check(c) is not None
)


def approx_distinct_per_column(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-NULL texts per column (within a few percent), one pass."""
    return sketches.approx_distinct_columns(tables.complaints(spark, root), schema.COLUMNS)


# ---------------------------------------------------------------- repair from related cells

#: Columns that can be filled, each with the integer column that tells their value.
REPAIRS = {"BORO_NM": "ADDR_PCT_CD", "LAW_CAT_CD": "KY_CD", "OFNS_DESC": "KY_CD"}


def repair_complaints(spark: SparkSession, root: str) -> DataFrame:
    """The clean table after filling missing or invalid boroughs, classes and levels.

    A borough is filled from the precinct, an offense class or level from the
    offense code: with the most frequent valid value among all raw rows of the same
    precinct or code, the first in binary order on a tie. ``repaired`` lists the
    columns filled in a row. Returns the stored table.
    """
    raw = tables.complaints(spark, root)
    known = F.array(
        *[
            F.struct(
                F.lit(target).alias("target"),
                cell(RULES[source], source, "typed").alias("source"),
                F.when(cell(RULES[target], target, "is_valid"), F.col(target)).alias("value"),
            )
            for target, source in REPAIRS.items()
        ]
    )
    counts = raw.select(F.inline(known)).dropna().groupBy("target", "source", "value").agg(F.count("*").alias("n"))
    usual = materialize(
        counts.groupBy("target", "source").agg(F.min(F.struct(-F.col("n"), "value")).getField("value").alias("value")),
        "usual-values",
    )
    filled = raw
    for target, source in REPAIRS.items():
        values = usual.where(F.col("target") == target).select(
            F.col("source").alias(f"_{target}_source"), F.col("value").alias(f"_{target}")
        )
        # only cells that need a value look for one
        lacking = F.when(~cell(RULES[target], target, "is_valid"), cell(RULES[source], source, "typed"))
        filled = filled.join(values, lacking == F.col(f"_{target}_source"), "left")
    names = F.array_compact(F.array(*[F.when(F.col(f"_{t}").isNotNull(), F.lit(t)) for t in sorted(REPAIRS)]))
    filled = filled.select(
        *[F.coalesce(f"_{c}", c).alias(c) if c in REPAIRS else F.col(c) for c in schema.COLUMNS], names.alias("repaired")
    )
    usable = filled.filter(quality.is_usable(RULES, schema.REQUIRED))
    return materialize(usable.select(*[cell(r, c, "typed").alias(c) for c, r in RULES.items()], "repaired"), "repaired-complaints")


# ---------------------------------------------------------------- copies and repeated numbers


def dedupe_complaints(spark: SparkSession, root: str) -> DataFrame:
    """The raw table without exact copies (all 24 texts equal, NULL equal to NULL)."""
    return records.drop_exact_copies(tables.complaints(spark, root))


DEDUPE_COMPLAINTS_SQL = "SELECT DISTINCT * FROM complaints"


def duplicate_complaint_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Complaint numbers on two or more raw rows, and how many distinct versions.

    Only rows whose number is a valid integer count; '007' and '7' are the
    same number.
    """
    raw = tables.complaints(spark, root)
    rule = RULES["CMPLNT_NUM"]
    valid = raw.filter(cell(rule, "CMPLNT_NUM", "is_valid"))
    return records.repeated_keys(valid, cell(rule, "CMPLNT_NUM", "typed"), "cmplnt_num")


DUPLICATE_COMPLAINT_NUMBERS_SQL = f"""
WITH v AS (
  SELECT TRY_CAST(CMPLNT_NUM AS BIGINT) AS cmplnt_num, *
  FROM complaints WHERE {q.valid('CMPLNT_NUM')}
),
numbered AS (SELECT cmplnt_num, count(*) AS n_rows FROM v GROUP BY cmplnt_num),
versions AS (
  SELECT cmplnt_num, count(*) AS n_versions
  FROM (SELECT DISTINCT * FROM v) GROUP BY cmplnt_num
)
SELECT cmplnt_num, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_versions AS BIGINT) AS n_versions
FROM numbered JOIN versions USING (cmplnt_num)
WHERE n_rows >= 2
"""
