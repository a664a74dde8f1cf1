"""The complaint table: its 24 source columns and the rule each one follows.

This is the one preset of the library. Operators take column names and rules as
arguments; this module supplies them for the complaint records.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from blotter.functions import rules

# Source column names, in source order.
COLUMNS: tuple[str, ...] = (
    "CMPLNT_NUM",
    "CMPLNT_FR_DT",
    "CMPLNT_FR_TM",
    "CMPLNT_TO_DT",
    "CMPLNT_TO_TM",
    "RPT_DT",
    "KY_CD",
    "OFNS_DESC",
    "PD_CD",
    "PD_DESC",
    "CRM_ATPT_CPTD_CD",
    "LAW_CAT_CD",
    "JURIS_DESC",
    "BORO_NM",
    "ADDR_PCT_CD",
    "LOC_OF_OCCUR_DESC",
    "PREM_TYP_DESC",
    "PARKS_NM",
    "HADEVELOPT",
    "X_COORD_CD",
    "Y_COORD_CD",
    "Latitude",
    "Longitude",
    "Lat_Lon",
)

# Closed lists, compared exactly and case-sensitively.
ATTEMPT_STATUSES = ("COMPLETED", "ATTEMPTED")
OFFENSE_LEVELS = ("FELONY", "MISDEMEANOR", "VIOLATION")
BOROUGHS = ("BROOKLYN", "MANHATTAN", "BRONX", "QUEENS", "STATEN ISLAND")
POSITIONS = ("INSIDE", "FRONT OF", "OPPOSITE OF", "REAR OF", "OUTSIDE")

# Report years the records cover; dates outside are invalid.
FIRST_YEAR = 2006
LAST_YEAR = 2016

INTEGER_COLUMNS = (
    "CMPLNT_NUM",
    "KY_CD",
    "PD_CD",
    "ADDR_PCT_CD",
    "X_COORD_CD",
    "Y_COORD_CD",
)
REAL_COLUMNS = ("Latitude", "Longitude")
COORDINATE_COLUMNS = ("Lat_Lon",)
DATE_COLUMNS = ("CMPLNT_FR_DT", "CMPLNT_TO_DT", "RPT_DT")
TIME_COLUMNS = ("CMPLNT_FR_TM", "CMPLNT_TO_TM")
ENUM_COLUMNS = ("CRM_ATPT_CPTD_CD", "LAW_CAT_CD", "BORO_NM", "LOC_OF_OCCUR_DESC")

# A row is usable only if these are valid; all other cells may be missing or invalid.
REQUIRED = ("CMPLNT_NUM", "KY_CD", "OFNS_DESC", "ADDR_PCT_CD")

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in COLUMNS])


def complaint_rules(
    first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> dict[str, rules.Rule]:
    """Rule per column, in source order."""
    out: dict[str, rules.Rule] = {}
    for c in COLUMNS:
        if c in INTEGER_COLUMNS:
            out[c] = rules.integer()
        elif c in REAL_COLUMNS:
            out[c] = rules.real()
        elif c in COORDINATE_COLUMNS:
            out[c] = rules.coordinate()
        elif c in DATE_COLUMNS:
            out[c] = rules.date(first_year, last_year)
        elif c in TIME_COLUMNS:
            out[c] = rules.time()
        elif c == "CRM_ATPT_CPTD_CD":
            out[c] = rules.one_of(*ATTEMPT_STATUSES)
        elif c == "LAW_CAT_CD":
            out[c] = rules.one_of(*OFFENSE_LEVELS)
        elif c == "BORO_NM":
            out[c] = rules.one_of(*BOROUGHS)
        elif c == "LOC_OF_OCCUR_DESC":
            out[c] = rules.one_of(*POSITIONS)
        else:
            out[c] = rules.text()
    return out


def clean_schema() -> StructType:
    """Types of the clean table: each column's rule decides its type."""
    types = {
        "bigint": LongType(),
        "double": DoubleType(),
        "date": DateType(),
        "string": StringType(),
    }
    return StructType(
        [StructField(c, types[r.type_name], True) for c, r in complaint_rules().items()]
    )


CLEAN_SCHEMA = clean_schema()


def checked_columns() -> tuple[str, ...]:
    """Columns whose rule can mark a value invalid."""
    return tuple(c for c, r in complaint_rules().items() if r.check is not None)


# Compatibility mode: the columns whose empty cells the legacy marking step
# marks missing. The four others stay empty strings.
COMPAT_MARKED_MISSING = (
    "CMPLNT_NUM",
    "KY_CD",
    "OFNS_DESC",
    "PD_CD",
    "PD_DESC",
    "ADDR_PCT_CD",
    "X_COORD_CD",
    "Y_COORD_CD",
    "Latitude",
    "Longitude",
    "Lat_Lon",
    "CMPLNT_FR_DT",
    "CMPLNT_TO_DT",
    "RPT_DT",
    "CMPLNT_FR_TM",
    "CMPLNT_TO_TM",
    "CRM_ATPT_CPTD_CD",
    "LAW_CAT_CD",
    "BORO_NM",
)
