"""Cell rules on small hand-built rows, including the awkward ones."""

import pytest
from pyspark.sql import functions as F

from blotter import schema
from blotter.functions import rules
from blotter.operators import quality


def statuses(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(rule.status(F.col("c"))).collect()]


@pytest.mark.parametrize(
    "rule,valid,invalid",
    [
        (rules.integer(), ["0", "-7", "007", "9223372036854775807"],
         ["+5", "1.5", "1,000", " 12", "N/A", "KY_CD", "null", "99999999999999999999", "12\n"]),
        (rules.real(), ["40.7", "-73.95", "999.0"], ["40", ".5", "5.", "+1.0", "1e3", "-7.395e1"]),
        (rules.coordinate(), ["(40.7, -73.9)", "(+4.0,173.9)", "(99.9, 999.9)", "(40.1,\t-73.2)"],
         ["40.7, -73.9", "(140.7, -73.9)", "(40, -73)", "(40.7 , -73.9)"]),
        (rules.date(2006, 2016), ["01/01/2006", "12/31/2016", "02/29/2016"],
         ["12/31/2005", "01/01/2017", "01/15/1015", "1/2/2010", "02/30/2010", "2010-01-02", "02/29/2015"]),
        (rules.time(), ["00:00:00", "23:59:59", "24:00:00"], ["9:05:00", "25:00:00", "24:00:01", "12:00"]),
        (rules.one_of(*schema.BOROUGHS), ["STATEN ISLAND", "BRONX"], ["Bronx", "QUEENS ", " "]),
        (rules.one_of(*schema.POSITIONS), ["FRONT OF"], [" ", "BEHIND"]),
        (rules.text(), [" ", "null", "anything, \"quoted\""], []),
    ],
)
def test_rule_statuses(spark, rule, valid, invalid):
    got = statuses(spark, rule, valid + invalid + ["", None])
    assert got == ["valid"] * len(valid) + ["invalid"] * len(invalid) + ["missing", "missing"]


def test_midnight_repair_and_typing(spark):
    df = spark.createDataFrame([("24:00:00",), ("23:00:00",), ("",)], "c string")
    t = rules.time()
    out = df.select(t.repaired(F.col("c")), t.typed(F.col("c")), t.marked(F.col("c"))).collect()
    assert [tuple(r) for r in out] == [
        ("00:00:00", "00:00:00", "00:00:00"),
        ("23:00:00", "23:00:00", "23:00:00"),
        (None, None, "null"),
    ]


def test_grouped_integer(spark):
    df = spark.createDataFrame([("3,204,518",), ("518",), ("3204518",), ("3,20,518",), (None,)], "c string")
    got = [r[0] for r in df.select(rules.grouped_integer(F.col("c"))).collect()]
    assert got == [3204518, 518, None, None, None]


def _row(**cells):
    # Made-up complaint row: valid defaults, overridden per test.
    base = {
        "CMPLNT_NUM": "101", "CMPLNT_FR_DT": "01/02/2010", "CMPLNT_FR_TM": "10:00:00",
        "CMPLNT_TO_DT": "01/03/2010", "CMPLNT_TO_TM": "11:00:00", "RPT_DT": "01/04/2010",
        "KY_CD": "305", "OFNS_DESC": "THEFT", "PD_CD": "200", "PD_DESC": "DESC",
        "CRM_ATPT_CPTD_CD": "COMPLETED", "LAW_CAT_CD": "FELONY", "JURIS_DESC": "POLICE, \"CITY\"",
        "BORO_NM": "BRONX", "ADDR_PCT_CD": "44", "LOC_OF_OCCUR_DESC": "INSIDE",
        "PREM_TYP_DESC": "STREET", "PARKS_NM": "", "HADEVELOPT": None,
        "X_COORD_CD": "1000", "Y_COORD_CD": "2000", "Latitude": "40.1", "Longitude": "-73.9",
        "Lat_Lon": "(40.1, -73.9)",
    }
    base.update(cells)
    return tuple(base[c] for c in schema.COLUMNS)


def _raw(spark, rows):
    return spark.createDataFrame(rows, schema.RAW_SCHEMA)


RULES = schema.complaint_rules()


def _compat(df):
    return quality.mark_compat(
        df, RULES, marked_missing=schema.COMPAT_MARKED_MISSING,
        date_order=schema.DATE_COLUMNS, position="LOC_OF_OCCUR_DESC", borough="BORO_NM",
    )


def test_missing_position_default_and_compat(spark):
    df = _raw(spark, [_row(LOC_OF_OCCUR_DESC="")])
    d = quality.mark(df, RULES).first()
    assert d["BORO_NM"] == "BRONX" and d["LOC_OF_OCCUR_DESC"] == "null"
    c = _compat(df).first()
    assert c["BORO_NM"] == "null" and c["LOC_OF_OCCUR_DESC"] == ""


def test_date_check_stops_in_compat(spark):
    df = _raw(spark, [_row(CMPLNT_FR_DT="01/01/2090", CMPLNT_TO_DT="01/01/2091")])
    d = quality.mark(df, RULES).first()
    assert (d["CMPLNT_FR_DT"], d["CMPLNT_TO_DT"]) == ("invalid", "invalid")
    c = _compat(df).first()
    assert (c["CMPLNT_FR_DT"], c["CMPLNT_TO_DT"], c["RPT_DT"]) == ("invalid", "01/01/2091", "01/04/2010")


def test_compat_header_cells_and_unmarked_columns(spark):
    header = tuple(schema.COLUMNS)
    df = _raw(spark, [header, _row(PARKS_NM="", JURIS_DESC=None, KY_CD="null")])
    rows = _compat(df).collect()
    assert tuple(rows[0]) == header
    assert rows[1]["PARKS_NM"] == "" and rows[1]["JURIS_DESC"] == ""
    assert rows[1]["KY_CD"] == "invalid"
    default = quality.mark(df, RULES).collect()
    assert default[0]["KY_CD"] == "invalid" and default[1]["PARKS_NM"] == "null"


def test_clean_keeps_rows_with_optional_cells_missing(spark):
    rows = [
        _row(BORO_NM="", CMPLNT_FR_DT="", RPT_DT=""),
        _row(CMPLNT_NUM="9" * 20),
        _row(KY_CD="KY_CD"),
        _row(OFNS_DESC=None),
        _row(ADDR_PCT_CD="+5"),
        _row(),
        _row(),
    ]
    df = _raw(spark, rows)
    clean = quality.clean(df, RULES, schema.REQUIRED).collect()
    rejected = quality.rejected(df, RULES, schema.REQUIRED).collect()
    assert len(clean) == 3 and len(rejected) == 4
    assert clean[0]["BORO_NM"] is None and clean[0]["RPT_DT"] is None
    assert sorted(r["reasons"][0] for r in rejected) == ["ADDR_PCT_CD", "CMPLNT_NUM", "KY_CD", "OFNS_DESC"]


def test_profile_of_empty_table_is_zeros(spark):
    df = _raw(spark, [])
    rows = quality.profile(df, RULES).collect()
    assert len(rows) == 24 and all(r["n_missing"] == 0 and r["n_invalid"] == 0 for r in rows)
