"""Rule predicates as SQL text, for the SQL restatements kept beside each job.

The SQL restatements state each job's result in plain SQL (DuckDB dialect)
over the same input tables, so tests can compare the Spark job with an
independent formulation. The predicates here mirror
:mod:`blotter.functions.rules`, rule by rule.
"""

from __future__ import annotations

from blotter import schema


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def repaired(c: str) -> str:
    if c in schema.TIME_COLUMNS:
        return f"(CASE WHEN {c} = '24:00:00' THEN '00:00:00' ELSE {c} END)"
    return c


def parsed_date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END)"
    )


def check(c: str) -> str | None:
    """Predicate on a non-missing cell; None for free text."""
    if c in schema.INTEGER_COLUMNS:
        return f"(regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL)"
    if c in schema.REAL_COLUMNS:
        return f"(regexp_full_match({c}, '-?[0-9]+\\.[0-9]+') AND TRY_CAST({c} AS DOUBLE) IS NOT NULL)"
    if c in schema.COORDINATE_COLUMNS:
        return (
            f"regexp_full_match({c}, "
            "'\\([-+]?[0-9]{1,2}\\.[0-9]+,[ \\t\\n\\x0B\\f\\r]*[-+]?[0-9]{1,3}\\.[0-9]+\\)')"
        )
    if c in schema.DATE_COLUMNS:
        return (
            f"(year({parsed_date(c)}) BETWEEN {schema.FIRST_YEAR} AND {schema.LAST_YEAR})"
        )
    if c in schema.TIME_COLUMNS:
        return f"regexp_full_match({repaired(c)}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
    values = {
        "CRM_ATPT_CPTD_CD": schema.ATTEMPT_STATUSES,
        "LAW_CAT_CD": schema.OFFENSE_LEVELS,
        "BORO_NM": schema.BOROUGHS,
        "LOC_OF_OCCUR_DESC": schema.POSITIONS,
    }.get(c)
    if values:
        return f"({c} IN ({', '.join(repr(v) for v in values)}))"
    return None


def passes(c: str) -> str:
    p = check(c)
    return "TRUE" if p is None else f"coalesce({p}, FALSE)"


def valid(c: str) -> str:
    return f"(NOT {missing(c)} AND {passes(c)})"


def invalid(c: str) -> str:
    if check(c) is None:
        return "FALSE"
    return f"(NOT {missing(c)} AND NOT {passes(c)})"


def status(c: str) -> str:
    return (
        f"(CASE WHEN {missing(c)} THEN 'missing' WHEN {passes(c)} THEN 'valid' "
        "ELSE 'invalid' END)"
    )


def marked(c: str) -> str:
    return (
        f"(CASE WHEN {missing(c)} THEN 'null' WHEN {passes(c)} THEN {repaired(c)} "
        "ELSE 'invalid' END)"
    )


def typed(c: str) -> str:
    if c in schema.INTEGER_COLUMNS:
        value = f"TRY_CAST({c} AS BIGINT)"
    elif c in schema.REAL_COLUMNS:
        value = f"TRY_CAST({c} AS DOUBLE)"
    elif c in schema.DATE_COLUMNS:
        value = parsed_date(c)
    else:
        value = repaired(c)
    return f"(CASE WHEN {valid(c)} THEN {value} END)"


def usable() -> str:
    return " AND ".join(valid(c) for c in schema.REQUIRED)


def clean_select() -> str:
    cols = ",\n  ".join(f"{typed(c)} AS {c}" for c in schema.COLUMNS)
    return f"SELECT\n  {cols}\nFROM complaints\nWHERE {usable()}"
