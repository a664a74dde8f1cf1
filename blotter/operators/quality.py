"""Validation, repair, typing and profiling of raw text tables.

Each function takes a DataFrame of raw text columns and a mapping from column name
to :class:`~blotter.functions.rules.Rule`, and returns a new DataFrame. They are
narrow transformations (no shuffle) except the profiles, which are one aggregate
with partial aggregation in every task, so a column whose invalid values are all
alike costs nothing extra.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.rules import Rule, cell, is_missing


def _all(conds: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def missing_flags(df: DataFrame, columns: Sequence[str], suffix: str = "_missing") -> DataFrame:
    """One boolean per column: NULL or empty string."""
    return df.select(*[is_missing(F.col(c)).alias(c + suffix) for c in columns])


def with_status(
    df: DataFrame,
    rules: Mapping[str, Rule],
    columns: Sequence[str] | None = None,
    suffix: str = "_status",
) -> DataFrame:
    """Keep the raw values of ``columns`` and add a text status after each."""
    cols = list(columns) if columns is not None else list(rules)
    out: list[Column] = []
    for c in cols:
        out += [F.col(c), cell(rules[c], c, "status").alias(c + suffix)]
    return df.select(*out)


def mark(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Marker form of every ruled column: the repaired text, 'null' or 'invalid'."""
    return df.select(*[cell(rules[c], c, "marked").alias(c) for c in rules])


def is_usable(rules: Mapping[str, Rule], required: Sequence[str]) -> Column:
    """True when every required cell is valid."""
    return _all(cell(rules[c], c, "is_valid") for c in required)


def typed(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Typed value of each valid cell; missing and invalid cells become NULL."""
    return df.select(*[cell(rules[c], c, "typed").alias(c) for c in rules])


def clean(
    df: DataFrame, rules: Mapping[str, Rule], required: Sequence[str]
) -> DataFrame:
    """Drop rows whose required cells are not valid, then type every column.

    Repeated rows all stay: removing copies is a separate, explicit step.
    """
    return typed(df.filter(is_usable(rules, required)), rules)


def rejected(
    df: DataFrame,
    rules: Mapping[str, Rule],
    required: Sequence[str],
    reasons: str = "reasons",
) -> DataFrame:
    """The rows :func:`clean` drops, unchanged, with the failing required columns.

    ``reasons`` lists the required columns that are missing or invalid, sorted.
    """
    failing = F.array_compact(
        F.array(
            *[
                F.when(~cell(rules[c], c, "is_valid"), F.lit(c))
                for c in sorted(required)
            ]
        )
    )
    return df.filter(~is_usable(rules, required)).select(
        *[F.col(c) for c in df.columns], failing.alias(reasons)
    )


def _profile_aggs(rules: Mapping[str, Rule]) -> list[Column]:
    aggs: list[Column] = []
    for i, (c, r) in enumerate(rules.items()):
        aggs.append(F.count_if(is_missing(F.col(c))).alias(f"_m{i}"))
        aggs.append(F.count_if(cell(r, c, "is_invalid")).alias(f"_i{i}"))
    return aggs


def _profile_long(wide: DataFrame, rules: Mapping[str, Rule], keys: Sequence[str]) -> DataFrame:
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_m{i}").cast("bigint").alias("n_missing"),
                F.col(f"_i{i}").cast("bigint").alias("n_invalid"),
            )
            for i, c in enumerate(rules)
        ]
    )
    return wide.select(*keys, F.inline(cells))


def profile(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Missing and invalid cell counts per column, in one pass over the table.

    Returns ``column_name, n_missing, n_invalid``, one row per ruled column;
    all zeros for an empty table.
    """
    return _profile_long(df.agg(*_profile_aggs(rules)), rules, [])


def profile_by(
    df: DataFrame, rules: Mapping[str, Rule], key: Column, key_name: str
) -> DataFrame:
    """:func:`profile` per group, with the group's row count as ``n_rows``."""
    wide = df.groupBy(key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("n_rows"), *_profile_aggs(rules)
    )
    return _profile_long(wide, rules, [key_name, "n_rows"]).select(
        key_name, "column_name", "n_rows", "n_missing", "n_invalid"
    )


def invalid_values(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Distinct invalid raw texts per column with their frequency.

    Only invalid cells leave the scan (a filtered array, exploded), and the
    count is partially aggregated per task before the shuffle.
    """
    cells = F.array(
        *[
            F.when(
                cell(r, c, "is_invalid"),
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
            )
            for c, r in rules.items()
            if r.has_check
        ]
    )
    bad = df.select(F.inline(F.filter(cells, lambda s: s.isNotNull())))
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def mark_compat(
    df: DataFrame,
    rules: Mapping[str, Rule],
    *,
    marked_missing: Sequence[str],
    date_order: Sequence[str],
    position: str,
    borough: str,
) -> DataFrame:
    """Marker form that reproduces the legacy marking step's quirks.

    Compared with :func:`mark`:

    * a cell equal to any column name is left unchanged and unchecked;
    * missing is marked only in ``marked_missing``; elsewhere an empty or NULL
      cell stays the empty string;
    * dates are checked in ``date_order`` and checking stops at the first
      invalid one, leaving later dates unchanged;
    * a missing ``position`` stays empty and marks ``borough`` 'null',
      whatever it held.
    """
    columns = _compat_columns(
        tuple(rules.items()),
        tuple(df.columns),
        tuple(marked_missing),
        tuple(date_order),
        position,
        borough,
    )
    return df.select(*columns)


@lru_cache(maxsize=64)
def _compat_columns(
    rule_items: tuple,
    names: tuple,
    marked_missing: tuple,
    date_order: tuple,
    position: str,
    borough: str,
) -> tuple:
    # Built once per rule set and layout, like the cells of the other forms.
    rules = dict(rule_items)

    def is_name(c: str) -> Column:
        return F.coalesce(F.col(c).isin(*names), F.lit(False))

    def base(c: str) -> Column:
        raw = F.col(c)
        r = rules[c]
        empty = F.lit("null") if c in marked_missing else F.lit("")
        return (
            F.when(is_missing(raw), empty)
            .when(is_name(c), raw)
            .when(r.passes(raw), r.repair(raw))
            .otherwise(F.lit("invalid"))
        )

    out: dict[str, Column] = {c: base(c) for c in rules}

    # Dates: an invalid one ends the check for the dates after it.
    stopped = F.lit(False)
    for c in date_order:
        raw = F.col(c)
        marked_invalid = ~is_missing(raw) & ~is_name(c) & ~rules[c].passes(raw)
        out[c] = F.when(stopped & ~is_missing(raw), raw).otherwise(out[c])
        stopped = stopped | marked_invalid

    pos_missing = is_missing(F.col(position))
    out[position] = F.when(pos_missing, F.lit("")).otherwise(out[position])
    out[borough] = F.when(pos_missing, F.lit("null")).otherwise(out[borough])
    return tuple(out[c].alias(c) for c in rules)
