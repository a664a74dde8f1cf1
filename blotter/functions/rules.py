"""Cell rules for raw text columns, as Spark Column expressions.

Every rule answers two questions about a non-missing text cell: is it valid, and
what typed value does a valid cell carry. Some rules also repair a cell before it
is checked (a time of ``24:00:00`` becomes ``00:00:00``). All of it compiles to
built-in expressions, so validation runs inside whole-stage codegen with no
Python in the executors.

A cell is *missing* when it is NULL or the empty string. Nothing is trimmed or
case-folded: a single space is a value, and it is judged by the column's rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
MISSING = "missing"
INVALID = "invalid"

# Patterns are anchored with ``^`` and ``\z``: Java's ``$`` would also match
# before a final line break.
INTEGER_PATTERN = r"^-?[0-9]+\z"
REAL_PATTERN = r"^-?[0-9]+\.[0-9]+\z"
# '(' sign? 1-2 digits '.' digits ',' ASCII white space* sign? 1-3 digits '.' digits ')'
COORDINATE_PATTERN = (
    r"^\([-+]?[0-9]{1,2}\.[0-9]+,[ \t\n\x0B\f\r]*[-+]?[0-9]{1,3}\.[0-9]+\)\z"
)
DATE_SHAPE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Head counts written with thousands separators, e.g. 3,204,518.
GROUPED_INTEGER_PATTERN = r"^[0-9]{1,3}(,[0-9]{3})*\z"


def is_missing(c: Column) -> Column:
    """True for NULL or the empty string; never NULL itself."""
    return c.isNull() | (c == F.lit(""))


def _identity(c: Column) -> Column:
    return c


@dataclass(frozen=True)
class Rule:
    """How one text column is repaired, checked and typed.

    ``check`` and ``convert`` see the repaired value of a non-missing cell.
    ``check=None`` means every non-missing value is valid (free text).
    """

    kind: str
    check: Callable[[Column], Column] | None = None
    convert: Callable[[Column], Column] = _identity
    repair: Callable[[Column], Column] = _identity
    type_name: str = "string"
    values: tuple[str, ...] = field(default=())

    @property
    def has_check(self) -> bool:
        return self.check is not None

    def repaired(self, raw: Column) -> Column:
        """The cell after repair; NULL when missing."""
        return F.when(~is_missing(raw), self.repair(raw))

    def passes(self, raw: Column) -> Column:
        """The check on a non-missing cell (true for free text)."""
        if self.check is None:
            return F.lit(True)
        return F.coalesce(self.check(self.repair(raw)), F.lit(False))

    def is_valid(self, raw: Column) -> Column:
        return ~is_missing(raw) & self.passes(raw)

    def is_invalid(self, raw: Column) -> Column:
        if self.check is None:
            return F.lit(False)
        return ~is_missing(raw) & ~self.passes(raw)

    def status(self, raw: Column) -> Column:
        """'missing', 'valid' or 'invalid' for a raw text cell."""
        return (
            F.when(is_missing(raw), F.lit(MISSING))
            .when(self.passes(raw), F.lit(VALID))
            .otherwise(F.lit(INVALID))
        )

    def typed(self, raw: Column) -> Column:
        """Typed value of a valid cell, else NULL."""
        return F.when(self.is_valid(raw), self.convert(self.repair(raw))).cast(
            self.type_name
        )

    def marked(self, raw: Column) -> Column:
        """Marker form: 'null' if missing, 'invalid' if invalid, else the repaired text."""
        return (
            F.when(is_missing(raw), F.lit("null"))
            .when(self.passes(raw), self.repair(raw))
            .otherwise(F.lit("invalid"))
        )


@lru_cache(maxsize=4096)
def cell(rule: Rule, column: str, form: str) -> Column:
    """``rule.<form>(col(column))``, built once per process and reused.

    Building a rule's expression tree takes one JVM call per node, about a
    second for a whole complaint row; the trees are immutable, so every job
    shares them.
    """
    return getattr(rule, form)(F.col(column))


def _integer_check(c: Column) -> Column:
    # The pattern rejects '+5', ' 12' and '1e3' that a cast would accept;
    # the cast rejects values that overflow a signed 64-bit integer.
    return c.rlike(INTEGER_PATTERN) & c.try_cast("long").isNotNull()


def integer() -> Rule:
    """Optional minus, then ASCII digits, fitting a signed 64-bit integer."""
    return Rule(
        "integer",
        check=_integer_check,
        convert=lambda c: c.try_cast("long"),
        type_name="bigint",
    )


def real() -> Rule:
    """Optional minus, digits, a point, digits; no exponent, no range."""
    return Rule(
        "real",
        check=lambda c: c.rlike(REAL_PATTERN) & c.try_cast("double").isNotNull(),
        convert=lambda c: c.try_cast("double"),
        type_name="double",
    )


def coordinate() -> Rule:
    """A '(lat, lon)' text pair; kept as text once valid."""
    return Rule("coordinate", check=lambda c: c.rlike(COORDINATE_PATTERN))


def _date_parts(c: Column) -> tuple[Column, Column, Column]:
    return (
        F.substring(c, 7, 4).try_cast("int"),
        F.substring(c, 1, 2).try_cast("int"),
        F.substring(c, 4, 2).try_cast("int"),
    )


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def is_calendar_date(c: Column) -> Column:
    """Zero-padded MM/dd/yyyy naming a real calendar date.

    Checked with arithmetic on the three fields rather than a date parser,
    which costs several times more per cell.
    """
    y, m, d = _date_parts(c)
    return (
        c.rlike(DATE_SHAPE_PATTERN)
        & y.between(1, 9999)
        & m.between(1, 12)
        & d.between(1, _days_in_month(y, m))
    )


def _make_date(c: Column) -> Column:
    # Only for cells already known to name a real date.
    return F.make_date(*_date_parts(c))


def parse_date(c: Column) -> Column:
    """The date a zero-padded MM/dd/yyyy text names, else NULL."""
    return F.when(is_calendar_date(c), _make_date(c))


def date(first_year: int = 2006, last_year: int = 2016) -> Rule:
    """Zero-padded MM/dd/yyyy, a real date, year within the inclusive range."""

    def check(c: Column) -> Column:
        year = F.substring(c, 7, 4).try_cast("int")
        return is_calendar_date(c) & year.between(first_year, last_year)

    # ``typed`` converts only cells that passed ``check``.
    return Rule("date", check=check, convert=_make_date, type_name="date")


def repair_midnight(c: Column) -> Column:
    """'24:00:00' means midnight; it becomes '00:00:00' of the same date."""
    return F.when(c == F.lit("24:00:00"), F.lit("00:00:00")).otherwise(c)


def time() -> Rule:
    """Zero-padded HH:mm:ss after the midnight repair; kept as text."""
    return Rule(
        "time", check=lambda c: c.rlike(TIME_PATTERN), repair=repair_midnight
    )


def one_of(*values: str) -> Rule:
    """Exact, case-sensitive membership in a closed list."""
    return Rule("enum", check=lambda c: c.isin(*values), values=tuple(values))


def text() -> Rule:
    """Free text: valid unless missing."""
    return Rule("text")


def grouped_integer(c: Column) -> Column:
    """'3,204,518' as a bigint; NULL unless digits in comma groups of three."""
    return F.when(
        c.rlike(GROUPED_INTEGER_PATTERN),
        F.regexp_replace(c, ",", "").try_cast("long"),
    )
