"""Cell validators as column expressions.

Each returns one of ``VALID``, ``NULL`` or ``INVALID/OUTLIER``. Values are not trimmed and
comparisons are case-sensitive. A NULL or empty cell is ``NULL`` unless a validator says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import parse as P
from blotter.schema import INVALID, NULL, VALID


PLAIN_TIME = r"^[0-9]{2}.[0-9]{2}.[0-9]{2}"
REAL_TIME = r"^(?:[01][0-9]|2[0-3]).[0-5][0-9].[0-5][0-9]"
#: Month and day that every year has, so all but 29 February, then four digits.
YEARLY_DAY = (r"^(?:(?:0[1-9]|1[0-2])/(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])/(?:29|30)|(?:0[13578]|1[02])/31)"
              r"/[0-9]{4}$")


def is_blank(c: Column, blanks: Sequence[str] = ("",)) -> Column:
    return c.isNull() | c.isin(list(blanks))


def _verdict(c: Column, ok: Column, blanks: Sequence[str] = ("",)) -> Column:
    return (
        F.when(is_blank(c, blanks), F.lit(NULL))
        .when(F.coalesce(ok, F.lit(False)), F.lit(VALID))
        .otherwise(F.lit(INVALID))
    )


def check_present(c: Column | str, blanks: Sequence[str] = ("",)) -> Column:
    """Anything not blank is valid."""
    c = P.col_of(c)
    return _verdict(c, F.lit(True), blanks)


def check_domain(c: Column | str, values: Sequence[str]) -> Column:
    """Must be one of ``values`` exactly."""
    c = P.col_of(c)
    return _verdict(c, c.isin(list(values)))


def check_integer(c: Column | str) -> Column:
    """Must be an integer; no range."""
    c = P.col_of(c)
    return _verdict(c, c.rlike(P.INT_PATTERN))


def check_float(c: Column | str) -> Column:
    """Must be a decimal number; no range."""
    c = P.col_of(c)
    return _verdict(c, c.rlike(P.DECIMAL_PATTERN))


def check_id(c: Column | str, width: int = 9) -> Column:
    """An integer of exactly ``width`` characters; a blank id is invalid, not NULL."""
    c = P.col_of(c)
    ok = c.rlike(P.INT_PATTERN) & (F.length(c) == width)
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(VALID)).otherwise(F.lit(INVALID))


def check_date(c: Column | str, first_year: int, last_year: int) -> Column:
    """Fixed-position MM/DD/YYYY forming a real day with its year in the inclusive range."""
    c = P.col_of(c)
    # One evaluation of the date: a NULL date gives a NULL year, which is not in the range.
    in_range = F.year(P.fixed_real_date(c)).isin(list(range(first_year, last_year + 1)))
    # Nearly all dates are settled by their text alone.
    plain = F.substring(c, 7, 4).between(f"{first_year:04}", f"{last_year:04}")
    return _verdict(c, F.when(c.rlike(YEARLY_DAY), plain).otherwise(in_range))


def check_time(c: Column | str) -> Column:
    """HH:MM:SS by position with hour 0-23 and minute, second 0-59; '24:00:00' is invalid."""
    c = P.col_of(c)
    h, mi, s = P.hour_of(c), P.minute_of(c), P.second_of(c)
    general = h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)
    ph, pm, ps = (F.substring(c, i, 2).try_cast("int") for i in (1, 4, 7))
    plain = ph.between(0, 23) & pm.between(0, 59) & ps.between(0, 59)
    return _verdict(c, F.when(c.rlike(REAL_TIME), True).when(c.rlike(PLAIN_TIME), plain).otherwise(general))


def check_range(c: Column | str, low: Column, high: Column) -> Column:
    """Integer inside the inclusive [low, high]; a missing range is invalid."""
    c = P.col_of(c)
    v = P.to_long(c)
    return _verdict(c, v.isNotNull() & low.isNotNull() & high.isNotNull() & v.between(low, high))


def check_code(c: Column | str, listed: Column, exempt: str | None = None, width: int = 3) -> Column:
    """Integer of ``width`` characters that is ``exempt`` or ``listed`` (a boolean column)."""
    c = P.col_of(c)
    shaped = c.rlike(P.INT_PATTERN) & (F.length(c) == width)
    ok = listed if exempt is None else (listed | (c == F.lit(exempt)))
    return _verdict(c, shaped & F.coalesce(ok, F.lit(False)))
