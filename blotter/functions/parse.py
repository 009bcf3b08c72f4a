"""Column expressions that parse raw complaint text.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation.
Integers follow the usual text-to-integer rule: optional surrounding white space and sign, then
digits only. Dates are checked against the calendar through ``try_make_timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or the empty string; anything else (a single space too) is kept."""
    return F.nullif(col_of(c), F.lit(""))


def to_int(c: Column | str) -> Column:
    """Integer value of text, NULL unless the whole text is an integer that fits."""
    c = col_of(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def to_long(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("long"))


def to_double(c: Column | str) -> Column:
    """Decimal number in text, NULL otherwise (no NaN or infinity)."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def fixed_date_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """(month, day, year) from characters 1-2, 4-5 and 7 on; each NULL if it is not an integer."""
    c = col_of(c)
    return (
        to_int(F.substring(c, 1, 2)),
        to_int(F.substring(c, 4, 2)),
        to_int(c.substr(F.lit(7), F.lit(1 << 20))),
    )


def split_date_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """(month, day, year) from text split on '/', NULL unless it has exactly three integer parts."""
    c = col_of(c)
    parts = F.split(c, "/")
    ok = F.size(parts) == 3
    return tuple(F.when(ok, to_int(F.get(parts, i))) for i in range(3))


def all_present(*cols: Column) -> Column:
    out = cols[0].isNotNull()
    for c in cols[1:]:
        out = out & c.isNotNull()
    return out


def make_real_date(month: Column, day: Column, year: Column) -> Column:
    """Date of (year, month, day) when it is a real calendar day of years 1-9999, else NULL."""
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(year.between(1, 9999), F.to_date(ts))


PADDED_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
SHORT_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def calendar_date(month: Column, day: Column, year: Column) -> Column:
    """Date of integer parts when they form a real proleptic-Gregorian day of years 1-9999, else NULL.

    Pure arithmetic: no formatter and no exception handling on the row path.
    """
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days = (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    ok = year.between(1, 9999) & month.between(1, 12) & day.between(F.lit(1), days)
    return F.when(ok, F.make_date(year, month, day))


def _fast_date(c: Column, shape: str, parts: tuple[Column, Column, Column], general: Column) -> Column:
    """Plainly formatted text (digits and slashes only) is checked arithmetically; anything else
    (spaces, signs, odd widths) takes the exact general parse. Both agree on plain text."""
    m, d, y = parts
    return F.when(c.rlike(shape), calendar_date(m, d, y)).otherwise(general)


def fixed_real_date(c: Column | str) -> Column:
    """Date from the fixed-position parse, NULL unless it is a real calendar day."""
    c = col_of(c)
    m, d, y = fixed_date_parts(c)
    plain = (
        F.substring(c, 1, 2).try_cast("int"), F.substring(c, 4, 2).try_cast("int"),
        F.substring(c, 7, 4).try_cast("int"),
    )
    return _fast_date(c, PADDED_DATE, plain, make_real_date(m, d, y))


def split_real_date(c: Column | str) -> Column:
    """Date from the '/'-split parse (unpadded parts allowed), NULL unless it is a real day."""
    c = col_of(c)
    m, d, y = split_date_parts(c)
    plain = (
        F.substring_index(c, "/", 1).try_cast("int"),
        F.substring_index(F.substring_index(c, "/", 2), "/", -1).try_cast("int"),
        F.substring_index(c, "/", -1).try_cast("int"),
    )
    return _fast_date(c, SHORT_DATE, plain, make_real_date(m, d, y))


def fixed_year(c: Column | str) -> Column:
    """Year alone from characters 7 on."""
    return to_int(col_of(c).substr(F.lit(7), F.lit(1 << 20)))


def hour_of(c: Column | str) -> Column:
    """Hour from characters 1-2 of a time, with no range check (24 survives)."""
    return to_int(F.substring(col_of(c), 1, 2))


def minute_of(c: Column | str) -> Column:
    return to_int(F.substring(col_of(c), 4, 2))


def second_of(c: Column | str) -> Column:
    return to_int(F.substring(col_of(c), 7, 2))


def weekday_of(date: Column | str) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(col_of(date))


def dst_flag(date: Column | str, tz: str, standard_offset_minutes: int) -> Column:
    """1 when ``tz`` observes daylight time at local midnight of ``date``, else 0.

    The UTC offset at midnight comes from ``convert_timezone``; a day whose offset is half an hour
    or more ahead of standard time is in daylight time; local mean time of early years is not. Change-over happens after midnight, so the spring change
    day is 0 and the autumn change day is 1.
    """
    local = col_of(date).cast("timestamp_ntz")
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), local)
    offset = F.timestamp_diff("MINUTE", utc, local)
    return F.when(local.isNull(), None).otherwise(
        F.when(offset >= F.lit(standard_offset_minutes + 30), 1).otherwise(0)
    )


POINT_PATTERN = r"^\(\s*([^,()]+?)\s*,\s*([^,()]+?)\s*\)$"


def point_parts(c: Column | str) -> tuple[Column, Column]:
    """(lat, lon) from '(lat, lon)' text; both NULL unless both parts are numbers."""
    c = col_of(c)
    lat = to_double(F.regexp_extract(c, POINT_PATTERN, 1))
    lon = to_double(F.regexp_extract(c, POINT_PATTERN, 2))
    return lat, lon


_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
#: Text for which both of ``point_parts`` are numbers; the groups hold them.
POINT_NUMBERS = rf"^\(\s*({_NUMBER})\s*,\s*({_NUMBER})\s*\)$"


def point_lat(c: Column | str) -> Column:
    """Latitude from '(lat, lon)' text, NULL unless both parts are numbers."""
    c = col_of(c)
    lat = to_double(F.regexp_extract(c, POINT_PATTERN, 1))
    lon = to_double(F.regexp_extract(c, POINT_PATTERN, 2))
    return F.when(lat.isNotNull() & lon.isNotNull(), lat)


def point_lon(c: Column | str) -> Column:
    c = col_of(c)
    lat = to_double(F.regexp_extract(c, POINT_PATTERN, 1))
    lon = to_double(F.regexp_extract(c, POINT_PATTERN, 2))
    return F.when(lat.isNotNull() & lon.isNotNull(), lon)
