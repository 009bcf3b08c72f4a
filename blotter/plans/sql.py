"""Building blocks for the reference SQL that states what a report returns.

The statements are DuckDB SQL over tables registered under their own names. They are
written independently of the Spark plans and serve as executable specifications in tests.
"""

from __future__ import annotations

from blotter.schema import COMPLAINT_COLUMNS

_HEADER = " AND ".join(f"{c} IS NOT DISTINCT FROM '{c}'" for c in COMPLAINT_COLUMNS)

# Complaint rows without repeated header lines, as a CTE named ``c``.
CLEAN = f"c AS (SELECT * FROM complaints WHERE NOT ({_HEADER}))"


def sql_int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({x}) AS INTEGER) END)"


def sql_double(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN TRY_CAST(trim({x}) AS DOUBLE) END)"
    )


def sql_blank(x: str) -> str:
    return f"NULLIF({x}, '')"


def sql_fixed_parts(x: str) -> tuple[str, str, str]:
    return sql_int(f"substring({x}, 1, 2)"), sql_int(f"substring({x}, 4, 2)"), sql_int(f"substring({x}, 7)")


def sql_split_parts(x: str) -> tuple[str, str, str]:
    ok = f"len(string_split({x}, '/')) = 3"
    return tuple(f"(CASE WHEN {ok} THEN {sql_int(f'string_split({x}, chr(47))[{i + 1}]')} END)" for i in range(3))


def sql_real_date(m: str, d: str, y: str) -> str:
    return (
        f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 THEN "
        f"TRY_CAST(try_strptime(printf('%04d-%02d-%02d', {y}, {m}, {d}), '%Y-%m-%d') AS DATE) END)"
    )


def sql_split_date(x: str) -> str:
    return sql_real_date(*sql_split_parts(x))


def sql_fixed_date(x: str) -> str:
    return sql_real_date(*sql_fixed_parts(x))


def sql_hour(x: str) -> str:
    return sql_int(f"substring({x}, 1, 2)")
