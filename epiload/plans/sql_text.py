"""SQL fragments shared by the reference SQL of the queries (DuckDB dialect).

The reference SQL states what a query returns in plain SQL over the raw tables
(registered as views under their names); tests run it in DuckDB and compare the
result with the Spark query's.
"""

from __future__ import annotations

from epiload.functions.missing import MISSING_TOKENS

MISSING_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

STRICT_FORMATS = {"yyyy/M/d": "%Y/%m/%d", "M/d/yyyy": "%m/%d/%Y", "yyyy-M-d": "%Y-%m-%d"}


def nz(c: str) -> str:
    """A column with missing tokens as NULL."""
    return f"(CASE WHEN {c} IN ({MISSING_SQL}) THEN NULL ELSE {c} END)"


def strict_date(c: str, fmt: str) -> str:
    return f"CAST(try_strptime({c}, '{STRICT_FORMATS[fmt]}') AS DATE)"


def lenient_date(c: str) -> str:
    return (
        f"CAST(COALESCE(try_strptime({c}, '%Y/%m/%d'), try_strptime({c}, '%m/%d/%Y'), "
        f"try_strptime({c}, '%Y-%m-%d'), try_strptime({c}, '%m/%d/%Y %I:%M:%S %p')) AS DATE)"
    )


def to_int(c: str, ty: str = "INTEGER") -> str:
    return f"CAST(round(try_cast({c} AS DECIMAL(38,10))) AS {ty})"


CLOCK_SQL = "TIMESTAMP '2024-02-01 06:00:00'"

STATES_SQL = """SELECT CAST(row_number() OVER (ORDER BY state_code, state_name) AS INTEGER) AS state_key,
       state_code, state_name
FROM (SELECT DISTINCT state_code, state_name FROM jurisdictions)"""

CALENDAR_SQL = """SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS calendar_key, CAST(d AS DATE) AS calendar_date
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2021-12-31', INTERVAL 1 DAY) t(d)"""

STATES_CTE = f"states AS ({STATES_SQL})"
CALENDAR_CTE = f"cal AS ({CALENDAR_SQL})"
