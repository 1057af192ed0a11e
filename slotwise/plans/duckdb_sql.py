"""SQL fragments for DuckDB statements that restate the jobs over the raw exports.

The statements (``*_SQL`` constants beside each job) run over views named like the exports
and serve as independent checks of the Spark jobs. The fragments mirror the parsing rules:
``H:MM``/``HH:MM`` times, strict ``YYYY-MM-DD`` dates, cents rounded half up on the shortest
decimal form of a double, and Dutch weekday names.
"""

from __future__ import annotations


def hhmm(col: str) -> str:
    """Minutes after midnight, NULL for text that is not a valid H:MM or HH:MM time."""
    h = f"TRY_CAST(split_part({col}, ':', 1) AS INTEGER)"
    m = f"TRY_CAST(split_part({col}, ':', 2) AS INTEGER)"
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}:[0-9]{{2}}') AND {h} <= 23 AND {m} <= 59 "
        f"THEN {h} * 60 + {m} END)"
    )


def iso_date(col: str) -> str:
    """The date for real dates written YYYY-MM-DD, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END)"


def cents(col: str, type_: str = "DECIMAL(12,2)") -> str:
    """A double euro amount as exact cents, half up on its shortest decimal text."""
    return f"CAST(CAST({col} AS VARCHAR) AS {type_})"


def fmt_hhmm(col: str) -> str:
    return f"(lpad(CAST({col} // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST({col} % 60 AS VARCHAR), 2, '0'))"


DAY_NAMES = "['Maandag', 'Dinsdag', 'Woensdag', 'Donderdag', 'Vrijdag', 'Zaterdag', 'Zondag']"


def dutch_day(date_col: str) -> str:
    return f"{DAY_NAMES}[isodow({date_col})]"


def trim_spaces(col: str) -> str:
    return f"trim({col}, ' ')"
