"""Text helpers for the DuckDB reference SQL kept beside each plan.

The reference SQL states, independently of the Spark plans, what each job
returns; tests run it in DuckDB over the same tables and compare. These
helpers spell the shared cleaning rules (trim, blank, typed parsing) once.
"""

from __future__ import annotations

#: Trimmed characters: space, tab, carriage return, line feed.
WS = "' ' || chr(9) || chr(13) || chr(10)"


def blank(c: str) -> str:
    """Trimmed text, null when blank."""
    return f"nullif(trim({c}, {WS}), '')"


def _typed(c: str, pattern: str, sql_type: str) -> str:
    v = blank(c)
    return f"(CASE WHEN regexp_full_match({v}, '{pattern}') THEN TRY_CAST({v} AS {sql_type}) END)"


def date(c: str) -> str:
    return _typed(c, r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")


def money(c: str) -> str:
    return _typed(c, r"-?[0-9]+(\.[0-9]{1,2})?", "DECIMAL(15,2)")


def rate(c: str) -> str:
    return _typed(c, r"-?[0-9]+(\.[0-9]{1,4})?", "DECIMAL(5,4)")


def whole(c: str) -> str:
    return _typed(c, r"-?[0-9]+", "INTEGER")


PARSE = {"date": date, "money": money, "rate": rate, "whole": whole}


def unparsable(c: str, kind: str) -> str:
    return f"({blank(c)} IS NOT NULL AND {PARSE[kind](c)} IS NULL)"


def utc(c: str) -> str:
    return f"({c} AT TIME ZONE 'UTC')"
