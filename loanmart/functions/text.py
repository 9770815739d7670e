"""Text cleaning shared by every feed.

Delivered values are raw CSV text. *Trimmed* removes leading and trailing
space, tab, carriage return and line feed (never changing case); *blank*
means null or empty after trimming, and a blank value loads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters trimmed from both ends of every delivered value.
WHITESPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The value with surrounding white space removed; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """The trimmed value, or null when it is null or empty after trimming."""
    t = trimmed(c)
    return F.when(t != F.lit(""), t)


def clean_text(df, columns):
    """``df`` with each of ``columns`` trimmed and blank-nulled, computed once.

    Later expressions read the cleaned column instead of trimming again;
    because a trim is not a trivial expression, Catalyst keeps this projection
    rather than inlining it into every use.
    """
    columns = set(columns)
    return df.select(*[blank_to_null(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def utc_wall_time(c: Column | str) -> Column:
    """A timestamp as a ``timestamp_ntz`` holding its UTC wall-clock time.

    Independent of the session time zone, also in the hours in which its clocks
    change: the microseconds since 1970 are added to the start of 1970.
    """
    since_1970 = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(_col(c))
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + since_1970
