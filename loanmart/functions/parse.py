"""Typed parsing of delivered text.

Each typed field accepts one exact text form after trimming; anything else
that is not blank is *unparsable* and loads as null:

* date:  ``yyyy-mm-dd`` naming a real calendar day
* money: ``[-]digits[.d or .dd]`` as ``decimal(15,2)``
* rate:  ``[-]digits[.up to 4 digits]`` as ``decimal(5,4)``
* whole: ``[-]digits`` as ``int``

A value matching the form but not fitting the type (an overflow) is also
unparsable. The patterns end with ``\\z`` so that no trailing line break can
slip through a ``$`` anchor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart.functions.text import blank_to_null

#: Accepted text forms of the typed fields, whole value.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
RATE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,4})?\z"
WHOLE_PATTERN = r"^-?[0-9]+\z"

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(5, 4)


#: Accepted form and type per declared field kind.
KINDS = {
    "date": (DATE_PATTERN, T.DateType()),
    "money": (MONEY_PATTERN, MONEY),
    "rate": (RATE_PATTERN, RATE),
    "whole": (WHOLE_PATTERN, T.IntegerType()),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_clean(c: Column | str, kind: str) -> Column:
    """Parse text that is already trimmed and blank-nulled (see ``clean_text``)."""
    pattern, data_type = KINDS[kind]
    value = _col(c)
    return F.when(value.rlike(pattern), value.try_cast(data_type))


def unparsable_clean(c: Column | str, kind: str) -> Column:
    """True when cleaned text is present but does not parse as ``kind``."""
    return _col(c).isNotNull() & parse_clean(c, kind).isNull()


def parse_date(c: Column | str) -> Column:
    return parse_clean(blank_to_null(c), "date")


def parse_money(c: Column | str) -> Column:
    return parse_clean(blank_to_null(c), "money")


def parse_rate(c: Column | str) -> Column:
    return parse_clean(blank_to_null(c), "rate")


def parse_whole(c: Column | str) -> Column:
    return parse_clean(blank_to_null(c), "whole")


#: Parser per declared field kind, for raw text.
PARSERS = {
    "date": parse_date,
    "money": parse_money,
    "rate": parse_rate,
    "whole": parse_whole,
}


def is_unparsable(c: Column | str, kind: str) -> Column:
    """True when raw text is not blank but does not parse as ``kind``."""
    return unparsable_clean(blank_to_null(c), kind)
