"""Column-level functions for dirty business data.

Each function returns a ``Column`` built from Spark SQL expressions, so it runs inside
whole-stage code generation and never in Python.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Russian month names in the nominative case, January to December, as month labels
# of the deal sheet spell them ("Май 2021").
RUSSIAN_MONTHS = (
    "Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
    "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь",
)

# A floating-point literal as Python's float() reads it: optional white space and sign,
# digits with at most one decimal point, an optional exponent; or nan / inf / infinity.
FLOAT_LITERAL = (
    r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"
)

_DIGITS = r"^[0-9]+\z"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Amount rounded half away from zero to cents, as an exact decimal(18,2)."""
    return _col(c).cast(MONEY)


def to_minor_units(c) -> Column:
    """Amount as whole cents (bigint): rounded to cents, times 100; null stays null."""
    return (money(c) * F.lit(100)).cast("bigint")


def is_number(c) -> Column:
    """Whether text reads as a floating-point literal; null for null text."""
    return _col(c).rlike(FLOAT_LITERAL)


def parse_digits(c) -> Column:
    """Text made only of ASCII digits as a bigint; anything else, or overflow, is null."""
    text = _col(c)
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def parse_grouped_int(c) -> Column:
    """Integer text with thousands commas (``1,234``) as a bigint; other text is null."""
    return parse_digits(F.regexp_replace(_col(c), ",", ""))


def parse_timestamp(c) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as timestamp_ntz; any other text, or an impossible date, is null."""
    text = _col(c)
    return F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def parse_month_label(c, names=RUSSIAN_MONTHS) -> Column:
    """A label ``<month name> <yyyy>`` as the first day of that month; other text is null."""
    text = _col(c)
    pattern = "^(" + "|".join(names) + ") ([0-9]{4})\\z"
    lookup = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i + 1))])
    month = F.try_element_at(lookup, F.regexp_extract(text, pattern, 1))
    year = F.regexp_extract(text, pattern, 2).try_cast("int")
    return F.when(text.rlike(pattern), F.make_date(year, month, F.lit(1)))


def in_month(c, year: int, month: int) -> Column:
    """Whether a date or timestamp falls in one calendar month, written as a range so
    that the predicate reaches the scan."""
    start = _dt.datetime(year, month, 1)
    end = _dt.datetime(year + (month == 12), month % 12 + 1, 1)
    col = _col(c)
    return (col >= F.lit(start)) & (col < F.lit(end))


def date_parts(c, prefix: str = "") -> dict:
    """Calendar date, year, month and day of a timestamp, as columns to add with ``withColumns``."""
    col = _col(c)
    return {
        f"{prefix}date": F.to_date(col),
        f"{prefix}year": F.year(col),
        f"{prefix}month": F.month(col),
        f"{prefix}day": F.dayofmonth(col),
    }


def same_month(a, b, ignore_year: bool = False) -> Column:
    """Whether two dates fall in the same calendar year and month (with ``ignore_year``,
    the same month number in any year); false when either is null."""
    if ignore_year:
        return F.coalesce(F.month(_col(a)) == F.month(_col(b)), F.lit(False))
    return F.coalesce(F.trunc(_col(a), "month") == F.trunc(_col(b), "month"), F.lit(False))


def not_equal_keep_null(c, value) -> Column:
    """``c != value`` that keeps nulls, like a pandas mask."""
    return ~_col(c).eqNullSafe(F.lit(value))


def split_list(c, sep: str = ",") -> Column:
    """Splits delimited text and strips white space from every item; empty items stay."""
    return F.transform(
        F.split(_col(c), re.escape(sep), -1),
        lambda item: F.regexp_replace(item, r"^\s+|\s+$", ""),
    )


def title_case(c) -> Column:
    """First letter upper case, the rest lower case."""
    col = _col(c)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def clean_words(c, block_list=()) -> Column:
    """Words of a title: characters other than ASCII letters and spaces deleted, split at
    spaces, blocked words dropped (case-sensitive, before case change), title-cased."""
    letters = F.regexp_replace(_col(c), "[^A-Za-z ]", "")
    words = F.filter(F.split(letters, " ", -1), lambda w: w != F.lit(""))
    if block_list:
        blocked = F.array(*[F.lit(b) for b in block_list])
        words = F.filter(words, lambda w: ~F.array_contains(blocked, w))
    return F.transform(words, title_case)
