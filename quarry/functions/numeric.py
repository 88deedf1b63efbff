"""Column expressions for parsing numbers from text and rounding money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits, with optional spaces around it.
INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"
# An optionally signed decimal number such as 136, 55.09, .5 or 7., spaces allowed around it.
DECIMAL_TEXT = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """The text as an integer of ``type_name``, or NULL when it is not an integer or overflows."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_TEXT), F.trim(col).try_cast(type_name))


def parse_decimal(c: Column | str, type_name: str = "decimal(18,2)") -> Column:
    """The text as a decimal of ``type_name``, or NULL when it is not a plain decimal number."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), F.trim(col).try_cast(type_name))


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals with halves toward +infinity: ``floor(x * 10^p + 0.5) / 10^p``.

    This differs from ``F.round`` (halves away from zero) on negative halves:
    -0.125 becomes -0.12. On a decimal input the arithmetic is exact; the result keeps
    the input's kind (decimal in, decimal out; double in, double out).
    """
    col = _col(c)
    scale = 10 ** places
    return F.floor(col * scale + F.lit(0.5)) / scale


def round_cents(c: Column | str) -> Column:
    """Money rounded to cents, halves toward +infinity, returned as double."""
    col = _col(c)
    scale = F.lit(100)
    return (F.floor(col * scale + F.lit(0.5).cast("decimal(2,1)")) / scale).cast("double")


def round_cents_decimal(c: Column | str) -> Column:
    """Money rounded to cents, halves toward +infinity, kept as ``decimal(18,2)``-compatible decimal."""
    col = _col(c)
    return (F.floor(col * 100 + F.lit(0.5).cast("decimal(2,1)")) / 100).cast("decimal(38,2)")
