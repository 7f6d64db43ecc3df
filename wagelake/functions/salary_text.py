"""Literal parsing of scraped salary text.

The scraper keeps only ASCII digits and the ASCII hyphen, then takes the
first run of digits.  The rule is deliberately literal, and the marts depend
on it: ``50.000 € - 70.000 €`` gives 50000, ``$80K - $120K (est.)`` gives 80
(``K`` is not expanded), ``$45.50 per hour`` gives 4550, an en-dash range
``55.000 € – 70.000 €`` fuses to 5500070000, and the text ``-1`` gives 1.
Text without ASCII digits, NULL text and numbers beyond BIGINT give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_numeric(c: Column | str) -> Column:
    """Delete every character except the ASCII digits and the ASCII hyphen."""
    return F.regexp_replace(_as_column(c), r"[^0-9\-]", "")


def first_number(c: Column | str) -> Column:
    """First run of ASCII digits of salary text as BIGINT; NULL when there is none or it overflows."""
    run = F.regexp_extract(strip_non_numeric(c), r"[0-9]+", 0)
    return F.when(run != F.lit(""), run.try_cast(T.LongType())).cast(T.LongType())


def clean_salary_value(c: Column | str, data_type: T.DataType) -> Column:
    """Clean a salary column by its type: text is parsed literally, numbers truncate toward zero.

    Each side of a union must be cleaned on its own, before the union: turning
    the number ``85000.0`` into text first would parse it as 850000.
    """
    c = _as_column(c)
    if isinstance(data_type, T.StringType):
        return first_number(c)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast(T.LongType())
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return c.try_cast(T.LongType())
    raise TypeError(f"cannot clean a salary column of type {data_type.simpleString()}")
