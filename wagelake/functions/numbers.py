"""Typing of numeric text fields of the raw salary dataset.

A field is a number when, after trimming white space, it is a plain decimal:
an optional sign, digits, and an optional fractional part (``100``, ``100.0``,
`` 2024 ``, ``-3``, ``.5``).  The value is truncated toward zero and must fit
the target integral type; anything else (``120k``, ``85,000``, ``n/a``,
``1e5``, a 20-digit number for BIGINT) types to NULL.  This reads ``100.0``
as 100 where a plain integer cast would give NULL and a CSV reader with an
inferred schema would turn the whole column into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number surrounded by optional white space.
PLAIN_DECIMAL = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"
def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def typed_number(c: Column | str, data_type: T.DataType) -> Column:
    """Type numeric text to ``data_type`` (an integral type), NULL when it is no plain decimal.

    A plain integer is read by a cast alone.  Other text is validated by one
    regular expression; its integral part is then the text before the decimal
    point, which a cast reads (surrounding white space and a sign included)
    and checks against the type's range.
    """
    c = _as_column(c)
    integral = F.substring_index(c, ".", 1)
    bare = F.trim(integral, F.lit(" \t\n\u000b\f\r"))
    value = F.when(bare.isin("", "+", "-"), F.lit(0).cast(data_type)).otherwise(integral.try_cast(data_type))
    # Most fields are plain integers, which the cast alone reads; the regular
    # expression runs only on the rest.
    return F.coalesce(c.try_cast(data_type), F.when(c.rlike(PLAIN_DECIMAL), value).cast(data_type))


def is_bad_number(c: Column | str, data_type: T.DataType) -> Column:
    """True when the text is present but does not type to ``data_type``."""
    c = _as_column(c)
    return c.isNotNull() & typed_number(c, data_type).isNull()
