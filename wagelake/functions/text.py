"""Text normalization for grouping spellings of the same name."""

from __future__ import annotations

import sys

import re
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers may not have this package installed: ship this module's
# code with the pickled function instead of a reference to the module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE_RUN = re.compile(r"\s+")


def _normalize_one(value: str | None) -> str | None:
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    return _WHITESPACE_RUN.sub(" ", folded).strip()


@F.pandas_udf(T.StringType())
def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(_normalize_one, na_action="ignore")


def normalize_text(c: Column | str) -> Column:
    """NFKC-normalize, case-fold, collapse white-space runs to one space and trim.

    Spark SQL has no Unicode normalization, so this is a vectorized pandas UDF;
    apply it to distinct values rather than to every row.
    """
    return _normalize_series(F.col(c) if isinstance(c, str) else c)


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every white-space run into one space and trim the ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(c, r"\s+", " "))
