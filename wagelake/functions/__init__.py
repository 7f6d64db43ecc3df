"""Column expressions shared by the operators.

All of them are built from Spark SQL functions and run inside whole-stage
code generation, except ``normalize_text`` (Unicode NFKC and case folding,
which Spark SQL lacks), a vectorized pandas UDF.
"""

from wagelake.functions.numbers import is_bad_number, typed_number
from wagelake.functions.salary_text import clean_salary_value, first_number, strip_non_numeric
from wagelake.functions.text import collapse_whitespace, normalize_text
from wagelake.functions.timeparts import utc_date, utc_timestamp, utc_year
from wagelake.functions.urls import DEFAULT_SEARCH_TEMPLATE, search_url

__all__ = [
    "typed_number",
    "is_bad_number",
    "first_number",
    "strip_non_numeric",
    "clean_salary_value",
    "normalize_text",
    "collapse_whitespace",
    "utc_timestamp",
    "utc_year",
    "utc_date",
    "search_url",
    "DEFAULT_SEARCH_TEMPLATE",
]
