"""Bronze typing of the raw salary dataset and quarantine of untypable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.functions.numbers import is_bad_number, typed_number
from wagelake.schema import NUMERIC_CHECK_ORDER, NUMERIC_TYPES, RAW_COLUMNS


def type_history(raw: DataFrame) -> DataFrame:
    """Type the eleven raw text columns: four integral numbers, seven strings as given.

    Every row is kept, repeats included.  Numbers are read from trimmed plain
    decimal text and truncated toward zero (``100.0`` is 100, ``2024.0`` is
    2024); bad or overflowing numbers become NULL.  Strings are not trimmed,
    case-changed or normalized, and ``NA`` stays a country code.
    """
    return raw.select(
        *[
            typed_number(F.col(c), NUMERIC_TYPES[c]).alias(c) if c in NUMERIC_TYPES else F.col(c)
            for c in RAW_COLUMNS
        ]
    )


def first_bad_field(columns: list[str] | None = None) -> F.Column:
    """Name of the first numeric field that fails typing, NULL when all type."""
    order = columns or NUMERIC_CHECK_ORDER
    expr = F.lit(None).cast("string")
    for c in reversed(order):
        expr = F.when(is_bad_number(F.col(c), NUMERIC_TYPES[c]), F.lit(c)).otherwise(expr)
    return expr


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with at least one numeric field that cannot be typed, plus ``bad_field``.

    The row keeps its eleven fields exactly as given.  The typed load still
    reads such rows, with the failing fields as NULL; quarantine only sets them
    aside for inspection.
    """
    return (
        raw.select(*RAW_COLUMNS)
        .withColumn("bad_field", first_bad_field())
        .where(F.col("bad_field").isNotNull())
    )


def _typed_number_sql(column: str, sql_type: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '[\\t\\n\\v\\f\\r ]*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)[\\t\\n\\v\\f\\r ]*') "
        f"THEN TRY_CAST(trunc(TRY_CAST(regexp_replace({column}, '^[\\t\\n\\v\\f\\r ]+|[\\t\\n\\v\\f\\r ]+$', '', 'g') "
        f"AS DECIMAL(38, 9))) AS {sql_type}) END"
    )


# Reference SQL (DuckDB) of the typed salary dataset, over the raw table ``salary_history``.
TYPED_HISTORY_SQL = f"""
SELECT {_typed_number_sql('work_year', 'INTEGER')} AS work_year,
       experience_level, employment_type, job_title,
       {_typed_number_sql('salary', 'BIGINT')} AS salary,
       salary_currency,
       {_typed_number_sql('salary_in_usd', 'BIGINT')} AS salary_in_usd,
       employee_residence,
       {_typed_number_sql('remote_ratio', 'INTEGER')} AS remote_ratio,
       company_location, company_size
FROM salary_history
"""

def _fails_sql(column: str, sql_type: str) -> str:
    return f"({column} IS NOT NULL AND ({_typed_number_sql(column, sql_type)}) IS NULL)"


# Reference SQL (DuckDB) of the quarantined raw rows and their first failing field.
HISTORY_QUARANTINE_SQL = f"""
SELECT *,
       CASE WHEN {_fails_sql('work_year', 'INTEGER')} THEN 'work_year'
            WHEN {_fails_sql('salary', 'BIGINT')} THEN 'salary'
            WHEN {_fails_sql('salary_in_usd', 'BIGINT')} THEN 'salary_in_usd'
            WHEN {_fails_sql('remote_ratio', 'INTEGER')} THEN 'remote_ratio' END AS bad_field
FROM salary_history
WHERE {_fails_sql('work_year', 'INTEGER')} OR {_fails_sql('salary', 'BIGINT')}
   OR {_fails_sql('salary_in_usd', 'BIGINT')} OR {_fails_sql('remote_ratio', 'INTEGER')}
"""

# Reference SQL (DuckDB) of the bronze table.
BRONZE_TYPED_LOAD_SQL = TYPED_HISTORY_SQL
