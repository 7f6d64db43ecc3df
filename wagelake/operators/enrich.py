"""Merging conformed listing rows into the salary dataset.

The history side and the listing side are cleaned separately, before the
union: history salaries are numbers (``85000.0`` is 85000), listing salaries
are text parsed literally.  Rows whose salary is NULL or the scraper's
"no salary" sentinel -1 are dropped; zero and other negatives stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.functions.salary_text import clean_salary_value
from wagelake.schema import TYPED_SCHEMA

NO_SALARY = -1


def align_to_schema(df: DataFrame, schema: T.StructType = TYPED_SCHEMA) -> DataFrame:
    """Adopt the target's columns and order: missing columns NULL, extra ones dropped.

    Values are cast with ``try_cast``, so a value that does not fit becomes NULL
    instead of failing the job.
    """
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def clean_history_salary(history: DataFrame) -> DataFrame:
    """Clean the history's salary by its own type (numbers truncate, text parses literally)."""
    dtype = history.schema["salary"].dataType
    return history.withColumn("salary", clean_salary_value(F.col("salary"), dtype))


def drop_unparsed_salary(df: DataFrame) -> DataFrame:
    """Drop rows whose salary is NULL or the sentinel -1; zero and other negatives stay."""
    return df.where(F.col("salary").isNotNull() & (F.col("salary") != F.lit(NO_SALARY)))


def append_rows(history: DataFrame, batch: DataFrame, schema: T.StructType = TYPED_SCHEMA) -> DataFrame:
    """``UNION ALL`` of the history and the batch, both aligned to ``schema``."""
    return align_to_schema(history, schema).unionByName(align_to_schema(batch, schema))


def append_or_bootstrap(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The batch alone when there is no history or it has no rows, else both appended.

    The existing schema wins: batch columns the history lacks are dropped.
    The emptiness check reads at most one row of the history.
    """
    if history is None or history.isEmpty():
        return batch
    return history.unionByName(align_to_schema(batch, history.schema))


def enrich(history: DataFrame | None, conformed_batch: DataFrame) -> DataFrame:
    """The typed history plus the conformed listing rows, minus rows without a salary.

    Always the eleven dataset columns in dataset order, whatever columns the
    history has, so a cold start (no history) yields a dataset the normalize
    job can read.
    """
    if history is None:
        return drop_unparsed_salary(align_to_schema(conformed_batch))
    return drop_unparsed_salary(append_rows(clean_history_salary(history), conformed_batch))
