"""Data-quality views of the raw salary dataset: profile, repeated lines, title spellings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.functions.numbers import is_bad_number
from wagelake.functions.text import normalize_text
from wagelake.operators.bronze import TYPED_HISTORY_SQL, _fails_sql
from wagelake.schema import NUMERIC_TYPES, RAW_COLUMNS

# Different lines whose counts one task keeps in memory.
LINES_PER_TASK = 1 << 20


def history_profile(raw: DataFrame) -> DataFrame:
    """One row per raw column: NULLs, blank values, distinct values and unparseable numbers.

    The eleven columns are unpivoted to (column, value) and collapsed to one
    row per distinct value with map-side combine; the per-column figures are
    then sums over those rows.  ``bad_numbers`` is NULL for text columns.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("value"),
                (is_bad_number(F.col(c), NUMERIC_TYPES[c]) if c in NUMERIC_TYPES else F.lit(False)).alias("bad"),
            )
            for c in RAW_COLUMNS
        ]
    )
    long = raw.select(F.inline(entries))
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max("bad").alias("bad")
    )
    blank = F.col("value").isNotNull() & F.col("value").rlike(r"(?U)^\s*$")
    out = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("_bad"),
    )
    numeric = F.col("column_name").isin(*NUMERIC_TYPES)
    return out.select(
        "column_name",
        F.col("nulls").cast("long").alias("nulls"),
        F.col("blanks").cast("long").alias("blanks"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
        F.when(numeric, F.col("_bad")).cast("long").alias("bad_numbers"),
    )


def duplicate_history_rows(raw: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Raw lines occurring more than once (all eleven fields equal, NULL equal NULL), with copies.

    Most lines occur once, so counting them before the shuffle would only fill
    the memory of the tasks that read them.  Copies are brought together first,
    in as many partitions as the number of lines asks for; each task then
    keeps about ``lines_per_task`` lines, however long the table is.  A line
    travels as one JSON text, since eleven short columns take more room than
    their text; only the repeated lines are split into fields again.
    """
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, math.ceil(raw.count() / lines_per_task))
    repeated = (
        raw.select(F.to_json(F.array(*RAW_COLUMNS)).alias("line"))
        .repartition(tasks, "line")
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    fields = repeated.select(F.from_json("line", "array<string>").alias("fields"), "copies")
    return fields.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(RAW_COLUMNS)], "copies")


def title_variants(raw: DataFrame) -> DataFrame:
    """Normalized titles with two or more raw spellings, the spellings and their rows.

    Titles are counted first, so the normalizing UDF runs once per distinct
    spelling rather than once per row.
    """
    spellings = (
        raw.where(F.col("job_title").isNotNull())
        .groupBy("job_title")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized_title", normalize_text(F.col("job_title")))
    )
    return (
        spellings.groupBy("normalized_title")
        .agg(
            F.array_sort(F.collect_list("job_title")).alias("variants"),
            F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= 2)
        .select("normalized_title", "variants", F.col("rows").cast("long").alias("rows"))
    )


def salary_load_diff(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Observations whose number of rows differs between the standing salary fact table and a new load.

    Rows are compared on the columns both loads write apart from the id, NULL
    equal to NULL.  Both sides are counted in one aggregation.
    """
    same = ["work_year", "salary", "salary_currency", "employee_residence", "job_title"]
    both = prior.select(*same, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*same, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    counts = both.groupBy(*same).agg(F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"))
    return counts.where("old_rows != new_rows")


# Reference SQL (DuckDB) of the profile and the repeated lines, over ``salary_history``.
_SQL_TYPES = {"work_year": "INTEGER", "salary": "BIGINT", "salary_in_usd": "BIGINT", "remote_ratio": "INTEGER"}

HISTORY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS blanks,
       count(DISTINCT {c}) AS distinct_values,
       {f"count(*) FILTER (WHERE {_fails_sql(c, _SQL_TYPES[c])})" if c in _SQL_TYPES else "CAST(NULL AS BIGINT)"}
         AS bad_numbers
FROM salary_history"""
    for c in RAW_COLUMNS
)

DUPLICATE_HISTORY_ROWS_SQL = """
SELECT *, count(*) AS copies FROM salary_history GROUP BY ALL HAVING count(*) >= 2"""

SALARY_LOAD_DIFF_SQL = f"""
SELECT work_year, salary, salary_currency, employee_residence, job_title, CAST(sum(old) AS BIGINT) AS old_rows,
       CAST(sum(1 - old) AS BIGINT) AS new_rows
FROM (SELECT work_year, salary, salary_currency, employee_residence, job_title, 1 AS old FROM prior_salaries
      UNION ALL
      SELECT work_year, salary, salary_currency, employee_residence, job_title, 0 FROM ({TYPED_HISTORY_SQL}))
GROUP BY ALL HAVING sum(old) != sum(1 - old)"""
