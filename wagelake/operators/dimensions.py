"""Dimension and fact tables with surrogate ids.

Ids are unique 64-bit values and nothing more: they depend on partitioning
and change on every run, which is why no query relies on their values.  They
come from ``monotonically_increasing_id`` (partition index in the upper bits,
row position in the lower ones), which needs neither a shuffle nor a global
window, unlike a ``row_number`` over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.schema import (
    EMPLOYEE_COLUMNS,
    EMPLOYEE_ID,
    JOB_COLUMNS,
    JOB_ID,
    SALARY_COLUMNS,
    SALARY_ID,
)


def with_surrogate_id(df: DataFrame, id_col: str) -> DataFrame:
    """Append a unique, non-NULL BIGINT id column."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def with_dense_ids(df: DataFrame, id_col: str, base: int = 0) -> tuple[DataFrame, int]:
    """Append ids ``base``, ``base + 1``, ... and return the rows with the number of rows.

    Dense ids let a table grow batch by batch with ids that stay unique across
    batches: each batch starts where the previous one ended.  One pass counts
    the rows of each input partition; the per-partition start offsets (one row
    per partition, so their size is bounded by the partition count) are then
    broadcast and added to each row's position in its partition.  ``df`` must
    scan the same rows in the same partitions on every evaluation, as a read
    of written files does.
    """
    spark = df.sparkSession
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], base
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    starts = spark.createDataFrame(offsets, "_pid int, _start long")
    position = F.col("_mono") - F.col("_pid").cast("long") * F.lit(1 << 33)
    out = tagged.join(F.broadcast(starts), "_pid").select(
        *df.columns, (F.col("_start") + position).alias(id_col)
    )
    return out, running - base


def dimension(df: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    """Distinct combinations of ``columns`` (NULL equal to NULL), each with an id.

    The distinct is a hash aggregate with map-side combine, so a hot
    combination is collapsed inside each task before the shuffle.
    """
    return with_surrogate_id(df.select(*columns).distinct(), id_col)


def fact(df: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    """Every row projected to ``columns``, repeats kept, each with its own id."""
    return with_surrogate_id(df.select(*columns), id_col)


def dim_employees(typed: DataFrame) -> DataFrame:
    """Employee dimension: distinct (employee_residence, experience_level) pairs."""
    return dimension(typed, EMPLOYEE_COLUMNS, EMPLOYEE_ID)


def dim_jobs(typed: DataFrame) -> DataFrame:
    """Job-profile dimension: distinct (title, employment type, remote ratio, location, size)."""
    return dimension(typed, JOB_COLUMNS, JOB_ID)


def fact_salaries(typed: DataFrame) -> DataFrame:
    """Salary fact table: every observation with its own id; no employee or job id."""
    return fact(typed, SALARY_COLUMNS, SALARY_ID)


def with_dimension_id(rows: DataFrame, dim: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    """Add the id of each row's tuple of ``columns`` in a stored dimension; NULL equals NULL.

    Rows without their tuple in the dimension get a NULL id.  A hot tuple, such
    as one title's usual profile, makes a skewed join; adaptive execution splits it.
    """
    keys = dim.select(F.col(id_col), *[F.col(c).alias(f"_{c}") for c in columns])
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(keys, same, "left").select(*rows.columns, id_col)
