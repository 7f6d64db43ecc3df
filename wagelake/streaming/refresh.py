"""Keeping silver tables and marts in step with a growing raw salary dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.operators.bronze import type_history
from wagelake.operators.dimensions import dimension, with_dense_ids
from wagelake.operators.marts import ROLLUP_COUNT, ROLLUP_SUM, build_marts, order_by_key_asc, salary_rollup
from wagelake.schema import (
    EMPLOYEE_COLUMNS,
    EMPLOYEE_ID,
    JOB_COLUMNS,
    JOB_ID,
    MART_NAMES,
    RAW_TEXT_SCHEMA,
    SALARY_COLUMNS,
    SALARY_ID,
    TYPED_SCHEMA,
)
from wagelake.sources.tables import (
    audit_tables,
    catalog_database,
    catalog_table,
    merged_with,
    name_tables,
    publish_tables,
    run_folder,
    stored_rows,
)
from wagelake.streaming.common import (
    landed_files,
    latest_version,
    read_partitioned,
    run_to_end,
    with_trigger,
    write_batch_partition,
)

_PATTERN = "salary_history.parquet"


_ROWS = T.StructType([T.StructField("rows", T.LongType(), True)])
_EMPLOYEES = T.StructType([T.StructField(c, TYPED_SCHEMA[c].dataType, True) for c in EMPLOYEE_COLUMNS]
                          + [T.StructField(EMPLOYEE_ID, T.LongType(), True)])
_JOBS = T.StructType([T.StructField(c, TYPED_SCHEMA[c].dataType, True) for c in JOB_COLUMNS]
                     + [T.StructField(JOB_ID, T.LongType(), True)])
_SALARIES = T.StructType([T.StructField(c, TYPED_SCHEMA[c].dataType, True) for c in SALARY_COLUMNS]
                         + [T.StructField(SALARY_ID, T.LongType(), True)])
_ROLLUP = T.StructType([
    T.StructField("job_title", T.StringType(), True),
    T.StructField("employee_residence", T.StringType(), True),
    T.StructField("work_year", T.IntegerType(), True),
    T.StructField(ROLLUP_SUM, T.DecimalType(38, 0), True),
    T.StructField(ROLLUP_COUNT, T.LongType(), True),
])


class IncrementalRefresh:
    """Keeps silver and the five marts current with work proportional to each micro-batch.

    Per micro-batch N:

    * its rows are typed and landed as bronze partition N;
    * the fact table gains partition N, with dense salary ids that continue
      where batch N-1 ended, so ids stay unique across batches;
    * each dimension is rewritten as version N: the distinct tuples of
      version N-1 plus those of the batch (dimensions are small);
    * the roll-up of salary sums and counts per (title, residence, year) is
      rewritten as version N: version N-1 plus the batch's roll-up, since sums
      and counts add up;
    * the standing names ``employees``, ``jobs`` and ``salaries`` move to these versions;
    * the five marts are recomputed in full from roll-up N and dimensions N
      and published.  Recomputing them, not adding groups, keeps the
      re-weighting by newly seen job profiles right.

    Every output is a batch partition or a version, replaced as a whole on a
    replay, and each version is derived from versions older than the batch,
    so replaying batch N after a restart gives the same tables (ids of
    dimension rows aside).
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root
        self.checkpoint = f"{root}/checkpoint"
        self.database = database or catalog_database(spark)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        write_batch_partition(type_history(batch), self._path("bronze"), batch_id)
        received = read_partitioned(spark, self._path("bronze"), TYPED_SCHEMA).where(
            F.col("batch_id") == batch_id).drop("batch_id")

        before = read_partitioned(spark, self._path("progress"), _ROWS).where(F.col("batch_id") < batch_id)
        base = before.agg(F.sum("rows")).collect()[0][0] or 0
        facts, rows = with_dense_ids(received.select(*SALARY_COLUMNS), SALARY_ID, base)
        write_batch_partition(facts, self._path("salaries"), batch_id)
        write_batch_partition(spark.createDataFrame([(rows,)], _ROWS), self._path("progress"), batch_id)

        for name, columns, id_col, schema in [
            ("employees", EMPLOYEE_COLUMNS, EMPLOYEE_ID, _EMPLOYEES),
            ("jobs", JOB_COLUMNS, JOB_ID, _JOBS),
        ]:
            previous = latest_version(spark, self._path(name), schema, before=batch_id).select(*columns)
            current = dimension(previous.unionByName(received.select(*columns)), columns, id_col)
            write_batch_partition(current, self._path(name), batch_id)

        previous = latest_version(spark, self._path("rollup"), _ROLLUP, before=batch_id)
        keys = ["job_title", "employee_residence", "work_year"]
        current = previous.unionByName(salary_rollup(received)).groupBy(*keys).agg(
            F.sum(ROLLUP_SUM).cast(T.DecimalType(38, 0)).alias(ROLLUP_SUM),
            F.sum(ROLLUP_COUNT).cast("long").alias(ROLLUP_COUNT),
        )
        write_batch_partition(current, self._path("rollup"), batch_id)

        marts = build_marts(
            latest_version(spark, self._path("rollup"), _ROLLUP),
            latest_version(spark, self._path("jobs"), _JOBS),
            latest_version(spark, self._path("employees"), _EMPLOYEES),
        )
        if base + rows:
            name_tables(spark, self._standing(batch_id), self.database)
        publish_tables(marts, self.database)

    def _standing(self, batch_id: int) -> dict[str, str]:
        """SQL for the silver tables as of a micro-batch; columns that an older table had are kept as NULL."""
        out = {}
        for name, df in self.silver().items():
            kept = df
            if self.spark.catalog.tableExists(f"{self.database}.{name}"):
                kept = merged_with(df, catalog_table(self.spark, name, self.database).schema, name)
            columns = [f"`{f.name}`" if f.name in df.columns else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                       for f in kept.schema]
            rows = stored_rows(self._path(name)).replace("*", ", ".join(columns), 1)
            out[name] = f"{rows} WHERE batch_id {'<=' if name == 'salaries' else '='} {batch_id}"
        return out

    def start(self, raw: DataFrame, once: bool = True):
        writer = raw.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        return with_trigger(writer, once).start()

    def silver(self) -> dict[str, DataFrame]:
        """The current silver tables."""
        return {
            "employees": latest_version(self.spark, self._path("employees"), _EMPLOYEES),
            "jobs": latest_version(self.spark, self._path("jobs"), _JOBS),
            "salaries": read_partitioned(self.spark, self._path("salaries"), _SALARIES).drop("batch_id"),
        }

    def table_counts(self) -> DataFrame:
        """(table_name, row_count) of the three silver tables and the five published marts."""
        parts = [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in self.silver().items()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.unionByName(audit_tables(self.spark, MART_NAMES, self.database))


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw salary rows of ``data_dir`` through the refresh; row counts of the eight tables."""
    job = IncrementalRefresh(spark, run_folder(spark, "stream-refresh"))
    run_to_end(job.start(landed_files(spark, data_dir, RAW_TEXT_SCHEMA, _PATTERN)))
    return job.table_counts()


def start_salary_trends(raw: DataFrame, mart: str, checkpoint: str, once: bool = True):
    """Running yearly trend mart: streaming sums and counts per year, the whole mart rewritten per batch.

    The aggregation state (a decimal sum and a count per year) lives in the
    checkpoint; each micro-batch receives the complete state and overwrites
    the mart with it, so a replay writes the same mart again.
    """
    state = type_history(raw).groupBy("work_year").agg(
        F.sum(F.col("salary").cast(T.DecimalType(38, 0))).alias("_s"), F.count("salary").alias("count")
    )

    def rewrite(df: DataFrame, batch_id: int) -> None:
        df.select(
            "work_year",
            F.try_divide(F.col("_s").cast("double"), F.col("count").cast("double")).alias("avg_salary"),
            "count",
        ).write.mode("overwrite").parquet(mart)

    writer = state.writeStream.outputMode("complete").foreachBatch(rewrite).option("checkpointLocation", checkpoint)
    return with_trigger(writer, once).start()


def stream_salary_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw salary rows of ``data_dir`` into the yearly trend mart; returns it, oldest first."""
    root = run_folder(spark, "stream-trends")
    run_to_end(start_salary_trends(landed_files(spark, data_dir, RAW_TEXT_SCHEMA, _PATTERN), f"{root}/mart",
                                   f"{root}/checkpoint"))
    return order_by_key_asc(spark.read.parquet(f"{root}/mart"), "work_year")
