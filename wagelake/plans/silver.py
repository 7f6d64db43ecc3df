"""The normalize and analyze jobs: raw salary data to silver tables to published marts.

``normalize`` splits the typed dataset into the ``employees`` and ``jobs``
dimensions and the ``salaries`` fact table and replaces the rows of these
standing tables, merging schemas.  ``publish`` computes the five marts from them
and stores each under its name.
``medallion_refresh`` runs both in one application, landing the raw data once
as a typed bronze table so that the three silver writes read a columnar,
typed copy instead of re-parsing the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.operators.bronze import TYPED_HISTORY_SQL
from wagelake.operators.dimensions import dim_employees, dim_jobs, fact_salaries, with_dimension_id, with_surrogate_id
from wagelake.operators.marts import build_mart, build_marts, salary_rollup, sort_mart
from wagelake.plans import inputs
from wagelake.plans.bronze import land_bronze
from wagelake.schema import (
    EMPLOYEE_COLUMNS,
    EMPLOYEE_ID,
    JOB_COLUMNS,
    JOB_ID,
    MART_NAMES,
    RAW_COLUMNS,
    SALARY_ID,
    SILVER_NAMES,
)
from wagelake.sources.tables import (
    audit_tables,
    catalog_database,
    land,
    overwrite_table,
    publish_table,
    publish_tables,
    run_folder,
    snapshot,
)


# Columns of the dataset that belong to neither dimension.
MEASURES = ["work_year", "salary", "salary_currency", "salary_in_usd"]


def normalize(typed: DataFrame, database: str | None = None) -> str:
    """Replace the rows of the standing tables employees, jobs and salaries; returns their catalog database.

    The three move together: if one write is refused or fails, all old tables
    stay.  Columns that an old table has and the write lacks are kept as NULL,
    new ones are added, and a type change is refused before anything is written.
    """
    db = database or catalog_database(typed.sparkSession)
    publish_tables({"employees": dim_employees(typed), "jobs": dim_jobs(typed), "salaries": fact_salaries(typed)},
                   db, merge_schema=True)
    return db


def normalize_silver(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Normalize job: raw salary data to the three silver tables; returns their row counts."""
    return audit_tables(spark, SILVER_NAMES, normalize(inputs.typed_history(spark, data_dir), database))


def publish(spark: SparkSession, db: str) -> None:
    """Analyze job: the silver tables of a catalog database to the five marts, each stored under its name there.

    All marts read one snapshot of the three silver tables, whatever another
    run publishes meanwhile.  The facts are scanned once into a roll-up of
    salary sums and counts per (title, residence, year), and all five marts are
    computed from it and the two dimensions.
    """
    silver = snapshot(spark, SILVER_NAMES, db)
    publish_tables(build_marts(land(salary_rollup(silver["salaries"]), "salary-rollup"), silver["jobs"], silver["employees"]), db)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize, then publish the five marts; returns (table_name, row_count) per mart."""
    db = normalize(inputs.typed_history(spark, data_dir))
    publish(spark, db)
    return audit_tables(spark, MART_NAMES, db)


def medallion_refresh(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Raw data to bronze, silver and the five marts in one run; row counts of all eight tables.

    The raw text is read once, typed and landed as bronze; silver is written
    from bronze; the marts are published from the silver snapshot of this
    same run.  Every write replaces its target, so a rerun after a stop
    part-way simply redoes the steps.
    """
    root = (work_root or run_folder(spark, "medallion")).rstrip("/")
    bronze = land_bronze(inputs.raw_history(spark, data_dir), f"{root}/bronze")
    db = normalize(bronze)
    publish(spark, db)
    return audit_tables(spark, SILVER_NAMES + MART_NAMES, db)


def _typed_silver(spark: SparkSession, data_dir: str):
    typed = inputs.typed_history(spark, data_dir)
    return typed, dim_jobs(typed), dim_employees(typed), fact_salaries(typed)


def _silver_write(df: DataFrame, name: str) -> DataFrame:
    """Replace the rows of one standing silver table and return what is stored."""
    return publish_table(df, name, merge_schema=True)


def employees_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the employee dimension."""
    return _silver_write(dim_employees(inputs.typed_history(spark, data_dir)), "employees")


def jobs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the job-profile dimension."""
    return _silver_write(dim_jobs(inputs.typed_history(spark, data_dir)), "jobs")


def salaries_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the salary fact table."""
    return _silver_write(fact_salaries(inputs.typed_history(spark, data_dir)), "salaries")


def _publish_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Publish one mart and return the stored rows in the mart's order."""
    _, jobs, employees, salaries = _typed_silver(spark, data_dir)
    return sort_mart(publish_table(build_mart(name, salaries, jobs, employees), name), name)


def avg_salary_by_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart: mean salary per title over the title join, published and read back highest first."""
    return _publish_one(spark, data_dir, "avg_salary_by_job_title")


def salary_distribution_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart: mean salary and pair count per experience level over the residence join."""
    return _publish_one(spark, data_dir, "salary_distribution_by_experience")


def salary_trends_over_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart: mean salary and count per work year, oldest first."""
    return _publish_one(spark, data_dir, "salary_trends_over_years")


def avg_salary_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart: mean salary and pair count per company size over the title join."""
    return _publish_one(spark, data_dir, "avg_salary_by_company_size")


def avg_salary_by_remote_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart: mean salary and pair count per remote-work share over the title join."""
    return _publish_one(spark, data_dir, "avg_salary_by_remote_ratio")


class LostRowsError(ValueError):
    """Some rows of a fact table do not find exactly one row in each dimension."""


def keyed_star_schema(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Normalize without loss: a fact table with employee and job ids, returned joined to both dimensions.

    ``fact_salaries`` keeps only a title and a residence, so its joins multiply
    salaries.  Here each row carries the ids of its own profiles, and joining
    gives back every input row once.  The three tables live in a catalog
    database of their own and move together, after a check that each fact row
    finds exactly one row in each dimension.
    """
    db = database or catalog_database(spark, "wagelake_star")
    typed = land(inputs.typed_history(spark, data_dir), "typed-history")
    employees, jobs = land(dim_employees(typed), "employees"), land(dim_jobs(typed), "jobs")
    keyed = with_dimension_id(with_dimension_id(typed, employees, EMPLOYEE_COLUMNS, EMPLOYEE_ID), jobs, JOB_COLUMNS, JOB_ID)
    facts = land(with_surrogate_id(keyed.select(EMPLOYEE_ID, JOB_ID, *MEASURES), SALARY_ID), "keyed-salaries")
    found = facts.agg(F.count("*"), F.count(EMPLOYEE_ID), F.count(JOB_ID)).first()
    if set(found) != {typed.count()}:
        raise LostRowsError(f"{typed.count()} input rows, {found[0]} facts, {found[1]} with an employee, {found[2]} with a job")
    stored = publish_tables({"employees": employees, "jobs": jobs, "salaries": facts}, db)
    joined = stored["salaries"].join(stored["employees"], EMPLOYEE_ID).join(stored["jobs"], JOB_ID)
    return joined.select(*RAW_COLUMNS, SALARY_ID, EMPLOYEE_ID, JOB_ID)


def overwrite_with_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the older salary fact table with new fact rows, merging schemas.

    The stored table is copied to a new folder first (the input folder is
    never written), then replaced by the fact rows built from the salary
    dataset: old columns the new rows lack stay as NULL, new ones are added.
    """
    target = f"{run_folder(spark, 'schema-merge')}/salaries"
    inputs.prior_salaries(spark, data_dir).write.parquet(target)
    fresh = fact_salaries(inputs.typed_history(spark, data_dir))
    return overwrite_table(fresh, target, merge_schema=True)


# Reference SQL (DuckDB) of the row counts the jobs above report, over ``salary_history``.
_COUNTS = f"""WITH typed AS ({TYPED_HISTORY_SQL}),
jobs AS (SELECT DISTINCT job_title, employment_type, remote_ratio, company_location, company_size FROM typed),
employees AS (SELECT DISTINCT employee_residence, experience_level FROM typed)"""

_SILVER_COUNTS = """SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL SELECT 'jobs', count(*) FROM jobs
UNION ALL SELECT 'salaries', count(*) FROM typed"""

_MART_COUNTS = """SELECT 'avg_salary_by_job_title' AS table_name, count(*) AS row_count
  FROM (SELECT DISTINCT job_title FROM jobs WHERE job_title IS NOT NULL)
UNION ALL SELECT 'salary_distribution_by_experience', count(*) FROM (
  SELECT DISTINCT e.experience_level FROM employees e
  WHERE e.employee_residence IN (SELECT employee_residence FROM typed))
UNION ALL SELECT 'salary_trends_over_years', count(*) FROM (SELECT DISTINCT work_year FROM typed)
UNION ALL SELECT 'avg_salary_by_company_size', count(*) FROM (
  SELECT DISTINCT company_size FROM jobs WHERE job_title IS NOT NULL)
UNION ALL SELECT 'avg_salary_by_remote_ratio', count(*) FROM (
  SELECT DISTINCT remote_ratio FROM jobs WHERE job_title IS NOT NULL)"""

NORMALIZE_SILVER_COUNTS_SQL = f"{_COUNTS}\n{_SILVER_COUNTS}"
PUBLISH_MARTS_COUNTS_SQL = f"{_COUNTS}\n{_MART_COUNTS}"
MEDALLION_REFRESH_COUNTS_SQL = f"{_COUNTS}\n{_SILVER_COUNTS}\nUNION ALL\n{_MART_COUNTS}"
