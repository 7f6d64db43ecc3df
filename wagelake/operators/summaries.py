"""Row-level salary summaries of the typed salary dataset.

Unlike the marts these count every observation once, with no join.  They are
grouped aggregates with map-side partial aggregation, so a hot group (one
title or one residence can hold a large share of all rows) is combined inside
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.operators.bronze import TYPED_HISTORY_SQL
from wagelake.operators.dimensions import dim_employees, dim_jobs
from wagelake.operators.marts import (
    ROLLUP_COUNT,
    ROLLUP_SUM,
    order_by_key_asc,
    order_by_measure_desc,
    salary_rollup,
    summarize,
    summarize_through,
)
from wagelake.schema import JOB_COLUMNS


def raw_salary_by_title(typed: DataFrame) -> DataFrame:
    """Per title (NULL its own group): rows, mean salary and non-NULL salary count."""
    return typed.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(F.sum(F.col("salary").cast(T.DecimalType(38, 0))).cast("double"),
                     F.count("salary").cast("double")).alias("avg_salary"),
        F.count("salary").alias("count"),
    )


def raw_salary_by(typed: DataFrame, key: str | list[str]) -> DataFrame:
    """Mean salary and non-NULL salary count per key, NULL keys included."""
    return summarize(typed, key)


def avg_salary_usd_by_job_title(typed: DataFrame) -> DataFrame:
    """Mean US-dollar salary per non-NULL title; scraped rows lack it and add nothing."""
    out = summarize(typed.where(F.col("job_title").isNotNull()), "job_title",
                    measure="salary_in_usd", avg_name="avg_salary_in_usd")
    return order_by_measure_desc(out, "avg_salary_in_usd", "job_title")


def salary_by_title_and_year(typed: DataFrame) -> DataFrame:
    """Mean salary and count per (title, year), ordered by title then year, NULLs last."""
    return order_by_key_asc(summarize(typed, ["job_title", "work_year"]), ["job_title", "work_year"])


def salary_usd_by_residence_level(typed: DataFrame) -> DataFrame:
    """Mean US-dollar salary and count per (residence, experience level)."""
    return summarize(typed, ["employee_residence", "experience_level"],
                     measure="salary_in_usd", avg_name="avg_salary_in_usd")


def salary_by_size_and_remote(typed: DataFrame) -> DataFrame:
    """Mean salary and count per (company size, remote ratio)."""
    return summarize(typed, ["company_size", "remote_ratio"])


def salary_yoy_change_by_title(typed: DataFrame) -> DataFrame:
    """Mean salary per (title, year) with the previous year's mean and the change in percent.

    The previous year is exactly ``work_year - 1``; a gap is not bridged.  The
    window runs over the per-(title, year) means, a handful of rows per title.
    """
    yearly = (
        typed.where(F.col("job_title").isNotNull() & F.col("work_year").isNotNull()
                    & F.col("salary").isNotNull())
        .groupBy("job_title", "work_year")
        .agg(F.avg(F.col("salary").cast("double")).alias("avg_salary"))
    )
    w = Window.partitionBy("job_title").orderBy("work_year")
    prev_year = F.lag("work_year").over(w)
    prev_avg = F.lag("avg_salary").over(w)
    out = yearly.withColumn(
        "prev_avg_salary", F.when(prev_year == F.col("work_year") - 1, prev_avg)
    )
    return out.select(
        "job_title",
        "work_year",
        "avg_salary",
        "prev_avg_salary",
        F.when(F.col("prev_avg_salary") != 0,
               F.lit(100.0) * (F.col("avg_salary") - F.col("prev_avg_salary")) / F.col("prev_avg_salary"))
        .alias("change_pct"),
    )


def top_titles_per_year(typed: DataFrame, k: int = 5, min_count: int = 30) -> DataFrame:
    """The ``k`` best-paid titles of each year among titles with at least ``min_count`` salaries.

    The limit is the feature of this report.  Ranking runs over per-(year,
    title) aggregates and Spark pushes the rank filter into the window
    (``WindowGroupLimit``), so each year keeps only its top rows.
    """
    yearly = (
        typed.where(F.col("job_title").isNotNull() & F.col("work_year").isNotNull())
        .groupBy("work_year", "job_title")
        .agg(
            F.try_divide(F.sum(F.col("salary").cast(T.DecimalType(38, 0))).cast("double"),
                         F.count("salary").cast("double")).alias("avg_salary"),
            F.count("salary").alias("count"),
        )
        .where(F.col("count") >= min_count)
    )
    w = Window.partitionBy("work_year").orderBy(F.desc("avg_salary"), F.asc("job_title"))
    return (
        yearly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("work_year", F.col("rank").cast("int").alias("rank"), "job_title", "avg_salary", "count")
        .orderBy("work_year", "rank")
    )


def currency_mix_by_year(typed: DataFrame) -> DataFrame:
    """Rows per (year, currency) and their share of the year's rows."""
    counts = typed.groupBy("work_year", "salary_currency").agg(F.count(F.lit(1)).alias("rows"))
    year_total = F.sum("rows").over(Window.partitionBy("work_year"))
    return counts.select("work_year", "salary_currency", "rows",
                         (F.col("rows") / year_total).alias("share"))


def remote_share_by_year(typed: DataFrame) -> DataFrame:
    """Per year: rows with a remote ratio and the shares of on-site, hybrid and remote."""
    rr = F.col("remote_ratio")
    out = typed.groupBy("work_year").agg(
        F.count(rr).alias("rows_with_ratio"),
        F.count(F.when(rr == 0, 1)).alias("_onsite"),
        F.count(F.when(rr == 50, 1)).alias("_hybrid"),
        F.count(F.when(rr == 100, 1)).alias("_remote"),
    )
    n = F.col("rows_with_ratio").cast("double")
    return out.select(
        "work_year",
        "rows_with_ratio",
        F.try_divide(F.col("_onsite").cast("double"), n).alias("onsite_share"),
        F.try_divide(F.col("_hybrid").cast("double"), n).alias("hybrid_share"),
        F.try_divide(F.col("_remote").cast("double"), n).alias("remote_share"),
    )


def salary_band_histogram(typed: DataFrame, width: int = 10000) -> DataFrame:
    """Rows per (experience level, US-dollar salary band of ``width``); empty bands absent."""
    band = (F.floor(F.col("salary_in_usd") / F.lit(width)) * F.lit(width)).cast(T.LongType())
    out = (
        typed.where(F.col("salary_in_usd").isNotNull())
        .groupBy("experience_level", band.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return order_by_key_asc(out, ["experience_level", "band_start"])


def median_salary_usd_by_title(typed: DataFrame) -> DataFrame:
    """Exact lower median of US-dollar salary per non-NULL title.

    The median is the value at 1-based position ceil(n / 2).  Rows are first
    collapsed to (title, value, copies) with map-side combine, so a title's
    work is bounded by its distinct values, not its rows; a running sum over
    the sorted distinct values (a window that spills to disk) then finds the
    value whose cumulative count first reaches ceil(n / 2).
    """
    counts = (
        typed.where(F.col("job_title").isNotNull() & F.col("salary_in_usd").isNotNull())
        .groupBy("job_title", "salary_in_usd")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w_title = Window.partitionBy("job_title")
    w_run = w_title.orderBy("salary_in_usd").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        counts.withColumn("n", F.sum("_c").over(w_title))
        .withColumn("_cum", F.sum("_c").over(w_run))
        .where(F.col("_cum") >= F.ceil(F.col("n") / F.lit(2)))
    )
    return ranked.groupBy("job_title").agg(
        F.first("n").alias("n"), F.min("salary_in_usd").alias("median_salary_in_usd")
    ).select("job_title", F.col("n").cast("long").alias("n"), "median_salary_in_usd")


def title_fanout(typed: DataFrame) -> DataFrame:
    """Per non-NULL title: salary rows, distinct job profiles and the pairs the title join yields."""
    titled = typed.where(F.col("job_title").isNotNull())
    rows = titled.groupBy("job_title").agg(F.count(F.lit(1)).alias("salary_rows"))
    profiles = (
        titled.select(*JOB_COLUMNS).distinct().groupBy("job_title").agg(F.count(F.lit(1)).alias("profiles"))
    )
    return rows.join(profiles, "job_title").select(
        "job_title", "salary_rows", "profiles", (F.col("salary_rows") * F.col("profiles")).alias("pairs")
    )


def residence_fanout(typed: DataFrame) -> DataFrame:
    """Per non-NULL residence: salary rows, experience levels seen (NULL one of them) and pairs."""
    res = typed.where(F.col("employee_residence").isNotNull())
    rows = res.groupBy("employee_residence").agg(F.count(F.lit(1)).alias("salary_rows"))
    levels = (
        res.select("employee_residence", "experience_level").distinct()
        .groupBy("employee_residence").agg(F.count(F.lit(1)).alias("levels"))
    )
    return rows.join(levels, "employee_residence").select(
        "employee_residence", "salary_rows", "levels", (F.col("salary_rows") * F.col("levels")).alias("pairs")
    )


# Reference SQL (DuckDB) of the reports above, over the raw table ``salary_history``.
_TYPED = f"WITH typed AS ({TYPED_HISTORY_SQL})"

RAW_SALARY_BY_TITLE_SQL = f"""{_TYPED}
SELECT job_title, count(*) AS rows, avg(salary) AS avg_salary, count(salary) AS count
FROM typed GROUP BY job_title"""

RAW_SALARY_BY_EXPERIENCE_SQL = f"""{_TYPED}
SELECT experience_level, avg(salary) AS avg_salary, count(salary) AS count FROM typed GROUP BY 1"""

RAW_SALARY_BY_COMPANY_SIZE_SQL = f"""{_TYPED}
SELECT company_size, avg(salary) AS avg_salary, count(salary) AS count FROM typed GROUP BY 1"""

RAW_SALARY_BY_REMOTE_RATIO_SQL = f"""{_TYPED}
SELECT remote_ratio, avg(salary) AS avg_salary, count(salary) AS count FROM typed GROUP BY 1"""

AVG_SALARY_USD_BY_JOB_TITLE_SQL = f"""{_TYPED}
SELECT job_title, avg(salary_in_usd) AS avg_salary_in_usd, count(salary_in_usd) AS count
FROM typed WHERE job_title IS NOT NULL GROUP BY 1
ORDER BY avg_salary_in_usd DESC NULLS LAST, job_title ASC"""

SALARY_BY_TITLE_AND_YEAR_SQL = f"""{_TYPED}
SELECT job_title, work_year, avg(salary) AS avg_salary, count(salary) AS count
FROM typed GROUP BY 1, 2 ORDER BY job_title ASC NULLS LAST, work_year ASC NULLS LAST"""

SALARY_YOY_CHANGE_BY_TITLE_SQL = f"""{_TYPED},
yearly AS (
  SELECT job_title, work_year, avg(salary) AS avg_salary FROM typed
  WHERE job_title IS NOT NULL AND work_year IS NOT NULL AND salary IS NOT NULL GROUP BY 1, 2)
SELECT a.job_title, a.work_year, a.avg_salary, p.avg_salary AS prev_avg_salary,
       CASE WHEN p.avg_salary <> 0 THEN 100 * (a.avg_salary - p.avg_salary) / p.avg_salary END AS change_pct
FROM yearly a LEFT JOIN yearly p ON p.job_title = a.job_title AND p.work_year = a.work_year - 1"""

TOP_TITLES_PER_YEAR_SQL = f"""{_TYPED},
yearly AS (
  SELECT work_year, job_title, avg(salary) AS avg_salary, count(salary) AS count FROM typed
  WHERE job_title IS NOT NULL AND work_year IS NOT NULL GROUP BY 1, 2 HAVING count(salary) >= 30),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY work_year ORDER BY avg_salary DESC, job_title ASC) AS rank
  FROM yearly)
SELECT work_year, CAST(rank AS INTEGER) AS rank, job_title, avg_salary, count FROM ranked
WHERE rank <= 5 ORDER BY work_year, rank"""

SALARY_USD_BY_RESIDENCE_LEVEL_SQL = f"""{_TYPED}
SELECT employee_residence, experience_level, avg(salary_in_usd) AS avg_salary_in_usd,
       count(salary_in_usd) AS count
FROM typed GROUP BY 1, 2"""

CURRENCY_MIX_BY_YEAR_SQL = f"""{_TYPED}
SELECT work_year, salary_currency, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY work_year) AS share
FROM typed GROUP BY 1, 2"""

REMOTE_SHARE_BY_YEAR_SQL = f"""{_TYPED}
SELECT work_year, count(remote_ratio) AS rows_with_ratio,
       CASE WHEN count(remote_ratio) > 0 THEN count(*) FILTER (WHERE remote_ratio = 0) / count(remote_ratio) END
         AS onsite_share,
       CASE WHEN count(remote_ratio) > 0 THEN count(*) FILTER (WHERE remote_ratio = 50) / count(remote_ratio) END
         AS hybrid_share,
       CASE WHEN count(remote_ratio) > 0 THEN count(*) FILTER (WHERE remote_ratio = 100) / count(remote_ratio) END
         AS remote_share
FROM typed GROUP BY 1"""

SALARY_BAND_HISTOGRAM_SQL = f"""{_TYPED}
SELECT experience_level, CAST(floor(salary_in_usd / 10000) * 10000 AS BIGINT) AS band_start, count(*) AS rows
FROM typed WHERE salary_in_usd IS NOT NULL GROUP BY 1, 2
ORDER BY experience_level ASC NULLS LAST, band_start ASC"""

SALARY_BY_SIZE_AND_REMOTE_SQL = f"""{_TYPED}
SELECT company_size, remote_ratio, avg(salary) AS avg_salary, count(salary) AS count FROM typed GROUP BY 1, 2"""

MEDIAN_SALARY_USD_BY_TITLE_SQL = f"""{_TYPED},
ranked AS (
  SELECT job_title, salary_in_usd,
         row_number() OVER (PARTITION BY job_title ORDER BY salary_in_usd) AS pos,
         count(*) OVER (PARTITION BY job_title) AS n
  FROM typed WHERE job_title IS NOT NULL AND salary_in_usd IS NOT NULL)
SELECT job_title, n, salary_in_usd AS median_salary_in_usd FROM ranked WHERE pos = CAST(ceil(n / 2) AS BIGINT)"""

TITLE_FANOUT_SQL = f"""{_TYPED},
profiles AS (
  SELECT job_title, count(*) AS profiles FROM (
    SELECT DISTINCT job_title, employment_type, remote_ratio, company_location, company_size
    FROM typed WHERE job_title IS NOT NULL) GROUP BY 1),
rows AS (SELECT job_title, count(*) AS salary_rows FROM typed WHERE job_title IS NOT NULL GROUP BY 1)
SELECT job_title, salary_rows, profiles, salary_rows * profiles AS pairs FROM rows JOIN profiles USING (job_title)"""

RESIDENCE_FANOUT_SQL = f"""{_TYPED},
levels AS (
  SELECT employee_residence, count(*) AS levels FROM (
    SELECT DISTINCT employee_residence, experience_level FROM typed WHERE employee_residence IS NOT NULL)
  GROUP BY 1),
rows AS (SELECT employee_residence, count(*) AS salary_rows FROM typed
         WHERE employee_residence IS NOT NULL GROUP BY 1)
SELECT employee_residence, salary_rows, levels, salary_rows * levels AS pairs
FROM rows JOIN levels USING (employee_residence)"""


def mart_fanout_effect(typed: DataFrame) -> DataFrame:
    """How far the many-to-many joins move each mart group from its row-level figures.

    One row per (dimension, group) of the experience-level, company-size and
    remote-ratio marts: the mart's mean and pair count next to the plain mean
    and salary count of the rows carrying that value, and their ratio.  A
    ratio far from 1 shows a group whose mart figure is dominated by titles
    or residences with many profiles.
    """
    # Two small roll-ups serve all six sides: one by the join keys for the
    # marts, one by the three mart dimensions for the row-level figures.
    facts = salary_rollup(typed)
    by_value = typed.groupBy("experience_level", "company_size", "remote_ratio").agg(
        F.sum(F.col("salary").cast(T.DecimalType(38, 0))).alias(ROLLUP_SUM),
        F.count("salary").alias(ROLLUP_COUNT),
    )
    jobs, employees = dim_jobs(typed), dim_employees(typed)
    parts = []
    for dimension, dim, on in [
        ("experience_level", employees, "employee_residence"),
        ("company_size", jobs, "job_title"),
        ("remote_ratio", jobs, "job_title"),
    ]:
        mart = summarize_through(facts, dim, on, dimension).select(
            F.col(dimension).cast("string").alias("group_value"),
            F.col("avg_salary").alias("mart_avg_salary"), F.col("count").alias("mart_count"))
        raw = summarize(by_value, dimension).select(
            F.col(dimension).cast("string").alias("group_value"),
            F.col("avg_salary").alias("raw_avg_salary"), F.col("count").alias("raw_count"))
        joined = mart.join(raw, mart["group_value"].eqNullSafe(raw["group_value"]), "full_outer").select(
            F.lit(dimension).alias("dimension"),
            F.coalesce(mart["group_value"], raw["group_value"]).alias("group_value"),
            "mart_avg_salary", "mart_count", "raw_avg_salary", "raw_count",
        )
        parts.append(joined)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("avg_ratio", F.try_divide(F.col("mart_avg_salary"), F.col("raw_avg_salary")))


MART_FANOUT_EFFECT_SQL = f"""{_TYPED},
jobs AS (SELECT DISTINCT job_title, employment_type, remote_ratio, company_location, company_size FROM typed),
employees AS (SELECT DISTINCT employee_residence, experience_level FROM typed),
m AS (
  SELECT 'experience_level' AS dimension, CAST(e.experience_level AS VARCHAR) AS group_value,
         avg(s.salary) AS mart_avg_salary, count(s.salary) AS mart_count
  FROM typed s JOIN employees e ON s.employee_residence = e.employee_residence GROUP BY 1, 2
  UNION ALL
  SELECT 'company_size', CAST(j.company_size AS VARCHAR), avg(s.salary), count(s.salary)
  FROM typed s JOIN jobs j ON s.job_title = j.job_title GROUP BY 1, 2
  UNION ALL
  SELECT 'remote_ratio', CAST(j.remote_ratio AS VARCHAR), avg(s.salary), count(s.salary)
  FROM typed s JOIN jobs j ON s.job_title = j.job_title GROUP BY 1, 2),
r AS (
  SELECT 'experience_level' AS dimension, CAST(experience_level AS VARCHAR) AS group_value,
         avg(salary) AS raw_avg_salary, count(salary) AS raw_count FROM typed GROUP BY 1, 2
  UNION ALL
  SELECT 'company_size', CAST(company_size AS VARCHAR), avg(salary), count(salary) FROM typed GROUP BY 1, 2
  UNION ALL
  SELECT 'remote_ratio', CAST(remote_ratio AS VARCHAR), avg(salary), count(salary) FROM typed GROUP BY 1, 2)
SELECT coalesce(m.dimension, r.dimension) AS dimension, coalesce(m.group_value, r.group_value) AS group_value,
       mart_avg_salary, mart_count, raw_avg_salary, raw_count,
       CASE WHEN raw_avg_salary <> 0 THEN mart_avg_salary / raw_avg_salary END AS avg_ratio
FROM m FULL OUTER JOIN r ON m.dimension = r.dimension AND m.group_value IS NOT DISTINCT FROM r.group_value"""


def implied_usd_rates(typed: DataFrame) -> DataFrame:
    """US dollars per unit of each currency and year, implied by rows that carry both salaries.

    The marts average salaries across currencies; this rate (total
    ``salary_in_usd`` over total ``salary`` of the rows where both are
    positive) lets a reader convert a currency's salaries, scraped ``EUR``
    rows included, to dollars.  The ratio of sums weights each row by its
    salary, so a few rows with odd salaries move it little.
    """
    both = typed.where((F.col("salary") > 0) & (F.col("salary_in_usd") > 0))
    out = both.groupBy("salary_currency", "work_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("salary_in_usd").cast(T.DecimalType(38, 0))).alias("_usd"),
        F.sum(F.col("salary").cast(T.DecimalType(38, 0))).alias("_local"),
    )
    return out.select(
        "salary_currency", "work_year", "rows",
        (F.col("_usd").cast("double") / F.col("_local").cast("double")).alias("usd_per_unit"),
    )


IMPLIED_USD_RATES_SQL = f"""{_TYPED}
SELECT salary_currency, work_year, count(*) AS rows,
       CAST(sum(salary_in_usd) AS DOUBLE) / CAST(sum(salary) AS DOUBLE) AS usd_per_unit
FROM typed WHERE salary > 0 AND salary_in_usd > 0 GROUP BY 1, 2"""
