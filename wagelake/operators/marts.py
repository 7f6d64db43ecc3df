"""The five salary marts and the grouped aggregates they are built from.

Three marts join the salary fact table to a dimension on one column although
the dimension is distinct on several, so the joins are many-to-many: a salary
counts once per matching dimension row.  The marts keep that meaning.  They
are computed by eager aggregation (Yan and Larson, "Eager Aggregation and Lazy
Aggregation", VLDB 1995) instead of materializing the fan-out.  For a join key
``k`` and a group value ``g``::

    s(k), n(k)  = sum and non-NULL count of the measure over fact rows with key k
    m(k, g)     = number of dimension rows with key k and value g
    count(g)    = sum over k of n(k) * m(k, g)
    avg(g)      = sum over k of s(k) * m(k, g) / count(g)

Both sides are aggregated below the join with map-side partial aggregation,
so a hot key (one title can hold a tenth of all rows) is collapsed inside each
task before any shuffle, and the join meets one row per key on the fact side.
The plain-join form is kept (``eager=False``) to check the rewrite against.
Sums are ``decimal(38,0)`` so that they cannot overflow at scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.operators.bronze import TYPED_HISTORY_SQL

_SUM = T.DecimalType(38, 0)
# Columns of a pre-aggregated roll-up of the fact table.
ROLLUP_SUM = "salary_sum"
ROLLUP_COUNT = "salary_count"


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total.cast(T.DoubleType()), count.cast(T.DoubleType()))


def order_by_measure_desc(df: DataFrame, measure: str, key: str | list[str]) -> DataFrame:
    """Highest measure first, NULL measures last; ties by key ascending, NULL key last."""
    keys = [key] if isinstance(key, str) else key
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_last(k) for k in keys])


def order_by_key_asc(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Keys ascending with NULL last."""
    keys = [key] if isinstance(key, str) else key
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def totals(df: DataFrame, by: str | list[str], measure: str = "salary") -> DataFrame:
    """Per group: ``_s``, the sum of ``measure``, and ``_n``, its non-NULL count.

    ``df`` is either rows carrying ``measure`` or a roll-up that already holds
    ``_s`` and ``_n`` per finer group (see ``salary_rollup``); sums and
    counts add up the same either way.
    """
    keys = [by] if isinstance(by, str) else list(by)
    if ROLLUP_SUM in df.columns:
        return df.groupBy(*keys).agg(
            F.sum(ROLLUP_SUM).cast(_SUM).alias("_s"), F.sum(ROLLUP_COUNT).cast("long").alias("_n"))
    return df.groupBy(*keys).agg(F.sum(F.col(measure).cast(_SUM)).alias("_s"), F.count(measure).alias("_n"))


def salary_rollup(salaries: DataFrame, measure: str = "salary") -> DataFrame:
    """Salary sums and counts per (title, residence, year): every mart's input in one small table.

    The marts group the fact table by title, by residence and by year.  One
    scan of the fact table into this roll-up (partial aggregation inside each
    task, then one shuffle) replaces five scans, and its size is bounded by
    the distinct combinations, not by the rows.
    """
    return salaries.groupBy("job_title", "employee_residence", "work_year").agg(
        F.sum(F.col(measure).cast(_SUM)).alias(ROLLUP_SUM), F.count(measure).alias(ROLLUP_COUNT)
    )


def summarize(df: DataFrame, by: str | list[str], measure: str = "salary",
              avg_name: str = "avg_salary", count_name: str | None = "count") -> DataFrame:
    """Mean and non-NULL count of ``measure`` per group; a NULL key forms its own group."""
    keys = [by] if isinstance(by, str) else list(by)
    out = totals(df, keys, measure)
    cols = [*keys, _mean(F.col("_s"), F.col("_n")).alias(avg_name)]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    return out.select(*cols)


def summarize_through(fact: DataFrame, dim: DataFrame, on: str, by: str,
                      measure: str = "salary", eager: bool = True,
                      avg_name: str = "avg_salary", count_name: str = "count") -> DataFrame:
    """Mean and pair count of ``measure`` per ``by`` over ``fact JOIN dim USING (on)``.

    The join is inner and not NULL-safe, so fact rows with a NULL key match
    nothing; dimension values of ``by`` (NULL included) that some pair reaches
    form the groups.  ``count`` counts pairs with a non-NULL measure.
    """
    if not eager:
        joined = fact.select(on, measure).join(dim.select(on, by) if by != on else dim.select(on), on, "inner")
        return summarize(joined, by, measure, avg_name, count_name)

    per_key = totals(fact.where(F.col(on).isNotNull()), on, measure)
    if by == on:
        weights = dim.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("_m"))
        joined = per_key.join(weights, on, "inner")
        return joined.select(
            F.col(on),
            _mean(F.col("_s"), F.col("_n")).alias(avg_name),
            (F.col("_n") * F.col("_m")).alias(count_name),
        )
    weights = (
        dim.where(F.col(on).isNotNull())
        .groupBy(on, by)
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    joined = per_key.join(weights, on, "inner")
    return (
        joined.groupBy(by)
        .agg(
            F.sum((F.col("_s") * F.col("_m")).cast(_SUM)).alias("_s"),
            F.sum(F.col("_n") * F.col("_m")).alias("_n"),
        )
        .select(F.col(by), _mean(F.col("_s"), F.col("_n")).alias(avg_name), F.col("_n").alias(count_name))
    )


def avg_salary_by_job_title(salaries: DataFrame, jobs: DataFrame, eager: bool = True) -> DataFrame:
    """Mean salary per title over the salary-to-job-profile join, highest first.

    Every salary of a title meets the same number of profiles, so the result
    equals the plain mean salary of the title.  NULL titles match nothing.
    """
    out = summarize_through(salaries, jobs, "job_title", "job_title", eager=eager).select(
        "job_title", "avg_salary"
    )
    return order_by_measure_desc(out, "avg_salary", "job_title")


def salary_distribution_by_experience(salaries: DataFrame, employees: DataFrame,
                                      eager: bool = True) -> DataFrame:
    """Mean salary and pair count per experience level over the join on residence.

    A salary counts once under every level seen in its country of residence;
    despite the name there is no histogram (see ``salary_band_histogram``).
    """
    out = summarize_through(salaries, employees, "employee_residence", "experience_level", eager=eager)
    return order_by_measure_desc(out, "avg_salary", "experience_level")


def salary_trends_over_years(salaries: DataFrame) -> DataFrame:
    """Mean salary and count per work year, oldest first, NULL year last."""
    return order_by_key_asc(summarize(salaries, "work_year"), "work_year")


def avg_salary_by_company_size(salaries: DataFrame, jobs: DataFrame, eager: bool = True) -> DataFrame:
    """Mean salary and pair count per company size over the many-to-many join on title."""
    out = summarize_through(salaries, jobs, "job_title", "company_size", eager=eager)
    return order_by_measure_desc(out, "avg_salary", "company_size")


def avg_salary_by_remote_ratio(salaries: DataFrame, jobs: DataFrame, eager: bool = True) -> DataFrame:
    """Mean salary and pair count per remote-work share over the many-to-many join on title."""
    out = summarize_through(salaries, jobs, "job_title", "remote_ratio", eager=eager)
    return order_by_measure_desc(out, "avg_salary", "remote_ratio")


MART_BUILDERS = {
    "avg_salary_by_job_title": lambda s, j, e, eager: avg_salary_by_job_title(s, j, eager),
    "salary_distribution_by_experience": lambda s, j, e, eager: salary_distribution_by_experience(s, e, eager),
    "salary_trends_over_years": lambda s, j, e, eager: salary_trends_over_years(s),
    "avg_salary_by_company_size": lambda s, j, e, eager: avg_salary_by_company_size(s, j, eager),
    "avg_salary_by_remote_ratio": lambda s, j, e, eager: avg_salary_by_remote_ratio(s, j, eager),
}


def build_mart(name: str, salaries: DataFrame, jobs: DataFrame, employees: DataFrame,
               eager: bool = True) -> DataFrame:
    """One mart, by its published name, from the three silver tables."""
    return MART_BUILDERS[name](salaries, jobs, employees, eager)


def build_marts(salaries: DataFrame, jobs: DataFrame, employees: DataFrame,
                eager: bool = True) -> dict[str, DataFrame]:
    """All five marts from the three silver tables, keyed by their published names."""
    return {name: build_mart(name, salaries, jobs, employees, eager) for name in MART_BUILDERS}


MART_ORDER = {
    "avg_salary_by_job_title": ("measure", "avg_salary", "job_title"),
    "salary_distribution_by_experience": ("measure", "avg_salary", "experience_level"),
    "salary_trends_over_years": ("key", None, "work_year"),
    "avg_salary_by_company_size": ("measure", "avg_salary", "company_size"),
    "avg_salary_by_remote_ratio": ("measure", "avg_salary", "remote_ratio"),
}


def sort_mart(df: DataFrame, name: str) -> DataFrame:
    """Order a stored mart as it is published; stored tables carry no order."""
    kind, measure, key = MART_ORDER[name]
    if kind == "key":
        return order_by_key_asc(df, key)
    return order_by_measure_desc(df, measure, key)


# Reference SQL (DuckDB) of the five marts over the raw table ``salary_history``.  It
# materializes the many-to-many joins, so it checks the eager aggregation above
# independently.
_SILVER = f"""WITH typed AS ({TYPED_HISTORY_SQL}),
jobs AS (SELECT DISTINCT job_title, employment_type, remote_ratio, company_location, company_size FROM typed),
employees AS (SELECT DISTINCT employee_residence, experience_level FROM typed)"""

AVG_SALARY_BY_JOB_TITLE_SQL = f"""{_SILVER}
SELECT j.job_title, avg(s.salary) AS avg_salary
FROM typed s JOIN jobs j ON s.job_title = j.job_title
GROUP BY j.job_title ORDER BY avg_salary DESC NULLS LAST, job_title ASC"""

SALARY_DISTRIBUTION_BY_EXPERIENCE_SQL = f"""{_SILVER}
SELECT e.experience_level, avg(s.salary) AS avg_salary, count(s.salary) AS count
FROM typed s JOIN employees e ON s.employee_residence = e.employee_residence
GROUP BY e.experience_level ORDER BY avg_salary DESC NULLS LAST, experience_level ASC NULLS LAST"""

SALARY_TRENDS_OVER_YEARS_SQL = f"""{_SILVER}
SELECT work_year, avg(salary) AS avg_salary, count(salary) AS count
FROM typed GROUP BY work_year ORDER BY work_year ASC NULLS LAST"""

AVG_SALARY_BY_COMPANY_SIZE_SQL = f"""{_SILVER}
SELECT j.company_size, avg(s.salary) AS avg_salary, count(s.salary) AS count
FROM typed s JOIN jobs j ON s.job_title = j.job_title
GROUP BY j.company_size ORDER BY avg_salary DESC NULLS LAST, company_size ASC NULLS LAST"""

AVG_SALARY_BY_REMOTE_RATIO_SQL = f"""{_SILVER}
SELECT j.remote_ratio, avg(s.salary) AS avg_salary, count(s.salary) AS count
FROM typed s JOIN jobs j ON s.job_title = j.job_title
GROUP BY j.remote_ratio ORDER BY avg_salary DESC NULLS LAST, remote_ratio ASC NULLS LAST"""
