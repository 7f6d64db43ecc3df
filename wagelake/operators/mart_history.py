"""What each scraper run changes in the salary marts, for all runs at once.

A mart over a many-to-many join holds for each group ``g`` the sums over join
keys ``k`` of ``s(k) * m(k, g)`` and ``n(k) * m(k, g)`` (see ``marts``): salary sum and
count times the number of profiles.  A run raises ``s`` and ``n`` by its salaries and
``m`` by the profiles that no earlier row has.  So the history of a mart needs no
loop over runs: running totals of the additions give both factors after each run,
and their products, compared from one run to the next, the change of the mart.

Running totals are taken in two steps, over days and within a day, so that the
rows of a hot key are spread over as many tasks as there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.functions.timeparts import utc_date
from wagelake.schema import EMPLOYEE_COLUMNS, JOB_COLUMNS

_SUM = T.DecimalType(38, 0)
#: The mart, the column it groups by, and the join key and profile columns where it joins a dimension.
MARTS = [
    ("avg_salary_by_job_title", "job_title", None, None),
    ("salary_distribution_by_experience", "experience_level", "employee_residence", EMPLOYEE_COLUMNS),
    ("salary_trends_over_years", "work_year", None, None),
    ("avg_salary_by_company_size", "company_size", "job_title", JOB_COLUMNS),
    ("avg_salary_by_remote_ratio", "remote_ratio", "job_title", JOB_COLUMNS),
]


def run_times(listings: DataFrame) -> DataFrame:
    """(run_id, at): each run's place in time, by its last fetch, then its id."""
    return listings.groupBy("run_id").agg(F.max("fetched_at").alias("last")).select(
        "run_id", F.struct(utc_date("last").alias("day"), "last", "run_id").alias("at"))


def running_totals(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Add ``<value>_now`` to each change: the total of the value up to and with it, among rows of equal ``keys``.

    ``changes`` holds at most one row per keys and ``at``; NULL keys form a group.
    """
    day = F.col("at.day")
    daily = changes.groupBy(*keys, day.alias("_day")).agg(*[F.sum(v).cast(_SUM).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.select(*[F.col(k).alias(f"_{k}") for k in keys], "_day",
                           *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).cast(_SUM).alias(f"_{v}") for v in values])
    same = day == F.col("_day")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    so_far = Window.partitionBy(*keys, day).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    within = changes.withColumns({f"{v}_now": F.sum(v).over(so_far).cast(_SUM) for v in values})
    return within.join(carried, same).select(
        *changes.columns, *[(F.col(f"{v}_now") + F.col(f"_{v}")).cast(_SUM).alias(f"{v}_now") for v in values])


def _joined_changes(rows: DataFrame, group: str, on: str, profile: list[str]) -> DataFrame:
    """Per group and time what the mart's salary sum and count gain, for a mart joined on ``on``."""
    keyed = rows.where(F.col(on).isNotNull())
    salaries = keyed.groupBy(on, "at").agg(F.sum(F.col("salary").cast(_SUM)).cast(_SUM).alias("s"), F.count("salary").alias("n"))
    first_seen = keyed.groupBy(*profile).agg(F.min("at").alias("at"))
    profiles = first_seen.groupBy(on, group, "at").agg(F.count("*").alias("m"))
    # Each group of a key sees all salaries of the key, those before its own first profile included.
    groups = profiles.select(F.col(on).alias("_on"), group).distinct()
    nothing = F.lit(0).cast(_SUM)
    events = salaries.join(groups, F.col(on) == F.col("_on")).select(on, group, "at", "s", "n", F.lit(0).alias("m")).unionByName(
        profiles.select(on, group, "at", nothing.alias("s"), F.lit(0).alias("n"), "m"))
    together = events.groupBy(on, group, "at").agg(*[F.sum(v).cast(_SUM).alias(v) for v in ("s", "n", "m")])
    now = running_totals(together, [on, group], ["s", "n", "m"])
    before = {v: F.col(f"{v}_now") - F.col(v) for v in ("s", "n", "m")}
    return now.groupBy(group, "at").agg(*[
        F.sum((F.col(f"{v}_now") * F.col("m_now") - before[v] * before["m"]).cast(_SUM)).cast(_SUM).alias(v) for v in ("s", "n")])


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total.cast("double"), count.cast("double"))


def mart_changes(history: DataFrame, batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, mart and group whose count the run raises: mean and count before and after.

    ``history`` is the dataset before the first run; ``batches`` the dataset rows
    that runs append, with ``run_id``; ``runs`` what ``run_times`` returns.  Rows
    have salaries.  The title mart shows no count; its titles' salaries are counted.
    """
    start = F.struct(F.lit("0001-01-01").cast("date").alias("day"), F.lit(None).cast("timestamp").alias("last"),
                     F.lit(None).cast("long").alias("run_id"))
    rows = history.withColumn("at", start).unionByName(batches.join(runs, "run_id").drop("run_id"))
    out = []
    for mart, group, on, profile in MARTS:
        if on is None:
            kept = rows.where(F.col(group).isNotNull()) if group == "job_title" else rows
            gains = kept.groupBy(group, "at").agg(F.sum(F.col("salary").cast(_SUM)).cast(_SUM).alias("s"), F.count("salary").alias("n"))
        else:
            gains = _joined_changes(rows, group, on, profile)
        gained = gains.select(F.lit(mart).alias("mart"), F.col(group).cast("string").alias("group_value"), "at", "s", F.col("n").cast(_SUM).alias("n"))
        out.append(running_totals(gained, ["mart", "group_value"], ["s", "n"]))
    changes = out[0]
    for x in out[1:]:
        changes = changes.unionByName(x)
    s, n, old_n = F.col("s_now"), F.col("n_now"), F.col("n_now") - F.col("n")
    return changes.where(F.col("at.run_id").isNotNull() & (F.col("n") > 0)).select(
        F.col("at.run_id").alias("run_id"), "mart", "group_value", _mean(s - F.col("s"), old_n).alias("old_avg"),
        _mean(s, n).alias("new_avg"), old_n.cast("long").alias("old_count"), n.cast("long").alias("new_count"))
