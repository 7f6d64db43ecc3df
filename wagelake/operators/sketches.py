"""Approximate summaries: distinct counts, frequent items and quantiles.

They use Spark's mergeable sketches, which aggregate partially inside each
task and merge small fixed-size states in the shuffle: HyperLogLog++ for
distinct counts and the Greenwald-Khanna summary for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_urls_by_company(listings: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Per employer: its rows and an estimate of its distinct non-NULL URLs.

    The sketch lists the hashes themselves while they are few, so the many
    employers with few URLs need little memory and get their exact number;
    from a few thousand on it is off by about 1% (2^14 registers).
    """
    return listings.where(F.col("company_name").isNotNull()).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_registers)), F.lit(0)).alias("est_urls"),
    )


def frequent_titles(listings: DataFrame, support: float = 0.01) -> DataFrame:
    """Titles held by at least ``support`` of the titled cards, with their counts.

    Counting per title with map-side combine ships only one partial count
    per title and task, which is as cheap as merging frequent-item sketches
    and gives exact counts, so every title at or above the support is
    reported and none below it.  The threshold compares with the total, a
    scalar subquery over the same counts.
    """
    counts = (
        listings.where(F.col("job_title").isNotNull())
        .groupBy("job_title")
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(support) * total).select("job_title", "est_rows")


def approx_salary_quantiles_by_experience(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of US-dollar salary per experience level (NULL included).

    ``percentile_approx`` returns values of the data with a rank error of at
    most n / ``accuracy``.
    """
    q = F.percentile_approx("salary_in_usd", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = typed.where(F.col("salary_in_usd").isNotNull()).groupBy("experience_level").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select(
        "experience_level",
        "n",
        F.col("_q")[0].alias("p_25"),
        F.col("_q")[1].alias("p_50"),
        F.col("_q")[2].alias("p_75"),
        F.col("_q")[3].alias("p_90"),
    )


# Reference SQL (DuckDB) of the frequent titles at support 0.01, counted exactly.
FREQUENT_TITLES_SQL = """
WITH c AS (SELECT job_title, count(*) AS est_rows FROM job_listings WHERE job_title IS NOT NULL GROUP BY 1)
SELECT job_title, est_rows FROM c WHERE est_rows >= 0.01 * (SELECT sum(est_rows) FROM c)"""
