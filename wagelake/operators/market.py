"""Offered pay of listings next to the salaries that the dataset has for the same title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.pay_text import pay_offer
from wagelake.operators.titles import contained_titles, worded
from wagelake.sources.tables import land


def current_offers(listings: DataFrame) -> DataFrame:
    """(url, job_title, low, high, currency) of the latest sighting of each URL that states a currency and yearly pay."""
    order = ["fetched_at", "run_id", "card_pos", "job_title", "salary_estimate"]
    latest = listings.where(F.col("url").isNotNull()).groupBy("url").agg(F.max(F.struct(*order)).alias("now"))
    offers = latest.select("url", "now.job_title", pay_offer(F.col("now.salary_estimate")).alias("offer"))
    return offers.select("url", "job_title", "offer.*").where("currency IS NOT NULL AND period = 'year'").drop("period")


def ranks(values: DataFrame, asked: DataFrame) -> DataFrame:
    """For each (words, value) of ``asked`` how many rows of ``values`` (words, value, n) lie below.

    Both are merged into one order with a running count, which takes one sort
    where a join on ``<`` would pair every offer with every salary.  Equal
    values are added up first, so a hot title brings its distinct values only.
    """
    counted = values.groupBy("words", "value").agg(F.sum("n").alias("n"))
    together = counted.select("words", "value", "n", F.lit(False).alias("asked")).unionByName(
        asked.select("words", "value", F.lit(0).alias("n"), F.lit(True).alias("asked")).distinct())
    # An asked value comes before equal ones, which are not below it.
    so_far = Window.partitionBy("words").orderBy("value", F.desc("asked")).rowsBetween(Window.unboundedPreceding, -1)
    return together.withColumn("below", F.coalesce(F.sum("n").over(so_far), F.lit(0))).where("asked").select("words", "value", "below")


def medians(values: DataFrame) -> DataFrame:
    """Rows and exact median of ``values`` (words, value, n) per words; the mean of the two middle values if their number is even."""
    counted = values.groupBy("words", "value").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("words")
    up_to = own.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.select("words", "value", F.sum("n").over(up_to).alias("up_to"), F.sum("n").over(own).alias("market_rows"))
    middle = [F.min(F.when(2 * F.col("up_to") >= F.col("market_rows") + k, F.col("value"))) for k in (0, 1)]
    return placed.groupBy("words", "market_rows").agg(((middle[0] + middle[1]) / 2).alias("median_usd"))


def pay_vs_market(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Per current listing with yearly pay and a known title: its offer in US dollars, and where that lies in the market.

    ``market_title`` is the dataset's title that the listing's title contains.
    The offer is the middle of its range; euros convert at the rate that the
    dataset's own EUR rows imply.  The market is every salary in US dollars
    whose title has the same words.  ``share_below`` is the part of it that pays
    less than the offer.
    """
    offers = current_offers(listings)
    known = worded(history)
    titled = offers.join(contained_titles(worded(offers), known), "job_title")
    euros = history.where("salary_currency = 'EUR' AND salary > 0 AND salary_in_usd > 0")
    rate = euros.agg(F.try_divide(F.sum(F.col("salary_in_usd").cast("decimal(38,0)")).cast("double"),
                                  F.sum(F.col("salary").cast("decimal(38,0)")).cast("double"))).scalar()
    offered = F.coalesce((F.col("low") + F.col("high")) / 2, "high")
    priced = land(titled.select("url", F.col("contained_title").alias("market_title"), F.col("contained_words").alias("words"), (
        offered * F.when(F.col("currency") == "EUR", rate).otherwise(1.0)).alias("value")), "priced-offers")
    values = land(history.where("salary_in_usd IS NOT NULL").groupBy("job_title", "salary_in_usd").agg(F.count("*").alias("n")).join(
        known, "job_title").select("words", F.col("salary_in_usd").cast("double").alias("value"), "n"), "market-salaries")
    return priced.join(medians(values), "words", "left").join(
        ranks(values, priced.where("value IS NOT NULL")), ["words", "value"], "left").select(
        "url", "market_title", F.col("value").alias("offer_usd"), F.coalesce("market_rows", F.lit(0)).cast("long").alias("market_rows"),
        "median_usd", F.try_divide(F.col("below").cast("double"), F.col("market_rows").cast("double")).alias("share_below"))
