"""Report jobs over the input tables: each reads what it needs and returns a DataFrame.

These are the analytic views that are not part of the medallion jobs:
row-level summaries, listing tracking, data-quality views, sketches and
grouping of names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.urls import DEFAULT_SEARCH_TEMPLATE, search_url
from wagelake.operators import components, listing_history, listings, market, models, quality, sketches, summaries, titles
from wagelake.operators.dimensions import fact_salaries
from wagelake.plans import inputs
from wagelake.schema import REQUIRED_LISTING_FIELDS
from wagelake.sources.html_cards import extract_cards
from wagelake.sources.tables import run_folder
from wagelake.streaming.listings import ListingUpsert


# Row-level salary summaries of the typed dataset.

def raw_salary_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean salary and salary count per title, each observation once."""
    return summaries.raw_salary_by_title(inputs.typed_history(spark, data_dir))


def raw_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary and count per experience level, without the residence fan-out."""
    return summaries.raw_salary_by(inputs.typed_history(spark, data_dir), "experience_level")


def raw_salary_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary and count per company size, without the title fan-out."""
    return summaries.raw_salary_by(inputs.typed_history(spark, data_dir), "company_size")


def raw_salary_by_remote_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary and count per remote ratio, without the title fan-out."""
    return summaries.raw_salary_by(inputs.typed_history(spark, data_dir), "remote_ratio")


def avg_salary_usd_by_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean US-dollar salary per title."""
    return summaries.avg_salary_usd_by_job_title(inputs.typed_history(spark, data_dir))


def salary_by_title_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary and count per (title, year)."""
    return summaries.salary_by_title_and_year(inputs.typed_history(spark, data_dir))


def salary_yoy_change_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of the mean salary per title."""
    return summaries.salary_yoy_change_by_title(inputs.typed_history(spark, data_dir))


def top_titles_per_year(spark: SparkSession, data_dir: str, k: int = 5, min_count: int = 30) -> DataFrame:
    """The best-paid titles of each year among titles with enough salaries."""
    return summaries.top_titles_per_year(inputs.typed_history(spark, data_dir), k, min_count)


def salary_usd_by_residence_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean US-dollar salary and count per (residence, experience level)."""
    return summaries.salary_usd_by_residence_level(inputs.typed_history(spark, data_dir))


def currency_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each currency within each year."""
    return summaries.currency_mix_by_year(inputs.typed_history(spark, data_dir))


def remote_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of on-site, hybrid and remote observations per year."""
    return summaries.remote_share_by_year(inputs.typed_history(spark, data_dir))


def salary_band_histogram(spark: SparkSession, data_dir: str, width: int = 10000) -> DataFrame:
    """US-dollar salary histogram per experience level."""
    return summaries.salary_band_histogram(inputs.typed_history(spark, data_dir), width)


def salary_by_size_and_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary and count per (company size, remote ratio)."""
    return summaries.salary_by_size_and_remote(inputs.typed_history(spark, data_dir))


def median_salary_usd_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median US-dollar salary per title."""
    return summaries.median_salary_usd_by_title(inputs.typed_history(spark, data_dir))


def title_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary rows, profiles and join pairs per title."""
    return summaries.title_fanout(inputs.typed_history(spark, data_dir))


def residence_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary rows, levels and join pairs per residence."""
    return summaries.residence_fanout(inputs.typed_history(spark, data_dir))


def mart_fanout_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart figures next to row-level figures for the experience, size and remote marts."""
    return summaries.mart_fanout_effect(inputs.typed_history(spark, data_dir))


def implied_usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """US dollars per unit of each currency and year, from rows carrying both salaries."""
    return summaries.implied_usd_rates(inputs.typed_history(spark, data_dir))


def approx_salary_quantiles_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate US-dollar salary quartiles and 90th percentile per level."""
    return sketches.approx_salary_quantiles_by_experience(inputs.typed_history(spark, data_dir))


# Data quality of the raw dataset.

def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank, distinct and unparseable values per raw column."""
    return quality.history_profile(inputs.raw_history(spark, data_dir))


def duplicate_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that occur more than once, with their copies."""
    return quality.duplicate_history_rows(inputs.raw_history(spark, data_dir))


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title spellings that differ only in case, width or white space."""
    return quality.title_variants(inputs.raw_history(spark, data_dir))


# Listing cards.

def listing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards carrying every required field."""
    return listings.listing_required_fields(inputs.listings(spark, data_dir))


def listing_rejects(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cards lacking a required field, written to a quarantine table and read back."""
    target = path or run_folder(spark, "listing-rejects")
    listings.listing_rejects(inputs.listings(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def first_listing_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """First card of each URL within each run."""
    return listings.first_listing_per_url(inputs.listings(spark, data_dir))


def run_quota_listings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First ten unique, complete cards of each run."""
    return listings.run_quota_listings(inputs.listings(spark, data_dir), n)


def listing_batch_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraper runs as salary-dataset rows."""
    return listings.listing_batch_conform(inputs.listings(spark, data_dir))


def clean_salary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct salary text with its literal parse."""
    return listings.clean_salary_text(inputs.listings(spark, data_dir))


def listing_salary_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct salary text with the pay range, currency and period it states."""
    return listings.listing_salary_offers(inputs.listings(spark, data_dir))


def unseen_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each URL under the first run that shows it."""
    return listings.unseen_listings(inputs.listings(spark, data_dir))


def listing_current_state(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest sighting per URL with first_seen and sightings, merged into a listings table.

    The cards are merged into a URL-keyed table the way the streaming upsert
    merges each micro-batch.  The merge (latest sighting, least first_seen,
    summed sightings) is associative, so merging all runs at once gives the
    table that merging them run by run would, and rerunning the merge after a
    stop rewrites the same table version.
    """
    cards = inputs.listings(spark, data_dir)
    job = ListingUpsert(spark, root or run_folder(spark, "listings-table"))
    job.process(cards, 0)
    return job.current().select(
        "url", "run_id", "fetched_at", "card_pos", "job_title", "salary_estimate", "job_description", "rating",
        "company_name", "location", "first_seen", "sightings",
    )


def listing_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of a listing's salary text between consecutive sightings."""
    return listings.listing_salary_changes(inputs.listings(spark, data_dir))


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting, runs and sightings per URL."""
    return listings.listing_lifetimes(inputs.listings(spark, data_dir))


def listing_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of each listing, one per stretch of equal title, company, location and salary text."""
    return listing_history.listing_version_history(inputs.listings(spark, data_dir))


def open_listings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings open, newly opened and last seen per UTC day."""
    return listing_history.open_listings_by_day(inputs.listings(spark, data_dir))


def description_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of the listing descriptions per month, with the share of listings that hold each."""
    return listing_history.description_term_trends(inputs.listings(spark, data_dir))


def salary_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations that the next load of the salary fact table adds, loses or repeats differently."""
    return quality.salary_load_diff(inputs.prior_salaries(spark, data_dir),
                                    fact_salaries(inputs.typed_history(spark, data_dir)))


def daily_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards, distinct URLs and runs per UTC day."""
    return listings.daily_listing_counts(inputs.listings(spark, data_dir))


def company_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings, rated sightings and mean rating per employer."""
    return listings.company_rating_summary(inputs.listings(spark, data_dir))


def listing_salary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, priced rows, distinct URLs and mean parsed salary per location text."""
    return listings.listing_salary_by_location(inputs.listings(spark, data_dir))


def unknown_listing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing titles that the salary dataset never carries."""
    return listings.unknown_listing_titles(inputs.listings(spark, data_dir), inputs.raw_history(spark, data_dir))


def approx_distinct_urls_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct URLs per employer."""
    return sketches.approx_distinct_urls_by_company(inputs.listings(spark, data_dir))


def approx_frequent_titles(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Titles held by at least ``support`` of the titled cards."""
    return sketches.frequent_titles(inputs.listings(spark, data_dir), support)


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer names grouped by shared URLs and normalized spelling."""
    return components.company_alias_groups(inputs.listings(spark, data_dir))


def listing_title_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing title with the canonical salary-dataset title it maps to."""
    return titles.match_titles(inputs.listings(spark, data_dir), inputs.raw_history(spark, data_dir))


def listing_pay_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pay that each current listing offers next to the dataset's US-dollar salaries for its title."""
    return market.pay_vs_market(inputs.listings(spark, data_dir), inputs.typed_history(spark, data_dir))


# Models over the typed dataset.

def salary_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lacking a US-dollar salary, scored by a model trained on the rows that have one."""
    return models.score_unlabelled_salaries(inputs.typed_history(spark, data_dir))


def experience_level_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with NULL experience levels filled by a model of title and salary."""
    return models.impute_experience_level(inputs.typed_history(spark, data_dir))


# Search pages and keywords.

def search_seed_urls(spark: SparkSession, data_dir: str, template: str = DEFAULT_SEARCH_TEMPLATE) -> DataFrame:
    """The search URL of every keyword."""
    kw = inputs.search_keywords(spark, data_dir)
    return kw.select("keyword_id", "keyword", search_url(F.col("keyword"), template).alias("url"))


def listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job cards of the stored search pages."""
    return extract_cards(inputs.search_pages(spark, data_dir))


def keyword_listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword: pages, cards, distinct card URLs and incomplete cards."""
    pages = inputs.search_pages(spark, data_dir)
    cards = extract_cards(pages, keep=["keyword_id"])
    incomplete = F.lit(False)
    for f in REQUIRED_LISTING_FIELDS:
        incomplete = incomplete | F.col(f).isNull()
    card_counts = cards.groupBy("keyword_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct("url").alias("distinct_urls"),
        F.count(F.when(incomplete, 1)).alias("incomplete_cards"),
    )
    page_counts = pages.groupBy("keyword_id").agg(F.count(F.lit(1)).alias("pages"))
    kw = inputs.search_keywords(spark, data_dir).select("keyword_id", "keyword")
    out = kw.join(page_counts, "keyword_id", "left").join(card_counts, "keyword_id", "left")
    return out.select(
        "keyword_id",
        "keyword",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["pages", "cards", "distinct_urls", "incomplete_cards"]],
    )


# Reference SQL (DuckDB) of the search URLs with the default template.
SEARCH_SEED_URLS_SQL = """
SELECT keyword_id, keyword,
       'https://jobs.example.com/Job/' || keyword || '-jobs-SRCH_KO0,' || CAST(length(keyword) AS VARCHAR) || '.htm'
         AS url
FROM search_keywords"""
