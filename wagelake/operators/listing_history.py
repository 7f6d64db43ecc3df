"""How listings and what they ask for develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.text import normalize_text
from wagelake.functions.timeparts import utc_date
from wagelake.operators.listings import CURRENT_ORDER

#: The fields whose changes make a new version of a listing.
TRACKED = ["job_title", "company_name", "location", "salary_estimate"]
#: Number of URLs, those with the most rows, whose rows are not ordered in one task.
FREQUENT_URLS = 1000


def listing_version_history(listings: DataFrame, frequent_urls: int = FREQUENT_URLS) -> DataFrame:
    """Dated versions of each URL: a new one whenever a tracked field changes, also back to an earlier state.

    A URL seen in a large share of all rows must not be ordered in one task.
    So the ``frequent_urls`` URLs with the most rows are ordered day by day.
    Any other URL holds less than one in ``frequent_urls`` of all rows and is
    ordered as a whole, which takes a single shuffle.
    """
    rows = listings.where("url IS NOT NULL").select("url", *CURRENT_ORDER, F.struct(*TRACKED).alias("_state"))
    # Ties are broken by URL, so that both joins see the same URLs.
    most_seen = rows.groupBy("url").count().orderBy(F.desc("count"), "url").limit(frequent_urls).select("url")
    whole = _versions_by_url(rows.join(F.broadcast(most_seen), "url", "left_anti"))
    return whole.unionByName(_versions_by_day(rows.join(F.broadcast(most_seen), "url", "left_semi")))


def _versions_by_url(rows: DataFrame) -> DataFrame:
    """Versions of URLs whose rows fit in one task."""
    in_url = Window.partitionBy("url").orderBy(*CURRENT_ORDER, "_state")
    versions = (
        rows.withColumn("_new", (~F.lag("_state").over(in_url).eqNullSafe(F.col("_state"))).cast("long"))
        .withColumn("version", F.sum("_new").over(in_url.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("url", "version")
        .agg(F.first("_state").alias("_state"), F.min(F.struct("fetched_at")).alias("_from"),
             F.count(F.lit(1)).alias("sightings"))
    )
    following = F.lead("_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.withColumn("_to", following).select(
        "url", "version", "_state.*", F.col("_from.fetched_at").alias("valid_from"),
        F.col("_to.fetched_at").alias("valid_to"), "sightings"
    )


def _versions_by_day(rows: DataFrame) -> DataFrame:
    """Versions of URLs with any number of rows.

    Rows are ordered within a URL's day, where equal neighbours form pieces;
    only the first and last state of each day are then compared across days,
    which numbers the pieces.
    """
    rows = rows.withColumn("_day", utc_date("fetched_at"))
    in_day = Window.partitionBy("url", "_day").orderBy(*CURRENT_ORDER, "_state")
    before = F.lag("_state").over(in_day)
    pieces = (
        rows.withColumn("_changed", (before.isNotNull() & (before != F.col("_state"))).cast("long"))
        .withColumn("_piece", F.sum("_changed").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("url", "_day", "_piece")
        .agg(F.first("_state").alias("_state"), F.min(F.struct("fetched_at")).alias("_from"),
             F.count(F.lit(1)).alias("sightings"))
    )
    days = Window.partitionBy("url").orderBy("_day")
    numbered = (
        pieces.groupBy("url", "_day")
        .agg(F.min_by("_state", "_piece").alias("_first"), F.max_by("_state", "_piece").alias("_last"),
             F.max("_piece").alias("_changes"))
        .withColumn("_new", (~F.lag("_last").over(days).eqNullSafe(F.col("_first"))).cast("long"))
        .select(F.col("url").alias("_of"), F.col("_day").alias("_on"),
                (F.sum(F.col("_new") + F.col("_changes")).over(days) - F.col("_changes")).alias("_number"))
    )
    same_day = (F.col("url") == F.col("_of")) & F.col("_day").eqNullSafe(F.col("_on"))
    versions = (
        pieces.join(numbered, same_day)
        .groupBy("url", (F.col("_number") + F.col("_piece")).alias("version"))
        .agg(F.first("_state").alias("_state"), F.min("_from").alias("_from"), F.sum("sightings").alias("sightings"))
    )
    following = versions.select("url", (F.col("version") - 1).alias("version"), F.col("_from.fetched_at").alias("valid_to"))
    return versions.join(following, ["url", "version"], "left").select(
        "url", "version", "_state.*", F.col("_from.fetched_at").alias("valid_from"), "valid_to", "sightings"
    )


def open_listings_by_day(listings: DataFrame) -> DataFrame:
    """Per UTC day: listings open, newly opened and seen for the last time, days without any included.

    A listing is open from its first to its last sighting.  The running
    totals are taken over one row per calendar day.
    """
    day = utc_date("fetched_at")
    spans = listings.where("url IS NOT NULL AND fetched_at IS NOT NULL").groupBy("url").agg(
        F.min(day).alias("first"), F.max(day).alias("last")
    )
    moves = spans.select(F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("last_seen")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("last_seen")),
    )).alias("m")).groupBy("m.day").agg(F.sum("m.opened").alias("opened"), F.sum("m.last_seen").alias("last_seen"))
    calendar = moves.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    daily = calendar.join(moves, "day", "left").fillna(0, ["opened", "last_seen"])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    still_open = F.sum(F.col("opened") - F.col("last_seen")).over(so_far) + F.col("last_seen")
    return daily.select("day", still_open.alias("open_listings"), "opened", "last_seen")


def description_term_trends(listings: DataFrame) -> DataFrame:
    """Per UTC month and term of the descriptions: listings that hold it, and their share of the month's listings.

    Terms are runs of letters, marks and digits, whatever their case or width.
    """
    described = listings.where("url IS NOT NULL AND job_description IS NOT NULL").select(
        F.trunc(utc_date("fetched_at"), "month").alias("month"), "url", "job_description"
    )
    terms = F.regexp_extract_all(normalize_text("job_description"), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))
    holding = described.select("month", "url", F.explode(F.array_distinct(terms)).alias("term")).distinct()
    per_month = described.groupBy("month").agg(F.count_distinct("url").alias("_all"))
    return holding.groupBy("month", "term").agg(F.count(F.lit(1)).alias("listings")).join(per_month, "month").select(
        "month", "term", "listings", (F.col("listings") / F.col("_all")).alias("share")
    )


# Reference SQL (DuckDB) over the table ``job_listings``.
LISTING_VERSION_HISTORY_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(job_title) OVER w IS DISTINCT FROM job_title
                   OR lag(company_name) OVER w IS DISTINCT FROM company_name
                   OR lag(location) OVER w IS DISTINCT FROM location
                   OR lag(salary_estimate) OVER w IS DISTINCT FROM salary_estimate THEN 1 ELSE 0 END AS starts,
         row_number() OVER w AS place
  FROM job_listings WHERE url IS NOT NULL
  WINDOW w AS (PARTITION BY url ORDER BY fetched_at NULLS FIRST, run_id NULLS FIRST, card_pos NULLS FIRST,
               job_title NULLS FIRST, company_name NULLS FIRST, location NULLS FIRST, salary_estimate NULLS FIRST)),
numbered AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY url ORDER BY place) AS BIGINT) AS version FROM marked),
versions AS (
  SELECT url, version, min(job_title) AS job_title, min(company_name) AS company_name, min(location) AS location,
         min(salary_estimate) AS salary_estimate, first(fetched_at ORDER BY place) AS valid_from, count(*) AS sightings
  FROM numbered GROUP BY url, version)
SELECT url, version, job_title, company_name, location, salary_estimate, valid_from,
       lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to, sightings
FROM versions"""

OPEN_LISTINGS_BY_DAY_SQL = """
WITH spans AS (
  SELECT url, min(CAST(timezone('UTC', fetched_at) AS DATE)) AS first, max(CAST(timezone('UTC', fetched_at) AS DATE)) AS last
  FROM job_listings WHERE url IS NOT NULL AND fetched_at IS NOT NULL GROUP BY url),
days AS (SELECT CAST(unnest(generate_series(min(first), max(last), INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT day, count(url) AS open_listings, count(url) FILTER (first = day) AS opened,
       count(url) FILTER (last = day) AS last_seen
FROM days LEFT JOIN spans ON day BETWEEN first AND last GROUP BY day"""
