"""Cleaning and tracking of scraped listing cards.

A scraper run shows up to a few dozen cards; the same listing (its URL) is
seen again in later runs, a card can repeat within a run, and some rows arrive
late.  The batch rules follow the scraper: a card must carry URL, company,
location, title and description; within a run only the first card of a URL
counts; a run contributes at most ten cards.  Across runs, listings are
tracked by URL.

Per-key "first" and "latest" rows are taken with ``min``/``max`` over a struct
whose leading fields are the ordering keys: a plain aggregate with map-side
partial aggregation, so a URL seen in a large share of all rows (a sponsored
listing) is reduced inside each task instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.numbers import PLAIN_DECIMAL
from wagelake.functions.pay_text import pay_offer
from wagelake.functions.salary_text import first_number
from wagelake.functions.timeparts import utc_date, utc_year
from wagelake.schema import LISTING_COLUMNS, RAW_COLUMNS, REQUIRED_LISTING_FIELDS, TYPED_SCHEMA


# Field names of a listing batch as the scraper emits it, and the column each becomes.
SCRAPER_FIELD_NAMES = {
    "Job Title": "job_title",
    "Salary Estimate": "salary_estimate",
    "Job Description": "job_description",
    "Rating": "rating",
    "Company Name": "company_name",
    "Location": "location",
    "URL": "url",
}


def from_scraper_fields(batch: DataFrame) -> DataFrame:
    """Rename a batch with the scraper's field names to the listing column names."""
    return batch.withColumnsRenamed({k: v for k, v in SCRAPER_FIELD_NAMES.items() if k in batch.columns})


def has_required_fields(fields: list[str] = REQUIRED_LISTING_FIELDS) -> Column:
    """True when every required field is non-NULL; empty text counts as present."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


def listing_required_fields(listings: DataFrame, fields: list[str] = REQUIRED_LISTING_FIELDS) -> DataFrame:
    """Cards that carry every required field, repeats kept."""
    return listings.where(has_required_fields(fields))


def listing_rejects(listings: DataFrame, fields: list[str] = REQUIRED_LISTING_FIELDS) -> DataFrame:
    """Cards lacking a required field, with ``missing_fields`` naming them in check order."""
    missing = F.filter(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]), lambda x: x.isNotNull()
    )
    return listings.where(~has_required_fields(fields)).withColumn("missing_fields", missing)


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the smallest ``order`` values per ``keys`` (ties: any one of the tied rows).

    ``min`` of a struct led by the ordering columns is a partial aggregate, so
    it never sorts a whole group in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values per ``keys``."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def first_listing_per_url(listings: DataFrame) -> DataFrame:
    """First card (smallest card_pos) of each URL within each run; NULL URLs dropped."""
    out = first_per_key(listings.where(F.col("url").isNotNull()), ["run_id", "url"], ["card_pos"])
    return out.select("run_id", "url", "card_pos", "fetched_at", "job_title", "salary_estimate",
                      "job_description", "rating", "company_name", "location")


def run_quota(df: DataFrame, run: str = "run_id", pos: str = "card_pos", url: str = "url",
              n: int = 10) -> DataFrame:
    """Rank the unique cards of each run by position (ties by URL) and keep ranks 1 to ``n``.

    The quota is the scraper's own limit per run, not a sample.
    """
    w = Window.partitionBy(run).orderBy(F.asc(pos), F.asc(url))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def run_quota_listings(listings: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` unique, complete cards of each run: run_id, url, card_pos, rank.

    The cards are shuffled once, by run: both the per-URL minimum and the
    ranking then run inside each run's partition.  A run holds a few dozen
    cards, so a map-side combine before the shuffle would save little.
    """
    complete = listings.where(has_required_fields()).select("run_id", "url", "card_pos")
    firsts = complete.repartition("run_id").groupBy("run_id", "url").agg(F.min("card_pos").alias("card_pos"))
    return run_quota(firsts, n=n).select("run_id", "url", "card_pos", F.col("rank").cast("int"))


def conform_cards(cards: DataFrame, run: str, pos: str, as_of: Column, n: int = 10, keep_run: bool = False) -> DataFrame:
    """Turn cards into salary-dataset rows, as the scraper did for each run.

    Keeps complete cards, the first card per URL within a run, then the first
    ``n`` cards of the run; renames location to company_location; stamps
    ``work_year`` from ``as_of`` (evaluated per run over all of its rows) and
    the currency ``EUR``; parses the salary text literally and drops cards
    whose salary does not parse.  The six columns a card lacks are NULL.  Cards
    of one position rank by URL, title, location and salary text, so the choice
    never depends on the order of rows.  ``keep_run`` adds the run's id in front.
    """
    # Check before anything is shuffled: long descriptions never leave the scan's task.
    slim = cards.select(
        run, "url", pos, "fetched_at", "job_title", "location",
        F.col("salary_estimate").isNull().alias("_unpriced"), F.col("salary_estimate").alias("_text"),
        has_required_fields().alias("_complete"),
    )
    stamped = slim.withColumn("_as_of", as_of)
    complete = stamped.where(F.col("_complete"))
    firsts = first_per_key(
        complete.select(run, "url", pos, "_as_of", "job_title", "location", "_unpriced", "_text"),
        [run, "url"],
        [pos, "job_title", "location", "_unpriced", "_text"],
    )
    kept = run_quota(firsts, run=run, pos=pos, n=n)
    typed = {f.name: f.dataType for f in TYPED_SCHEMA.fields}
    values = {
        "work_year": F.col("_as_of"),
        "job_title": F.col("job_title"),
        "salary": first_number(F.col("_text")),
        "salary_currency": F.lit("EUR"),
        "company_location": F.col("location"),
    }
    out = kept.select(
        *([run] if keep_run else []),
        *[(values[c] if c in values else F.lit(None)).cast(typed[c]).alias(c) for c in RAW_COLUMNS]
    )
    return out.where(F.col("salary").isNotNull())


def listing_batch_conform(listings: DataFrame, n: int = 10, keep_run: bool = False) -> DataFrame:
    """Dataset rows from scraper runs; ``work_year`` is the UTC year of the run's last fetch."""
    run_last = F.max("fetched_at").over(Window.partitionBy("run_id"))
    return conform_cards(listings, "run_id", "card_pos", utc_year(run_last), n, keep_run)


def drop_seen_urls(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Cards of ``batch`` whose URL is not among the ``url`` values of ``seen`` (an anti-join).

    Use it to skip listings processed by earlier runs; by default a listing
    seen again in a later run is appended again, as the scraper did.
    """
    return batch.join(seen.select("url").where(F.col("url").isNotNull()).distinct(), "url", "left_anti")


def clean_salary_text(listings: DataFrame) -> DataFrame:
    """Each distinct salary text (NULL included) with its literally parsed salary and row count."""
    return (
        listings.groupBy("salary_estimate")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("salary_estimate", first_number(F.col("salary_estimate")).alias("salary"), "rows")
    )


def listing_salary_offers(listings: DataFrame) -> DataFrame:
    """Each distinct salary text with the pay range, currency and period it states, and its row count."""
    texts = listings.where(F.col("salary_estimate").isNotNull()).groupBy("salary_estimate").agg(F.count(F.lit(1)).alias("rows"))
    return texts.withColumn("offer", pay_offer(F.col("salary_estimate"))).select("salary_estimate", "offer.*", "rows")


def unseen_listings(listings: DataFrame) -> DataFrame:
    """Each URL under the first run that shows it, with its smallest card_pos in that run.

    Runs are ordered by their last fetch time, ties by run id.
    """
    run_last = F.max("fetched_at").over(Window.partitionBy("run_id"))
    tagged = listings.select("run_id", "url", "card_pos", run_last.alias("_run_last")).where(
        F.col("url").isNotNull()
    )
    first = tagged.groupBy("url").agg(F.min(F.struct("_run_last", "run_id", "card_pos")).alias("_f"))
    return first.select(F.col("_f.run_id").alias("run_id"), "url",
                        F.col("_f.card_pos").alias("first_card_pos"))


CURRENT_ORDER = ["fetched_at", "run_id", "card_pos"]


def listing_current_state(listings: DataFrame) -> DataFrame:
    """One current row per URL: the latest sighting wins; with first_seen and sightings.

    Latest is by fetched_at, then run_id, then card_pos, so a late row never
    replaces newer data, though it counts in first_seen and sightings.
    """
    rest = [c for c in LISTING_COLUMNS if c not in CURRENT_ORDER and c != "url"]
    agg = listings.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.max(F.struct(*[F.col(c) for c in CURRENT_ORDER + rest])).alias("_l"),
        F.min("fetched_at").alias("first_seen"),
        F.count(F.lit(1)).alias("sightings"),
    )
    return agg.select(
        "url", "_l.run_id", "_l.fetched_at", "_l.card_pos", "_l.job_title", "_l.salary_estimate",
        "_l.job_description", "_l.rating", "_l.company_name", "_l.location", "first_seen", "sightings",
    )


def listing_salary_changes(listings: DataFrame) -> DataFrame:
    """Each sighting whose salary text differs (NULL-safe) from the URL's previous sighting.

    Sightings of a URL are ordered by fetched_at, run_id, card_pos.  To keep a
    URL seen in a large share of all rows from landing in one task, the
    ordering is split by UTC day: ``lag`` runs within each (url, day), and the
    first sighting of a day is compared with the last sighting of the URL's
    previous day that has one, found by a second ``lag`` over the last
    sightings of each day (one row per URL and day).
    """
    rows = listings.where(F.col("url").isNotNull()).select(
        "url", "run_id", "card_pos", "fetched_at", "salary_estimate", utc_date("fetched_at").alias("_day")
    )
    w = Window.partitionBy("url", "_day").orderBy(*CURRENT_ORDER)
    rows = (
        rows.withColumn("_prev", F.lag("salary_estimate").over(w))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
    )
    w_days = Window.partitionBy("url").orderBy("_day")
    boundary = rows.where("_is_last").select(
        "url", "_day",
        F.lag("salary_estimate").over(w_days).alias("_prev_day"),
        F.lag("_day").over(w_days).isNotNull().alias("_has_prev_day"),
    )
    joined = rows.join(boundary, ["url", "_day"])
    first_of_day = F.col("_rn") == 1
    old = F.when(first_of_day, F.col("_prev_day")).otherwise(F.col("_prev"))
    has_prev = ~first_of_day | F.col("_has_prev_day")
    return joined.where(has_prev & ~old.eqNullSafe(F.col("salary_estimate"))).select(
        "url", "run_id", "card_pos", "fetched_at", old.alias("old_salary_estimate"),
        F.col("salary_estimate").alias("new_salary_estimate"),
    )


def listing_lifetimes(listings: DataFrame) -> DataFrame:
    """Per URL: first and last sighting, distinct runs and sightings."""
    return listings.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("sightings"),
    )


def daily_listing_counts(listings: DataFrame) -> DataFrame:
    """Per UTC day of fetched_at: cards, distinct URLs and distinct runs, day ascending."""
    return (
        listings.groupBy(utc_date("fetched_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("url").alias("distinct_urls"),
            F.count_distinct("run_id").alias("runs"),
        )
        .orderBy("day")
    )


def rating_value(c: Column | str) -> Column:
    """Employer rating text as a number: trimmed decimal text; other text and -1 give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    value = F.when(c.rlike(PLAIN_DECIMAL), F.regexp_replace(c, r"^\s+|\s+$", "").try_cast("double"))
    return F.when(value != -1, value)


def company_rating_summary(listings: DataFrame) -> DataFrame:
    """Per employer: distinct listing URLs, rated sightings and mean rating."""
    r = rating_value("rating")
    return listings.where(F.col("company_name").isNotNull()).groupBy("company_name").agg(
        F.count_distinct("url").alias("listings"),
        F.count(r).alias("rated_rows"),
        F.avg(r).alias("avg_rating"),
    )


def listing_salary_by_location(listings: DataFrame) -> DataFrame:
    """Per location text (NULL included): rows, priced rows, distinct URLs, mean parsed salary."""
    s = first_number(F.col("salary_estimate"))
    return listings.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(s).alias("priced_rows"),
        F.count_distinct("url").alias("distinct_urls"),
        F.avg(s.cast("double")).alias("avg_parsed_salary"),
    )


def unknown_listing_titles(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Listing titles that no salary row carries exactly, with rows and distinct URLs."""
    # Distinct first: a title held by a tenth of all rows is then one row in the join.
    known = history.select("job_title").where(F.col("job_title").isNotNull()).distinct()
    per_title = listings.where(F.col("job_title").isNotNull()).groupBy("job_title").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("distinct_urls")
    )
    return per_title.join(known, "job_title", "left_anti")


# Reference SQL (DuckDB) of the listing jobs above, over the table ``job_listings``
# (and ``salary_history`` for unknown titles).
_REQUIRED_SQL = ("url IS NOT NULL AND company_name IS NOT NULL AND location IS NOT NULL "
                 "AND job_title IS NOT NULL AND job_description IS NOT NULL")
_FIRST_NUMBER_SQL = "TRY_CAST(nullif(regexp_extract(regexp_replace({c}, '[^0-9-]', '', 'g'), '[0-9]+', 0), '') AS BIGINT)"

LISTING_REQUIRED_FIELDS_SQL = f"SELECT * FROM job_listings WHERE {_REQUIRED_SQL}"

LISTING_REJECTS_SQL = f"""
SELECT *, list_filter([CASE WHEN url IS NULL THEN 'url' END, CASE WHEN company_name IS NULL THEN 'company_name' END,
                       CASE WHEN location IS NULL THEN 'location' END, CASE WHEN job_title IS NULL THEN 'job_title' END,
                       CASE WHEN job_description IS NULL THEN 'job_description' END], lambda x: x IS NOT NULL)
       AS missing_fields
FROM job_listings WHERE NOT ({_REQUIRED_SQL})"""

FIRST_LISTING_PER_URL_SQL = """
SELECT run_id, url, card_pos, fetched_at, job_title, salary_estimate, job_description, rating, company_name, location
FROM job_listings WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY card_pos) = 1"""

RUN_QUOTA_LISTINGS_SQL = f"""
WITH firsts AS (SELECT run_id, url, min(card_pos) AS card_pos FROM job_listings WHERE {_REQUIRED_SQL} GROUP BY 1, 2)
SELECT run_id, url, card_pos, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY card_pos, url) AS rank FROM firsts)
WHERE rank <= 10"""

LISTING_BATCH_CONFORM_SQL = f"""
WITH runs AS (SELECT run_id, max(fetched_at) AS last_fetch FROM job_listings GROUP BY 1),
firsts AS (SELECT * FROM job_listings WHERE {_REQUIRED_SQL}
           QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY card_pos) = 1),
kept AS (SELECT * FROM firsts QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY card_pos, url) <= 10)
SELECT CAST(year(timezone('UTC', r.last_fetch)) AS INTEGER) AS work_year,
       CAST(NULL AS VARCHAR) AS experience_level, CAST(NULL AS VARCHAR) AS employment_type, k.job_title,
       {_FIRST_NUMBER_SQL.format(c='k.salary_estimate')} AS salary, 'EUR' AS salary_currency,
       CAST(NULL AS BIGINT) AS salary_in_usd, CAST(NULL AS VARCHAR) AS employee_residence,
       CAST(NULL AS INTEGER) AS remote_ratio, k.location AS company_location, CAST(NULL AS VARCHAR) AS company_size
FROM kept k JOIN runs r USING (run_id)
WHERE {_FIRST_NUMBER_SQL.format(c='k.salary_estimate')} IS NOT NULL"""

CLEAN_SALARY_TEXT_SQL = f"""
SELECT salary_estimate, {_FIRST_NUMBER_SQL.format(c='salary_estimate')} AS salary, count(*) AS rows
FROM job_listings GROUP BY salary_estimate"""

UNSEEN_LISTINGS_SQL = """
WITH runs AS (SELECT run_id, max(fetched_at) AS last_fetch FROM job_listings GROUP BY 1)
SELECT run_id, url, card_pos AS first_card_pos FROM job_listings JOIN runs USING (run_id)
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY last_fetch, run_id, card_pos) = 1"""

LISTING_CURRENT_STATE_SQL = """
WITH agg AS (SELECT url, min(fetched_at) AS first_seen, count(*) AS sightings FROM job_listings
             WHERE url IS NOT NULL GROUP BY 1),
latest AS (SELECT * FROM job_listings WHERE url IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, run_id DESC, card_pos DESC) = 1)
SELECT url, run_id, fetched_at, card_pos, job_title, salary_estimate, job_description, rating, company_name,
       location, first_seen, sightings
FROM latest JOIN agg USING (url)"""

LISTING_SALARY_CHANGES_SQL = """
WITH o AS (
  SELECT url, run_id, card_pos, fetched_at, salary_estimate,
         lag(salary_estimate) OVER w AS old_salary_estimate, row_number() OVER w AS rn
  FROM job_listings WHERE url IS NOT NULL
  WINDOW w AS (PARTITION BY url ORDER BY fetched_at, run_id, card_pos))
SELECT url, run_id, card_pos, fetched_at, old_salary_estimate, salary_estimate AS new_salary_estimate
FROM o WHERE rn > 1 AND old_salary_estimate IS DISTINCT FROM salary_estimate"""

LISTING_LIFETIMES_SQL = """
SELECT url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT run_id) AS runs,
       count(*) AS sightings
FROM job_listings WHERE url IS NOT NULL GROUP BY url"""

DAILY_LISTING_COUNTS_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS rows, count(DISTINCT url) AS distinct_urls,
       count(DISTINCT run_id) AS runs
FROM job_listings GROUP BY 1 ORDER BY 1"""

_RATING_SQL = ("CASE WHEN regexp_full_match(rating, '[\\t\\n\\v\\f\\r ]*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)"
               "[\\t\\n\\v\\f\\r ]*') THEN nullif(TRY_CAST(trim(rating, ' \t\n\r') AS DOUBLE), -1) END")

COMPANY_RATING_SUMMARY_SQL = f"""
SELECT company_name, count(DISTINCT url) AS listings, count({_RATING_SQL}) AS rated_rows,
       avg({_RATING_SQL}) AS avg_rating
FROM job_listings WHERE company_name IS NOT NULL GROUP BY 1"""

LISTING_SALARY_BY_LOCATION_SQL = f"""
SELECT location, count(*) AS rows, count({_FIRST_NUMBER_SQL.format(c='salary_estimate')}) AS priced_rows,
       count(DISTINCT url) AS distinct_urls, avg({_FIRST_NUMBER_SQL.format(c='salary_estimate')}) AS avg_parsed_salary
FROM job_listings GROUP BY 1"""

UNKNOWN_LISTING_TITLES_SQL = """
SELECT job_title, count(*) AS rows, count(DISTINCT url) AS distinct_urls FROM job_listings
WHERE job_title IS NOT NULL AND job_title NOT IN (SELECT job_title FROM salary_history WHERE job_title IS NOT NULL)
GROUP BY 1"""

# Reference SQL (DuckDB) of the final daily windows of the card stream.
STREAM_DAILY_LISTING_COUNTS_SQL = """
SELECT CAST(date_trunc('day', timezone('UTC', fetched_at)) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('day', timezone('UTC', fetched_at)) AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
       count(*) AS rows, count(DISTINCT url) AS distinct_urls, count(DISTINCT run_id) AS runs
FROM job_listings GROUP BY 1, 2 ORDER BY 1"""
