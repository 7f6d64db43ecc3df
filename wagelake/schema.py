"""Column names and Spark schemas of the salary dataset and the listing tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of the raw salary dataset, in file order.
RAW_COLUMNS = [
    "work_year",
    "experience_level",
    "employment_type",
    "job_title",
    "salary",
    "salary_currency",
    "salary_in_usd",
    "employee_residence",
    "remote_ratio",
    "company_location",
    "company_size",
]

# Numeric columns of the dataset and the integral type each is typed to.
NUMERIC_TYPES = {
    "work_year": T.IntegerType(),
    "salary": T.LongType(),
    "salary_in_usd": T.LongType(),
    "remote_ratio": T.IntegerType(),
}

# The order in which numeric fields are checked when a row is quarantined.
NUMERIC_CHECK_ORDER = ["work_year", "salary", "salary_in_usd", "remote_ratio"]

# Raw text schema: every field is the CSV text as read.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Typed schema of the bronze table.
TYPED_SCHEMA = T.StructType(
    [T.StructField(c, NUMERIC_TYPES.get(c, T.StringType()), True) for c in RAW_COLUMNS]
)

# Silver tables: the two dimensions and the fact table, with their id columns.
EMPLOYEE_COLUMNS = ["employee_residence", "experience_level"]
JOB_COLUMNS = ["job_title", "employment_type", "remote_ratio", "company_location", "company_size"]
SALARY_COLUMNS = [
    "work_year",
    "salary",
    "salary_currency",
    "salary_in_usd",
    "employee_residence",
    "job_title",
]
EMPLOYEE_ID = "employee_id"
JOB_ID = "job_id"
SALARY_ID = "salary_id"

# Scraped listing cards as stored by the scraper, one row per card sighting.
LISTING_COLUMNS = [
    "run_id",
    "fetched_at",
    "card_pos",
    "job_title",
    "salary_estimate",
    "job_description",
    "rating",
    "company_name",
    "location",
    "url",
]
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("card_pos", T.IntegerType(), True),
        T.StructField("job_title", T.StringType(), True),
        T.StructField("salary_estimate", T.StringType(), True),
        T.StructField("job_description", T.StringType(), True),
        T.StructField("rating", T.StringType(), True),
        T.StructField("company_name", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
    ]
)

# Fields a listing card must carry to be admitted, in the order they are reported.
REQUIRED_LISTING_FIELDS = ["url", "company_name", "location", "job_title", "job_description"]

# Stored search-result pages.
SEARCH_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("keyword_id", T.LongType(), True),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("html", T.StringType(), True),
    ]
)

# Rows extracted from one job card of a stored page.
CARD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("card_pos", T.IntegerType(), True),
        T.StructField("job_title", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("company_name", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("salary_estimate", T.StringType(), True),
        T.StructField("job_description", T.StringType(), True),
        T.StructField("rating", T.StringType(), True),
    ]
)

# Names of the five published marts, in publication order.
MART_NAMES = [
    "avg_salary_by_job_title",
    "salary_distribution_by_experience",
    "salary_trends_over_years",
    "avg_salary_by_company_size",
    "avg_salary_by_remote_ratio",
]
SILVER_NAMES = ["employees", "jobs", "salaries"]
