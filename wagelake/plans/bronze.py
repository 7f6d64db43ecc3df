"""Bronze jobs: typed landing of the raw dataset, quarantine, CSV export and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.timeparts import utc_year
from wagelake.operators.bronze import TYPED_HISTORY_SQL, quarantine_rows, type_history
from wagelake.operators.enrich import enrich
from wagelake.operators.listings import LISTING_BATCH_CONFORM_SQL, conform_cards, listing_batch_conform
from wagelake.plans import inputs
from wagelake.schema import RAW_COLUMNS, RAW_TEXT_SCHEMA, TYPED_SCHEMA
from wagelake.sources.html_cards import extract_cards
from wagelake.sources.tables import read_csv_text, read_optional_csv, refuse_own_input, run_folder, write_csv


def land_bronze(raw: DataFrame, path: str) -> DataFrame:
    """Type the raw text once and write it as the bronze table; later reads use the copy."""
    refuse_own_input(raw, path)
    type_history(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def bronze_typed_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Land the raw salary dataset, read under its declared text schema, as a typed table."""
    return land_bronze(inputs.raw_history(spark, data_dir), path or run_folder(spark, "bronze"))


def history_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write raw rows with untypable numeric fields to a quarantine table and return it."""
    target = path or run_folder(spark, "quarantine")
    quarantine_rows(inputs.raw_history(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the raw dataset as CSV with a header to a new folder and read it back as text."""
    target = write_csv(inputs.raw_history(spark, data_dir), path or run_folder(spark, "csv"))
    return read_csv_text(spark, target, RAW_TEXT_SCHEMA, multi_line=True)


def write_dataset(combined: DataFrame, path: str) -> DataFrame:
    """Write the combined dataset as CSV with a header to a new folder and read it back typed."""
    spark = combined.sparkSession
    write_csv(combined.select(*RAW_COLUMNS), path)
    return read_csv_text(spark, path, TYPED_SCHEMA, multi_line=True)


def enrich_dataset(spark: SparkSession, data_dir: str, history_path: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Enrich job: merge conformed scraper runs into the salary dataset and write it anew.

    The history is the typed raw dataset of ``data_dir``, or a CSV at
    ``history_path`` (absent or empty means a cold start).  The output is
    the eleven dataset columns, written as CSV to a new folder.
    """
    if history_path is None:
        history = inputs.typed_history(spark, data_dir)
    else:
        history = type_history(read_optional_csv(spark, history_path, RAW_TEXT_SCHEMA, multi_line=True))
    batch = listing_batch_conform(inputs.listings(spark, data_dir))
    return write_dataset(enrich(history, batch), out or run_folder(spark, "dataset"))


def page_cards_conformed(pages: DataFrame, n: int = 10) -> DataFrame:
    """Cards of stored pages as dataset rows: a page is one scraper run, stamped with its fetch year."""
    cards = extract_cards(pages, keep=["fetched_at"])
    return conform_cards(cards, "page_id", "card_pos", utc_year(F.col("fetched_at")), n)


def scrape_pages_to_dataset(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bronze job from stored pages: extract and conform cards, append them to the dataset."""
    batch = page_cards_conformed(inputs.search_pages(spark, data_dir))
    history = inputs.typed_history(spark, data_dir)
    return write_dataset(enrich(history, batch), out or run_folder(spark, "dataset"))


# Reference SQL (DuckDB): the CSV round trip gives back the raw table unchanged.
CSV_ROUND_TRIP_SQL = "SELECT * FROM salary_history"

# Reference SQL (DuckDB) of the enriched dataset: conformed runs plus the typed history,
# minus rows without a salary.
ENRICH_DATASET_SQL = f"""
SELECT * FROM ({LISTING_BATCH_CONFORM_SQL})
UNION ALL
SELECT * FROM ({TYPED_HISTORY_SQL}) WHERE salary IS NOT NULL AND salary <> -1"""
