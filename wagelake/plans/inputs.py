"""Reading the input tables of a data folder under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagelake.operators.bronze import type_history
from wagelake.schema import LISTING_SCHEMA, RAW_TEXT_SCHEMA, SEARCH_PAGE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read an input table, under ``schema`` when one is declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw salary dataset: eleven text columns, read under the declared text schema."""
    return read_input(spark, data_dir, "salary_history", RAW_TEXT_SCHEMA)


def typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw salary dataset typed as the bronze table is."""
    return type_history(raw_history(spark, data_dir))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped listing cards under their declared schema."""
    return read_input(spark, data_dir, "job_listings", LISTING_SCHEMA)


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored search-result pages under their declared schema."""
    return read_input(spark, data_dir, "search_pages", SEARCH_PAGE_SCHEMA)


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search keywords."""
    return read_input(spark, data_dir, "search_keywords")


def prior_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary fact table written by an earlier load, in its older schema."""
    return read_input(spark, data_dir, "prior_salaries")
