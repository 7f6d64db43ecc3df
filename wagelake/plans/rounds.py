"""Jobs that follow the salary system through its scraper runs: what each run changed, and year by year on its own output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.timeparts import utc_year
from wagelake.operators.enrich import append_or_bootstrap, drop_unparsed_salary
from wagelake.operators.listings import listing_batch_conform
from wagelake.operators.mart_history import mart_changes, run_times
from wagelake.plans import inputs
from wagelake.plans.bronze import write_dataset
from wagelake.plans.silver import normalize, publish
from wagelake.schema import MART_NAMES, SILVER_NAMES, TYPED_SCHEMA
from wagelake.sources.tables import catalog_database, land, publish_table, read_csv_text, run_folder, snapshot


def mart_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which mart groups each scraper run changed: mean and count before and after the run.

    The dataset starts as the raw history.  Each run, in the order of their last
    fetches, appends its listings and refreshes the five marts.  A new job
    profile re-weights the earlier salaries of its title, so one listing can
    move a group by many pairs.
    """
    cards = inputs.listings(spark, data_dir)
    history = drop_unparsed_salary(inputs.typed_history(spark, data_dir))
    batches = drop_unparsed_salary(listing_batch_conform(cards, keep_run=True))
    return mart_changes(land(history, "history"), land(batches, "conformed-runs"), land(run_times(cards), "runs"))


def yearly_refresh_rounds(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Run the whole system once per year of scraper runs, each round on the dataset that the one before wrote.

    A round appends the year's listings to the dataset and writes it as CSV to a
    new folder, replaces the rows of the standing tables employees, jobs and
    salaries, and republishes the five marts.  Before the first round ``salaries``
    is the fact table of an older load, whose columns stay.  Returns the rows and
    columns of every table after each round.  The tables live in a catalog
    database of their own.
    """
    db = database or catalog_database(spark, "wagelake_rounds")
    cards = inputs.listings(spark, data_dir)
    batches = land(listing_batch_conform(cards), "conformed-runs")
    last = cards.groupBy("run_id").agg(F.max("fetched_at").alias("last"))
    years = sorted(r[0] for r in last.select(utc_year("last")).distinct().collect())
    publish_table(inputs.prior_salaries(spark, data_dir), "salaries", db)
    path, report = None, []
    for year in years:
        history = inputs.typed_history(spark, data_dir) if path is None else read_csv_text(spark, path, TYPED_SCHEMA, multi_line=True)
        path = run_folder(spark, f"dataset-{year}")
        dataset = write_dataset(drop_unparsed_salary(append_or_bootstrap(history, batches.where(F.col("work_year") == year))), path)
        # Fields with line breaks keep Spark from splitting a CSV file, so the tables are built from a columnar copy.
        dataset = land(dataset, f"dataset-{year}")
        normalize(dataset, db)
        publish(spark, db)
        stored = {"dataset": dataset, **snapshot(spark, SILVER_NAMES + MART_NAMES, db)}
        report += [(year, name, df.count(), df.columns) for name, df in stored.items()]
    return spark.createDataFrame(report, "run_year int, table_name string, row_count long, table_columns array<string>")
