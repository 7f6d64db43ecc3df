"""Whole jobs: page extraction reports, enrichment, silver writes and schema merge."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_bag, data_root, duck_for
from wagelake.operators.bronze import TYPED_HISTORY_SQL
from wagelake.operators.enrich import enrich
from wagelake.operators.listings import listing_batch_conform
from wagelake.plans import bronze, inputs, reports, silver
from wagelake.schema import RAW_TEXT_SCHEMA
from wagelake.sources.tables import catalog_table, publish_table, run_folder, write_csv
from wagelake.streaming import refresh

REQUIRED = ["url", "company_name", "location", "job_title", "job_description"]


def _pages(spark, folder):
    return inputs.search_pages(spark, str(data_root() / folder)).collect()


def _first_number(text):
    if text is None:
        return None
    runs = re.findall(r"[0-9]+", re.sub(r"[^0-9\-]", "", text))
    if not runs or int(runs[0]) > 2**63 - 1:
        return None
    return int(runs[0])


def test_enrich_cold_start_gives_batch_rows_in_dataset_columns(spark):
    listings = inputs.listings(spark, str(data_root() / "sf0.001"))
    batch = listing_batch_conform(listings)
    missing = f"{run_folder(spark, 'test-cold')}/absent.csv"
    out = bronze.enrich_dataset(spark, str(data_root() / "sf0.001"), history_path=missing)
    assert out.columns == RAW_TEXT_SCHEMA.fieldNames()
    assert_same_bag(out.collect(), batch.where("salary <> -1").collect(), "cold start")


def test_enriched_dataset_is_the_next_history(spark):
    folder = str(data_root() / "sf0.001")
    # A made-up title with a line break, which the written CSV keeps inside quotes.
    raw = inputs.raw_history(spark, folder).limit(50).withColumn("job_title", F.lit("Data\nEngineer"))
    history = write_csv(raw, run_folder(spark, "test-history"))
    first, second = f"{run_folder(spark, 'test-next')}/a", f"{run_folder(spark, 'test-next')}/b"
    once = bronze.enrich_dataset(spark, folder, history, first)
    twice = bronze.enrich_dataset(spark, folder, first, second)
    batch = listing_batch_conform(inputs.listings(spark, folder)).where("salary <> -1")
    assert_same_bag(twice.collect(), once.union(batch.select(once.columns)).collect(), "second run")


def test_enrich_cleans_numeric_history_as_numbers(spark):
    # Made-up history rows: a float salary, a sentinel and a zero.
    history = spark.createDataFrame(
        [(2024, 85000.9), (2024, -1.0), (2023, 0.0), (2022, None)], "work_year int, salary double")
    batch = spark.createDataFrame([], "work_year int, salary bigint")
    got = sorted(r.salary for r in enrich(history, batch).collect())
    assert got == [0, 85000]


def test_normalize_twice_gives_same_rows_and_unique_ids(spark):
    folder = str(data_root() / "sf0.01")
    first = {r.table_name: r.row_count for r in silver.normalize_silver(spark, folder).collect()}
    second = {r.table_name: r.row_count for r in silver.normalize_silver(spark, folder).collect()}
    assert first == second
    for name, id_col in [("employees", "employee_id"), ("jobs", "job_id"), ("salaries", "salary_id")]:
        t = catalog_table(spark, name)
        assert t.count() == first[name]
        assert t.where(F.col(id_col).isNull()).count() == 0
        assert t.select(id_col).distinct().count() == first[name]
    typed = inputs.typed_history(spark, folder)
    assert first["salaries"] == typed.count()
    assert first["jobs"] == typed.select("job_title", "employment_type", "remote_ratio", "company_location",
                                         "company_size").distinct().count()


def test_silver_tables_stand_between_runs(spark):
    folder = str(data_root() / "sf0.001")
    want = silver.employees_table(spark, folder).columns
    refresh.stream_refresh(spark, folder)
    assert silver.employees_table(spark, folder).columns == want
    # A column of an older version stays; a type change and a failing write leave the old table readable.
    publish_table(catalog_table(spark, "employees").withColumn("note", F.lit("x")), "employees")
    again = silver.employees_table(spark, folder)
    assert again.columns == [*want, "note"] and again.where("note IS NOT NULL").count() == 0
    for bad in (again.withColumn("note", F.lit(1)), again.withColumn("note", F.raise_error(F.lit("made to fail")).cast("string"))):
        with pytest.raises(Exception, match="note is string|made to fail"):
            publish_table(bad, "employees", merge_schema=True)
        assert catalog_table(spark, "employees").count() == again.count()
    publish_table(again.drop("note"), "employees")


def test_overwrite_with_schema_merge_keeps_old_columns(spark):
    folder = data_root() / "sf0.01"
    out = silver.overwrite_with_schema_merge(spark, str(folder))
    assert out.columns == ["work_year", "salary", "salary_currency", "employee_residence", "job_title",
                           "salary_id", "load_note", "salary_in_usd"]
    assert out.where(F.col("load_note").isNotNull()).count() == 0
    assert out.count() == out.select("salary_id").distinct().count()
    want = duck_for(folder).sql(
        f"SELECT work_year, salary, salary_currency, employee_residence, job_title, salary_in_usd "
        f"FROM ({TYPED_HISTORY_SQL})").fetchall()
    got = out.select("work_year", "salary", "salary_currency", "employee_residence", "job_title",
                     "salary_in_usd").collect()
    assert_same_bag(got, want, "schema merge")


def test_listing_rejects_and_required_cover_every_row_once(spark):
    folder = str(data_root() / "odd")
    listings = inputs.listings(spark, folder)
    ok = reports.listing_required_fields(spark, folder).count()
    rejected = reports.listing_rejects(spark, folder)
    assert ok + rejected.count() == listings.count()
    counts = Counter(tuple(r.missing_fields) for r in rejected.collect())
    assert all(len(k) >= 1 for k in counts)


def test_append_or_bootstrap_and_alignment(spark):
    from wagelake.operators.enrich import align_to_schema, append_or_bootstrap
    from wagelake.schema import TYPED_SCHEMA

    batch = spark.createDataFrame([("T", 5, "Berlin", "Firm")],
                                  "job_title string, salary bigint, company_location string, company_name string")
    assert append_or_bootstrap(None, batch).columns == batch.columns
    empty = spark.createDataFrame([], TYPED_SCHEMA)
    assert append_or_bootstrap(empty, batch).columns == batch.columns
    history = spark.createDataFrame([(2024, None, None, "H", 7, "USD", 7, "US", 0, "US", "M")], TYPED_SCHEMA)
    both = append_or_bootstrap(history, batch)
    assert both.columns == TYPED_SCHEMA.fieldNames()
    assert sorted(r.salary for r in both.collect()) == [5, 7]
    aligned = align_to_schema(batch).first()
    assert aligned.company_location == "Berlin" and aligned.work_year is None


def test_drop_seen_urls(spark):
    from wagelake.operators.listings import drop_seen_urls

    batch = spark.createDataFrame([("a",), ("b",), (None,)], "url string")
    seen = spark.createDataFrame([("a",), (None,)], "url string")
    assert sorted(r.url or "" for r in drop_seen_urls(batch, seen).collect()) == ["", "b"]


def test_calendar_fields_do_not_depend_on_the_session_time_zone(spark):
    folder = str(data_root() / "sf0.01")
    jobs = [reports.daily_listing_counts, reports.listing_batch_conform, reports.listing_salary_changes]
    utc = [sorted(j(spark, folder).collect(), key=repr) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = [sorted(j(spark, folder).collect(), key=repr) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(utc, other):
        assert a == b


def test_surrogate_and_dense_ids_are_unique_after_repartitioning(spark):
    from wagelake.operators.dimensions import with_dense_ids, with_surrogate_id

    df = spark.range(5000).repartition(7)
    ids = [r.sid for r in with_surrogate_id(df, "sid").select("sid").collect()]
    assert len(ids) == len(set(ids)) == 5000 and None not in ids
    path = f"{run_folder(spark, 'test-dense')}/t"
    df.write.parquet(path)
    dense, n = with_dense_ids(spark.read.parquet(path), "did", base=100)
    assert n == 5000
    assert sorted(r.did for r in dense.select("did").collect()) == list(range(100, 5100))


def test_scraper_field_names_are_renamed(spark):
    from wagelake.operators.listings import from_scraper_fields

    df = spark.createDataFrame([("T", "50.000 €", "x", "4.1", "Firm", "Berlin", "https://x/1")],
                               "`Job Title` string, `Salary Estimate` string, `Job Description` string, "
                               "Rating string, `Company Name` string, Location string, URL string")
    assert from_scraper_fields(df).columns == ["job_title", "salary_estimate", "job_description", "rating",
                                               "company_name", "location", "url"]


def test_salary_changes_across_day_boundaries(spark):
    import datetime as dt

    from wagelake.operators.listings import listing_salary_changes
    from wagelake.schema import LISTING_SCHEMA

    # Made-up sightings of one URL over three days, with NULL salary texts and a run without sightings.
    t = dt.datetime(2024, 5, 1, 23, 0)
    def card(run, pos, hours, salary):
        return (run, t + dt.timedelta(hours=hours), pos, "T", salary, "d", None, "F", "L", "https://x/1")
    rows = [card(1, 0, 0, "50"), card(1, 1, 0.5, "50"), card(2, 0, 2, "60"), card(3, 0, 3, None),
            card(4, 0, 30, None), card(5, 0, 50, "60"), card(5, 1, 50, "60")]
    got = sorted((r.run_id, r.card_pos, r.old_salary_estimate, r.new_salary_estimate)
                 for r in listing_salary_changes(spark.createDataFrame(rows, LISTING_SCHEMA)).collect())
    assert got == [(2, 0, "50", "60"), (3, 0, "60", None), (5, 0, None, "60")]
