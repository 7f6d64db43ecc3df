"""Published tables move together, and readers find them at all times."""

from __future__ import annotations

import re
import threading

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wagelake.operators.bronze import type_history
from wagelake.plans import inputs, silver
from wagelake.schema import MART_NAMES, SILVER_NAMES
from wagelake.sources import tables
from wagelake.streaming import refresh


@pytest.fixture
def database(spark, request):
    name = re.sub(r"\W", "_", f"probe_{request.node.name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def _counts(spark, db):
    return {n: tables.catalog_table(spark, n, db).count() for n in SILVER_NAMES}


@pytest.mark.parametrize("fault", ["type", "write"])
def test_one_refused_table_keeps_all_three(spark, database, monkeypatch, fault):
    typed = inputs.typed_history(spark, str(data_root() / "sf0.001"))
    silver.normalize(typed, database)
    before = _counts(spark, database)
    # Made to fail: the salaries of the second load have another type, or cannot be computed.
    bad = F.col("salary").cast("string") if fault == "type" else F.raise_error(F.lit("made to fail")).cast("long")
    with pytest.raises(Exception, match="salary is bigint|made to fail"):
        silver.normalize(typed.limit(5).withColumn("salary", bad), database)
    assert _counts(spark, database) == before


def test_readers_find_a_table_while_it_is_replaced(spark, database):
    tables.publish_table(spark.range(3), "busy", database)
    done, seen, failed = threading.Event(), set(), []

    def read():
        while not done.is_set():
            try:
                seen.add(tables.catalog_table(spark, "busy", database).count())
            except Exception as problem:
                failed.append(problem)

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(4, 10):
        tables.publish_table(spark.range(n), "busy", database)
    done.set()
    reader.join()
    assert not failed and seen <= {3, *range(4, 10)}


def test_a_snapshot_stays_and_never_mixes_versions(spark, database):
    rows = {n: spark.range(k) for k, n in enumerate(SILVER_NAMES, 1)}
    tables.publish_tables(rows, database)
    held = tables.snapshot(spark, SILVER_NAMES, database)
    tables.publish_tables({n: spark.range(9) for n in SILVER_NAMES}, database)
    assert [held[n].count() for n in SILVER_NAMES] == [1, 2, 3]
    assert [tables.snapshot(spark, SILVER_NAMES, database)[n].count() for n in SILVER_NAMES] == [9, 9, 9]


def test_marts_read_one_version_of_silver(spark, database, monkeypatch):
    typed = inputs.typed_history(spark, str(data_root() / "sf0.001"))
    silver.normalize(typed, database)
    rollup = silver.salary_rollup

    def written_in_between(salaries):
        silver.normalize(typed.limit(1), database)
        return rollup(salaries)

    monkeypatch.setattr(silver, "salary_rollup", written_in_between)
    silver.publish(spark, database)
    marts = tables.snapshot(spark, MART_NAMES, database)
    assert marts["salary_trends_over_years"].agg(F.sum("count")).first()[0] == typed.where("salary IS NOT NULL").count()
    assert marts["avg_salary_by_job_title"].count() == typed.select("job_title").distinct().where("job_title IS NOT NULL").count()


def test_stream_moves_the_standing_tables(spark, database):
    raw = inputs.raw_history(spark, str(data_root() / "odd"))
    tables.publish_table(spark.createDataFrame([(1, "x")], "salary_id long, load_note string"), "salaries", database)
    job = refresh.IncrementalRefresh(spark, tables.run_folder(spark, "test-standing"), database)
    parts = [raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(2)) == i) for i in range(2)]
    job.process(parts[0], 0)
    assert tables.catalog_table(spark, "salaries", database).count() == parts[0].count()
    for _ in range(2):  # The second time is a replay.
        job.process(parts[1], 1)
        typed = type_history(raw)
        assert _counts(spark, database) == {"employees": typed.select("employee_residence", "experience_level").distinct().count(),
                                            "jobs": typed.select(*silver.JOB_COLUMNS).distinct().count(), "salaries": typed.count()}
    stored = tables.catalog_table(spark, "salaries", database)
    assert "load_note" in stored.columns and stored.select("salary_id").distinct().count() == typed.count()
