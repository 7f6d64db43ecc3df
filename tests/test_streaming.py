"""Streaming jobs equal their batch counterparts, however files land and across restarts."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from tests.conftest import data_root
from wagelake.operators.listings import listing_batch_conform, listing_current_state
from wagelake.operators.marts import salary_trends_over_years
from wagelake.schema import LISTING_SCHEMA
from wagelake.sources.tables import run_folder
from wagelake.streaming import ingest, listings


def _cards(spark):
    return spark.read.schema(LISTING_SCHEMA).parquet(str(data_root() / "sf0.01" / "job_listings.parquet"))


def _land(df, folder, parts, column="run_id"):
    """Land ``df`` as ``parts`` files in order of ``column`` ranges (a made-up arrival order)."""
    bounds = df.agg(F.min(column), F.max(column)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.where((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def test_ingest_keeps_a_card_of_an_emitted_run_aside(spark):
    import datetime as dt

    # Made-up cards: run 1 closes once run 2 is 20 days later; a card of run 1 then arrives too late.
    t0 = dt.datetime(2024, 1, 1, 12, 0)
    card = ("Data Engineer", "50.000 €", "desc", "4.0", "Firm", "Berlin")
    first = [(1, t0, 0, *card, "https://x/1"), (2, t0 + dt.timedelta(days=20), 0, *card, "https://x/2")]
    late = [(1, t0, 1, *card, "https://x/3")]
    root = run_folder(spark, "test-late")
    job = ingest.ListingIngest(spark, root)
    job.land_and_emit(spark.createDataFrame(first, LISTING_SCHEMA), 0)
    assert job.result().count() == 1
    job.land_and_emit(spark.createDataFrame(late, LISTING_SCHEMA), 1)
    assert job.result().count() == 1
    assert [r.url for r in job.late_cards().collect()] == ["https://x/3"]
    job.emit(close_all=True)
    assert job.result().count() == 2
