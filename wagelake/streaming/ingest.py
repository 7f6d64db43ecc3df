"""Continuous ingest of scraped listing cards into the salary dataset.

A run's rows depend on all of its cards (first card per URL, ten cards per
run, the run's last fetch year), and its cards may land in several micro-
batches.  So micro-batches only land their raw cards, each in a partition of its
own, and a separate step conforms and appends the runs that are complete.

When the job runs once over all landed files, that step follows after the stream
has drained and takes every run, however the files were split.  A continuously
running job takes, after each micro-batch, the runs whose last fetch lies more
than ``horizon`` behind the latest one; a card that arrives later still is
reported by ``late_cards`` and changes nothing.  Each emission has a partition
and a number of its own, and a ledger of the runs it took, written last: an
emission cut short is simply made again, and appended rows are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.operators.listings import listing_batch_conform
from wagelake.schema import LISTING_SCHEMA, TYPED_SCHEMA
from wagelake.sources.tables import run_folder
from wagelake.streaming.common import (
    landed_files,
    read_partitioned,
    run_to_end,
    with_trigger,
    write_batch_partition,
)

# Rows arrive at most 11 days behind their run.
DEFAULT_HORIZON = "12 days"
_LEDGER = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    # Last micro-batch landed when the run was taken, and the first that still held open runs.
    T.StructField("landed", T.LongType(), True),
    T.StructField("first_open", T.LongType(), True),
])


class ListingIngest:
    """Lands card batches and appends the conformed rows of complete runs to a dataset folder."""

    def __init__(self, spark: SparkSession, root: str, horizon: str = DEFAULT_HORIZON):
        self.spark = spark
        self.cards = f"{root}/cards"
        self.ledger = f"{root}/ledger"
        self.dataset = f"{root}/dataset"
        self.checkpoint = f"{root}/checkpoint"
        self.horizon = horizon

    def _ledger(self) -> DataFrame:
        return read_partitioned(self.spark, self.ledger, _LEDGER, "emission")

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Store the cards of a micro-batch; a replay replaces them with themselves."""
        write_batch_partition(batch.select(*LISTING_SCHEMA.fieldNames()), self.cards, batch_id)

    def emit(self, close_all: bool = False) -> None:
        """Conform and append the runs that are complete, or every open run."""
        last, first_open = self._ledger().agg(F.max("emission"), F.max("first_open")).first()
        emission = 0 if last is None else last + 1
        taken = self._ledger().select(F.col("run_id").alias("taken"))
        landed = read_partitioned(self.spark, self.cards, LISTING_SCHEMA).where(F.col("batch_id") >= (first_open or 0))
        still_open = landed.join(taken, F.col("run_id").eqNullSafe(F.col("taken")), "left_anti")
        runs = still_open.groupBy("run_id").agg(F.max("fetched_at").alias("seen"), F.min("batch_id").alias("since"))
        latest, newest = still_open.agg(F.max("fetched_at"), F.max("batch_id")).first()
        if newest is None:
            return
        complete = F.lit(True) if close_all else F.coalesce(
            F.col("seen") < F.lit(latest) - F.expr(f"INTERVAL {self.horizon}"), F.lit(False))
        waits_since = runs.where(~complete).agg(F.min("since")).first()[0]
        closed = runs.where(complete).select("run_id")
        rows = still_open.drop("batch_id").join(
            closed.toDF("closed"), F.col("run_id").eqNullSafe(F.col("closed")), "left_semi")
        write_batch_partition(listing_batch_conform(rows), self.dataset, emission, "emission")
        write_batch_partition(closed.withColumns({
            "landed": F.lit(newest).cast("long"),
            "first_open": F.lit(newest + 1 if waits_since is None else waits_since).cast("long"),
        }), self.ledger, emission, "emission")

    def land_and_emit(self, batch: DataFrame, batch_id: int) -> None:
        self.land(batch, batch_id)
        self.emit()

    def start(self, cards: DataFrame, once: bool = True):
        """Land everything available and stop, or keep running and emit as runs complete."""
        step = self.land if once else self.land_and_emit
        writer = cards.writeStream.foreachBatch(step).option("checkpointLocation", self.checkpoint)
        return with_trigger(writer, once).start()

    def result(self) -> DataFrame:
        return read_partitioned(self.spark, self.dataset, TYPED_SCHEMA, "emission").drop("emission")

    def late_cards(self) -> DataFrame:
        """Cards that landed after their run had been appended."""
        taken = self._ledger().select(F.col("run_id").alias("taken"), "landed")
        cards = read_partitioned(self.spark, self.cards, LISTING_SCHEMA)
        return cards.join(taken, F.col("run_id").eqNullSafe(F.col("taken")) & (F.col("batch_id") > F.col("landed")),
                          "left_semi").drop("batch_id")


def ingest_folder(spark: SparkSession, folder: str, root: str, table: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest once over every landed file of ``folder`` and return the dataset."""
    job = ListingIngest(spark, root)
    run_to_end(job.start(landed_files(spark, folder, LISTING_SCHEMA, table, max_files_per_trigger=max_files_per_trigger)))
    job.emit(close_all=True)
    return job.result()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing cards of ``data_dir`` into a new dataset folder and return its rows."""
    return ingest_folder(spark, data_dir, run_folder(spark, "stream-ingest"), "job_listings.parquet")
