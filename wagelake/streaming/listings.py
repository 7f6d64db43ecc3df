"""Streaming jobs over the scraped card stream: dedup, upsert and daily windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.operators.listings import CURRENT_ORDER, listing_current_state
from wagelake.schema import LISTING_COLUMNS, LISTING_SCHEMA
from wagelake.sources.tables import run_folder
from wagelake.streaming.common import (
    landed_files,
    read_partitioned,
    run_to_end,
    with_trigger,
    write_batch_partition,
)

_PATTERN = "job_listings.parquet"

# The URL memory must outlast the whole span of the data, so no URL is emitted twice.
DEFAULT_DEDUP_HORIZON = "3650 days"
# Buckets of a listings table.  Big buckets are written by several tasks, so the number only sets
# how finely a micro-batch picks what it rewrites: raise it for tables of many terabytes.
DEFAULT_BUCKETS = 32
# Rows arrive at most 11 days behind their run; a day window closes after this delay.
DEFAULT_LATENESS = "12 days"


# Dedup: one row per URL across runs.

def start_dedup(cards: DataFrame, sink: str, checkpoint: str, horizon: str = DEFAULT_DEDUP_HORIZON,
                once: bool = True):
    """Append the first arriving row of each URL to a Parquet sink; state remembers seen URLs.

    ``dropDuplicatesWithinWatermark`` keeps one row per URL in checkpointed
    state for ``horizon`` of event time; rows with a NULL URL are dropped.
    """
    out = (
        cards.where(F.col("url").isNotNull())
        .withWatermark("fetched_at", horizon)
        .dropDuplicatesWithinWatermark(["url"])
    )
    writer = out.writeStream.format("parquet").outputMode("append").option("path", sink).option(
        "checkpointLocation", checkpoint
    )
    return with_trigger(writer, once).start()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cards of ``data_dir`` through URL dedup; returns the sink's rows."""
    root = run_folder(spark, "stream-dedup")
    cards = landed_files(spark, data_dir, LISTING_SCHEMA, _PATTERN)
    run_to_end(start_dedup(cards, f"{root}/urls", f"{root}/checkpoint"))
    return spark.read.schema(LISTING_SCHEMA).parquet(f"{root}/urls").select(
        "url", *[c for c in LISTING_COLUMNS if c != "url"]
    )


# Upsert: the current state of each listing.

_STATE_SCHEMA = T.StructType(
    [T.StructField("url", T.StringType(), True)]
    + [f for f in LISTING_SCHEMA.fields if f.name != "url"]
    + [T.StructField("first_seen", T.TimestampType(), True), T.StructField("sightings", T.LongType(), True)]
)


_MANIFEST = T.StructType([T.StructField("bucket", T.IntegerType(), True),
                          T.StructField("buckets", T.IntegerType(), True)])


class ListingUpsert:
    """Merges each micro-batch into a listings table keyed by URL.

    The table is split into buckets by a hash of the URL and stored as
    (batch_id, bucket) partitions; a small manifest records which buckets each
    batch rewrote, and the bucket count, which stays fixed for the life of the
    table.  Batch N merges its rows only into the buckets it touches:
    for each, it reads that bucket's latest version before N, merges, and
    writes version N of the bucket.  Untouched buckets are neither read nor
    written, so a small micro-batch costs little however large the table is.
    Readers open only the folders of the newest versions.  Older ones stay for
    readers that still use them; whoever owns the table may delete them.
    A replay of batch N recomputes the same versions from the same inputs,
    so the table is unchanged by it.  The merge keeps the latest sighting by
    (fetched_at, run_id, card_pos), the least first_seen and the sum of
    sightings, so a late row updates the counts but not the fields.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.table = f"{root}/listings"
        self.manifest = f"{root}/manifest"
        self.checkpoint = f"{root}/checkpoint"
        self.buckets = buckets

    def _bucket_count(self) -> int:
        """The table's bucket count: as first written, else as asked."""
        stored = read_partitioned(self.spark, self.manifest, _MANIFEST).agg(F.max("buckets")).collect()[0][0]
        return int(stored or self.buckets)

    def _bucket(self, count: int) -> F.Column:
        return F.pmod(F.xxhash64("url"), F.lit(count)).cast("int")

    def _read(self, versions: DataFrame) -> DataFrame:
        """The rows of the given (bucket, batch_id) versions, one per bucket, from their own folders alone."""
        schema = T.StructType(_STATE_SCHEMA.fields + [T.StructField("bucket", T.IntegerType(), True)])
        folders = [f"{self.table}/batch_id={v.batch_id}/bucket={v.bucket}" for v in versions.collect()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.table).parquet(*folders)

    def _live(self, before: int | None = None) -> DataFrame:
        """(bucket, batch_id) of the newest version of each bucket, optionally before a batch."""
        m = read_partitioned(self.spark, self.manifest, _MANIFEST)
        if before is not None:
            m = m.where(F.col("batch_id") < before)
        return m.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        count = self._bucket_count()
        fresh = listing_current_state(batch).withColumn("bucket", self._bucket(count))
        touched = fresh.select("bucket").distinct()
        prev = self._read(self._live(before=batch_id).join(touched, "bucket", "left_semi"))
        order = CURRENT_ORDER + [c for c in LISTING_COLUMNS if c not in CURRENT_ORDER and c != "url"]

        def latest(df: DataFrame) -> DataFrame:
            return df.select("url", "bucket", F.struct(*order).alias("_l"), "first_seen", "sightings")

        merged = latest(prev).alias("p").join(latest(fresh).alias("f"), ["url", "bucket"], "full_outer").select(
            "url",
            "bucket",
            F.greatest(F.col("p._l"), F.col("f._l")).alias("_l"),
            F.least(F.col("p.first_seen"), F.col("f.first_seen")).alias("first_seen"),
            (F.coalesce(F.col("p.sightings"), F.lit(0)) + F.coalesce(F.col("f.sightings"), F.lit(0))).alias(
                "sightings"
            ),
        )
        out = merged.select("url", *[F.col(f"_l.{c}").alias(c) for c in order], "first_seen", "sightings",
                            "bucket")
        (
            out.select(*_STATE_SCHEMA.fieldNames(), "bucket")
            .hint("rebalance", "bucket")
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "bucket")
            .parquet(self.table)
        )
        write_batch_partition(touched.withColumn("buckets", F.lit(count)), self.manifest, batch_id)

    def start(self, cards: DataFrame, once: bool = True):
        writer = cards.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        return with_trigger(writer, once).start()

    def current(self) -> DataFrame:
        return self._read(self._live()).drop("bucket")


def stream_listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cards of ``data_dir`` into the listings table; returns its current rows."""
    job = ListingUpsert(spark, run_folder(spark, "stream-upsert"))
    run_to_end(job.start(landed_files(spark, data_dir, LISTING_SCHEMA, _PATTERN)))
    return job.current().select(
        "url", "run_id", "fetched_at", "card_pos", "job_title", "salary_estimate", "job_description", "rating",
        "company_name", "location", "first_seen", "sightings",
    )


# Daily windows of cards, distinct URLs and runs.

def _day_window(cards: DataFrame) -> DataFrame:
    return cards.select(F.window("fetched_at", "1 day").alias("w"), "url", "run_id")


def daily_window_counts(cards: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Windowed counts as two chained stateful aggregations, each keyed by the day window.

    Distinct counts are not a streaming aggregate, so the first aggregation
    collapses the stream to one row per (window, kind, key) -- a URL or a run
    -- with its row count, and the second counts those keys per window.  Both
    hold only per-window state, and the watermark drops a window's state once
    it is emitted.
    """
    w = _day_window(cards.withWatermark("fetched_at", lateness))
    keys = w.select("w", F.lit("u").alias("kind"), F.col("url").alias("key")).unionByName(
        w.select("w", F.lit("r").alias("kind"), F.col("run_id").cast("string").alias("key"))
    )
    per_key = keys.groupBy("w", "kind", "key").agg(F.count(F.lit(1)).alias("n"))
    per_window = per_key.groupBy("w").agg(
        F.sum(F.when(F.col("kind") == "r", F.col("n"))).alias("rows"),
        F.count(F.when((F.col("kind") == "u") & F.col("key").isNotNull(), 1)).alias("distinct_urls"),
        F.count(F.when(F.col("kind") == "r", 1)).alias("runs"),
    )
    return per_window.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("rows").cast("long").alias("rows"), "distinct_urls", "runs",
    )


def batch_window_counts(cards: DataFrame) -> DataFrame:
    """The same windows computed over a bounded table."""
    w = _day_window(cards)
    return w.groupBy("w").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("url").alias("distinct_urls"),
        F.count_distinct("run_id").alias("runs"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "rows", "distinct_urls", "runs")


def start_daily_counts(cards: DataFrame, sink: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                       once: bool = True):
    """Append each day window to a Parquet sink once the watermark has passed its end."""
    writer = daily_window_counts(cards, lateness).writeStream.format("parquet").outputMode("append").option(
        "path", sink
    ).option("checkpointLocation", checkpoint)
    return with_trigger(writer, once).start()


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("distinct_urls", T.LongType(), True),
        T.StructField("runs", T.LongType(), True),
    ]
)


def flush_open_windows(spark: SparkSession, cards: DataFrame, sink: str, tail_path: str) -> DataFrame:
    """After a run over all landed files, compute the windows the watermark has not closed.

    Every window up to the last emitted one is final; the later ones are
    computed in batch from the landed rows past that window, which the
    Parquet scan prunes by the fetched_at filter.  They go to ``tail_path``
    (the streaming sink's own log lists only the files the stream wrote).
    Returns all windows.
    """
    emitted = spark.read.schema(WINDOW_SCHEMA).parquet(sink)
    last = emitted.agg(F.max("window_start")).collect()[0][0]
    tail = cards if last is None else cards.where(F.col("fetched_at") >= F.lit(last) + F.expr("INTERVAL 1 DAY"))
    batch_window_counts(tail).write.mode("overwrite").parquet(tail_path)
    return emitted.unionByName(spark.read.schema(WINDOW_SCHEMA).parquet(tail_path))


def stream_daily_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cards of ``data_dir`` into daily windows; returns every window, oldest first."""
    root = run_folder(spark, "stream-daily")
    sink = f"{root}/windows"
    run_to_end(start_daily_counts(landed_files(spark, data_dir, LISTING_SCHEMA, _PATTERN), sink,
                                  f"{root}/checkpoint"))
    landed = spark.read.schema(LISTING_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{_PATTERN}")
    return flush_open_windows(spark, landed, sink, f"{root}/open-windows").orderBy("window_start")
