"""The operators on text applied to the tables of a data folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.llm import alignment, benchmark_overlap, collocations, embeddings, language_model, mixing, packing, quality_model, quality_rules, simhash, substrings, url_rules
from wagelake.llm.frames import ship_package, text_or_empty, words
from wagelake.sources.tables import land

#: Which sites the crawl takes: the longest fitting name decides.
SITES = (
    url_rules.site_rule("net/", "block"),
    url_rules.site_rule("example.net/en/", "allow"),
    url_rules.site_rule("example.com/de/", "block"),
    url_rules.site_rule("org/fr/", "allow"),
)

#: Score from which a document counts as good.
KEEP_FROM = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the folder; also makes sure that Python workers have the code which the operators run there."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of every epoch of the flattest mix that repeats no source more than twice."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones hold already, and a digest of the words that stay."""
    cut = substrings.remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.array_join(words(text_or_empty()), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of close vectors and group of every embedding."""
    return embeddings.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def bucket_of(parts: int) -> Column:
    """A stable random part, from 0, of each document by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = language_model.learn(docs.where(bucket_of(5) != 1))
    return language_model.score(docs, model).withColumns({
        "held_out": bucket_of(5) == 1, "train_tokens": F.lit(model.n_tokens).cast("long")})


def classified_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document; a quarter of the labels is held out to test the score."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model.learn_quality(docs, read(spark, data_dir, "labels"), bucket_of(4) != 2)
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", (bucket_of(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the crawl takes, by the site rules and the patterns of spam."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, [*SITES, *url_rules.DEFAULT_PATTERNS])
    named = F.when(F.col("rule").isin([r.name for r in SITES]), F.col("rule"))
    return judged.select("page_id", "host", "path", named.alias("rule"), "verdict", F.col("rule").alias("decided_by"))


def rule_based_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.judge(read(spark, data_dir, "documents").select("doc_id", "text"))
    m = F.col("measures")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    return judged.select(
        "doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = land(benchmark_overlap.find_passages(docs, read(spark, data_dir, "benchmark")), "benchmark-passages")
    first = F.explode("windows").alias("first")
    hit = found.select("key", "start", "width", first).select("key", F.explode(F.sequence(
        F.col("start") + F.col("first"), F.col("start") + F.col("first") + F.col("width") - 1))).distinct()
    hits = hit.groupBy("key").agg(F.count("*").alias("n_hit")).join(found.groupBy("key").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")), "key")
    sized = docs.select("doc_id", benchmark_overlap.text_key(), F.size(
        benchmark_overlap.split_words(text_or_empty())).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return sized.join(hits, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.mine_collocations(read(spark, data_dir, "documents").select("lang", "text"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    return alignment.align(read(spark, data_dir, "documents").select("doc_id", "text"))
