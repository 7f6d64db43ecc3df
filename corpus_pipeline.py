"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  All but the last return the
columns of ``documents``; extra columns stay as they are, whatever their names.
Rows without an id, source or text take part: a missing text counts as empty,
and a missing source is a source of its own.  Repeated rows are near-duplicates
of each other, so one stays.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.llm import mixing, packing, quality_model, queries, simhash, substrings
from wagelake.sources.tables import land


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_model.learn_quality(docs, queries.read(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality_model.score_quality(rows, model).where(f"score >= {queries.KEEP_FROM}").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; a document left empty stays as an empty text.

    ``n_chars`` is that of the text that is left.
    """
    rest = F.struct(*[f"`{c}`" for c in docs.columns if c not in ("doc_id", "text")])
    cut = substrings.remove_repeated_passages(docs.select("doc_id", "text", rest.alias("rest")))
    own = {c: F.col("rest")[c] for c in docs.columns} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    shorter = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(own["n_chars"])
    own["n_chars"] = shorter.cast(docs.schema["n_chars"].dataType)
    return cut.select(*[value.alias(c) for c, value in own.items()])


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat the documents of small sources, none more than twice."""
    return mixing.mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and place the documents in training windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of ``sf_dir``; each result is stored before the next stage reads it."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
