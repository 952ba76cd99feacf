"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix, tokenize.

Every stage takes what its predecessor kept and returns the columns of
``documents``; the last writes the corpus as token ids and returns one row per
document.  ``run`` writes each stage's result and starts the next from it, so a
lost executor never repeats an earlier stage.

A document is known by its ``doc_id`` and text together, so that rows without an
id and different texts with one id are judged on their own.  Of rows equal in
both, near duplicates keep one.  A null text counts as empty, other columns pass
through, and an empty table gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.llm import decontamination, mixing, quality, queries, simhash
from omnibus.llm.words import read_documents, saved, small_batches


def _key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the key of each row for its id."""
    return docs.withColumn("doc_id", _key(docs))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` but those with one of these keys, which grow with the corpus and so are merged, not broadcast."""
    return docs.join(keys.hint("merge"), _key(docs) == keys["doc_id"], "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the voting quality rules keep."""
    rejected = quality.judge(_keyed(docs)).where("not kept").select("doc_id")
    return _without(docs, saved(rejected, "rejected"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    with small_batches(spark):
        groups = saved(simhash.near_duplicates(_keyed(docs), shingle_words=3, max_bits=2), "groups")
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n"))
    others = groups.where("doc_id != component_id").select("doc_id")
    kept = _without(docs, others)
    return kept.dropDuplicates(["doc_id", "text"]) if first.where("n > 1").take(1) else kept


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    with small_batches(spark):
        leaks = saved(decontamination.leaks(_keyed(docs), benchmark).select("doc_id").distinct(), "leaks")
    return _without(docs, leaks)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's target words ask for."""
    return mixing.mix(docs, weights=(3, 1, 2), share=1.5, max_copies=2)


def token_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus written as compressed token ids, and where each document starts in it."""
    return queries.tokenized(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_leaks),
    ("source mix", mixed_sources),
    ("token ids", token_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from ``documents`` in ``sf_dir`` to the token corpus."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
