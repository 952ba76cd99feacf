"""Each corpus operator applied to a folder of tables, with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.llm import byte_repeats, chat, class_model, decontamination, lines, mixing, passages, personal_data, quality, simhash, token_files, turn_trie
from omnibus.llm.words import read_documents, saved
from omnibus.session import fresh_dir


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the voting rules keep it."""
    judged = quality.judge(read_documents(spark, data_dir))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "p_good")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document in its group of near duplicates."""
    return simhash.near_duplicates(read_documents(spark, data_dir), shingle_words=3, max_bits=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain most of a benchmark passage, with the passage and its coverage."""
    return decontamination.leaks(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's part in a mix of one and a half times all words, its source's target and words taken."""
    planned = mixing.plan_copies(read_documents(spark, data_dir), weights=(3, 1, 2), share=1.5, max_copies=2)
    return planned.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def tokenized(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``documents`` as token blocks and read back where each document's ids are.

    The tokenizer defaults to the word-ending BPE file in ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(documents.sparkSession, "token-corpus")
    token_files.write_tokens(documents, path, tokenizer_file)
    return token_files.document_tokens(token_files.read_tokens(documents.sparkSession, path))


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, length and checksum of every document's ids in the tokenized corpus."""
    return tokenized(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under the class-based language model and under word counts."""
    return class_model.score(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the others."""
    cut = passages.remove_repeats(read_documents(spark, data_dir), width=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, by exact rules and as the trained model adds to them."""
    listed = personal_data.list_spans(read_documents(spark, data_dir))
    counts = [f"n_{kind}" for kind in personal_data.RULES]
    return listed.select("doc_id", *counts, F.sha2("exact_spans", 256).alias("base_sha256"), "spans")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines, and the long single lines, that occur earlier in the corpus."""
    return lines.remove_repeated_lines(read_documents(spark, data_dir), min_lines=2, min_words=10)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What every conversation holds when its formatted text is read back."""
    return chat.digest_formatted(saved(chat.format_records(chat.gather(turns)), "formatted"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document repeat an earlier string of 100, and a digest of the others."""
    cut = byte_repeats.remove_repeats(read_documents(spark, data_dir), width=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def prefix_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """Every node of the trie of conversation prefixes, with a digest of the conversations that end there."""
    places = turn_trie.place(turns, forks)
    nodes = turn_trie.summarize(places).join(turn_trie.digest_ends(places), ["conv_id", "depth"], "left")
    return nodes.select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("shared_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
