"""Small corpora that the tests build: random sentences, and rows with odd values."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentences(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Made-up prose: lines of sentences whose words follow a steep frequency curve."""
    rng = random.Random(seed)
    words, out = [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)], []
    for i in range(0, n_words, 9):
        out.append(" ".join(words[i : i + 9]).capitalize() + "." + ("\n" if i % 4 == 0 else " "))
    return "".join(out)


def documents(spark: SparkSession, texts: list[str | None] | dict[int | None, str | None]) -> DataFrame:
    """Documents with these texts, in three sources and one missing."""
    pairs = list(texts.items()) if isinstance(texts, dict) else list(enumerate(texts))
    sources = ["a", "b", None, "c"]
    rows = [(i, t, "en", sources[k % 4], len(t or "")) for k, (i, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "n_chars")


def odd_texts() -> list[str | None]:
    """Missing, empty, blank, one-word, very long, repeated and accented texts."""
    long = sentences(1, 30_000)
    return [None, "", " \n\t ", "word", long, sentences(2, 60), sentences(2, 60), "ÉÀ ß x Ü\x0b\x0cz", "a " * 500, sentences(3, 60)]


def odd_documents(spark: SparkSession) -> DataFrame:
    """:func:`odd_texts` with a repeated row, a missing id, and columns named like the operators' own."""
    df = documents(spark, odd_texts())
    extra = spark.createDataFrame([(9, sentences(3, 60), "en", "c", 1), (None, "no id here", None, None, None)], SCHEMA)
    both = df.union(extra)
    return both.selectExpr("*", "1 as size", "'x' as words", "2 as n", "3 as chunk", "4 as kept", "5 as target")


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
