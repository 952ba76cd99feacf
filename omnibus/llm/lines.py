"""Removal of repeated runs of lines, found with a suffix array over line ids.

Every document is a sequence of line ids.  Prefix doubling ranks the suffixes
that share their first 1, 2, 4, ... lines with another one: two suffixes that
agree in ``k`` lines agree in ``2 k`` if the suffixes ``k`` lines later agree
too.  Suffixes of equal rank are the array's common-prefix intervals.  In each,
the run that starts first (smallest ``doc_id``, then earliest line) stays, and
overlapping later copies merge into maximal runs that are deleted.  A single
line says little about copying, so short common ones stay where their neighbours
are new: a run needs two lines, unless its line is long or its document's only one.

Lines without a word don't count, but go if they stand inside a deleted run.  A
null text has no lines.  Rows that repeat both ``doc_id`` and text get the same
result.  Columns other than these two take no part, and no documents give no
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.llm.words import BLANKS, saved, texts_of, words_of

DOCUMENT = ["doc_id", "text_hash"]
#: Ranges of hashes whose lines are counted separately before they are ranked.
RANGE_BITS = 16
#: Words from which a repeated line goes whatever stands around it.
MIN_WORDS = 10


def line_ids(documents: DataFrame, min_words: int) -> DataFrame:
    """Every line with a word: its ``id``, its place ``i`` among them, and its ``line`` in the text.

    ``weighty`` marks lines that count as a run alone: those of ``min_words`` words, and a document's only line.
    """
    only = ~F.trim("text", F.lit(BLANKS)).contains("\n")
    lines = texts_of(documents).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), only.alias("only"), F.posexplode(F.split("text", "\n")).alias("line", "said")
    )
    weighty = F.col("only") | (F.size(words_of(F.col("said"))) >= min_words)
    lines = lines.where(F.trim("said", F.lit(BLANKS)) != "").select(
        *DOCUMENT, "line", F.xxhash64("said").alias("id"), weighty.alias("weighty")
    )
    place = F.row_number().over(Window.partitionBy(*DOCUMENT).orderBy("line"))
    return lines.distinct().withColumn("i", place)


def _first_ranks(lines: DataFrame) -> DataFrame:
    """Suffixes whose first line occurs again, ranked by that line's id."""
    counts = saved(lines.groupBy("id").agg(F.count("*").alias("n"), F.min(F.struct(*DOCUMENT, "i")).alias("first")).where("n > 1"), "line-counts")
    counts = counts.withColumn("range", F.shiftrightunsigned("id", 64 - RANGE_BITS))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("range").agg(F.sum("n").alias("n"))
    offsets = ranges.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("range").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(offsets, "range")
    return lines.join(ranked.select("id", "first", (F.col("offset") + F.col("within")).alias("rank")), "id").select(
        *DOCUMENT, "i", "line", F.col("line").alias("last"), "rank", "weighty", (F.struct(*DOCUMENT, "i") == F.col("first")).alias("is_first")
    )


def _doubled(suffixes: DataFrame, k: int) -> DataFrame:
    """Suffixes that share ``2 k`` lines with another one, from those that share ``k``."""
    later = suffixes.select(*DOCUMENT, (F.col("i") - k).alias("i"), F.col("rank").alias("next"), F.col("last").alias("new_last"))
    pairs = suffixes.join(later, [*DOCUMENT, "i"])
    counts = pairs.groupBy("rank", "next").agg(F.count("*").alias("n"), F.min(F.struct(*DOCUMENT, "i")).alias("first"))
    # The smaller the suffix k lines later, the smaller the new rank among suffixes of one old rank.
    smaller = Window.partitionBy("rank").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("smaller", F.coalesce(F.sum("n").over(smaller), F.lit(0))).where("n > 1")
    return pairs.join(ranked.drop("n"), ["rank", "next"]).select(
        *DOCUMENT, "i", "line", F.col("new_last").alias("last"), (F.col("rank") + F.col("smaller")).alias("rank"), "weighty",
        (F.struct(*DOCUMENT, "i") == F.col("first")).alias("is_first"),
    )


def repeated_runs(documents: DataFrame, min_lines: int = 2, min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of lines that occur earlier too: ``first_line`` to ``last_line`` of a document.

    Runs of fewer than ``min_lines`` lines, a power of two, are only reported if they hold a line of
    at least ``min_words`` words, or a document's only line.
    """
    if min_lines < 1 or min_lines & (min_lines - 1):
        raise ValueError("min_lines must be a power of two")
    suffixes, k = saved(_first_ranks(saved(line_ids(documents, min_words), "lines")), "suffixes"), 1
    copies = suffixes.where(F.lit(False)).select(*DOCUMENT, "i", F.col("i").alias("end"), "line", "last")
    while suffixes.take(1):
        if k == 1 or k >= min_lines:
            later = suffixes.where("not is_first" if k >= min_lines else "not is_first and weighty")
            copies = copies.union(later.select(*DOCUMENT, "i", (F.col("i") + k).alias("end"), "line", "last"))
        suffixes, k = saved(_doubled(suffixes, k), "suffixes"), 2 * k
    longest = copies.groupBy(*DOCUMENT, "i", "line").agg(F.max("end").alias("end"), F.max("last").alias("last"))
    order = Window.partitionBy(*DOCUMENT).orderBy("i")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = longest.withColumn("opens", F.coalesce(F.col("i") >= reached, F.lit(True)).cast("int"))
    runs = opened.withColumn("run", F.sum("opens").over(order))
    return runs.groupBy(*DOCUMENT, "run").agg(F.min("line").alias("first_line"), F.max("last").alias("last_line")).drop("run")


def remove_repeated_lines(documents: DataFrame, min_lines: int = 2, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document's ``n_lines``, ``n_removed`` and the ``text`` that is left."""
    removed = F.flatten(F.collect_list(F.sequence("first_line", "last_line")))
    runs = saved(repeated_runs(documents, min_lines, min_words).groupBy(*DOCUMENT).agg(removed.alias("removed")), "runs")
    texts = texts_of(documents).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    # Runs grow with the corpus, so they are merged with the texts at every size, not sent to every task.
    lines = texts.join(runs.hint("merge"), DOCUMENT, "left").withColumn("lines", F.split("text", "\n"))
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    left = F.array_join(F.transform(kept, lambda line: F.get("lines", line)), "\n")
    return lines.select(
        "doc_id",
        F.greatest(n_lines, F.lit(0)).alias("n_lines"),
        F.coalesce(F.greatest(F.size("removed"), F.lit(0)), F.lit(0)).alias("n_removed"),
        F.when(F.col("removed").isNull(), F.coalesce("text", F.lit(""))).otherwise(left).alias("text"),
    )
