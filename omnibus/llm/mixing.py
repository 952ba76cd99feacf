"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  Among all ways to repeat or leave
out its documents that meet the target, entropy balancing takes the one closest
to using each document once.  Its rates have the form ``exp(tilt * size)``, up to
``max_copies``, and Newton's method on the convex dual finds each source's tilt.
The rates are then rounded to whole copies, in order of size with the remainder
carried on, so that a source's words stay near its target.

The size of a document is its number of words, 0 for a null text.  A null source
is a source of its own.  Repeated rows count as documents of their own.  A
source without words has target 0 and keeps each document once.  Other columns
pass through unchanged, whatever their names; no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnibus.llm.words import saved, words_of

#: Documents rounded together; each source's part of them is one sorted run.
ROUNDED_TOGETHER = 50_000
#: Remainders that the rounding can start with.
STARTS = [k / 32 for k in range(32)]


def targets(sources: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with each one's ``target`` words.

    The sources, by name with null last, weigh ``weights`` in turn and divide
    ``share`` times all words.  What exceeds ``max_copies`` times a source's size
    goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    weighed = sources.select("*", turn.alias("weight"), (max_copies * F.col("source_size")).alias("most"))
    # In the order in which sources fill up: the words a unit of weight gets if all before are full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = weighed.withColumn("level", (share * F.sum("source_size").over(everything) - before) / left)
    return level.select(
        "source", "source_size", F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def tilts(sizes: DataFrame, goals: DataFrame, max_copies: int, tolerance: float = 1e-6, rounds: int = 60) -> DataFrame:
    """``goals`` with each source's ``tilt``, by distributed Newton iterations.

    ``sizes`` counts the documents ``n`` of each ``source`` and ``size``.  A step
    that leaves the interval known to hold the solution is replaced by its middle.
    """
    found = saved(
        goals.select("*", F.lit(0.0).alias("tilt"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high")), "tilts"
    )
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    for _ in range(rounds):
        scaled = F.col("size") / F.col("source_size") * F.col("source_docs")
        rate = F.exp(F.least(F.col("tilt") * scaled, F.lit(50.0)))
        words = F.col("n") * F.col("size")
        sums = (
            sizes.alias("s")
            .join(found.alias("t"), same_source)
            .groupBy("t.source")
            .agg(
                F.sum(words * F.least(rate, F.lit(float(max_copies)))).alias("taken"),
                F.sum(F.when(rate < max_copies, words * scaled * rate).otherwise(0.0)).alias("slope"),
            )
        )
        gap = F.col("target") - F.col("taken")
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") + F.try_divide(gap, F.col("slope"))
        done = F.abs(gap) <= tolerance * F.col("target")
        found = saved(
            found.alias("s")
            .join(sums.alias("t"), same_source)
            .select("s.*", "taken", "slope")
            .select("*", low.alias("new_low"), high.alias("new_high"), step.alias("step"), done.alias("done"))
            .select(
                *goals.columns,
                F.when(F.col("done"), F.col("tilt"))
                .when((F.col("step") > F.col("new_low")) & (F.col("step") < F.col("new_high")), F.col("step"))
                .otherwise((F.col("new_low") + F.col("new_high")) / 2)
                .alias("tilt"),
                F.col("new_low").alias("low"),
                F.col("new_high").alias("high"),
                "done",
            ),
            "tilts",
        )
        if not found.where(~F.col("done")).take(1):
            break
        found = found.drop("done")
    return found.select(*goals.columns, "tilt")


def plan_copies(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """How many ``copies`` of every document the mix takes.

    Returns the document's own columns as the struct ``document``, its ``size``,
    and its source's ``source_size`` and ``target``.
    """
    sized = documents.select(F.struct("*").alias("document"), "source", F.size(words_of(F.col("text"))).cast("long").alias("size"), "doc_id")
    sizes = saved(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    sources = sizes.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("source_docs")
    )
    goals = saved(
        targets(sources.drop("source_docs"), weights, share, max_copies).alias("t")
        .join(sources.alias("s"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("t.*", "source_docs"),
        "targets",
    )
    # A source that is used in full needs no tilt; the dual has no finite solution there.
    full = F.col("target") >= max_copies * F.col("source_size") * (1 - 1e-9)
    tilted = tilts(sizes, goals.where(~full), max_copies)
    solved = tilted.unionByName(goals.where(full).withColumn("tilt", F.lit(None).cast("double")))
    scaled = F.col("size") / F.col("source_size") * F.col("source_docs")
    rate = F.when(F.col("source_size") == 0, 1.0).otherwise(
        F.least(F.lit(float(max_copies)), F.coalesce(F.exp(F.least(F.col("tilt") * scaled, F.lit(50.0))), F.lit(float(max_copies))))
    )
    mixed = F.xxhash64("doc_id")
    rated = (
        sized.alias("d")
        .join(solved.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "source_size", "target", rate.alias("rate"), mixed.alias("mixed"), F.expr(f"1 + source_docs div {ROUNDED_TOGETHER}").alias("parts"))
        .withColumn("part", F.pmod("mixed", "parts"))
    )
    together = Window.partitionBy("source", "part")
    run = together.orderBy("size", "mixed").rowsBetween(Window.unboundedPreceding, 0)
    summed = rated.withColumn("summed", F.sum("rate").over(run))

    def copies(start: Column | float) -> Column:
        return F.floor(F.col("summed") + start) - F.floor(F.col("summed") - F.col("rate") + start)

    # Every start rounds each rate up or down; the one whose words come nearest to the rates' is taken.
    gaps = [
        F.struct(F.abs(F.sum((copies(start) - F.col("rate")) * F.col("size")).over(together)).alias("gap"), F.lit(start).alias("start"))
        for start in STARTS
    ]
    best = summed.withColumn("start", F.array_min(F.array(*gaps))["start"])
    return best.select(
        "document", "doc_id", "size", "source_size", "target", F.least(copies(F.col("start")), F.lit(max_copies)).alias("copies")
    )


def mix(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """The mixed corpus: every document as often as its source's target asks for."""
    planned = plan_copies(documents, weights, share, max_copies)
    repeated = F.explode(F.array_repeat("document", F.col("copies").cast("int")))
    return planned.select(repeated.alias("document")).select("document.*")
