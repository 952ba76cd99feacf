"""The trie of conversation prefixes, from fingerprints that can be put together.

Conversations that start with the same turns share a path from the root, so the
trie shows what a trainer that reuses prefixes saves.  A conversation can be a
fork: it goes on from the first turns of another one.

A sequence of turns has the fingerprint ``sum(turn[i] * base**i)`` modulo a
prime.  That is a monoid: the fingerprint of a fork's path follows from those of
the other conversation's head and of its own later turns, and its texts are never
put together.  Conversations with equal fingerprints of one length form a node.
Every member refers to its last turn and to the node before it.  If these differ
within a node, two sequences have met by chance, and another base is taken.

Turns are ordered by ``turn``, null first, then role and text.  A null role or
text counts as empty and a null ``conv_id`` as -1; repeated rows are turns of
their own.  Other columns take no part.  No turns give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnibus.llm.words import saved, with_python

PRIME = 2**61 - 1
#: The base of a try is the seed to the power of its number.
SEED = 0x1B873593CC9E2D51
#: Values of ``turn`` that are numbered together; a longer conversation is spread over several tasks.
BLOCK_TURNS = 1024


def _reduced(x: Column) -> Column:
    return F.pmod(x, F.lit(PRIME)).cast("long")


def _times(a: Column, b: Column) -> Column:
    """The product modulo the prime; both factors are below it."""
    return (a.cast("decimal(19,0)") * b.cast("decimal(19,0)") % F.lit(PRIME).cast("decimal(19,0)")).cast("long")


def _power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, from tables for three digits of the exponent."""
    result = F.lit(1)
    for shift in (0, 10, 20):
        powers = F.lit([pow(base, digit << shift, PRIME) for digit in range(1024)]).cast("array<bigint>")
        result = _times(result, F.get(powers, F.shiftright(exponent, shift).bitwiseAND(F.lit(1023)).cast("int")))
    return result


def _prefixes(turns: DataFrame, base: int) -> DataFrame:
    """Every turn's place ``i``, from 1, the fingerprint ``x`` of all turns up to it, and its own part ``term``."""
    said = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-1)).alias("conv_id"),
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2**62))).alias("block"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    numbered = said.select(
        "conv_id",
        "block",
        F.row_number().over(in_block).alias("at"),
        F.sha2(F.concat_ws(" ", F.octet_length("role"), "role", "text"), 256).alias("content"),
        _reduced(F.xxhash64("role", "text")).alias("value"),
        F.octet_length("text").cast("long").alias("n_bytes"),
    ).withColumn("term", _times(F.col("value"), _power(base, F.col("at"))))

    def total(column: str, over: Window) -> Column:
        return _reduced(F.coalesce(F.sum(F.col(column).cast("decimal(19,0)")).over(over), F.lit(0)))

    so_far = Window.partitionBy("conv_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    summed = saved(numbered.withColumn("x", total("term", so_far)), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = summed.groupBy("conv_id", "block").agg(F.max("at").alias("n"), F.max_by("x", "at").alias("x"))
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    blocks = blocks.withColumn("factor", _power(base, F.col("offset"))).withColumn("moved", _times(F.col("x"), F.col("factor")))
    blocks = blocks.select("conv_id", "block", "offset", "factor", total("moved", earlier).alias("start"))
    return summed.join(blocks, ["conv_id", "block"]).select(
        "conv_id",
        (F.col("offset") + F.col("at")).alias("i"),
        _reduced(F.col("start") + _times(F.col("x"), F.col("factor"))).alias("x"),
        _times(F.col("term"), F.col("factor")).alias("term"),
        "content",
        "n_bytes",
    )


def _paths(turns: DataFrame, forks: DataFrame, base: int) -> DataFrame:
    """Every conversation's path: at each ``depth`` the fingerprints ``key``, ``before`` the last turn, and that turn."""
    prefixes = saved(_prefixes(turns, base), "prefixes")
    forks = forks.select("conv_id", "base_id", F.col("shared").cast("long").alias("shared"))
    conversations = prefixes.select("conv_id").distinct().join(forks, "conv_id", "left").fillna(0, "shared")
    turn = ["content", "n_bytes"]
    heads = conversations.join(prefixes.withColumnRenamed("conv_id", "base_id"), "base_id").where("i <= shared").select(
        "conv_id", F.col("i").alias("depth"), F.col("x").alias("key"), _reduced(F.col("x") - F.col("term")).alias("before"), *turn
    )
    heads = saved(heads, "heads")
    kept = heads.groupBy("conv_id").agg(F.max("depth").alias("kept"), F.max_by("key", "depth").alias("head"))
    skipped = prefixes.select("conv_id", F.col("i").alias("shared"), F.col("x").alias("skipped"))
    spliced = conversations.join(kept, "conv_id", "left").join(skipped, ["conv_id", "shared"], "left").fillna(0)
    spliced = spliced.withColumn("factor", _power(pow(base, -1, PRIME), F.col("shared") - F.col("kept")))
    own = prefixes.join(spliced, "conv_id").where("i > shared")
    key = _reduced(F.col("head") + _times(_reduced(F.col("x") - F.col("skipped")), F.col("factor")))
    own = own.withColumn("key", key).select(
        "conv_id",
        (F.col("i") - F.col("shared") + F.col("kept")).alias("depth"),
        "key",
        _reduced(F.col("key") - _times(F.col("term"), F.col("factor"))).alias("before"),
        *turn,
    )
    zero = F.lit(0).cast("long")
    root = conversations.select("conv_id", zero.alias("depth"), zero.alias("key"), zero.alias("before"), F.lit("").alias("content"), zero.alias("n_bytes"))
    return root.union(heads).union(own)


def place(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """The ``node`` of every conversation at each ``depth`` of its path, named by its smallest member.

    ``forks`` (``conv_id``, ``base_id``, ``shared``) says that a conversation
    starts with the first ``shared`` turns of ``base_id``, as many as there are,
    in place of its own first ``shared`` turns.  Others are taken as they are.
    """
    attempt = 0
    while True:
        attempt += 1
        paths = saved(_paths(turns, forks, pow(SEED, attempt, PRIME)), "paths")
        steps = paths.groupBy("depth", "key", "before", "content").agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("node"), F.max("n_bytes").alias("n_bytes")
        )
        steps = saved(steps, "steps")
        if not steps.groupBy("depth", "key").count().where("count > 1").take(1):
            return saved(paths.select("conv_id", "depth", "key").join(steps.drop("before", "content"), ["depth", "key"]).drop("key"), "places")


def summarize(places: DataFrame) -> DataFrame:
    """Every node with its parent, its members and children, and the leaves and shared bytes of its subtree.

    ``shared_bytes`` counts a text once for each member but one.  Subtrees are
    summed in rounds; each adds the sums of nodes twice as far below.
    """
    nodes = places.where("conv_id = node")
    above = places.select("conv_id", "depth", F.col("node").alias("above"))

    def climbed(rows: DataFrame, steps: int) -> DataFrame:
        """``rows`` with the node ``above`` that stands so many steps over each, which is on its smallest member's path."""
        return rows.withColumn("depth", F.col("depth") - steps).join(above, ["conv_id", "depth"])

    parents = saved(climbed(nodes, 1).select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("above").alias("parent")), "parents")
    children = parents.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(parents, ["conv_id", "depth"], "left").join(children, ["conv_id", "depth"], "left").fillna(0, "n_children")
    sums = nodes.select(
        "conv_id", "depth", "parent", "n_convs", "n_children",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("shared_bytes"),
    )
    sums, steps = saved(sums, "sums"), 1
    deepest = sums.agg(F.max("depth")).first()[0] or 0
    while steps <= deepest:
        below = climbed(sums, steps).groupBy(F.col("above").alias("conv_id"), "depth").agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("shared_bytes").alias("more_bytes")
        )
        added = sums.join(below, ["conv_id", "depth"], "left").fillna(0, ["more_leaves", "more_bytes"])
        sums = added.withColumns({"n_leaves": F.expr("n_leaves + more_leaves"), "shared_bytes": F.expr("shared_bytes + more_bytes")})
        sums, steps = saved(sums.drop("more_leaves", "more_bytes"), "sums"), 2 * steps
    return sums


def digest_ends(places: DataFrame) -> DataFrame:
    """For nodes where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    The ids stream through a task in order, so that one with very many is never held whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"conv_id": node[1], "depth": node[0], "ends_sha256": sha.hexdigest()}])

        for batch in batches:
            for depth, top, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if (depth, top) == node:
                    sha.update(b",%d" % conv_id)
                    continue
                if node:
                    yield row()
                node, sha = (depth, top), hashlib.sha256(b"%d" % conv_id)
        if node:
            yield row()

    last = places.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("end.depth", "end.node", "conv_id")
    in_order = with_python(last).repartition("depth", "node").sortWithinPartitions("depth", "node", "conv_id")
    return in_order.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")
