"""Spelling variants: words of a corpus that are one edit apart, and the form each goes back to.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  Then the part before the edit and the part after it are the
same in both, so their lengths add up to the longer word's length less one, and
one of the two parts fills half of the word.  Words that share a half are
compared in tiles: dense matrices of code points, padded to one length, tell the
common prefix and suffix of every pair at once.  A half that very many words
share is cut into blocks, and each pair of blocks is a tile of its own.

A word's form is its most frequent near word, if that is clearly more frequent.
Forms of forms lead to the root.

Words are runs of Latin letters, with A-Z in lower case.  A null text has none,
repeated rows count each time, and columns other than ``doc_id`` and ``text``
take no part.  Without documents there are no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.llm.words import saved, slices, split_words, texts_of, with_python

MIN_LETTERS = 5
MIN_COUNT = 3
#: How many times more frequent than a word its form is.
MIN_RATIO = 2
#: Letters in a block of words; a tile compares two blocks.
BLOCK_LETTERS = 4096
#: About as many words as a task compares, tile by tile.
COMPARED_TOGETHER = 200_000
NOT_LETTERS = "[^a-zÀ-ÿ]+"


def word_counts(documents: DataFrame) -> DataFrame:
    """How often (``n``) the corpus has each ``word``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            letters = pc.replace_substring_regex(pc.ascii_lower(part.column(1)), NOT_LETTERS, " ")
            _, codes, words = split_words(letters)
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(codes, minlength=len(words)))], ["word", "n"])

    counted = with_python(texts_of(documents)).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _halves(words: DataFrame) -> DataFrame:
    """``words`` with each ``half`` that a near word must share.

    ``longer`` is the length of the longer word of a pair.  Its first half and
    the rest of it can't both hold the edit.
    """
    n, cut = F.char_length("word"), F.expr("longer div 2")
    halves = F.array(
        F.struct(F.lit(True).alias("head"), F.substring("word", F.lit(1), cut).alias("half")),
        F.struct(F.lit(False).alias("head"), F.right("word", F.col("longer") - cut).alias("half")),
    )
    return words.withColumn("longer", F.explode(F.array(n, n + 1))).select("*", F.inline(halves))


def _tiles(words: DataFrame) -> DataFrame:
    """Rows of words to compare: every pair of words that share a half meets in one ``tile``."""
    key = ["longer", "head", "half"]
    halves = saved(_halves(words), "halves")
    blocks = F.ceil(F.col("sharing") * F.col("longer") / BLOCK_LETTERS).cast("int")
    shared = halves.groupBy(*key).agg(F.count("*").alias("sharing")).where("sharing > 1").withColumn("blocks", blocks)
    placed = halves.join(shared, key).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return other.select(
        "word", "n", "longer", "head", (F.col("block") <= F.col("other")).alias("low"), (F.col("block") == F.col("other")).alias("alone"),
        F.xxhash64(*key, F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
    )


def _agreeing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many first code points every word on the left shares with every word on the right."""
    width = max(left.itemsize, right.itemsize) // 4
    left, right = (side.astype(f"U{width}").view(np.uint32).reshape(-1, 1, width) for side in (left, right))
    return np.argmin(left == right.reshape(1, -1, width), axis=2)


def near_pairs(left: list[str], right: list[str], longer: int, head: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near words whose longer one has ``longer`` letters.

    Pairs that share both halves count as sharing the first, ``head``.
    """
    before = _agreeing(np.array(left), np.array(right))
    after = _agreeing(np.array([w[::-1] for w in left]), np.array([w[::-1] for w in right]))
    return np.nonzero((before + after >= longer - 1) & ((before >= longer // 2) == head))


def _compare(rows: pa.Table) -> pa.Table:
    """Each word's number of near words in its tiles, and the best of them."""
    rows = rows.sort_by("tile")
    tile, longer, head, low, alone, n = (rows.column(c).to_numpy() for c in ("tile", "longer", "head", "low", "alone", "n"))
    words = np.array(rows.column("word").to_pylist(), object)
    edges = np.flatnonzero(np.concatenate(([True], tile[1:] != tile[:-1], [True]))).tolist()
    found = [np.empty((2, 0), np.int64)]
    for start, stop in zip(edges[:-1], edges[1:]):
        if stop - start < 2:
            continue
        left = right = np.arange(start, stop)
        if not alone[start]:
            left, right = left[low[start:stop]], right[~low[start:stop]]
        if len(left) and len(right):
            a, b = near_pairs(words[left].tolist(), words[right].tolist(), int(longer[start]), bool(head[start]))
            found.append(np.stack((left[a], right[b])))
            if not alone[start]:
                found.append(np.stack((right[b], left[a])))
    a, b = np.concatenate(found, axis=1)
    rank = np.argsort(np.argsort(words, kind="stable"))
    order = np.lexsort((rank[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    counts = np.diff(np.append(first, len(a)))
    columns = [pa.array(words[a[first]], pa.string()), pa.array(counts), pa.array(words[b[first]], pa.string()), pa.array(n[b[first]])]
    return pa.table(columns, ["word", "n_near", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Every word that has near words, with their number, the most frequent one and its count."""
    tiles = saved(_tiles(words), "tiles")
    part = F.pmod("tile", F.lit(1 + tiles.count() // COMPARED_TOGETHER))
    compared = with_python(tiles).groupBy(part).applyInArrow(_compare, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def roots(forms: DataFrame) -> DataFrame:
    """``forms`` with the ``root`` that following ``form`` from each ``word`` ends at.

    Each round doubles the steps taken, and forms grow in frequency, so a few rounds do.
    """
    found = forms.withColumn("root", F.coalesce("form", "word"))
    while True:
        found = saved(found, "roots")
        further = found.where("root != word").select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = found.join(further, "root", "left")
        if not moved.where("further is not null").take(1):
            return found
        found = moved.select(*forms.columns, F.coalesce("further", "root").alias("root"))


def variants(documents: DataFrame) -> DataFrame:
    """Every word of the corpus with its near words, its form and its root."""
    counts = word_counts(documents).where((F.char_length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT))
    words = saved(counts, "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= MIN_RATIO * F.col("n")
    forms = near.select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    return roots(forms)
