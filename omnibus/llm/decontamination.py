"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item if tiles, word runs that both texts share and
that do not overlap, cover most of the item's words.  Order does not matter, so
a passage whose sentences were rearranged is caught too.  Runs of a fixed number
of words are joined by their rolling hash; the longest match is marked first,
and what is left of the others is tried again until no run long enough remains.

Words are compared without case and punctuation.  An item of fewer words than
the shortest tile has to occur whole.  A null text has no words, and an item
without words is never found.  Repeated documents
and items are compared one by one; columns other than ``doc_id``, ``text`` and
``item_id`` take no part.  Without documents or items there are no leaks.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.llm.words import hash_words, saved, split_words, texts_of, with_python

MIN_TILE_WORDS = 5
MIN_COVERAGE = 0.8
#: Characters of benchmark text that tasks hold at a time; a larger benchmark takes more passes.
BLOCK_CHARS = 8_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
PUNCTUATION = re.compile(r"[\W_]+")
SCHEMA = "doc_id long, item_id long, n_tiles int, matched_words int, item_words int, coverage double"


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text ends among all words, and a hash of each word without case and punctuation."""
    counts, codes, words = split_words(texts)
    plain = [PUNCTUATION.sub("", w).lower() for w in words.to_pylist()]
    filled = np.array([bool(w) for w in plain], bool)
    hashes = hash_words(pa.array(plain, pa.string()))
    kept = filled[codes]
    ends = np.concatenate(([0], np.cumsum(kept)))[np.cumsum(counts)]
    return ends, hashes[codes[kept]]


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``width`` words."""
    n = max(0, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * BASE + words[i : i + n]
    return total


def tiles(pairs: list[tuple[int, int]], width: int) -> list[tuple[int, int, int]]:
    """Tile two texts from the places ``(item, document)`` where runs of ``width`` words agree.

    Returns ``(item, document, length)``, longest tiles first.
    """
    by_diagonal = defaultdict(list)
    for a, b in set(pairs):
        by_diagonal[b - a].append(a)
    matches = []
    for shift, starts in by_diagonal.items():
        starts.sort()
        first = last = starts[0]
        for a in [*starts[1:], None]:
            if a is None or a > last + 1:
                matches.append((-(last - first + width), first, first + shift))
                first = a
            last = a
    heapq.heapify(matches)
    in_item, in_document, found = set(), set(), []
    while matches:
        length, a, b = heapq.heappop(matches)
        free = [k for k in range(-length) if a + k not in in_item and b + k not in in_document]
        if len(free) == -length:
            in_item.update(range(a, a - length))
            in_document.update(range(b, b - length))
            found.append((a, b, -length))
            continue
        start = 0  # what earlier tiles have left of this match goes back, piece by piece
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= width:
                    heapq.heappush(matches, (start - k, a + free[start], b + free[start]))
                start = k
    return found


def leaks(
    documents: DataFrame, benchmark: DataFrame, min_tile_words: int = MIN_TILE_WORDS, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Pairs of documents and benchmark items whose tiles cover ``min_coverage`` of the item."""
    items = saved(benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), "benchmark")
    in_order = Window.orderBy("item_id", "text").rowsBetween(Window.unboundedPreceding, 0)
    blocks = saved(
        items.withColumn("block", F.floor(F.sum(F.char_length("text")).over(in_order) / BLOCK_CHARS).cast("int")), "benchmark"
    )
    n_blocks = blocks.agg(F.coalesce(F.max("block"), F.lit(-1))).first()[0] + 1
    found = documents.sparkSession.createDataFrame([], SCHEMA)
    for block in range(n_blocks):
        # At most BLOCK_CHARS characters and one more item.
        part = blocks.where(F.col("block") == block).select("item_id", "text").toArrow()
        found = found.union(_leaks_of(documents, part, min_tile_words, min_coverage))
    return found


def _leaks_of(documents: DataFrame, items: pa.Table, width: int, min_coverage: float) -> DataFrame:
    item_ends, item_words = plain_words(items.column("text").combine_chunks())
    item_starts = np.concatenate(([0], item_ends[:-1])).astype(np.int64)
    sizes = item_ends - item_starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    lookups = []  # shorter items are looked up by all their words, the others by every run
    for words_each in sorted({width, *sizes[(sizes > 0) & (sizes < width)].tolist()}):
        wanted = sizes >= width if words_each == width else sizes == words_each
        runs = run_hashes(item_words, words_each)
        inside = (owner[: len(runs)] == owner[words_each - 1 :]) & wanted[owner[: len(runs)]] if len(runs) else np.zeros(0, bool)
        places = np.flatnonzero(inside)
        places = places[np.argsort(runs[places], kind="stable")]
        if len(places):
            lookups.append((words_each, runs[places], places))
    ids = items.column("item_id").to_pylist()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ends, words = plain_words(part.column(1))
            shared = defaultdict(list)
            for words_each, keys, places in lookups:
                hashes = run_hashes(words, words_each)
                first = np.searchsorted(keys, hashes, "left")
                hits = np.flatnonzero((first < len(keys)) & (keys[np.minimum(first, len(keys) - 1)] == hashes))
                for at, document in zip(hits, np.searchsorted(ends, hits, "right")):
                    if at + words_each > ends[document]:
                        continue
                    start = ends[document - 1] if document else 0
                    for place in places[first[at] : np.searchsorted(keys, hashes[at], "right")]:
                        shared[document, owner[place]].append((int(place - item_starts[owner[place]]), int(at - start)))
            rows = []
            for (document, item), pairs in shared.items():
                found = tiles(pairs, min(width, int(sizes[item])))
                covered = sum(length for *_, length in found)
                if covered >= min_coverage * sizes[item]:
                    row = (part.column(0)[document].as_py(), ids[item], len(found), covered, int(sizes[item]))
                    rows.append((*row, covered / int(sizes[item])))
            names = [name for name, _ in (field.split() for field in SCHEMA.split(", "))]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return with_python(texts_of(documents)).mapInArrow(batches, SCHEMA)
