"""Removal of repeated passages: every word in a window of words seen before.

A window is a fixed number of consecutive words of one document.  Every window
gets a Rabin-Karp hash, and the hashes are counted over the corpus.  Of equal
windows the one that starts first (smallest ``doc_id``, then earliest word)
stays; the words of all others are removed, overlapping windows together.

To move fewer hashes, a first pass finds the windows that can repeat at all:
equal windows share the smallest hash among their shorter word runs, so only
windows whose smallest run occurs in two chunks of the corpus are counted.
Equal windows of one chunk are found there.

A null text has no words.  Repeated rows lose what their equals keep.  Columns
other than ``doc_id`` and ``text`` take no part, and no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.llm.chunks import Chunk, chunks, read_chunks
from omnibus.llm.words import hash_words, with_python

WINDOW = 20
#: Words of the shorter runs that tell which windows can repeat.
RUN = 8
BASE = 0x9E3779B97F4A7C15
BACK = pow(BASE, -1, 2**64)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` values, modulo 2**64."""
    powers = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(values), BASE, np.uint64))))
    inverse = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(values), BACK, np.uint64))))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[:-1])))
    return (sums[width:] - sums[:-width]) * inverse[: max(0, len(values) - width + 1)] if len(values) >= width else sums[:0]


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class _Windows:
    """Windows of a chunk: where they start, their documents, and their smallest runs."""

    def __init__(self, chunk: Chunk, width: int) -> None:
        self.values = hash_words(chunk.words)[chunk.codes]
        self.ends = np.cumsum(chunk.n_words)
        self.owner = np.repeat(np.arange(len(chunk.n_words)), chunk.n_words)
        n = max(0, len(self.values) - width + 1)
        self.inside = self.owner[:n] == self.owner[width - 1 :] if n else np.zeros(0, bool)
        self.runs = rolling_hashes(self.values, min(RUN, width))
        self.smallest = sliding(self.runs, width - min(RUN, width) + 1, np.minimum) if n else self.runs[:0]

    def anchors(self) -> np.ndarray:
        """Hashes of the runs that are the smallest of some window, once for each place."""
        if not self.inside.any():
            return self.runs[:0]
        around = len(self.runs) - len(self.smallest)
        margin = np.zeros(around, np.uint64)
        mine = np.concatenate((margin, np.where(self.inside, self.smallest, 0), margin))
        return self.runs[(sliding(mine, around + 1, np.maximum) == self.runs) & (self.runs > 0)]


def _repeated_anchors(corpus: DataFrame, width: int) -> DataFrame:
    """The anchors of each chunk that other chunks have too."""

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in read_chunks(batches):
            anchors = np.unique(_Windows(chunk, width).anchors())
            columns = [pa.array(np.full(len(anchors), chunk.number)), pa.array(anchors.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "anchor"])

    anchors = with_python(corpus).mapInArrow(list_anchors, "chunk long, anchor long")
    # An anchor has one row a chunk, so its rows are few even if it is everywhere.
    others = F.count("*").over(Window.partitionBy("anchor")) > 1
    return anchors.withColumn("others", others).where("others").drop("others")


def _known_in_chunk(chunk: Chunk, width: int) -> tuple[np.ndarray, np.ndarray, _Windows]:
    """Hashes of a chunk's windows, and which of them have an equal one before them in the chunk."""
    windows = _Windows(chunk, width)
    hashes = rolling_hashes(windows.values, width)
    inside = np.flatnonzero(windows.inside)
    known = windows.inside.copy()
    known[inside[np.unique(hashes[inside], return_index=True)[1]]] = False
    return hashes, known, windows


def _candidates(corpus: DataFrame, width: int) -> DataFrame:
    """Hash, document and start of the windows whose anchor is repeated, of equal ones in a chunk the first."""

    def select(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        repeated = np.unique(np.append(right.column("anchor").to_numpy().view(np.uint64), np.uint64(0)))
        for chunk in read_chunks(iter(left.to_batches())):
            hashes, known, windows = _known_in_chunk(chunk, width)
            at = np.minimum(np.searchsorted(repeated, windows.smallest), len(repeated) - 1)
            starts = np.flatnonzero((repeated[at] == windows.smallest) & windows.inside & ~known)
            # More bits from a second hash, so that different windows of a huge corpus don't meet.
            more = rolling_hashes(windows.values >> np.uint64(7), width) >> np.uint64(33)
            parts.append(
                pa.table(
                    {
                        "high": hashes[starts].view(np.int64),
                        "low": more[starts].astype(np.int32),
                        "doc_id": chunk.doc_ids[windows.owner[starts]],
                        "chunk": np.full(len(starts), chunk.number),
                        "at": starts.astype(np.int32),
                    }
                )
            )
        return pa.concat_tables(parts)

    repeated = _repeated_anchors(corpus, width).groupBy("chunk")
    return with_python(corpus).groupBy("chunk").cogroup(repeated).applyInArrow(
        select, "high long, low int, doc_id long, chunk long, at int"
    )


def remove_repeats(documents: DataFrame, width: int = WINDOW) -> DataFrame:
    """Every document's ``n_words``, ``n_removed``, and the text ``kept``, its words joined by one space."""
    corpus = chunks(documents)
    # A window has one row a chunk, so its rows are few even if it is everywhere.
    same = Window.partitionBy("high", "low").orderBy("doc_id", "chunk", "at")
    later = _candidates(corpus, width).withColumn("copy", F.row_number().over(same)).where("copy > 1")

    def cut(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        for chunk in read_chunks(iter(left.to_batches())):
            starts = np.append(right.column("at").to_numpy(), np.flatnonzero(_known_in_chunk(chunk, width)[1]))
            opened = np.bincount(starts, minlength=len(chunk.codes) + 1)
            closed = np.bincount(starts + width, minlength=len(chunk.codes) + 1)
            kept = np.cumsum(opened - closed)[: len(chunk.codes)] == 0
            words, ends, texts = chunk.words.to_numpy(zero_copy_only=False), np.cumsum(chunk.n_words), []
            for end, n in zip(ends, chunk.n_words):
                texts.append(" ".join(words[chunk.codes[end - n : end][kept[end - n : end]]]))
            removed = np.concatenate(([0], np.cumsum(~kept)))
            parts.append(
                pa.table(
                    {
                        "doc_id": chunk.doc_ids,
                        "n_words": chunk.n_words,
                        "n_removed": removed[ends] - removed[ends - chunk.n_words],
                        "kept": pa.array(texts, pa.string()),
                    }
                )
            )
        return pa.concat_tables(parts)

    places = later.select("chunk", "at")
    schema = "doc_id long, n_words long, n_removed long, kept string"
    return with_python(corpus).groupBy("chunk").cogroup(places.groupBy("chunk")).applyInArrow(cut, schema)
