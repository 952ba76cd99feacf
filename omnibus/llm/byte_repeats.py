"""Removal of repeated byte strings, found with an enhanced suffix array.

Every string of ``width`` bytes that also starts earlier in the corpus (smaller
``doc_id``, then earlier byte) goes; overlapping ones go together.  Strings never
cross documents.

A suffix array of the whole corpus is not needed, only suffixes that can repeat
for ``width`` bytes.  The smallest hash among a window's short byte runs is its
anchor, and equal windows have equal anchors.  Neighbouring windows with one
anchor form a stretch.  Stretches whose anchor is found elsewhere are gathered by
anchor, each different text once.  There, a scan with a stack over the sorted
suffixes and their common prefixes builds the tree of common-prefix intervals.
An interval whose suffixes follow different bytes can't be extended to the left:
it is a maximal repeat, and its suffixes are all the places it has.  A repeat longer
than a stretch comes as several that overlap.

An anchor that very many stretches have is taken apart into its windows, so that
no task gathers more than ``HOT_STRETCHES`` texts.

A null text is empty.  Repeated rows lose what their equals keep.  Columns other
than ``doc_id`` and ``text`` take no part, and no documents give no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.llm.passages import BACK, BASE, sliding
from omnibus.llm.words import SLICE_BYTES, saved, slices, texts_of, with_python
from omnibus.session import fresh_dir

WIDTH = 100
#: Bytes of the shorter runs whose smallest hash anchors a window.
RUN = 32
#: Texts with one anchor that are compared in one task.
HOT_STRETCHES = 10_000
#: About as many texts as a task compares.
COMPARED_TOGETHER = 5_000
#: Bytes of text in a bucket, about as many as in two chunks.
BUCKET_BYTES = 8_000_000
BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
STRETCH = ["anchor", "hash"]


def pack(documents: DataFrame) -> DataFrame:
    """Texts joined into chunks of bytes, in order of ``doc_id``, and written in buckets.

    ``ends`` has where each document ends.  What is looked up for a chunk comes to
    it, and texts are not shuffled.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(slices(batches)):
            part = part.sort_by("doc_id")
            texts = part.column(1).cast(pa.binary()).to_pylist()
            row = {"chunk": first + number, "doc_ids": part.column(0).to_pylist(), "ends": np.cumsum([len(t) for t in texts]), "text": b"".join(texts)}
            types = {"chunk": pa.int64(), "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()), "text": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array([row[c]], t) for c, t in types.items()], list(types))

    texts = with_python(texts_of(documents).fillna("", "text"))
    n_bytes = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    table = f"texts_{uuid.uuid4().hex}"
    packed = texts.mapInArrow(join, "chunk long, doc_ids array<bigint>, ends array<bigint>, text binary")
    written = packed.write.bucketBy(min(100_000, 1 + n_bytes // BUCKET_BYTES), "chunk")
    written.options(path=fresh_dir(documents.sparkSession, "texts"), compression="zstd").saveAsTable(table)
    return documents.sparkSession.table(table)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(n, base, np.uint64) for base in (BASE, BACK))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Hashes:
    """Rabin-Karp hashes of any byte strings in a text, modulo 2**64."""

    def __init__(self, text: np.ndarray) -> None:
        up, self.down = _powers(1 << (len(text) + 1).bit_length())
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[text] * up[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.down[start]

    def all(self, width: int) -> np.ndarray:
        """Of every string of ``width`` bytes."""
        n = max(0, len(self.sums) - width)
        return self.of(slice(0, n), slice(width, width + n))


def stretches(text: np.ndarray, ends: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """The stretches of a chunk: where each starts (``at``), its ``n_bytes``, its ``anchor`` and its ``hash``.

    The windows of a stretch have their anchor at one place, so that no two of them are equal.
    """
    run, found = min(RUN, width), []
    place_bits = np.uint64((1 << (SLICE_BYTES + width).bit_length()) - 1)
    for begin in range(0, len(text) - width + 1, SLICE_BYTES):
        piece = text[begin : begin + SLICE_BYTES + width - 1]
        hashes = Hashes(piece)
        runs = hashes.all(run)
        placed = (runs & ~place_bits) | np.arange(len(runs), dtype=np.uint64)
        anchored = (sliding(placed, width - run + 1, np.minimum) & place_bits).astype(np.int64)
        new = np.ones(len(anchored) + 1, bool)
        new[1:-1] = anchored[1:] != anchored[:-1]
        # A window belongs to the document it starts in, and must end there too.
        new[ends[(ends > begin) & (ends < begin + len(anchored))] - begin] = True
        edges = np.flatnonzero(new)
        at, stop = edges[:-1], edges[1:] + width - 1
        stop = np.minimum(stop, ends[np.searchsorted(ends, begin + at, "right")] - begin)
        at, stop = at[stop - at >= width], stop[stop - at >= width]
        found.append((at + begin, stop - at, runs[anchored[at]].view(np.int64), hashes.of(at, stop).view(np.int64)))
    columns = np.concatenate(found, axis=1) if found else np.empty((4, 0), np.int64)
    return dict(zip(("at", "n_bytes", *STRETCH), columns))


def _read(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Number, document ids, ends and bytes of each chunk."""
    for i in range(table.num_rows):
        chunk, doc_ids, ends, text = (table.column(c)[i].as_py() for c in ("chunk", "doc_ids", "ends", "text"))
        yield chunk, np.array(doc_ids, np.int64), np.array(ends, np.int64), np.frombuffer(text, np.uint8)


def _repeated_anchors(corpus: DataFrame, width: int) -> DataFrame:
    """The anchors of each chunk that two or more stretches of the corpus have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, _, ends, text in _read(batch):
                anchors, n = np.unique(stretches(text, ends, width)["anchor"], return_counts=True)
                columns = [pa.array(np.full(len(n), chunk)), pa.array(anchors), pa.array(n.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "anchor", "n"])

    counted = with_python(corpus).mapInArrow(count, "chunk long, anchor long, n int")
    # An anchor has one row a chunk, so its rows are few even if it is everywhere.
    everywhere = counted.withColumn("n", F.sum("n").over(Window.partitionBy("anchor")))
    return everywhere.where("n > 1").select("chunk", "anchor", (F.col("n") > HOT_STRETCHES).alias("hot"))


def repeated_stretches(corpus: DataFrame, width: int) -> DataFrame:
    """Each chunk's different stretches with a repeated anchor: the first place ``at`` and all ``places``."""

    def select(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        tables = []
        anchors, hot = right.column("anchor").to_numpy(), right.column("hot").to_numpy()
        for chunk, doc_ids, ends, text in _read(left):
            found = stretches(text, ends, width)
            common = np.isin(found["anchor"], anchors[hot])
            rare = {c: v[np.isin(found["anchor"], anchors[~hot])] for c, v in found.items()}
            # Windows of common anchors: each has its own hash for an anchor, and needs no comparison.
            n_windows = found["n_bytes"][common] - width + 1
            at = np.repeat(found["at"][common] - np.cumsum(n_windows) + n_windows, n_windows) + np.arange(n_windows.sum())
            own = np.array([xxhash.xxh64_intdigest(text[i : i + width].tobytes()) for i in at.tolist()], np.uint64).view(np.int64)
            windows = {"at": at, "n_bytes": np.full(len(at), width), "anchor": own, "hash": np.zeros(len(at), np.int64)}
            all_of = {c: np.concatenate((rare[c], windows[c])) for c in found}
            order = np.lexsort((all_of["at"], all_of["hash"], all_of["anchor"]))
            at, n_bytes, anchor, digest = (all_of[c][order] for c in ("at", "n_bytes", *STRETCH))
            new = np.ones(len(at) + 1, bool)
            new[1:-1] = (anchor[1:] != anchor[:-1]) | (digest[1:] != digest[:-1])
            edges = np.flatnonzero(new)
            first = edges[:-1]
            table = pa.table(
                {
                    "chunk": np.full(len(first), chunk),
                    "doc_id": doc_ids[np.searchsorted(ends, at[first], "right")],
                    "at": at[first],
                    "n_bytes": n_bytes[first],
                    "anchor": anchor[first],
                    "hash": digest[first],
                    "places": pa.ListArray.from_arrays(edges.astype(np.int32), at),
                }
            )
            tables.append(table)
        return pa.concat_tables(tables)

    schema = "chunk long, doc_id long, at long, n_bytes long, anchor long, hash long, places array<bigint>"
    pairs = with_python(corpus).groupBy("chunk").cogroup(_repeated_anchors(corpus, width).groupBy("chunk"))
    return saved(pairs.applyInArrow(select, schema), "stretches")


def _with_texts(corpus: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` (``chunk``, ``at``, ``n_bytes`` and more) with the ``text`` that lies there."""
    columns = [c for c in places.columns if c != "n_bytes"]

    def read(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        wanted = right.sort_by("at")  # neighbours overlap, and compress well
        spans = list(zip(wanted.column("at").to_pylist(), wanted.column("n_bytes").to_pylist()))
        texts = [text[a : a + n].tobytes() for _, _, _, text in _read(left) for a, n in spans]
        return wanted.select(columns).append_column("text", pa.array(texts, pa.binary()))

    schema = ", ".join(f"{c} long" for c in columns) + ", text binary"
    return with_python(corpus).groupBy("chunk").cogroup(places.groupBy("chunk")).applyInArrow(read, schema)


def intervals(common: list[int], before: list[int], least: int) -> list[tuple[int, int, int]]:
    """Maximal repeats of an enhanced suffix array: ``(first, last, length)`` of their suffixes.

    ``common[i]`` is the common prefix of suffixes ``i - 1`` and ``i`` (0 for the
    first), ``before[i]`` the byte before suffix ``i``, negative and different for
    each where a text starts.  Repeats of fewer than ``least`` bytes are left out.
    """
    found, stack = [], []  # of [length, first suffix, the byte before all of them or None]
    for i, length in enumerate([*common[1:], 0]):
        start, byte = i, before[i]
        while stack and stack[-1][0] > length:
            closed, start, same = stack.pop()
            byte = byte if byte == same else None
            if byte is None:
                found.append((start, i, closed))
        if stack and stack[-1][0] == length:
            if stack[-1][2] != byte:
                stack[-1][2] = None
        elif length >= least:
            stack.append([length, start, byte])
    return found


def members(found: list[tuple[int, int, int]], rank: list[int]) -> tuple[list[int], list[int], list[bool]]:
    """Suffixes of each of the :func:`intervals`: interval, suffix, and whether its ``rank`` is the least there.

    Intervals nest.  A suffix that is a later copy in one is left out of those
    around it, which are shorter, so the rows grow with the suffixes and not with
    the square of a group's size.
    """
    number, member, is_first = [], [], []
    waiting, seen = [], 0
    for i, (first, last, _) in enumerate(found):  # inner ones come before those around them
        waiting.extend(range(seen, last + 1))
        seen = max(seen, last + 1)
        own = []
        while waiting and waiting[-1] >= first:
            own.append(waiting.pop())
        earliest = min(own, key=rank.__getitem__)
        waiting.append(earliest)
        number += [i] * len(own)
        member += own
        is_first += [m == earliest for m in own]
    return number, member, is_first


def _find_repeats(width: int):
    """Maximal repeats among a task's texts, with their :func:`members`."""

    def find(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("chunk", "ascending"), ("at", "ascending")])
        texts = rows.column("text").to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        text = np.frombuffer(b"".join(texts), np.uint8)
        hashes = Hashes(text)
        windows = hashes.all(width)
        owner = np.searchsorted(ends, np.arange(len(windows)), "right")
        at = np.flatnonzero(np.arange(len(windows)) + width <= ends[owner])
        _, same, n = np.unique(windows[at], return_inverse=True, return_counts=True)
        at, same = at[n[same] > 1], same[n[same] > 1]
        # Suffixes by the hash of their first bytes, then by what follows: those that share ``width`` bytes are together.
        left = ends[owner[at]] - at - width
        longest = int(left.max(initial=0))
        places = np.minimum(at[:, None] + width + np.arange(longest), len(text) - 1)
        rest = np.where(np.arange(longest) < left[:, None], text[places], 0).astype(np.uint8)
        key = np.concatenate((same.astype(">u4").view(np.uint8).reshape(-1, 4), rest), axis=1)
        order = np.argsort(left, kind="stable")
        order = order[np.argsort(np.ascontiguousarray(key[order]).view(f"S{4 + longest}").ravel(), kind="stable")]
        at, same, left, rest = at[order], same[order], left[order], rest[order]
        differ = np.concatenate((rest[1:] != rest[:-1], np.ones((max(0, len(at) - 1), 1), bool)), axis=1)
        common = width + np.minimum(np.argmax(differ, axis=1), np.minimum(left[1:], left[:-1]))
        common = np.where(same[1:] == same[:-1], common, 0)
        starts = ends[owner[at]] - np.diff(ends, prepend=0)[owner[at]]
        before = np.where(at > starts, text[at - 1], -1 - np.arange(len(at)))
        found = intervals([0, *common.tolist()], before.tolist(), width) if len(at) else []
        # Texts are in order of their first places, but a text can have a repeat before the one ahead of it does.
        doc_id, chunk, text_at = (rows.column(c).to_numpy()[owner[at]] for c in ("doc_id", "chunk", "at"))
        rank = np.empty(len(at), np.int64)
        rank[np.lexsort((text_at + at - starts, chunk, doc_id))] = np.arange(len(at))
        number, member, is_first = (np.array(v, t) for v, t in zip(members(found, rank.tolist()), (np.int64, np.int64, bool)))
        place, n_bytes = at[member], np.array(found, np.int64).reshape(-1, 3)[number, 2]
        repeat = hashes.of(place, place + n_bytes).view(np.int64)
        texts_of_places = {c: rows.column(c).to_numpy()[owner[place]] for c in STRETCH}
        return pa.table({"repeat": repeat, "n_bytes": n_bytes, **texts_of_places, "offset": place - starts[member], "is_first": is_first})

    return find


def maximal_repeats(corpus: DataFrame, stretched: DataFrame, width: int) -> DataFrame:
    """Groups of equal strings of ``width`` bytes or more in :func:`repeated_stretches`, a row for each different text they lie in.

    ``repeat`` names the group.  It lies ``offset`` bytes into every place of the
    text (``anchor``, ``hash``), whose first place is in ``chunk`` at ``at``.
    ``is_first`` marks the text with the earliest occurrence, ``whole`` a text
    that is itself the repeat.  A place where a longer repeat already is a later
    copy is not listed again.
    """
    first = F.min(F.struct("doc_id", "chunk", "at", "n_bytes")).alias("first")
    texts = saved(stretched.groupBy(*STRETCH).agg(F.sum(F.size("places")).alias("n"), first).select(*STRETCH, "n", "first.*"), "texts")
    whole = texts.where("n > 1").select(
        F.xxhash64(*STRETCH).alias("repeat"), "n_bytes", *STRETCH, F.lit(0).cast("long").alias("offset"), F.lit(True).alias("is_first")
    )
    several = texts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    compared = saved(_with_texts(corpus, texts.join(several, "anchor").select("doc_id", "chunk", "at", "n_bytes", *STRETCH)), "compared")
    part = F.pmod("anchor", F.lit(1 + compared.count() // COMPARED_TOGETHER))
    schema = "repeat long, n_bytes long, anchor long, hash long, offset long, is_first boolean"
    partly = with_python(compared).groupBy(part).applyInArrow(_find_repeats(width), schema)
    found = whole.withColumn("whole", F.lit(True)).union(partly.withColumn("whole", F.lit(False)))
    return saved(found.join(texts.select(*STRETCH, "chunk", "at"), STRETCH), "repeats")


def occurrences(repeats: DataFrame, stretched: DataFrame) -> DataFrame:
    """All places of every maximal repeat: the ``chunk``, where it starts there (``start``), and whether nothing equal is earlier."""
    places = stretched.select("chunk", *STRETCH, F.explode("places").alias("place"))
    firsts = repeats.withColumnsRenamed({"chunk": "first_chunk", "at": "first_at"})
    is_first = F.col("is_first") & (F.col("chunk") == F.col("first_chunk")) & (F.col("place") == F.col("first_at"))
    return places.join(firsts, STRETCH).select(
        "repeat", "n_bytes", "chunk", (F.col("place") + F.col("offset")).alias("start"), is_first.alias("is_first")
    )


def _later(repeats: DataFrame, stretched: DataFrame) -> DataFrame:
    """Places that cover all but the first occurrence of every repeat, in few rows.

    Every place of a text but its first is a later copy of the whole text, so
    only its first place needs the repeats inside the text.
    """
    inside = repeats.where("not is_first").groupBy("chunk", (F.col("at") + F.col("offset")).alias("start")).agg(F.max("n_bytes").alias("n_bytes"))
    copies = occurrences(repeats.where("whole"), stretched).where("not is_first")
    return inside.union(copies.select("chunk", "start", "n_bytes"))


def remove_repeats(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every document's ``n_bytes``, ``n_removed``, ``n_spans``, the runs they form, and the bytes ``kept``."""
    corpus = pack(documents)
    stretched = repeated_stretches(corpus, width)
    later = _later(maximal_repeats(corpus, stretched, width), stretched)

    def cut(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        tables = []
        start, n_bytes = (right.column(c).to_numpy() for c in ("start", "n_bytes"))
        for _, doc_ids, ends, text in _read(left):
            depth = np.zeros(len(text) + 1, np.int32)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + n_bytes, -1)
            removed = np.cumsum(depth, out=depth)[:-1] > 0
            begins = ends - np.diff(ends, prepend=0)
            opened = removed.copy()
            opened[1:] &= ~removed[:-1]
            within = begins[begins < ends]
            opened[within] = removed[within]
            n_removed, n_spans = (np.concatenate(([0], np.cumsum(flags))) for flags in (removed, opened))
            kept = [text[a:b][~removed[a:b]].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
            tables.append(
                pa.table(
                    {
                        "doc_id": doc_ids,
                        "n_bytes": ends - begins,
                        "n_removed": n_removed[ends] - n_removed[begins],
                        "n_spans": n_spans[ends] - n_spans[begins],
                        "kept": pa.array(kept, pa.binary()),
                    }
                )
            )
        return pa.concat_tables(tables)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return with_python(corpus).groupBy("chunk").cogroup(later.groupBy("chunk")).applyInArrow(cut, schema)
