"""A corpus as chunks of word codes, for operators that look up every word.

A chunk holds some whole documents: each distinct word once, and the documents
as positions in that list.  Joining a chunk's distinct words with statistics of
the whole corpus moves far fewer rows than joining every occurrence, and the
texts are split into words only once.  Chunks are written in buckets, so that
what is looked up comes to them and they are never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.llm.words import split_words, texts_of, with_python
from omnibus.session import fresh_dir

#: Characters of text in a bucket, about as many as in a chunk.
BUCKET_CHARS = 10_000_000
#: A chunk ends with the document that brings it to this many words.
CHUNK_WORDS = 2_000_000
SCHEMA = "chunk long, doc_ids array<bigint>, n_words array<int>, codes binary, words array<string>"


def chunks(documents: DataFrame, lower: bool = False) -> DataFrame:
    """``documents`` in chunks, written to the work folder and registered as a table of the session.

    ``codes`` are little-endian 32-bit positions in ``words``, document after
    document in ascending ``doc_id`` order.  A null text has no words.  ``lower`` maps A-Z to a-z first.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []

        def close() -> pa.RecordBatch:
            nonlocal number
            table = pa.Table.from_batches(waiting).sort_by("doc_id").combine_chunks()
            waiting.clear()
            counts, codes, words = split_words(table.column(1).combine_chunks(), lower)
            number += 1
            lists = table.column(0).combine_chunks(), pa.array(counts.astype(np.int32)), words
            doc_ids, n_words, words = (pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists)
            row = [pa.array([number]), doc_ids, n_words, pa.array([codes.astype("<i4").tobytes()]), words]
            return pa.RecordBatch.from_arrays(row, ["chunk", "doc_ids", "n_words", "codes", "words"])

        n_words = 0
        for batch in batches:
            sizes = np.diff(np.frombuffer(batch.column(1).buffers()[1], np.int32, len(batch) + 1, 4 * batch.column(1).offset))
            ends, start = np.cumsum(sizes // 6 + 1), 0  # about six bytes a word
            while start < len(batch):
                done = int(ends[start - 1]) if start else 0
                stop = min(len(batch), int(np.searchsorted(ends, done + CHUNK_WORDS - n_words)) + 1)
                waiting.append(batch.slice(start, stop - start))
                n_words += int(ends[stop - 1]) - done
                start = stop
                if n_words >= CHUNK_WORDS:
                    yield close()
                    n_words = 0
        if waiting:
            yield close()

    texts = with_python(texts_of(documents).fillna("", "text"))
    n_chars = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    table, spark = f"chunks_{uuid.uuid4().hex}", documents.sparkSession
    written = texts.mapInArrow(build, SCHEMA).write.bucketBy(min(100_000, 1 + n_chars // BUCKET_CHARS), "chunk")
    # A chunk's words are all different, so Parquet's dictionaries would only take time.
    written.options(path=fresh_dir(spark, "chunks"), compression="zstd", **{"parquet.enable.dictionary": "false"}).saveAsTable(table)
    return spark.table(table)


class Chunk:
    """One row of :func:`chunks`, as arrays.  ``words`` stay in Arrow, and are None where that column was not read."""

    def __init__(self, row: dict[str, pa.Scalar]) -> None:
        self.number = row["chunk"].as_py()
        self.doc_ids = row["doc_ids"].values.to_numpy()
        self.n_words = row["n_words"].values.to_numpy().astype(np.int64)
        self.codes = np.frombuffer(row["codes"].as_buffer(), "<i4")
        self.words = row["words"].values if "words" in row else None


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """The chunks in a task's batches, one at a time."""
    for batch in batches:
        for i in range(len(batch)):
            yield Chunk({name: column[i] for name, column in zip(batch.schema.names, batch.columns)})
