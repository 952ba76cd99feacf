"""Token ids of a corpus in compressed binary blocks.

The corpus is a Parquet table of blocks.  A block holds the ids of whole
documents in ascending ``doc_id`` order, coded by :mod:`omnibus.llm.range_coder`,
and the documents' ids and lengths.  It can be read without any other block and
carries a checksum.  An end id follows every document.

A null text counts as empty and gives the end id alone.  Repeated rows are
written one after another.  Columns other than ``doc_id`` and ``text`` take no
part, and no documents give a table without blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnibus.llm import range_coder
from omnibus.llm.words import give_back, slices, split_words, texts_of, with_python

END_ID = 2
#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 20
#: Characters of text that one task writes.
TASK_CHARS = 16_000_000
BLOCK_SCHEMA = "part int, block int, doc_ids array<bigint>, n_tokens array<bigint>, ids binary"


def _load(tokenizer: bytes):
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(tokenizer)


def splits_at_blanks(tokenizer) -> bool:
    """Whether a tokenizer drops blanks, so that words can be encoded one by one."""
    samples = ["A b", "the  end,\n12 of", "it's\t(so) ", " x y"]
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return all(encode(s) == [i for word in s.split() for i in encode(word)] for s in samples)


def encode_texts(texts: pa.Array, tokenizer, by_word: bool, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, each with its end id, and how many belong to each text."""
    if not by_word:
        encoded = tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
        pieces = [[*e.ids, end_id] for e in encoded]
        return np.array([i for p in pieces for i in p], np.uint32), np.array([len(p) for p in pieces], np.int64)
    counts, codes, words = split_words(texts)
    encoded = [e.ids for e in tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)] + [[end_id]]
    lengths = np.array([len(e) for e in encoded], np.int64)
    flat = np.array([i for e in encoded for i in e], np.uint32)
    codes = np.insert(codes.astype(np.int64), np.cumsum(counts), len(words))  # an end after each text's words
    sizes = lengths[codes]
    ends = np.cumsum(sizes)
    ids = flat[np.repeat((np.cumsum(lengths) - lengths)[codes] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
    text_ends = np.concatenate(([0], ends))[np.cumsum(counts + 1)]
    return ids, np.diff(text_ends, prepend=0)


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every document with a ``tokenizers`` file and write the blocks to ``path``."""
    with open(tokenizer_file, "rb") as f:
        tokenizer = f.read()
    by_word = splits_at_blanks(_load(tokenizer))
    n_chars = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        loaded, part = _load(tokenizer), TaskContext.get().partitionId()
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        n_blocks = 0

        def close() -> pa.RecordBatch:
            nonlocal n_blocks
            docs, lengths, ids = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            n_blocks += 1
            row = [[part], [n_blocks], [docs], [lengths], [range_coder.encode(ids)]]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 2, pa.binary()))],
                ["part", "block", "doc_ids", "n_tokens", "ids"],
            )

        for batch in slices(batches):
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            ids, lengths = encode_texts(batch.column(1), loaded, by_word, end_id)
            ends, start = np.cumsum(lengths), 0
            while start < len(docs):
                room = BLOCK_IDS - sum(len(w[2]) for w in waiting)
                done = ends[start - 1] if start else 0
                stop = min(len(docs), int(np.searchsorted(ends, done + room)) + 1)
                waiting.append((docs[start:stop], lengths[start:stop], ids[done : ends[stop - 1]]))
                start = stop
                if sum(len(w[2]) for w in waiting) >= BLOCK_IDS:
                    yield close()
        if waiting:
            yield close()

    in_order = (
        with_python(texts_of(documents))
        .repartitionByRange(1 + n_chars // TASK_CHARS, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    in_order.mapInArrow(lambda batches: give_back(blocks(batches)), BLOCK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of a written corpus with ``start``, the number of ids before each.

    :func:`document_tokens` decodes them.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(parts, "part")
    return blocks.join(starts.select("part", "block", (F.col("before") + F.col("within")).alias("start")), ["part", "block"])


def document_tokens(blocks: DataFrame) -> DataFrame:
    """Every document's ``start``, ``n_tokens`` and ``ids_crc32``, from its decoded ids."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, lengths, coded, start in zip(*(column.to_pylist() for column in batch.columns)):
                ids = memoryview(range_coder.decode(coded).tobytes())
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [docs, starts + start, lengths, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return with_python(blocks.select("doc_ids", "n_tokens", "ids", "start")).mapInArrow(lambda batches: give_back(documents(batches)), schema)
