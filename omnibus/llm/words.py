"""Words of whole texts, and the tables the corpus operators read and write.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  :func:`words_of` splits a column in a plan,
:func:`split_words` one inside a task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.session import fresh_dir, ship_package

BLANKS = " \t\n\x0b\x0c\r"
#: Bytes of text that a task works on at a time.
SLICE_BYTES = 4_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    What follows starts at the written files: nothing before them is computed
    twice, and an executor lost later costs only its own tasks.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`saved`, for a table that is large and soon useless: its files go when the block ends."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.option("parquet.enable.dictionary", "false").parquet(path, compression="zstd")
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def words_of(text: Column) -> Column:
    """The words of a text as an array, empty for a null text."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def texts_of(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; a missing ``doc_id`` reads as -1."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")


def with_python(df: DataFrame) -> DataFrame:
    """``df`` itself, once the session's Python workers can import this package."""
    ship_package(df.sparkSession)
    return df


def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass a task's results on, then return what it has freed to the system.

    A Python worker waits for the next task with all the memory it ever took, beside other workers' tasks.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """While this is open, jobs that start send Python workers so many rows at a time.

    Spark's default of 10,000 whole texts can take hundreds of megabytes on both sides.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """While this is open, Spark deletes a job's shuffle files once its result is written.

    Otherwise they stay until the session's own clean-up, which many steps in a row can outrun.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches of ``doc_id`` and ``text`` where the texts reach ``max_bytes``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // max_bytes
        edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
        for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split a column of texts: words per text, each word's code, and the distinct words.

    Codes run through all texts in order and index the distinct words.  A null
    text counts as empty.  ``lower`` maps A-Z to a-z and leaves other letters.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    texts = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(texts)
    filled = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    counts = np.where(filled, pc.list_value_length(lists).to_numpy(zero_copy_only=False), 0).astype(np.int64)
    values = lists.flatten()
    if not filled.all():  # an empty text gives one empty word
        values = values.filter(pc.greater(pc.binary_length(values), 0))
    values = values.dictionary_encode()
    return counts, values.indices.to_numpy(zero_copy_only=False), values.dictionary


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's UTF-8 bytes."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w, seed) for w in words.cast(pa.binary()).to_pylist()), np.uint64, len(words))
