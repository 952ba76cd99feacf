"""Near duplicates by SimHash, found with meet-in-the-middle ball hashing.

A fingerprint has 64 bits; each is set if it is set in over half of the hashes
of the text's word shingles.  Two fingerprints that differ in at most ``2 r``
bits have a common neighbour within ``r`` bits of each.  So every distinct
fingerprint emits all variants within ``r`` bits, and fingerprints that meet at
a variant are linked.  Documents with equal fingerprints are one node.

A null text counts as empty.  Texts without words have fingerprint zero, texts
with fewer words than a shingle have one shingle.  Columns other than
``doc_id`` and ``text`` take no part, and no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.llm.components import components
from omnibus.llm.words import give_back, saved, slices, texts_of, with_python

#: Bytes of text that a task turns into Python objects at a time, and shingles that it hashes at a time.
TEXT_BYTES = 1_000_000
SHINGLES_TOGETHER = 20_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text's lower-cased word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    digest, bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for first in range(0, len(starts), SHINGLES_TOGETHER):
        part = slice(first, first + SHINGLES_TOGETHER)
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[part].tolist(), ends[part].tolist())], np.uint64)
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, TEXT_BYTES):
            texts = part.column(1).cast(pa.binary()).to_pylist()
            bits = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits)], ["doc_id", "bits"])

    return with_python(texts_of(documents)).mapInArrow(lambda parts: give_back(batches(parts)), "doc_id long, bits long")


def variants(bits: str, radius: int):
    """An array of all values within ``radius`` bits of column ``bits``, itself included."""
    masks = [sum(1 << p for p in places) for r in range(radius + 1) for places in combinations(range(64), r)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    return F.transform(F.lit(signed).cast("array<bigint>"), lambda mask: F.col(bits).bitwiseXOR(mask))


def links(nodes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` of each other.

    ``nodes`` has distinct ``bits`` and a ``node`` for each.  Whatever meets at
    one variant is within ``max_bits`` of it all, so linking each to the smallest
    node there connects the same fingerprints as all pairs would.  At most as
    many meet as a ball has values: 65 for two bits.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even: both sides of a pair emit variants within half of it")
    emitted = nodes.select(F.explode(variants("bits", max_bits // 2)).alias("variant"), "node", "bits")
    met = emitted.groupBy("variant").agg(F.collect_list(F.struct("node", "bits")).alias("met")).where("size(met) > 1")
    low = met.select(F.array_min("met").alias("low"), F.explode("met").alias("other"))
    close = F.bit_count(F.col("low.bits").bitwiseXOR(F.col("other.bits"))) <= max_bits
    return low.where(close & (F.col("low.node") != F.col("other.node"))).select(
        F.col("low.node").alias("a"), F.col("other.node").alias("b")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document's ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``max_bits`` differing bits reach, the document's own included.
    """
    bits = saved(fingerprints(documents, shingle_words), "fingerprints")
    nodes = bits.groupBy("bits").agg(F.min("doc_id").alias("node"))
    reached = components(links(nodes, max_bits))
    groups = nodes.join(reached, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return bits.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
