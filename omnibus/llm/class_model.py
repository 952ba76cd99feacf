"""Class-based language model with Brown's exchange clustering.

The chance of a word is the chance of its class after the class before it, times
the chance of the word within its class.  Both come from counts over all
training documents.  Clustering starts with few items, the most frequent words
and all others grouped by their last two letters: every item moves to the class
that most raises the likelihood of the class bigrams, until none does.  From
there every word seen ``MIN_COUNT`` times moves by its own neighbours, in tasks
that each choose for a part of the words.  Only rarer words keep the class of
their last two letters.

Texts are lower-cased (A-Z); after a text's words comes one end token.  A null
text has only that.  Repeated rows count each time; columns other than
``doc_id`` and ``text`` take no part, and no documents give no rows.  Without
training documents every score is that of an empty model.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.llm.chunks import Chunk, chunks, read_chunks
from omnibus.llm.words import freed_shuffles, passing, saved, with_python

#: Share of all tokens from which a word is an item of its own: at most 1 / MIN_SHARE are.
MIN_SHARE = 2e-4
ENDINGS = 512
#: Words that training documents have this often choose a class of their own.
MIN_COUNT = 5
#: About as many words of chunks as a task takes to choose classes.
CHOSEN_TOGETHER = 200_000
#: Chunks whose counts of neighbours a task adds up.
ADDED_TOGETHER = 1000
CLASSES = 64
SMALL = 0.1
#: Lists of numbers pass between tasks as the bytes of arrays of these types: Spark copies bytes whole, but lists number by number.
PACKED = {"codes": "<i4", "ids": "<i4", "n": "<i8", "classes": "<i2", "sizes": "<i4", "beside": "<i2", "often": "<u4", "total": "<i8", "pairs": "<i8"}


def is_held_out(doc_ids: np.ndarray) -> np.ndarray:
    """One document in ten, by the checksum of its id: the model doesn't learn from it."""
    return np.fromiter((zlib.crc32(b"%d" % i) % 10 == 0 for i in doc_ids.tolist()), bool, len(doc_ids))


def _spread(words: pa.Array) -> np.ndarray:
    """A number for each word by its bytes, to deal words out evenly; different words may share one."""
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    if not len(sizes):
        return sizes
    letters = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "")[0].as_buffer(), np.uint8)
    starts = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    sums = np.add.reduceat((letters + np.uint64(1)) * powers[np.arange(len(letters)) - np.repeat(starts, sizes)], starts)
    return (sums >> np.uint64(33)).astype(np.int64)


def _by_part(ids: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts words of the same part together, the parts found, and where each ends."""
    part = ids % parts
    found, sizes = np.unique(part, return_counts=True)
    return np.argsort(part, kind="stable"), found.astype(np.int32), np.cumsum(sizes)


def _word_counts(corpus: DataFrame) -> DataFrame:
    """For each chunk's distinct words, how often training documents have them.

    A word has one row a chunk, so its rows are few even if it is everywhere.
    ``word`` is filled in one of them, its number ``word_id`` in all.  Words are
    added up in parts: a chunk sends each part its words as one text, which
    blanks can divide again.
    """
    parts = 1 + corpus.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0] // CHOSEN_TOGETHER

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in read_chunks(batches):
            training = np.repeat(~is_held_out(chunk.doc_ids), chunk.n_words)
            n = np.bincount(chunk.codes[training], minlength=len(chunk.words))
            order, part, ends = _by_part(_spread(chunk.words), parts)
            columns = {"chunk": np.full(len(part), chunk.number), "part": part}
            columns |= {"codes": _pack("codes", order, ends), "n": _pack("n", n[order], ends)}
            words = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), chunk.words.take(pa.array(order)))
            yield pa.RecordBatch.from_pydict({**columns, "words": pc.binary_join(words, " ")})

    def add_up(key: tuple, rows: pa.Table) -> pa.Table:
        words = pc.split_pattern(rows.column("words").combine_chunks(), " ").flatten()
        place = words.dictionary_encode().indices.to_numpy().astype(np.int64)  # numbered as they first occur
        first = np.diff(np.maximum.accumulate(place), prepend=-1) > 0
        columns = {
            "chunk": np.repeat(rows.column("chunk").to_numpy(), _lengths(rows, "codes")),
            "code": _flat(rows, "codes"),
            "n": np.bincount(place, _flat(rows, "n")).astype(np.int64)[place],
            "word": pc.if_else(pa.array(first), words, pa.scalar(None, pa.string())),
            "word_id": place * parts + key[0].as_py(),
        }
        return pa.table(columns)

    counted = with_python(corpus).mapInArrow(count, "chunk long, part int, codes binary, n binary, words string")
    return saved(counted.groupBy("part").applyInArrow(add_up, "chunk long, code int, n long, word string, word_id long"), "word-counts")


class _Items:
    """Items of a chunk's words: 0 is the end token, then frequent words, then endings."""

    def __init__(self, frequent: list[str]) -> None:
        self.frequent = pa.array(frequent, pa.string())
        self.size = 1 + len(frequent) + ENDINGS

    def of(self, words: list[str] | pa.Array) -> np.ndarray:
        words = pa.array(words, pa.string())
        endings = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
        numbers = np.array([zlib.crc32(e.encode()) % ENDINGS for e in endings.dictionary.to_pylist()], np.int64)
        place = pc.fill_null(pc.index_in(words, self.frequent), -1).to_numpy(zero_copy_only=False)
        return np.where(place >= 0, place, len(self.frequent) + numbers[endings.indices.to_numpy()]) + 1

    def joined(self, vocabulary: DataFrame) -> DataFrame:
        """``vocabulary`` with the ``item`` of each ``word``."""
        numbers = pa.array(np.arange(1, len(self.frequent) + 1, dtype=np.int32))
        known = vocabulary.sparkSession.createDataFrame(pa.table({"word": self.frequent, "frequent": numbers}))
        ending = F.crc32(F.encode(F.substring("word", -2, 2), "UTF-8")) % ENDINGS + 1 + len(self.frequent)
        # At most 1 / MIN_SHARE words are frequent, so they may be sent to every task.
        return vocabulary.join(F.broadcast(known), "word", "left").withColumn("item", F.coalesce("frequent", ending))


def _sequence(chunk: Chunk, values: np.ndarray, end: int | float) -> np.ndarray:
    """A value for every token of a chunk: those of its words, and ``end`` after each document."""
    return np.insert(values[chunk.codes], np.cumsum(chunk.n_words), end)


def _item_pairs(corpus: DataFrame, items: _Items) -> DataFrame:
    """How often item ``b`` follows item ``a`` in training documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in read_chunks(batches):
            after = _sequence(chunk, items.of(chunk.words), 0)
            before = np.concatenate(([0], after[:-1]))
            training = np.repeat(~is_held_out(chunk.doc_ids), chunk.n_words + 1)
            pairs, n = np.unique((before * items.size + after)[training], return_counts=True)
            columns = pairs // items.size, pairs % items.size, n
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["a", "b", "n"])

    pairs = with_python(corpus).mapInArrow(count, "a long, b long, n long")
    return saved(pairs.groupBy("a", "b").agg(F.sum("n").alias("n")), "item-pairs")


def _likelihood(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _bigram_likelihood(table: np.ndarray) -> float:
    return _likelihood(table).sum() - _likelihood(table.sum(axis=0)).sum() - _likelihood(table.sum(axis=1)).sum()


def _follows(table: np.ndarray) -> np.ndarray:
    """Log10 chance of each class after each: its share of all tokens, and more or less by what was seen there."""
    sizes = table.sum(axis=0) + SMALL
    return np.log10((table + len(table) * sizes / sizes.sum()) / (table.sum(axis=1, keepdims=True) + len(table)))


def exchange(classes: np.ndarray, after: np.ndarray, before: np.ndarray, n_classes: int) -> np.ndarray:
    """One round over all items: each moves to the class that suits its neighbours' classes best.

    ``after[i, c]`` and ``before[i, c]`` count neighbours of class ``c`` on each side of item ``i``.
    """
    classes = classes.copy()
    table = np.zeros((n_classes, n_classes))
    np.add.at(table, classes, after)
    totals = after.sum(axis=1)
    sizes = np.bincount(classes, totals, n_classes)
    for item in np.argsort(-totals, kind="stable"):
        if not totals[item]:
            continue
        old = classes[item]
        table[old] -= after[item]
        table[:, old] -= before[item]
        sizes[old] -= totals[item]
        rows, columns = np.maximum(table, 0), np.maximum(table.T, 0)
        gain = (_likelihood(rows + after[item]) - _likelihood(rows)).sum(axis=1)
        gain += (_likelihood(columns + before[item]) - _likelihood(columns)).sum(axis=1)
        gain -= 2 * (_likelihood(sizes + totals[item]) - _likelihood(sizes))
        new = int(np.argmax(gain))
        classes[item] = new
        table[new] += after[item]
        table[:, new] += before[item]
        sizes[new] += totals[item]
    return classes


def cluster(pairs: DataFrame, n_items: int, n_classes: int = CLASSES, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Every item's class, and how often each class follows each.

    Spark sums every item's neighbours by class; the driver holds these sums, at
    most ``2 * n_items * n_classes`` numbers however large the corpus is.
    """

    def neighbours(item: str, other: str) -> np.ndarray:
        class_of = F.get(F.lit(classes.tolist()).cast("array<int>"), F.col(other).cast("int"))
        rows = pairs.groupBy(item, class_of.alias("c")).agg(F.sum("n").alias("n")).toArrow()
        sums = np.zeros((n_items, n_classes))
        sums[rows.column(0).to_numpy(), rows.column(1).to_numpy()] = rows.column(2).to_numpy()
        return sums

    def class_pairs(after: np.ndarray) -> np.ndarray:
        table = np.zeros((n_classes, n_classes))
        np.add.at(table, classes, after)
        return table

    classes = np.arange(n_items) % n_classes
    best, kept = -np.inf, None
    for _ in range(rounds):
        after, before = neighbours("a", "b"), neighbours("b", "a")
        table = class_pairs(after)
        value = _bigram_likelihood(table)
        if value <= best * (1 - 1e-4 * np.sign(best)):
            break
        best, kept = value, (classes, table)
        classes = exchange(classes, after, before, n_classes)
    return kept


def _flat(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """A packed column as one array."""
    return np.frombuffer(b"".join(v for v in rows.column(name).to_pylist() if v), PACKED[name])


def _lengths(rows: pa.Table, name: str) -> np.ndarray:
    """How many numbers each row of a packed column has."""
    return pc.binary_length(rows.column(name)).to_numpy().astype(np.int64) // np.dtype(PACKED[name]).itemsize


def _pack(name: str, values: np.ndarray, ends: np.ndarray | list[int]) -> pa.Array:
    """``values`` as a packed column whose rows stop at ``ends``."""
    values, stops = np.ascontiguousarray(values, PACKED[name]), [int(e) for e in ends]
    return pa.array([values[a:b].tobytes() for a, b in zip([0, *stops], stops)], pa.binary())


def _packed(words: DataFrame, parts: int) -> DataFrame:
    """Words of chunks, packed for each chunk and part of all words; ``ids`` number the words of a part.

    A row a word would cost far more than what is done with it, so words are
    packed where they are read, and what was packed of a chunk is put together.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk, code, word_id, n = (column.to_numpy() for column in batch.columns)
            order = np.lexsort((word_id % parts, chunk))
            chunk, part = chunk[order], (word_id % parts)[order]
            ends = np.flatnonzero(np.append((np.diff(chunk) != 0) | (np.diff(part) != 0), len(order) > 0)) + 1
            columns = {"chunk": chunk[ends - 1], "part": part[ends - 1].astype(np.int32)}
            columns |= {name: _pack(name, values[order], ends) for name, values in (("codes", code), ("ids", word_id // parts), ("n", n))}
            yield pa.RecordBatch.from_pydict(columns)

    def put_together(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        part, first = np.unique(rows.column("part").to_numpy(), return_index=True)
        ends = np.cumsum(np.add.reduceat(_lengths(rows, "codes"), first))
        columns = {"chunk": np.full(len(part), key[0].as_py()), "part": part}
        columns |= {name: _pack(name, _flat(rows, name), ends) for name in ("codes", "ids", "n")}
        return pa.table({**columns, "classes": _pack("classes", np.full(ends[-1], -1), ends)})

    schema = "chunk long, part int, codes binary, ids binary, n binary"
    packed = with_python(words.select("chunk", "code", "word_id", "n")).mapInArrow(pack, schema)
    return packed.groupBy("chunk").applyInArrow(put_together, f"{schema}, classes binary")


def _item_classes(corpus: DataFrame, items: _Items, classes: np.ndarray) -> DataFrame:
    """The class of the item of every word of a chunk, in a row with ``part`` -1 like those of :func:`_packed`."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words in zip(batch.column("chunk"), batch.column("words")):
                found = classes[items.of(words.values)]
                row = {"chunk": pa.array([chunk.as_py()]), "part": pa.array([-1], pa.int32())}
                row |= {c: pa.array([b""]) for c in ("codes", "ids", "n")} | {"classes": _pack("classes", found, [len(found)])}
                yield pa.RecordBatch.from_pydict(row)

    schema = "chunk long, part int, codes binary, ids binary, n binary, classes binary"
    return saved(with_python(corpus.select("chunk", "words")).mapInArrow(look_up, schema), "item-classes")


def _word_classes(words: pa.Table) -> np.ndarray:
    """The class of each of a chunk's words: the one chosen for it, or its item's where that is -1 or missing."""
    is_start = pc.less(words.column("part"), 0)
    found, chosen = _flat(words.filter(is_start), "classes").copy(), words.filter(pc.invert(is_start))
    own = _flat(chosen, "classes")
    found[_flat(chosen, "codes")[own >= 0]] = own[own >= 0]
    return found


def _neighbours(corpus: DataFrame, words: DataFrame, end: int, n_classes: int, each_word: bool = True) -> DataFrame:
    """How ``often`` each class stands before (``beside`` = class) and after (``n_classes`` more) each of a chunk's ``words``.

    ``sizes`` has how many such counts each word has.  A row with ``part`` -1 has
    in ``pairs`` how often each class follows each in the chunk; it is the only
    row unless ``each_word`` is asked for.  ``end`` is the class of the end token.
    """
    width = 2 * n_classes

    def count(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        results, word_classes = [], _word_classes(right)
        right = right.filter(pc.greater_equal(right.column("part"), 0)) if each_word else right.slice(0, 0)
        for chunk in read_chunks(iter(left.to_batches())):
            codes, ids = _flat(right, "codes"), _flat(right, "ids")
            number = np.int32 if len(codes) * width < 2**31 else np.int64
            # The last place of both lists is the end token's.
            training = np.repeat(~is_held_out(chunk.doc_ids), chunk.n_words + 1)
            tokens = _sequence(chunk, np.arange(len(word_classes), dtype=np.int32), len(word_classes))[training]
            row = np.full(len(word_classes) + 1, -1, number)
            row[codes] = np.arange(len(codes)) * width
            row, group = row[tokens], np.append(word_classes, end).astype(number)[tokens]
            before = np.concatenate((group[-1:], group[:-1]))  # every document ends with an end token
            table = np.bincount(before * n_classes + group, minlength=n_classes**2)
            at = np.flatnonzero(row >= 0)
            row = row[at]
            keys = np.concatenate((row + before[at], row + (n_classes + group[at + 1])))
            keys, often = np.unique(keys, return_counts=True)
            sizes = np.bincount(keys // width, minlength=len(codes)).astype(np.int32)
            words_to = np.cumsum(_lengths(right, "codes"))
            counts_to = np.concatenate(([0], np.cumsum(sizes)))[words_to]
            # The last row is the chunk's table: no words, and all its counts.
            words_to, counts_to = np.append(words_to, len(codes)), np.append(counts_to, len(keys))
            columns = {
                "chunk": np.full(len(words_to), chunk.number),
                "part": np.append(right.column("part").to_numpy(), -1).astype(np.int32),
                "ids": _pack("ids", ids, words_to),
                "sizes": _pack("sizes", sizes, words_to),
                "beside": _pack("beside", keys % width, counts_to),
                "often": _pack("often", often, counts_to),
                "pairs": pa.array([None] * right.num_rows + [table.astype("<i8").tobytes()], pa.binary()),
            }
            results.append(pa.table(columns))
        return pa.concat_tables(results)

    texts = with_python(corpus.select("chunk", "doc_ids", "n_words", "codes"))
    schema = "chunk long, part int, ids binary, sizes binary, beside binary, often binary, pairs binary"
    return texts.groupBy("chunk").cogroup(words.groupBy("chunk")).applyInArrow(count, schema)


def _added(rows: DataFrame, name: str, count: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of what ``count`` makes of a packed column: ``size`` numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = count(_flat(batch, name))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(n.astype(np.int64))], ["place", "n"])

    sums, found = np.zeros(size), with_python(rows.select(name)).mapInArrow(add, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    sums[found.column("place").to_numpy()] = found.column("n").to_numpy()
    return sums


def _summed(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The different words of some :func:`_neighbours`, in order, and the sums of their counts.

    Counts of one chunk are in ``often``, those of several in ``total``, which may be larger.
    """
    counts = _flat(rows, "total" if "total" in rows.column_names else "often")
    ids, word = np.unique(_flat(rows, "ids"), return_inverse=True)
    keys = np.repeat(word, _flat(rows, "sizes")) * width + _flat(rows, "beside")
    return ids, np.bincount(keys, counts, len(ids) * width).reshape(-1, width)


def _choose(neighbours: DataFrame, table: np.ndarray, groups: int) -> DataFrame:
    """The class in which each word is likeliest between its neighbours in all chunks: one row a part.

    Chunks are first added up in ``groups``, so that no task takes a common word's counts from all of them.
    """
    n_classes, follows = len(table), _follows(table)
    sizes = np.log10(table.sum(axis=0) + SMALL)

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        ids, sums = _summed(rows, 2 * n_classes)
        word, beside = np.nonzero(sums)
        lists = {"ids": ids, "sizes": np.bincount(word, minlength=len(ids)), "beside": beside, "total": sums[word, beside]}
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), **{k: _pack(k, v, [len(v)]) for k, v in lists.items()}})

    def choose(key: tuple, rows: pa.Table) -> pa.Table:
        ids, sums = _summed(rows, 2 * n_classes)
        before, after = sums[:, :n_classes], sums[:, n_classes:]
        best = np.argmax(before @ follows + after @ follows.T - after.sum(axis=1, keepdims=True) * sizes, axis=1)
        lists = {"ids": ids, "classes": best}
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), **{k: _pack(k, v, [len(v)]) for k, v in lists.items()}})

    counts = neighbours.where("part >= 0").select("chunk", "part", "ids", "sizes", "beside", "often")
    if groups > 1:
        counts = counts.groupBy("part", _group(groups)).applyInArrow(add, "part int, ids binary, sizes binary, beside binary, total binary")
    return saved(counts.groupBy("part").applyInArrow(choose, "part int, ids binary, classes binary"), "word-classes")


def _group(groups: int) -> Column:
    return F.pmod(F.xxhash64("chunk"), F.lit(groups)).cast("int").alias("group")


def with_classes(words: DataFrame, chosen: DataFrame, groups: int) -> DataFrame:
    """The ``words`` of every chunk with the classes ``chosen`` for them."""
    others = [c for c in words.columns if c != "classes"]

    def give(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        place = np.searchsorted(_flat(right, "ids"), _flat(left, "ids"))
        classes = _pack("classes", _flat(right, "classes")[place], np.cumsum(_lengths(left, "ids")))
        return left.select(others).append_column("classes", classes)

    everywhere = chosen.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    both = words.withColumn("group", _group(groups)).groupBy("part", "group").cogroup(everywhere.groupBy("part", "group"))
    return both.applyInArrow(give, words.schema)


def refine(
    corpus: DataFrame, words: DataFrame, starts: DataFrame, end: int, groups: int, n_classes: int, rounds: int = 8
) -> tuple[DataFrame, np.ndarray]:
    """The class of each of the :func:`_packed` ``words`` by its own neighbours, and how often each class follows each.

    Starts with the :func:`_item_classes` and goes on until the likelihood of the
    class bigrams rises by less than a thousandth.
    """
    words, starts = words.drop("n"), starts.drop("n")
    given, chosen, best, kept = words, None, -np.inf, None
    for done in range(rounds + 1):
        with passing(_neighbours(corpus, given.union(starts), end, n_classes, done < rounds), "neighbours") as found:
            tables = found.where("pairs is not null")
            table = _added(tables, "pairs", lambda n: n.reshape(-1, n_classes**2).sum(axis=0), n_classes**2).reshape(n_classes, n_classes)
            if chosen is not None:
                value = _bigram_likelihood(table)
                if value <= best * (1 - 1e-3 * np.sign(best)):
                    break
                best, kept = value, (chosen, table)
            if done < rounds:
                chosen = _choose(found, table, groups)
                given = with_classes(words, chosen, groups)
    return kept


def score(documents: DataFrame, n_classes: int = CLASSES) -> DataFrame:
    """Log10 probability of every text under the class model and under plain word counts.

    ``score`` is the model's, ``base_score`` that of a word's smoothed share of
    all tokens.  ``held_out`` documents take no part in learning.
    """
    corpus, spark = chunks(documents, lower=True), documents.sparkSession
    with freed_shuffles(spark):
        counts = _word_counts(corpus)
    vocabulary = counts.where("word is not null and n > 0")
    training = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 10 != 0
    n_texts = corpus.select(F.explode("doc_ids").alias("doc_id")).where(training).count()
    n_words, n_distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_tokens, n_types = n_words + n_texts, n_distinct + (n_texts > 0)
    frequent = vocabulary.where(F.col("n") >= max(1.0, MIN_SHARE * n_tokens)).orderBy(F.desc("n"), "word").select("word")
    items = _Items([r["word"] for r in frequent.collect()])
    classes, _ = cluster(_item_pairs(corpus, items), items.size, n_classes)

    parts = 1 + counts.count() // CHOSEN_TOGETHER
    with freed_shuffles(spark):
        common = saved(_packed(counts.where(F.col("n") >= MIN_COUNT), parts), "common-words")
        groups = 1 + corpus.count() // ADDED_TOGETHER
        starts = _item_classes(corpus, items, classes)
        chosen, pairs = refine(corpus, common, starts, int(classes[0]), groups, n_classes)

    rare = counts.where(F.col("n") < MIN_COUNT)
    types = np.zeros(n_classes)
    for row in items.joined(rare.where("word is not null and n > 0")).groupBy("item").count().collect():  # one row an item
        types[classes[row["item"]]] += row["count"]
    types += _added(chosen, "classes", lambda c: np.bincount(c, minlength=n_classes), n_classes)
    types[classes[0]] += n_texts > 0
    sizes, follows = pairs.sum(axis=0), _follows(pairs)
    within = np.log10(sizes + SMALL * (types + 1))
    everything = np.log10(n_tokens + SMALL * (n_types + 1))

    def add_up(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        results, word_classes = [], _word_classes(right)
        for chunk in read_chunks(iter(left.to_batches())):
            n = np.zeros(len(word_classes))
            n[_flat(right, "codes")] = _flat(right, "n")
            group = _sequence(chunk, word_classes, classes[0])
            seen = _sequence(chunk, n, n_texts)
            before = np.concatenate((classes[:1], group[:-1]))
            starts = np.cumsum(chunk.n_words + 1) - chunk.n_words - 1
            word = np.log10(seen + SMALL)
            results.append(
                pa.table(
                    {
                        "doc_id": chunk.doc_ids,
                        "held_out": is_held_out(chunk.doc_ids),
                        "n_tokens": chunk.n_words + 1,
                        "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
                        "train_tokens": np.full(len(starts), n_tokens, np.int64),
                        "base_score": np.add.reduceat(word - everything, starts),
                        "score": np.add.reduceat(follows[before, group] + word - within[group], starts),
                    }
                )
            )
        return pa.concat_tables(results)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    numbers = _packed(rare, 1).union(with_classes(common, chosen, groups)).union(starts).drop("ids")
    return with_python(corpus.select("chunk", "doc_ids", "n_words", "codes")).groupBy("chunk").cogroup(numbers.groupBy("chunk")).applyInArrow(add_up, schema)
