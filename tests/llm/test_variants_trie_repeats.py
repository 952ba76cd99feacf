"""Spelling variants, the conversation trie and repeated bytes against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from corpus import documents, no_documents, odd_documents, sentences
from omnibus.llm import byte_repeats, queries, spelling, turn_trie


def plain_variants(texts: list[str | None]) -> dict:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: set() for w in words}
    for a in words:
        for b in words:
            longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
            if len(longer) == len(shorter):
                close = sum(x != y for x, y in zip(a, b)) == 1
            else:
                close = any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
            if close:
                near[a].add(b)
    form = {}
    for w in words:
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    root = {}
    for w in words:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {w: (form[w], root[w], words[w], len(near[w]), words.get(form[w])) for w in words}


@pytest.mark.parametrize("block_letters", [4096, 12])
def test_variants_are_all_words_one_edit_apart(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    rng = random.Random(8)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 9))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(150)], k=400)) for _ in range(6)]
    texts += ["Hello HELLO hello. hallo-hallo-hallo; helloo helloo helloo", None, "", "ÉTOILE étoile " * 3, "a" * 9000 + " "] * 3
    rows = spelling.variants(documents(spark, texts)).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == plain_variants(texts)


def plain_trie(turns: list[tuple], forks: dict) -> dict:
    said = defaultdict(list)
    for conv_id, turn, role, text in turns:
        said[-1 if conv_id is None else conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for rows in said.values():
        rows.sort()
    paths = {}
    for c, own in said.items():
        base, shared = forks.get(c, (c, 0))
        paths[c] = [t[2:] for t in said.get(base, [])[:shared] + own[shared:]]
    members = defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(c)
    nodes = {}
    for p, convs in members.items():
        below = [q for q in members if q[: len(p)] == p]
        inner = {q[:-1] for q in members if q}
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(p))
        nodes[min(convs), len(p)] = (
            min(members[p[:-1]]) if p else None,
            len(convs),
            sum(len(q) == len(p) + 1 for q in below),
            sum(q not in inner for q in below),
            sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return nodes


@pytest.mark.parametrize(("prime", "block"), [(2**61 - 1, 1024), (2**61 - 1, 3), (10_007, 1024)])
def test_trie_of_forked_conversations(spark, monkeypatch, prime, block):
    # With a small prime different sequences meet, and bases are tried until none do.
    monkeypatch.setattr(turn_trie, "PRIME", prime)
    monkeypatch.setattr(turn_trie, "BLOCK_TURNS", block)
    rng = random.Random(2)
    # Made-up turns; some repeat, some lack a number, a role or a text.
    turns = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["hi", "é", "", None])) for c in range(12) for t in range(rng.randrange(1, 7))]
    turns += [(3, None, "user", "hi"), (3, 1, "user", "hi"), (3, 1, "user", "hi"), (None, 0, "user", "hi"), (40, 9, "user", "hi")]
    forks = {c: (c - c % 4 if c != 9 else 77, rng.randrange(5)) for c in range(1, 12)}
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as depth", "2 as node")
    forked = spark.createDataFrame([(c, *f) for c, f in forks.items()], "conv_id long, base_id long, shared int")
    rows = queries.prefix_trie(df, forked).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == plain_trie(turns, forks)
    assert len(rows) == len(plain_trie(turns, forks))


def test_no_turns_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    forks = spark.createDataFrame([], "conv_id long, base_id long, shared int")
    assert queries.prefix_trie(turns, forks).collect() == []


def plain_removal(texts: dict, width: int) -> dict:
    seen, want = set(), {}
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        gone = [False] * len(text)
        for start in range(len(text) - width + 1):
            window = text[start : start + width]
            if window in seen:
                gone[start : start + width] = [True] * width
            seen.add(window)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return want


@pytest.mark.parametrize("hot", [10_000, 2])
@pytest.mark.parametrize("width", [100, 40])
def test_bytes_of_strings_seen_before_are_removed(spark, monkeypatch, hot, width):
    monkeypatch.setattr(byte_repeats, "HOT_STRETCHES", hot)
    shared = sentences(11, 30)
    texts = [sentences(i, 60) for i in range(6)] + [shared + "é", "x y z " + shared + shared, sentences(2, 60), "q " * 300, None, "", "\0" * 250]
    texts += [f"{i} é {shared[i : i + 110]} \0\0 {i}" for i in range(12)] + ["ab" * 60 + "\0", "ab" * 60 + "\0\0x"]
    want = plain_removal(dict(enumerate(texts)), width)
    rows = byte_repeats.remove_repeats(documents(spark, texts), width).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == want


def test_intervals_are_the_maximal_repeats():
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 30)))
        suffixes = sorted(range(len(text)), key=lambda i: text[i:])
        common = [0]
        for a, b in zip(suffixes, suffixes[1:]):
            common.append(next((k for k in range(len(text)) if text[a : a + k + 1] != text[b : b + k + 1] or max(a, b) + k >= len(text)), 0))
        before = [ord(text[i - 1]) if i else -1 for i in suffixes]
        found = {(text[suffixes[a] :][:n], tuple(sorted(suffixes[a : b + 1]))) for a, b, n in byte_repeats.intervals(common, before, 2)}
        want = set()
        for n in range(2, len(text)):
            for s in {text[i : i + n] for i in range(len(text) - n + 1)}:
                places = [i for i in range(len(text) - n + 1) if text.startswith(s, i)]
                left = {text[i - 1] if i else None for i in places}
                right = {text[i + n] if i + n < len(text) else None for i in places}
                if len(places) > 1 and len(left) > 1 and len(right) > 1:
                    want.add((s, tuple(places)))
        assert found == want


def test_every_place_of_a_repeat_is_listed(spark):
    shared = sentences(5, 40)[:150]
    df = documents(spark, [f"{c} {shared} {c}" for c in "abcd"])
    corpus = byte_repeats.pack(df)
    stretched = byte_repeats.repeated_stretches(corpus, 100)
    places = byte_repeats.occurrences(byte_repeats.maximal_repeats(corpus, stretched, 100), stretched)
    groups = places.groupBy("repeat").agg({"*": "count", "is_first": "max", "n_bytes": "max"}).collect()
    assert groups and all(r["count(1)"] == 4 and r["max(is_first)"] for r in groups)
    assert places.where("is_first").count() == len(groups)


def test_nested_repeats_give_rows_in_proportion_to_their_texts():
    # Each text has more of a shared start than the one before it, so every repeat lies inside another.
    shared, n = sentences(5, 60), 60
    texts = [(shared[: 100 + i] + "|").encode() for i in range(n)]
    rows = {"doc_id": range(n), "chunk": [0] * n, "at": [1000 * i for i in range(n)], "anchor": [7] * n, "hash": range(n), "text": texts}
    found = byte_repeats._find_repeats(100)(pa.table(rows)).to_pylist()
    assert len(found) < 3 * n
    later = {r["hash"]: r["n_bytes"] for r in found if not r["is_first"]}
    assert later == {i: 100 + i - 1 for i in range(1, n)}


@pytest.mark.parametrize("remove", [byte_repeats.remove_repeats, spelling.variants])
def test_odd_rows_and_empty_tables(spark, remove):
    assert remove(no_documents(spark)).collect() == []
    rows = remove(odd_documents(spark)).collect()
    if remove is byte_repeats.remove_repeats:
        assert sorted(r["doc_id"] for r in rows) == [-1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
