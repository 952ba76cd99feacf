"""Corpus operators against plain Python versions of what they compute."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from corpus import documents, no_documents, sentences
from omnibus.llm import class_model, decontamination, lines, mixing, passages, personal_data, quality, queries, simhash
from omnibus.llm.chunks import chunks, read_chunks


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_class_model_beats_word_counts_on_texts_it_has_not_seen(spark):
    # Two made-up languages that never share a text: classes can tell them apart, word counts can't.
    texts = [re.sub("w", "ab"[i % 2], sentences(i, 150, 400)) for i in range(400)] + [None, "Ünseen WORD"]
    counts = Counter()
    words = [[*(w.lower() if w.isascii() else "Ünseen" for w in split(t)), None] for t in texts]
    for i, tokens in enumerate(words):
        if zlib.crc32(str(i).encode()) % 10:
            counts.update(tokens)
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in class_model.score(documents(spark, texts)).collect()}
    for i, tokens in enumerate(words):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["train_tokens"]) == (len(tokens), total)
        assert rows[i]["n_known"] == sum(w in counts for w in tokens)
    held_out = [r for r in rows.values() if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out)
    assert gain > 0.15


def test_class_model_learns_classes_of_words_that_are_a_tiny_share(spark, monkeypatch):
    monkeypatch.setattr(class_model, "ADDED_TOGETHER", 1)  # several groups of chunks
    # Two made-up languages: rare words stand between frequent ones of their language, and all end alike.
    rng = random.Random(4)
    word = lambda language: f"{language}{rng.randrange(20)} {language}{rng.randrange(20)} {language}{rng.randrange(4000)}xx"
    texts = [" ".join(word("ab"[i % 2]) for _ in range(100)) for i in range(800)]
    held_out = class_model.score(documents(spark, texts)).where("held_out").collect()
    gain = sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out)
    assert gain > 0.22


def test_numbers_of_a_chunks_words_are_packed_as_bytes(spark):
    words = spark.createDataFrame([(1, 0, 5, 2), (1, 1, 8, 3), (1, 2, 7, 9)], "chunk long, code int, word_id long, n long")
    rows = class_model._packed(words, 2).orderBy("part").collect()
    assert [memoryview(r["codes"]).cast("i").tolist() for r in rows] == [[1], [0, 2]]
    assert [memoryview(r["n"]).cast("q").tolist() for r in rows] == [[3], [2, 9]]


def test_words_stay_in_arrow_and_have_one_number_in_all_chunks(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CHOSEN_TOGETHER", 50)  # several parts
    # Many different words are dealt out alike.
    monkeypatch.setattr(class_model, "_spread", lambda words: pc.binary_length(words).to_numpy().astype(np.int64))
    corpus = chunks(documents(spark, [sentences(i, 40) for i in range(12)] + [None]), lower=True)
    found = list(read_chunks(iter(corpus.toArrow().to_batches())))
    assert all(isinstance(chunk.words, pa.StringArray) for chunk in found)
    words = {(chunk.number, code): word for chunk in found for code, word in enumerate(chunk.words.to_pylist())}
    rows = class_model._word_counts(corpus).collect()
    assert len(rows) == len(words)
    numbers = {(words[r["chunk"], r["code"]], r["word_id"]) for r in rows}
    assert len(numbers) == len({word for word, _ in numbers}) == len({number for _, number in numbers})


def test_words_are_dealt_out_evenly_wherever_they_stand():
    words = pa.array(["x" * 5000, "é", *(f"w{i}" for i in range(10_000))])
    numbers = class_model._spread(words)
    assert np.array_equal(class_model._spread(words.slice(1)), numbers[1:])
    assert np.bincount(numbers % 10).max() < 1200
    assert len(class_model._spread(words[:0])) == 0


def test_last_round_counts_no_neighbours_of_single_words(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CHOSEN_TOGETHER", 50)  # several parts
    texts = [sentences(i, 40) for i in range(12)] + [None]
    training = [t or "" for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 10]
    corpus = chunks(documents(spark, texts), lower=True)
    counts = class_model._word_counts(corpus)
    found = {r["word"]: r["n"] for r in counts.where("word is not null and n > 0").collect()}
    assert found == Counter(w for t in training for w in split(t.lower()))
    words = class_model._packed(counts, 2).union(class_model._item_classes(corpus, class_model._Items([]), np.zeros(513, int)))
    rows = class_model._neighbours(corpus, words.drop("n"), 0, 2, each_word=False).collect()
    assert {r["part"] for r in rows} == {-1} and len({r["chunk"] for r in rows}) == len(rows)
    assert sum(sum(memoryview(r["pairs"]).cast("q")) for r in rows) == sum(found.values()) + len(training)


def test_near_duplicates_are_all_fingerprints_within_two_bits(spark):
    base = sentences(5, 300)
    texts = [base, base, base + " x", sentences(6, 300), base.replace("w1 ", "w2 ", 1), "", None, "one two", "ONE two"]
    texts += [sentences(7, 300) + f" {i}" for i in range(20)]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    bits = {i: int(r["fingerprint"], 16) for i, r in rows.items()}
    component = {i: i for i in bits}
    for _ in bits:
        for i in bits:
            component[i] = min(component[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 2)
    assert {i: r["component_id"] for i, r in rows.items()} == component
    assert component[1] == 0 and component[6] == 5 and component[8] == 7 and component[3] == 3


def test_every_pair_of_near_fingerprints_is_linked(spark):
    near = [0, 1, 3, 7, 15, 1 << 63, (1 << 63) | 3, 0xFFFF]
    nodes = spark.createDataFrame([(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(near)], "node long, bits long")
    found = {frozenset(r) for r in simhash.links(nodes).collect()}
    assert all((near[a] ^ near[b]).bit_count() <= 2 for a, b in found)
    assert {n for pair in found for n in pair} == {0, 1, 2, 3, 4, 5, 6}


def test_reordered_and_shouted_benchmark_passages_leak(spark):
    first, second = "one two three four five six seven", "eight nine ten eleven twelve thirteen fourteen"
    benchmark = spark.createDataFrame([(1, f"{first}. {second}."), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [
        f"x {first} {second} y",
        f"{second}, and then {first}",
        f"{first} {first} only half",
        f"{first.upper()}!! {second.upper()}!!",
        None,
        "too short",
        "Far TOO, short!",
        "short too",
        "too",
    ]
    found = decontamination.leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["matched_words"]) for r in found} == {(0, 1, 14), (1, 1, 14), (3, 1, 14), (5, 2, 2), (6, 2, 2)}
    assert decontamination.leaks(no_documents(spark), benchmark).collect() == []
    assert decontamination.leaks(documents(spark, texts), benchmark.limit(0)).collect() == []


def test_longest_tile_is_marked_first():
    # Item words 0-9 match at document words 20-29; words 5-11 also match at 40-46.
    pairs = [(i, 20 + i) for i in range(8)] + [(i, 35 + i) for i in range(5, 10)]
    assert decontamination.tiles(pairs, 3) == [(0, 20, 10)]
    assert decontamination.tiles(pairs, 2) == [(0, 20, 9), (9, 44, 2)]


def test_exact_rules_find_what_their_patterns_say(spark):
    # Made-up addresses and numbers; the card numbers are well-known test values.
    texts = [
        "Mail a.b@c.example.com%x@y.org or é@z.de; 1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8",
        "Pay 4111 1111 1111 1111 not 4111 1111 1111 1112, call +1 (555) 010-9999.",
        "7" * 5000 + " " + "1 " * 5000 + "a" * 50_000,
        None,
    ]
    rows = {r["doc_id"]: r for r in personal_data.list_spans(documents(spark, texts)).collect()}
    found = [[s.split(":") for s in rows[i]["exact_spans"].split(",")] for i in (0, 1)]
    assert [(kind, texts[0][int(a) : int(b)]) for kind, a, b in found[0]] == [
        ("email", "a.b@c.example.com"), ("email", "%x@y.org"), ("ip", "1.2.3.4"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")
    ]
    assert [(kind, texts[1][int(a) : int(b)]) for kind, a, b in found[1]] == [
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")
    ]
    assert rows[2]["exact_spans"] == rows[3]["exact_spans"] == ""


def test_trees_add_secrets_that_no_rule_knows(spark):
    # The tokens are made up.
    secret = lambda i: f'{zlib.crc32(b"%d" % i):08x}' * 4
    texts = [sentences(i, 30) + f' token = "{secret(i)}" ' + f"mail{i}@example.com {10**15 + i * 7919}" for i in range(300)]
    rows = personal_data.list_spans(documents(spark, texts)).collect()
    assert sum("secret:" in r["spans"] for r in rows) > 280
    assert all(set(r["exact_spans"].split(",")) <= set(r["spans"].split(",")) for r in rows)


def test_secrets_without_a_name_are_found_among_long_words_and_paths(spark):
    # The tokens are made up. Two in three follow a name that gives them away.
    secret = lambda i: f'{zlib.crc32(b"%d" % i):08x}{zlib.crc32(b"x%d" % i):08x}' * 2
    word = lambda i: "".join(random.Random(i).choices(["ment", "able", "inter", "nation", "super", "struct"], k=5))
    before = lambda i: ' token = "' if i % 3 else " then she typed "
    texts = [f"Go to docs/{word(i)}/part{i % 9} or {word(i + 1)}{before(i)}{secret(i)}" + f'" {word(i + 2)}.' for i in range(600)]
    rows = personal_data.list_spans(documents(spark, texts)).collect()
    found = {(r["doc_id"], *map(int, s.split(":")[1:])) for r in rows for s in r["spans"].split(",") if s.startswith("secret")}
    places = {(i, text.index(secret(i)), text.index(secret(i)) + 32) for i, text in enumerate(texts)}
    unnamed = {place for place in places if place[0] % 3 == 0}
    assert len(found & unnamed) >= 0.95 * len(unnamed)  # recall
    assert len(found & places) >= 0.95 * len(found)  # precision


def test_trees_learn_secrets_that_are_rare_among_proposals(spark, monkeypatch):
    # The tokens and numbers are made up.
    monkeypatch.setattr(personal_data, "TRAINING_SPANS", 40)
    numbers = lambda i: " ".join(f"n {10**15 + (20 * i + k) * 7919}" for k in range(20))
    secret = lambda i: f' token = "{zlib.crc32(b"%d" % i):08x}a1b2c3d4e5f6a7b8"' if i % 5 == 0 else ""
    rows = personal_data.list_spans(documents(spark, [numbers(i) + secret(i) for i in range(400)])).collect()
    assert sum("secret:" in r["spans"] for r in rows) > 70


def test_a_span_is_kept_if_it_overlaps_only_dropped_ones(spark):
    rows = [(1, 1, "card", 0, 10, 0.9), (1, 1, "phone", 5, 20, 0.9), (1, 1, "secret", 12, 30, 0.9), (2, 1, "card", 5, 9, 0.9)]
    found = spark.createDataFrame(rows, "doc_id long, text_hash long, kind string, start int, end int, p double")
    kept = personal_data.without_overlaps(found).collect()
    assert sorted((r["doc_id"], r["start"], r["end"]) for r in kept) == [(1, 0, 10), (1, 12, 30), (2, 5, 9)]


def repeated_words(text: str) -> int:
    words, seen = split(text), {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    return len({i + k for starts in seen.values() if len(starts) > 1 for i in starts for k in range(8)})


def test_quality_measures_and_verdicts(spark):
    good = [sentences(i, 120) for i in range(60)]
    shouted = [sentences(i, 120).upper().replace(" ", "!! ") for i in range(5)]
    symbols = [sentences(i, 120).replace(" ", "### ") for i in range(5)]
    twice = [sentences(90, 40) * 2 + "same line\nsame line\n", "few words"]
    texts = good + shouted + symbols + twice
    rows = {r["doc_id"]: r for r in quality.judge(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        said = [line for line in text.split("\n") if split(line)]
        assert rows[i]["n_words"] == len(split(text))
        assert rows[i]["word_chars"] == sum(map(len, split(text)))
        assert rows[i]["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert rows[i]["n_dup_lines"] == len(said) - len(set(said))
        assert rows[i]["n_repeat_words"] == repeated_words(text)
    assert [rows[i]["kept"] for i in range(len(texts))] == [True] * 60 + [False] * 12
    assert rows[70]["base_failed"] and rows[71]["base_failed"] and not rows[60]["base_failed"]


def simulated_votes(n: int) -> tuple[dict, dict, list[tuple[bool, ...]], list[bool]]:
    """Votes of rules with known chances to vote on good and on bad documents, three in four of them good."""
    rng = random.Random(8)
    chances = {"a": (0.05, 0.6), "b": (0.1, 0.7), "c": (0.02, 0.4), "d": (0.8, 0.3), "e": (0.7, 0.1)}
    rules = {name: ("x", "y", 1.0, "bad" if good < bad else "good") for name, (good, bad) in chances.items()}
    is_good = [rng.random() < 0.75 for _ in range(n)]
    votes = [tuple(rng.random() < (good if g else bad) for good, bad in chances.values()) for g in is_good]
    return rules, chances, votes, is_good


def test_accuracies_of_simulated_rules_are_found_without_labels(spark):
    rules, chances, votes, is_good = simulated_votes(20_000)
    df = spark.createDataFrame(votes, ", ".join(f"{name} boolean" for name in rules))
    share, found = quality.estimate(df, rules, rounds=300, prior_weight=0.0)
    assert share == pytest.approx(0.75, abs=0.03)
    for name, pair in chances.items():
        assert found[name] == pytest.approx(pair, abs=0.04)
    # One weak vote for bad does not outweigh two for good; two such votes alone do.
    assert quality._posterior([False, True, False, True, True], share, found.values()) > 0.5
    assert quality._posterior([True, True, False, False, False], share, found.values()) < 0.5


def test_estimates_equal_a_plain_pass_over_single_documents(spark):
    rules, _, votes, _ = simulated_votes(300)
    starts, weight = [quality.PRIOR[verdict] for *_, verdict in rules.values()], 0.1 * len(votes)
    share, chances = 0.9, starts
    for _ in range(5):
        good = []
        for row in votes:
            likelihood = [1 - share, share]
            for voted, (on_good, on_bad) in zip(row, chances):
                likelihood[1] *= on_good if voted else 1 - on_good
                likelihood[0] *= on_bad if voted else 1 - on_bad
            good.append(likelihood[1] / sum(likelihood))
        bad = [1 - g for g in good]
        share = (sum(good) + 0.9 * weight) / (len(votes) + weight)
        chances = [
            tuple(
                (sum(w for w, row in zip(side, votes) if row[j]) + weight * start[k]) / (sum(side) + weight)
                for k, side in enumerate((good, bad))
            )
            for j, start in enumerate(starts)
        ]
    df = spark.createDataFrame(votes, ", ".join(f"{name} boolean" for name in rules))
    found_share, found = quality.estimate(df, rules, rounds=5)
    assert found_share == pytest.approx(share)
    assert [x for pair in found.values() for x in pair] == pytest.approx([x for pair in chances for x in pair])


def test_mix_meets_targets_with_whole_copies(spark):
    texts = {i: sentences(i, 20 + i % 150) for i in range(800)}
    df = documents(spark, texts)
    planned = mixing.plan_copies(df).select("document.source", "size", "source_size", "target", "copies").collect()
    total = sum(r["size"] for r in planned)
    by_source = {r["source"]: r for r in planned}
    # Sources a, b, c, null weigh 3, 1, 2, 3; none is used more than twice.
    assert sum(r["target"] for r in by_source.values()) == pytest.approx(1.5 * total)
    assert by_source["a"]["target"] == pytest.approx(2 * by_source["a"]["source_size"])
    assert by_source["c"]["target"] == pytest.approx(2 * by_source["b"]["target"])
    for source, row in by_source.items():
        taken = sum(r["copies"] * r["size"] for r in planned if r["source"] == source)
        assert taken == pytest.approx(row["target"], rel=0.01)
    assert {r["copies"] for r in planned} <= {0, 1, 2}
    mixed = mixing.mix(df.selectExpr("*", "1 as size"))
    assert mixed.columns == [*df.columns, "size"]
    assert mixed.count() == sum(r["copies"] for r in planned)


def test_a_small_source_meets_its_target_among_many_documents(spark, monkeypatch):
    # A dozen documents beside thousands: rounded alone, each would be taken or left whole.
    monkeypatch.setattr(mixing, "ROUNDED_TOGETHER", 100)
    rows = [(i, "a b", "en", "large", 1) for i in range(3000)] + [(i, "a b c d e", "en", "small", 1) for i in range(3000, 3012)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    planned = mixing.plan_copies(df, weights=(250, 1), share=0.4, max_copies=2).where("document.source = 'small'").collect()
    target, taken = planned[0]["target"], sum(r["copies"] * r["size"] for r in planned)
    assert 0 < target < 30 and abs(taken - target) <= 5


def test_words_of_windows_seen_before_are_removed(spark):
    shared = sentences(11, 45)
    texts = [sentences(i, 80) for i in range(6)] + [shared + "a b c", "x y z " + shared + shared, sentences(2, 80), "q " * 70]
    want, seen = {}, set()
    for i, text in enumerate(texts):
        words = split(text)
        kept = [True] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                kept[start : start + 20] = [False] * 20
            seen.add(window)
        want[i] = (len(words), kept.count(False), " ".join(w for w, k in zip(words, kept) if k))
    rows = passages.remove_repeats(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows} == want


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_later_copies_of_line_runs_are_deleted(spark, min_lines):
    texts = ["a\nb\nc\nd\ne", "x\na\nb\n \nc\ny", "a\nb\nc\nd\ne\nf", "b\nb\nb\nb", "c\nd", "z", None]
    texts += ["z", "\n z\n", "z\n\n", "p\none two three\nq", "r\none two three\ns", "one two\nt", "u\none two\nv"]
    want, seen = {}, set()
    for i, text in enumerate(texts):
        said = (text or "").split("\n")
        places = [k for k, line in enumerate(said) if split(line)]
        gone = set()
        for start in range(len(places)):
            for end in range(start + 1, len(places) + 1):
                run = places[start:end]
                if tuple(said[k] for k in run) in seen and (
                    len(run) >= min_lines or len(places) == 1 or (len(run) == 1 and len(split(said[run[0]])) >= 3)
                ):
                    gone.update(range(run[0], run[-1] + 1))
                seen.add(tuple(said[k] for k in run))
        want[i] = (len(gone), "\n".join(line for k, line in enumerate(said) if k not in gone))
    rows = lines.remove_repeated_lines(documents(spark, texts), min_lines, min_words=3).collect()
    assert {r["doc_id"]: (r["n_removed"], r["text"]) for r in rows} == want


def test_long_repeated_lines_go_even_if_their_neighbours_differ(spark, scratch_dir):
    long = " ".join(f"w{i}" for i in range(60))
    documents(spark, [f"a\n{long}\nb", f"c\n{long}\nd", long, "e\na\nf"]).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = queries.repeated_lines(spark, scratch_dir).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {0: f"a\n{long}\nb", 1: "c\nd", 2: "", 3: "e\na\nf"}
