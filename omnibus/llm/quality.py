"""Quality rules that vote: weak supervision instead of all-must-pass filters.

Each rule looks at one ratio of a document's measures.  It votes, always for
the same verdict, where the ratio reaches its limit, and abstains elsewhere.
Expectation-maximisation over the votes of all documents estimates how often
each rule votes on good and on bad documents and how common good ones are, and
a document is kept when its posterior probability of being good reaches one
half.  No labels are needed.  Two limits hold whatever the votes say: see
:func:`judge`.

A null text has no words.  Repeated rows are judged one by one, columns other
than ``doc_id`` and ``text`` take no part, and no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.llm.words import BLANKS, saved, texts_of, words_of

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: A rule's ratio, the value from which it votes, and the verdict it votes for.
#: Every kind of bad text has several rules that look at different signs of it, since their
#: accuracies can only be estimated where they vote on the same documents.
RULES: dict[str, tuple[str, str, float, str]] = {
    "many_symbols": ("n_symbols", "n_words", 0.1, "bad"),
    "much_punctuation": ("n_other_chars", "word_chars", 0.15, "bad"),
    "bare_symbols": ("n_bare_symbols", "n_words", 0.2, "bad"),
    "many_exclamations": ("n_exclamations", "n_words", 0.1, "bad"),
    "many_capitals": ("n_capitals", "word_chars", 0.2, "bad"),
    "shouted_lines": ("n_shouted_lines", "n_lines", 0.2, "bad"),
    "odd_word_length": ("abs(word_chars - 6.5 * n_words)", "n_words", 3.5, "bad"),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3, "bad"),
    "repeated_words": ("n_repeat_words", "n_words", 0.15, "bad"),
    "ended_sentences": ("n_periods", "n_words", 0.05, "good"),
    "short_words": ("n_short_words", "n_words", 0.25, "good"),
    "plain_words": ("word_chars - n_other_chars - n_capitals", "word_chars", 0.9, "good"),
}
#: Chances to vote on a good and on a bad document that a rule starts from, by its verdict.
PRIOR = {"bad": (0.05, 0.4), "good": (0.8, 0.4)}
Rules = Mapping[str, tuple[str, str, float, str]]


def _count(text: Column, characters: str) -> Column:
    """How often the given single-byte characters occur in a text."""
    counts = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters]
    return sum(counts[1:], counts[0]).cast("long")


def _pairs(values: str, apart: int) -> Column:
    """Hashes of each value with the one ``apart`` places later; the last ``apart`` have no partner."""
    later = F.slice(values, apart + 1, F.greatest(F.size(values), F.lit(1)))
    return F.zip_with(values, later, lambda a, b: F.xxhash64(a, b))


def measure(documents: DataFrame) -> DataFrame:
    """The measures of every document that the rules look at.

    ``word_chars`` counts the characters in words, ``n_dup_lines`` the lines
    with a word that equal an earlier line, and ``n_repeat_words`` the words in
    windows of eight words that occur twice or more in the text.
    """
    split = texts_of(documents).fillna("", "text").select(
        "*",
        words_of(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "").alias("lines"),
    )
    # Windows of 2, 4 and 8 words by doubling.  Equal windows of eight need equal windows of four,
    # which most texts lack.  Each step is a column of its own, so that it is computed once.
    twos = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        (F.char_length("text") - _count(F.col("text"), BLANKS)).alias("word_chars"),
        _count(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("lines", lambda x: (F.upper(x) == x) & (F.lower(x) != x))).alias("n_shouted_lines"),
        _count(F.col("text"), "!").alias("n_exclamations"),
        _count(F.col("text"), ".").alias("n_periods"),
        F.char_length(F.regexp_replace("text", r"[\p{L}\p{N}\s]+", "")).alias("n_other_chars"),
        F.char_length(F.regexp_replace("text", r"\P{Lu}+", "")).alias("n_capitals"),
        F.regexp_count("text", F.lit(r"(?<!\S)[^\p{L}\p{N}\s]++(?!\S)")).alias("n_bare_symbols"),
        F.size(F.filter("words", lambda word: F.char_length(word) <= 3)).alias("n_short_words"),
        _pairs("words", 1).alias("windows"),
    )
    fours = twos.withColumn("windows", _pairs("windows", 2))
    found_twice = F.size(F.array_distinct("windows")) < F.size("windows")
    eights = fours.withColumn("windows", F.when((F.col("n_words") >= WINDOW) & found_twice, _pairs("windows", 4)))
    whole = F.slice("windows", 1, F.col("n_words").cast("int") - WINDOW + 1)
    sorted_windows = eights.withColumn(
        "windows", F.sort_array(F.transform(whole, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    )

    def same(w: Column, j: Column) -> Column:
        return F.coalesce(F.get("windows", j)["h"] == w["h"], F.lit(False))

    repeats = F.filter("windows", lambda w, j: same(w, j - 1) | same(w, j + 1))
    starts = sorted_windows.withColumn("starts", F.sort_array(F.transform(repeats, lambda w: w["i"])))
    covered = F.aggregate(
        F.transform("starts", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - p, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "starts")


def vote(measures: DataFrame, rules: Rules = RULES) -> DataFrame:
    """``measures`` with one column a rule: true where it votes, false where it abstains."""
    for name, (part, whole, least, _) in rules.items():
        reached = F.try_divide(F.expr(part), F.expr(whole)) >= least
        measures = measures.withColumn(name, F.coalesce(reached, F.lit(False)))
    return measures


def estimate(
    votes: DataFrame, rules: Rules = RULES, rounds: int = 50, prior_weight: float = 0.1
) -> tuple[float, dict[str, tuple[float, float]]]:
    """The share of good documents, and each rule's chance to vote on a good and on a bad one.

    The prior counts as much as ``prior_weight`` times all documents: it decides
    for rules that never vote together with another.  Documents with the same
    votes count as one row, so the driver sees at most two to the power of the
    number of rules, whatever the size of the corpus.
    """
    names = list(rules)
    patterns = [([r[n] for n in names], r["n"]) for r in votes.groupBy(*names).agg(F.count("*").alias("n")).collect()]
    share, start = 0.9, {name: PRIOR[verdict] for name, (*_, verdict) in rules.items()}
    weight, total = prior_weight * sum(n for _, n in patterns), sum(n for _, n in patterns)
    chances = start
    for _ in range(rounds if total else 0):
        good = [n * _posterior(pattern, share, chances.values()) for pattern, n in patterns]
        share = (sum(good) + 0.9 * weight) / (total + weight)
        chances = {
            name: (
                (sum(g for (p, _), g in zip(patterns, good) if p[j]) + weight * start[name][0]) / (sum(good) + weight),
                (sum(n - g for (p, n), g in zip(patterns, good) if p[j]) + weight * start[name][1])
                / (total - sum(good) + weight),
            )
            for j, name in enumerate(names)
        }
    return share, chances


def _posterior(pattern: list[bool], share: float, chances: Iterable[tuple[float, float]]) -> float:
    """Probability that a document with these votes is good."""
    odds = share / (1 - share)
    for voted, (on_good, on_bad) in zip(pattern, chances):
        odds *= on_good / on_bad if voted else (1 - on_good) / (1 - on_bad)
    return odds / (1 + odds)


def judge(documents: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Every document's measures, its posterior probability ``p_good``, and whether it is ``kept``.

    ``base_failed`` marks documents of fewer than 20 words, or with over 30% of
    their words in repeated windows; these are never kept.
    """
    votes = saved(vote(measure(documents), rules), "quality-votes")
    share, chances = estimate(votes, rules)
    odds = F.lit(share / (1 - share))
    for name, (on_good, on_bad) in chances.items():
        odds = odds * F.when(F.col(name), on_good / on_bad).otherwise((1 - on_good) / (1 - on_bad))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return votes.select("doc_id", *MEASURES, failed.alias("base_failed"), (odds / (1 + odds)).alias("p_good")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)
    )
