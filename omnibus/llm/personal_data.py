"""Personal data in texts: exact rules, and boosted trees for what the rules miss.

Four rules find e-mail addresses, IP addresses, payment card numbers and phone
numbers exactly.  Generators with loose patterns propose further spans, which may
overlap.  Gradient-boosted trees score each by its format and its surroundings,
and those above a threshold, calibrated on spans kept back from training, are
added where they overlap nothing better.  No labels are needed: spans that the
rules confirm are positive examples, and so are secrets that a sign gives away, a
name like "token" before them or the first letters of a known kind of key.  The
trees see neither sign.  They must tell secrets by their make-up, and so also find
those without a sign.

All offsets are in characters, the end exclusive.  A null text counts as empty.
Repeated rows get the same spans.  Columns other than ``doc_id`` and ``text``
take no part, and no documents give no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnibus.llm.words import saved, texts_of

KINDS = ["email", "ip", "card", "phone", "secret"]
#: Possessive groups and the conditions on what stands before keep the search linear in long runs.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "email": r"(?<![^\s<>\x22(,;])[^\s<>\x22(,;@]++@[^\s<>\x22),;@]++",
    "card": r"(?<![0-9])[0-9](?:[\x20.-]?[0-9]){11,18}+(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+|00)?[(]?[0-9](?:[\x20().-]{0,2}[0-9]){7,14}+(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,200}+(?![A-Za-z0-9_+/-])",
}
SMALL_NUMBER = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SECRET_NAME = r"(?i)(?:token|key|secret|password|passwd)\W{0,4}[=:]\s?[\x22']?$"
#: First letters of access keys of widely used services.
KEY_START = r"^(?:AKIA|ASIA|AIza|ghp_|gho_|github_pat_|glpat-|xox[abp]-|sk_live_|sk-|eyJ)"
#: Secrets with a sign are taken to be at least this share of all; where fewer of the spans that
#: look alike have one, these are something else, such as checksums of files.
MIN_SIGNED = 0.2
#: The model learns from at most this many proposals, half of them positive examples, chosen by hash.
TRAINING_SPANS = 20_000
MIN_PRECISION = 0.95
FEATURES = [
    "length", "n_digits", "n_letters", "n_capitals", "n_separators", "n_dots", "has_at", "has_plus", "checksum",
    "n_changes", "n_distinct", "n_vowels", "is_email", "is_card", "is_phone", "is_secret", "after_letter", "before_letter",
]


def _luhn(digits: Column) -> Column:
    """Whether the digits of a card number have the right check digit."""

    def worth(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.char_length(digits)), worth), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _confirmed(kind: Column, found: Column) -> Column:
    """What a rule checks besides its pattern."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.char_length(digits)
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", found.rlike(rf"^(?:{SMALL_NUMBER}\.){{3}}{SMALL_NUMBER}$"))
        .when((kind == "card") & n.between(13, 19), _luhn(digits))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(False)
    )


def find(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Leftmost, non-overlapping matches of each kind's pattern, with the text around them.

    ``texts`` has ``doc_id``, ``text_hash`` and ``text``; repeated rows are found once.
    """

    def pieces(kind: str, pattern: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        both = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), found.alias("found"))
        return F.transform(
            F.when(F.size(found) > 0, both).otherwise(F.array().cast("array<struct<gap:string,found:string>>")),
            lambda piece, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("i"),
                F.char_length(piece["gap"]).alias("gap"),
                F.left(piece["gap"], F.lit(4)).alias("head"),
                F.right(piece["gap"], F.lit(24)).alias("before"),
                piece["found"].alias("found"),
            ),
        )

    every = F.flatten(F.array(*[pieces(kind, pattern) for kind, pattern in patterns.items()]))
    exploded = texts.select("doc_id", "text_hash", F.explode(every).alias("piece")).select("doc_id", "text_hash", "piece.*")
    order = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("i")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce(F.char_length("found"), F.lit(0))).over(so_far).cast("int")
    placed = exploded.distinct().withColumn("end", end).withColumn("after", F.lead("head").over(order))
    return placed.where("found is not null").select(
        "doc_id", "text_hash", "kind", (F.col("end") - F.char_length("found")).alias("start"), "end", "found", "before", "after"
    )


def _features(spans: DataFrame) -> DataFrame:
    found = F.col("found")
    count = lambda pattern: F.regexp_count(found, F.lit(pattern)).cast("double")
    digits = F.regexp_replace(found, "[^0-9]", "")
    columns = {
        "length": F.char_length(found).cast("double"),
        "n_digits": count("[0-9]"),
        "n_letters": count(r"\p{L}"),
        "n_capitals": count(r"\p{Lu}"),
        "n_separators": count(r"[\x20()_/-]"),
        "n_dots": count(r"\."),
        "has_at": count("@"),
        "has_plus": count(r"\+"),
        "checksum": F.when(F.char_length(digits).between(13, 19), _luhn(digits)).otherwise(False).cast("double"),
        "n_changes": count(r"[0-9](?=\p{L})|\p{L}(?=[0-9])|\p{Ll}(?=\p{Lu})"),
        "n_distinct": F.size(F.array_distinct(F.split(found, ""))).cast("double"),
        "n_vowels": count("(?i)[aeiou]"),
        **{f"is_{kind}": (F.col("kind") == kind).cast("double") for kind in GENERATORS},
        "after_letter": F.col("before").rlike(r"\p{L}$").cast("double"),
        "before_letter": F.coalesce(F.col("after").rlike(r"^\p{L}"), F.lit(False)).cast("double"),
    }
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spans.withColumns(columns)).drop(*FEATURES)


def _chosen(proposed: DataFrame) -> DataFrame:
    """Proposals whose probability reaches their kind's calibrated threshold.

    The model learns from a bounded number of examples of each label.  Every
    fifth text is kept back from it.  The threshold is the lowest at which
    ``MIN_PRECISION`` of all proposals in texts it has not learned from are right.

    Only some secrets have a sign.  Their share is estimated as the mean, over
    those with one, of how many others of the same probability have one; the
    number of right secrets is that of signed ones divided by this share.
    """
    nothing = proposed.where(F.lit(False)).withColumn("p", F.lit(0.0))
    order = F.xxhash64("doc_id", "text_hash", "kind", "start")
    learnable = proposed.where(F.pmod(F.xxhash64("text_hash"), F.lit(5)) > 0).orderBy(order, "doc_id", "start")
    right, wrong = [learnable.where(F.col("label") == label).limit(TRAINING_SPANS // 2) for label in (1, 0)]
    training = saved(right.union(wrong), "spans")
    if training.select("label").distinct().count() < 2:
        return nothing
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=7, labelCol="label", featuresCol="features").fit(training)

    def scored(spans: DataFrame) -> DataFrame:
        return model.transform(spans).withColumn("p", vector_to_array("probability")[1]).drop(
            "rawPrediction", "probability", "prediction"
        )

    step = F.floor(F.col("p") * 100) / 100
    others = proposed.join(training.select("text_hash").distinct(), "text_hash", "left_anti").select(proposed.columns)
    # At most 101 rows a kind.
    steps = scored(others).groupBy("kind", step.alias("least")).agg(F.sum("label").alias("signed"), F.count("*").alias("n"))
    kind = Window.partitionBy("kind")
    at_least = kind.orderBy(F.desc("least")).rowsBetween(Window.unboundedPreceding, 0)
    with_others = F.when(F.col("n") > 1, F.col("signed"))
    signed_too = with_others * (F.col("signed") - 1) / F.greatest(F.col("n") - 1, F.lit(1))
    share = F.try_divide(F.sum(signed_too).over(kind), F.sum(with_others).over(kind))
    share = F.when(F.col("kind") == "secret", F.greatest(share, F.lit(MIN_SIGNED))).otherwise(1.0)
    precision = F.sum("signed").over(at_least) / F.sum("n").over(at_least) / share
    summed = steps.select("kind", "least", precision.alias("precision"), share.alias("share"))
    enough = (F.col("precision") >= MIN_PRECISION) & (F.col("least") >= 0.5 * F.col("share"))
    least = {row["kind"]: row["least"] for row in summed.where(enough).groupBy("kind").agg(F.min("least").alias("least")).collect()}
    reached = [(F.col("kind") == kind) & (F.col("p") >= p) for kind, p in least.items()]
    return scored(proposed).where(reduce(Column.__or__, reached)) if reached else nothing


def without_overlaps(found: DataFrame) -> DataFrame:
    """Each text's spans from left to right, without those that overlap one kept before.

    Of spans with one start the longest comes first, then the likeliest.  Each text's spans are few.
    """
    span = F.struct("start", (-F.col("end")).alias("minus_end"), (-F.col("p")).alias("minus_p"), "kind")
    kept = F.aggregate(
        F.sort_array(F.collect_list(span)),
        F.array().cast("array<struct<start:int,minus_end:int,minus_p:double,kind:string>>"),
        lambda kept, s: F.when(s["start"] >= F.coalesce(-F.try_element_at(kept, F.lit(-1))["minus_end"], F.lit(0)), F.concat(kept, F.array(s))).otherwise(kept),
    )
    exploded = found.groupBy("doc_id", "text_hash").agg(kept.alias("kept")).select("doc_id", "text_hash", F.explode("kept").alias("s"))
    return exploded.select("doc_id", "text_hash", "s.kind", "s.start", (-F.col("s.minus_end")).alias("end"))


def spans(documents: DataFrame) -> DataFrame:
    """Every span of personal data: its ``kind``, ``start``, ``end``, and whether a rule found it (``by_rule``).

    ``text_hash`` tells apart documents that share a ``doc_id``.
    """
    texts = texts_of(documents).where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    exact = saved(find(texts.where(F.col("text").rlike("[0-9@]")), RULES).where(_confirmed(F.col("kind"), F.col("found"))), "exact")
    proposals = find(texts, GENERATORS)
    document = ["doc_id", "text_hash"]
    # A proposal that touches a confirmed span can only teach the model; each document's spans are few.
    taken = exact.groupBy(*document).agg(F.collect_list(F.struct("start", "end")).alias("taken"))
    overlaps = F.exists(
        F.coalesce("taken", F.array().cast("array<struct<start:int,end:int>>")),
        lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")),
    )
    named = F.col("before").rlike(SECRET_NAME) | F.col("found").rlike(KEY_START)
    signed = (F.col("kind") == "secret") & named & F.col("found").rlike("[0-9]")
    label = (overlaps | signed).cast("double")
    proposed = saved(
        _features(proposals.join(taken, document, "left").select(*proposals.columns, overlaps.alias("known"), label.alias("label"))),
        "proposals",
    )
    added = without_overlaps(_chosen(proposed).where("not known"))
    columns = [*document, "kind", "start", "end"]
    return exact.select(*columns, F.lit(True).alias("by_rule")).union(
        added.select(*columns, F.lit(False).alias("by_rule"))
    )


def list_spans(documents: DataFrame) -> DataFrame:
    """Every document with its spans as text, ``kind:start:end`` by kind and start, and counts of the exact ones."""
    found = saved(spans(documents), "personal-data")
    rank = F.array_position(F.lit(KINDS), F.col("kind"))
    entry = F.struct(rank.alias("rank"), "start", "end", "kind")
    joined = lambda entries: F.array_join(
        F.transform(F.sort_array(entries), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    exact = F.collect_list(F.when(F.col("by_rule"), entry))
    counts = [F.count_if(F.col("by_rule") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in RULES]
    listed = found.groupBy("doc_id", "text_hash").agg(
        *counts, joined(exact).alias("exact"), joined(F.collect_list(entry)).alias("spans")
    )
    keys = texts_of(documents).select("doc_id", F.xxhash64("text").alias("text_hash"))
    return keys.join(listed, ["doc_id", "text_hash"], "left").select(
        "doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in RULES],
        F.coalesce("exact", F.lit("")).alias("exact_spans"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
