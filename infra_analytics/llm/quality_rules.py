"""Document quality by weak supervision.

Each rule looks at one property of a text and votes good, bad or abstains. No rule is trusted
outright: expectation-maximisation over the counts of vote patterns estimates how often each rule
votes which way on good and on bad documents, and every document gets the posterior probability of
being good. Features, votes and posteriors are column expressions; only the pattern counts, at most
3 ** rules rows whatever the corpus, come to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infra_analytics.session import scratch_path

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
GOOD_FROM = 0.5
#: The share of a rule's bad votes expected to fall on good documents, and how much that expectation weighs against its votes.
MISTAKEN, EXPECTED = 0.1, 3
ROUNDS = 50

#: Rule: (value, bad from, good up to); between the two, and where the value is null, it abstains.
RULES = {
    "symbols_per_word": ("try_divide(q.n_symbols, q.n_words)", 0.1, 0.02),
    "repeated_words": ("try_divide(q.n_repeat_words, q.n_words)", 0.3, 0.1),
    "repeated_lines": ("try_divide(q.n_dup_lines, q.n_lines)", 0.3, 0.1),
    "capitals": ("try_divide(q.n_capitals, q.word_chars)", 0.3, 0.15),
    "exclamations": ("try_divide(q.n_exclamations, q.n_words)", 0.2, 0.05),
    "few_words": ("50 - q.n_words", 31, 0),
}


@dataclass(frozen=True)
class Votes:
    """Log-odds of each kind of bad document against a good one: alone, and for each bad or good vote."""

    prior: dict[str, float]
    weights: dict[str, dict[str, tuple[float, float]]]

    def quality(self) -> Column:
        """Posterior probability of a good document, from the votes in column v."""
        against = F.lit(0.0)
        for kind, prior in self.prior.items():
            odds = F.lit(prior)
            for rule, (bad, good) in self.weights[kind].items():
                odds = odds + F.when(F.col("v")[rule] == -1, bad).when(F.col("v")[rule] == 1, good).otherwise(0.0)
            against = against + F.exp(odds)
        return 1 / (1 + against)


def _pairs(a: Column, step: int) -> Column:
    """Hash of each item with the one ``step`` places on; the last ones lack a partner."""
    return F.zip_with(a, F.slice(a, step + 1, F.size(a)), lambda x, y: F.xxhash64(x, y))


def with_features(docs: DataFrame, text_col: str, keep: Sequence[str] = ("*",)) -> DataFrame:
    """(row, q): the columns to keep of each input row as a struct, and its text's counts.

    Windows are compared by hash. Sorting puts equal ones side by side; their places, in order, cover
    WINDOW words each, or as many as there are up to the next place.
    """
    step = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    step = step.select("*", F.array_remove(F.split("text", BLANK), "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    step = step.select("row", F.transform("words", lambda w: F.xxhash64(w)).alias("h1"), F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"), F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).alias("n_exclamations")).alias("q"))
    step = step.select("*", _pairs(F.col("h1"), 1).alias("h2"))
    step = step.select("*", _pairs(F.col("h2"), 2).alias("h4"))
    step = step.select("row", "q", F.slice(_pairs(F.col("h4"), 4), 1, F.greatest(F.size("h1") - (WINDOW - 1), F.lit(0))).alias("h8"))
    numbered = F.sort_array(F.zip_with("h8", F.sequence(F.lit(0), F.size("h8") - 1), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.select("row", "q", F.when(F.size(F.array_distinct("h8")) < F.size("h8"), numbered).alias("sorted"))
    twins = F.zip_with("sorted", F.slice("sorted", 2, F.size("sorted")), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    step = step.select("row", "q", F.sort_array(F.flatten(F.filter(twins, lambda x: x.isNotNull()))).alias("places"))
    steps = F.zip_with("places", F.slice("places", 2, F.size("places")), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.coalesce(F.aggregate(steps, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long")
    # As the output of a generator the counts are computed once: a filter on them stays above it,
    # where it would otherwise be pushed down with a copy of every expression so far.
    return step.select("row", F.explode(F.array(F.col("q").withField("n_repeat_words", covered))).alias("q"))


def with_votes(features: DataFrame) -> DataFrame:
    """Adds v: for each rule -1 (bad), 1 (good) or 0 (abstains)."""
    votes = [F.when(F.expr(value) >= bad, -1).when(F.expr(value) <= good, 1).otherwise(0).alias(name) for name, (value, bad, good) in RULES.items()]
    return features.select("*", F.struct(*votes).alias("v"))


def estimate(patterns: list[tuple[dict[str, int], int]]) -> Votes:
    """Expectation-maximisation over (votes, documents) patterns, without labels.

    Bad documents differ: most draw a bad vote from one or two rules and good ones from the rest. So
    there is one class of good documents and one of bad documents for each rule, which begins with
    those it votes against. The classes' sizes and what each rule votes in each class are estimated. How
    many of a rule's bad votes fall on good documents is estimated against a prior of one in ten, which
    weighs EXPECTED times its votes: without one, the estimate would take whole kinds of bad documents
    for good ones that a rule is wrong about.
    """
    total = sum(n for _, n in patterns) + len(RULES) + 1
    bad_votes = {rule: sum(n for v, n in patterns if v[rule] < 0) for rule in RULES}
    kinds = ["good", *RULES]
    belief = []
    for v, _ in patterns:
        against = [rule for rule in RULES if v[rule] < 0]
        belief.append({k: (0.0 if against else 1.0) if k == "good" else (k in against) / max(1, len(against)) for k in kinds})
    model = Votes({}, {})
    for _ in range(ROUNDS):
        share = {k: (1 + sum(b[k] * n for b, (_, n) in zip(belief, patterns, strict=True))) / total for k in kinds}
        chance = {}
        for k in kinds:
            for rule in RULES:
                if k == "good":
                    mistaken = sum(b[k] * n for b, (v, n) in zip(belief, patterns, strict=True) if v[rule] < 0)
                    mistaken = (mistaken + EXPECTED * MISTAKEN * bad_votes[rule]) / (1 + EXPECTED)
                    votes = {-1: 0.1 + mistaken, 1: total - mistaken}
                else:
                    votes = {-1: 0.1 + (k == rule), 1: 0.5}
                    for b, (v, n) in zip(belief, patterns, strict=True):
                        if v[rule]:
                            votes[v[rule]] += b[k] * n
                chance[k, rule] = (votes[-1] / (votes[-1] + votes[1]), votes[1] / (votes[-1] + votes[1]))
        model = Votes({k: math.log(share[k] / share["good"]) for k in RULES},
                      {k: {rule: tuple(math.log(a / b) for a, b in zip(chance[k, rule], chance["good", rule], strict=True)) for rule in RULES} for k in RULES})
        belief = []
        for v, _ in patterns:
            odds = {k: math.exp(min(500.0, model.prior[k] + sum(model.weights[k][rule][vote > 0] for rule, vote in v.items() if vote))) for k in RULES}
            whole = 1 + sum(odds.values())
            belief.append({"good": 1 / whole} | {k: x / whole for k, x in odds.items()})
    return model


def judge(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("*",)) -> DataFrame:
    """(row, q, base_failed, quality, kept) for every input row; ``row`` holds the columns to keep.

    Counting is most of the work, so the counts are stored once, with the rows, and the estimate and the
    verdicts read them from there.

    base_failed: under 20 words, or over 30 % of the words in repeated 8-word windows. quality is the
    posterior probability of a good document; ``kept`` needs at least an even one and no base failure.
    A null or empty text has no words and fails. Equal texts get equal verdicts. An empty table gives
    no rows. Very long texts are counted whole. Columns of the input can't clash with these, as they stay
    inside ``row``.
    """
    path = scratch_path(docs.sparkSession, "quality")
    with_features(docs, text_col, keep).write.parquet(path)
    voted = with_votes(docs.sparkSession.read.parquet(path))
    model = estimate([(r.v.asDict(), r["count"]) for r in voted.groupBy("v").count().orderBy("v").collect()])
    failed = (F.col("q.n_words") < MIN_WORDS) | (100 * F.col("q.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("q.n_words"))
    scored = voted.select("row", "q", failed.alias("base_failed"), model.quality().alias("quality"))
    return scored.select("*", (~F.col("base_failed") & (F.col("quality") >= GOOD_FROM)).alias("kept"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rule and verdict for every document."""
    judged = judge(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep=["doc_id"])
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("row.doc_id", *(f"q.{c}" for c in counts), "base_failed", "kept", "quality")
