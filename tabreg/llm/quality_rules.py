"""Quality rules whose cutoffs are chosen under a guaranteed limit on false rejections.

Fixed base rules reject texts that are very short or mostly repeat themselves.
Further rules reject a document when a share measured on its text (symbols,
capitals, repeated words ...) reaches a cutoff. The cutoffs are not set by hand
but learned from documents labelled good or bad:

* Documents fall into strata by length, since a long text repeats words that a
  short one does not.
* In each stratum, all rules tighten together along one path. A rule's cutoff comes
  the earlier, the more frequent the documents that it rejects are among the bad ones
  than among the rest. Documents labelled good have no part in laying the path, so
  they can test it.
* Each point of the path rejects the documents that reach any rule's cutoff there. It
  is safe while the exact binomial test says that, at the chosen confidence, it
  rejects at most ``FALSE_REJECTION`` of the good documents of the stratum.
  Rejections only grow along the path, so stopping at the first unsafe point needs no
  correction for the number of rules or cutoffs; the confidence is divided by the
  number of strata (Bonferroni). With the defaults, 86 good documents can prove a
  point that rejects none of them.
* Of the safe points, the one that separates bad from good best is taken, or none if
  no point rejects more of the bad than of the good.

A stratum with too few labelled documents to prove anything rejects nothing.

All of it is DataFrame expressions. Null text counts as no words; texts without
words fail the base rules. Labels other than 0 and 1 are ignored. Repeated rows
get equal verdicts. Empty tables give empty results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.shared import kept
from tabreg.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 50  # percent of the words

FALSE_REJECTION = 0.05
CONFIDENCE = 0.95
CUTOFFS = 100  # a rule's cutoffs are 1/100, 2/100, ... 1
EXPECTED = 10  # weight, in documents, of the assumption that shares are spread evenly
BANDS = (150, 500, 1500)  # word counts that separate the strata

WHITE = r"[\x20\x09-\x0D]+"

# What each rule measures: a share between 0 and 1.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_exclamations / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}


def window_hashes(words: str) -> Column:
    """A hash of every three-word window of the array column ``words``, in order."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.arrays_zip(*[F.slice(words, i + 1, count).alias(f"w{i}") for i in range(3)])
    return F.transform(windows, lambda w: F.xxhash64(w["w0"], w["w1"], w["w2"]))


def _covered(hashes: str) -> Column:
    """Words under repeated windows, given the windows' hashes in order."""
    placed = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    pairs = F.transform(
        F.arrays_zip(placed.alias("a"), F.slice(placed, 2, F.size(hashes)).alias("b")),
        lambda p: F.when(p["a"]["h"] == p["b"]["h"], F.array(p["a"]["at"], p["b"]["at"])).otherwise(
            F.array().cast("array<int>")
        ),
    )
    places = F.array_sort(F.array_distinct(F.flatten(pairs)))
    sums = F.aggregate(
        places,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(3), at - s["last"])).alias("n")),
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(sums["n"])


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts behind all rules, one row per document."""
    text = F.coalesce("text", F.lit(""))
    solid = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.array_remove(F.split("text", WHITE), "").alias("words"),
        solid.alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit("!")).alias("n_exclamations"),
    )
    hashed = counts.withColumn("windows", window_hashes("words"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations", "n_lines"]
    return hashed.select(
        "*",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _covered("windows").alias("n_repeat_words"),
    ).select("doc_id", *[F.col(c).cast("long") for c in names])


def with_base_rules(counts: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``stratum``, the length band."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    stratum = sum((F.col("n_words") >= edge).cast("int") for edge in BANDS)
    return counts.withColumn("base_failed", failed).withColumn("stratum", stratum)


def _step(rule: str) -> Column:
    """The strictest cutoff number that a document's share reaches, 0 to ``CUTOFFS``."""
    return F.least(F.floor(F.expr(RULES[rule]) * CUTOFFS), F.lit(CUTOFFS)).cast("int")


def most_rejections(n: Column, rate: float, doubt: float) -> Column:
    """Largest k for which k rejections among ``n`` prove, up to ``doubt``, a rate of at most ``rate``.

    That is the largest k with P(Binomial(n, rate) <= k) <= doubt, or -1. The
    probabilities are summed term by term as logarithms, so no ``n`` underflows.
    """
    odds = math.log(rate / (1 - rate))
    first = n * math.log(1 - rate)
    begin = F.struct(first.alias("term"), first.alias("sum"), F.when(first <= math.log(doubt), 0).otherwise(-1).alias("k"))

    def add(s: Column, j: Column) -> Column:
        term = s["term"] + F.log((n - j + 1) / j) + odds
        high, low = F.greatest(term, s["sum"]), F.least(term, s["sum"])
        total = high + F.log1p(F.exp(low - high))
        return F.struct(term.alias("term"), total.alias("sum"), F.when(total <= math.log(doubt), j).otherwise(s["k"]).alias("k"))

    # The sum passes one half near n * rate, so no k beyond that can qualify.
    steps = F.sequence(F.lit(1), F.greatest(F.ceil(n * rate), F.lit(1)).cast("int"))
    return F.aggregate(steps, begin, add)["k"]


def _path(judgeable: DataFrame) -> DataFrame:
    """Where on the path each share is rejected, higher is earlier: stratum, levels.

    ``levels`` maps a rule to an array with an entry for each step from 0 to ``CUTOFFS``.
    """
    steps = F.array(*[F.struct(F.lit(r).alias("rule"), _step(r).alias("step")) for r in RULES])
    reached = (
        judgeable.filter("not quality <=> 1")
        .select("stratum", "quality", F.explode(steps).alias("s"))
        .groupBy("stratum", "s.rule", "s.step")
        .agg(F.count("*").alias("rest"), F.count("quality").alias("bad"))
    )
    # At most CUTOFFS + 1 entries for each stratum and rule.
    counts = reached.groupBy("stratum", "rule").agg(F.collect_list(F.struct("step", "rest", "bad")).alias("at"))

    def beyond(cutoff: Column, what: str) -> Column:
        return F.aggregate("at", F.lit(0).cast("long"), lambda n, e: n + F.when(e["step"] >= cutoff, e[what]).otherwise(0))

    def lift(cutoff: Column) -> Column:
        evenly = EXPECTED * (1 - cutoff / (CUTOFFS + 1))
        rest = (beyond(cutoff, "rest") + evenly) / (beyond(F.lit(0), "rest") + EXPECTED)
        # Less one standard deviation, so that a few chance hits don't come first.
        bad = beyond(cutoff, "bad") - F.sqrt(beyond(cutoff, "bad"))
        return bad / F.greatest(beyond(F.lit(0), "bad"), F.lit(1)) / rest

    cutoffs = F.sequence(F.lit(1), F.lit(CUTOFFS))
    lifts = counts.select("stratum", "rule", F.transform(cutoffs, lift).alias("lifts"))
    # A share that reaches a cutoff reaches all lower ones. Among shares that this puts level, higher ones
    # come first, so that the path never skips a rule's stricter cutoffs.
    best = lambda step: F.array_max(F.slice("lifts", 1, step)) + step * 1e-9
    highest = F.transform(F.sequence(F.lit(0), F.lit(CUTOFFS)), lambda step: F.coalesce(best(step), F.lit(0.0)))
    return lifts.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", highest))).alias("levels"))


def safe_cutoffs(
    counts: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION, confidence: float = CONFIDENCE
) -> DataFrame:
    """The cutoff of each rule in each stratum that has one: stratum, rule, cutoff (1 to ``CUTOFFS``)."""
    known = labels.filter("quality in (0, 1)").select(F.col("doc_id").alias("_id"), "quality")
    judgeable = counts.filter("not base_failed").join(known, F.col("doc_id") == F.col("_id"), "left")
    # One row per length band, so it can go to every task.
    path = kept(_path(judgeable))
    level = F.greatest(*[F.col("levels")[rule][_step(rule)] for rule in RULES])
    every = Window.partitionBy("stratum")
    from_first = every.orderBy(F.desc("level"))
    totals = (
        judgeable.filter("quality is not null")
        .join(F.broadcast(path), "stratum")
        .groupBy("stratum", level.alias("level"))
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
        .withColumn("n_good", F.sum("good").over(every))
        .withColumn("n_bad", F.sum("bad").over(every))
        .withColumn("good_out", F.sum("good").over(from_first))
        .withColumn("bad_out", F.sum("bad").over(from_first))
        .filter("level > 0 and n_good > 0 and n_bad > 0")
        .withColumn("limit", most_rejections(F.col("n_good"), false_rejection, (1 - confidence) / (len(BANDS) + 1)))
        .withColumn("gain", F.expr("bad_out / n_bad - good_out / n_good"))
    )
    chosen = (
        totals.filter("good_out <= limit and gain > 0")
        .groupBy("stratum")
        .agg(F.max_by("level", F.struct("gain", "level")).alias("level"))
    )
    return (
        path.join(chosen, "stratum")
        .select("stratum", "level", F.explode("levels").alias("rule", "levels"))
        .select("stratum", "rule", F.size(F.filter("levels", lambda x: x < F.col("level"))).alias("cutoff"))
        .filter(F.col("cutoff") <= CUTOFFS)
    )


def judged(counts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: true unless a base rule or a rule's cutoff rejects the document."""
    # One row per length band: len(BANDS) + 1 rows at most, so it can go to every task.
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    rejected = F.lit(False)
    for rule in RULES:
        limit = F.try_element_at("cutoffs", F.lit(rule))
        rejected = rejected | F.coalesce(_step(rule) >= limit, F.lit(False))
    return counts.join(F.broadcast(by_stratum), "stratum", "left").withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(~rejected)
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    counts = kept(with_base_rules(text_counts(read_table(spark, sf_dir, "documents"))))
    verdicts = judged(counts, safe_cutoffs(counts, read_table(spark, sf_dir, "labels")))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "stratum"
    )
