"""Mixing sources to target weights along a curriculum.

Every source has a target number of words, from its share of the budget. Its
weight schedule says how fast those words are asked for over the course of
training: a list of relative weights for equally long phases. Summing the
schedule gives the cumulative demand at any moment; inverting that sum gives
the moment at which the source's n-th word is due, which is the training
position of the document holding it. Ordered by position, the documents of all
sources interleave in the proportions that the schedules ask for.

Sources smaller than their target are read again from the start, up to
``max_epochs`` times. The last document of a source is cut where the target is
reached, so the words taken match the target exactly.

A source may hold any share of the rows: its running word count is built from
sums over small hash buckets, so no task ever sorts a whole source.

Null text counts as 0 words and is never taken (its position is null). A null
source is a source of its own. Repeated rows are separate documents. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.shared import kept, word_count
from tabreg.sources.tables import read_table

MAX_EPOCHS = 3
# Documents in one bucket of a running sum, about.
BUCKET_ROWS = 20_000

# Relative weights of the sources in code-point order, repeating, and the
# phases over which each kind is asked for.
WEIGHTS = (5, 2, 1)
PHASES = ((3.0, 2.0, 1.0), (1.0, 1.0, 1.0), (1.0, 2.0, 3.0))


def capped_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the words of all sources by weight, no source above ``max_epochs`` times its size.

    ``sources`` has one row per source: source, source_size, weight. What a full
    source cannot take goes to the others by weight. In order of the level
    ``cap / weight`` at which sources fill up, the first source that is not full
    at the level left by those before it settles the level for all.
    """
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (
        sources.withColumn("cap", F.lit(float(max_epochs)) * F.col("source_size"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("settled", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
    )
    return levels.withColumn("target", F.least("cap", F.col("weight") * F.coalesce("settled", "full_at"))).drop(
        "cap", "full_at", "left", "level", "settled"
    )


def position_of(share: Column, phases: Column) -> Column:
    """The moment in [0, 1] at which ``share`` of a source's words has been asked for."""
    total = F.aggregate(phases, F.lit(0.0), lambda s, w: s + w)
    due = share * total
    walk = F.aggregate(
        phases,
        F.struct(due.alias("left"), F.lit(0.0).alias("at")),
        lambda s, w: F.struct(
            F.greatest(s["left"] - w, F.lit(0.0)).alias("left"),
            (s["at"] + F.when(w > 0, F.least(s["left"] / w, F.lit(1.0))).otherwise(F.when(s["left"] > 0, 1.0).otherwise(0.0))).alias("at"),
        ),
    )
    return walk["at"] / F.size(phases)


def running_size(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``before``: the words of a source's documents ahead of this one, in a fixed shuffled order."""
    buckets = max(1, docs.count() // bucket_rows)
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit("order"))
    docs = docs.withColumn("_order", order).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    ahead = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        docs.groupBy("source", "_bucket")
        .agg(F.sum("size").alias("_sum"))
        .select(
            F.col("source").alias("_source"),
            F.col("_bucket").alias("_at"),
            F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start"),
        )
    )
    inside = (
        Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        docs.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_at")))
        .withColumn("before", F.col("_start") + F.col("_inside"))
        .drop("_order", "_bucket", "_source", "_at", "_start", "_inside")
    )


def mix(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Words taken and training positions of documents (doc_id, source, size).

    ``sources`` has source, source_size, target and phases. Adds those, plus
    ``taken`` (words, repeats counted) and ``positions``, one for each time the
    document is read; ``position`` is the first of them.
    """
    s = sources.select(F.col("source").alias("_name"), "source_size", "target", "phases")
    goal = F.floor(F.col("target") + 0.5)
    reads = F.when(
        F.col("size") > 0,
        F.filter(
            F.transform(
                F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int")),
                lambda epoch: F.col("before") + epoch * F.col("source_size"),
            ),
            lambda at: at < goal,
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    taken = F.aggregate("reads", F.lit(0).cast("long"), lambda sum_, at: sum_ + F.least(F.col("size"), goal - at))
    return (
        running_size(sizes)
        .join(s, F.col("source").eqNullSafe(F.col("_name")))
        .drop("_name")
        .withColumn("reads", reads)
        .withColumn("taken", taken)
        .withColumn("positions", F.transform("reads", lambda at: position_of(at / F.col("target"), F.col("phases"))))
        .withColumn("position", F.try_element_at("positions", F.lit(1)))
        .drop("reads", "before", "phases")
    )


def ranked_sources(sizes: DataFrame) -> DataFrame:
    """One row per source with its size, its weight and its phases, by the source's rank in code-point order."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    kind = F.pmod(rank, F.lit(len(WEIGHTS))) + 1
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_kind", kind)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("_kind")))
        .withColumn("phases", F.element_at(F.array(*[F.array(*map(F.lit, p)) for p in PHASES]), F.col("_kind")))
        .drop("_kind")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix of ``docs`` by ``WEIGHTS`` and ``PHASES``: doc_id, size, source_size, target, taken, positions."""
    sizes = kept(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix(sizes, capped_targets(ranked_sources(sizes)))


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents by source weights; one row per document, range-sorted by training position."""
    mixed = mixed_documents(read_table(spark, sf_dir, "documents"))
    columns = ["doc_id", "size", "source_size", "target", "taken", "position", "positions"]
    return mixed.select(*columns).repartitionByRange(F.col("position").asc_nulls_last(), F.col("doc_id")).sortWithinPartitions(
        F.col("position").asc_nulls_last(), "doc_id"
    )
