"""A corpus pipeline: from raw documents to a training mix.

Each stage takes the documents that the one before it kept and returns those it
keeps; ``run`` writes every stage's result as Parquet in the session's shared
checkpoint folder and reads it back, so a lost executor costs no earlier stage.

A doc_id must stand for one text: the stages refer to documents by it. Rows that
repeat both are copies, of which one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import decontamination, jaccard_join, language_id, line_dedup, mixing
from tabreg.sources.runs import new_run_dir
from tabreg.sources.tables import read_table

# Near copies share this percentage of their shingles, runs of so many words.
COPY_SIMILAR = 80
COPY_WORDS = 5


def require_one_text_per_id(docs: DataFrame) -> None:
    """Raise ValueError if documents with different texts share a doc_id."""
    text = F.xxhash64("text")
    texts = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high"))
    shared = [r["doc_id"] for r in texts.filter("low < high").select("doc_id").take(5)]
    if shared:
        raise ValueError(f"documents with different texts share a doc_id, such as {shared}")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; gibberish, other languages and texts without letters go.

    The languages are learned from the documents that name theirs. If none does, nothing
    is known to judge by, and all documents stay.
    """
    filters = language_id.learn_filters(docs)
    if not filters.languages:
        return docs
    rows = docs.select(F.struct("*").alias("row"), "text")
    return language_id.identify(rows, filters, keep=["row"]).filter(F.col("known") >= language_id.LEAST_KNOWN).select("row.*")


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages seen earlier; those left without a word by that go."""
    cut = line_dedup.without_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.filter(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id.

    Documents without words stay, and so do those without a doc_id.
    """
    groups = jaccard_join.similarity_groups(docs, COPY_SIMILAR, COPY_WORDS)
    copies = groups.filter("component_id <> doc_id").select("doc_id").distinct()
    named = docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).join(copies, "doc_id", "left_anti")
    return named.select(*docs.columns).union(docs.filter("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents into which no benchmark item leaks."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = decontamination.with_leaks(rows, read_table(spark, sf_dir, "benchmark"), keep=["row"])
    return found.filter(F.size("leaks") == 0).select("row.*")


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, in training order: a row each time one is read, with the words taken then.

    Documents without a doc_id cannot be referred to and are left out.
    """
    mixed = mixing.mixed_documents(docs).filter("taken > 0")
    reads = mixed.select("doc_id", "size", F.col("taken").alias("total"), F.posexplode("positions").alias("earlier", "position"))
    # Only a document's last read can be cut.
    taken = F.least("size", F.col("total") - F.col("earlier") * F.col("size")).alias("taken")
    places = reads.select(F.col("doc_id").alias("id"), F.struct("size", taken, "position").alias("mix"))
    rows = docs.select(F.struct("doc_id", "text", "lang", "source").alias("row"))
    return (
        rows.join(places, F.col("row.doc_id") == F.col("id"))
        .select("row.*", "mix.*")
        .repartitionByRange("position")
        .sortWithinPartitions("position", "doc_id")
    )


STAGES = [
    ("language", known_language),
    ("lines", first_lines),
    ("copies", one_of_each),
    ("benchmark", without_benchmark),
    ("mix", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    require_one_text_per_id(docs)
    for name, stage in STAGES:
        out = f"{new_run_dir(spark, 'corpus')}/{name}"
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
