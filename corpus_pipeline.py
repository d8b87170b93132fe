"""Turns the documents of a corpus into packed training sequences.

Stages, in order: rule-based quality, learned quality, near copies, repeated
passages, packing.  Each takes ``(spark, docs, root)`` and returns what it
keeps; ``root`` is the folder of the corpus tables.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import byte_pairs, near_copies, packing, quality, repeats, rules, token_counts
from tallyhouse.llm.queries import labelled_quality, table
from tallyhouse.session import run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_by_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return rules.judge(docs).where("kept").select(*COLUMNS)


def keep_by_score(spark: SparkSession, docs: DataFrame, root: str, least: float = quality.GOOD) -> DataFrame:
    """Documents whose learned quality score is ``least`` or more; all, if there are no labels to learn from."""
    model = quality.fit(table(spark, root, "documents"), labelled_quality(spark, root))
    if not model.learnt:
        return docs.select(*COLUMNS)
    return quality.with_scores(docs, model, score_col="_score").where(F.col("_score") >= least).select(*COLUMNS)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, and one row of each repeated row."""
    others = near_copies.groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_key"))
    row = ["_key", "_same"]
    rows = docs.withColumns({"_key": near_copies.row_key(), "_same": F.xxhash64("text")})
    # Written first, so that the few repeated rows are known to be few and no other text is moved.
    folder = run_folder(spark, "repeated-rows")
    rows.groupBy(row).count().where("count > 1").select(row).write.parquet(folder)
    repeated = spark.read.schema("_key long, _same long").parquet(folder)
    single = rows.join(repeated, row, "left_anti").unionByName(rows.join(repeated, row, "left_semi").dropDuplicates(row))
    return single.join(others, "_key", "left_anti").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages of 200 bytes or more that occur twice."""
    left = repeats.without_repeats(docs.select(*COLUMNS))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("cluster"), "text")
    counted = token_counts.with_document_counts(rows, byte_pairs.default_ranks())
    return packing.pack(counted, n_docs=docs.count())


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_score),
    ("near copies", keep_one_of_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages on ``documents``; each stage's result is written and read again by the next."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
