"""Jobs of ``(spark, root)`` that run one corpus operator over a folder's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    archives, byte_pairs, collocations, divergence, extraction, near_copies, packing, quality, repeats, rules,
    sentence_pieces, token_counts, vectors,
)
from tallyhouse.session import run_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    judged = rules.judge(table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *rules.COUNTS, *rules.VERDICTS, *rules.DISTANCES)


def held_out() -> Column:
    """Whether a document belongs to the quarter that no score is learnt from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def labelled_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality labels to learn from."""
    return table(spark, root, "labels").where(~held_out())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document, learnt without the held-out quarter of the labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit(docs, labelled_quality(spark, root))
    return quality.with_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; near copies and equal texts are one duplicate cluster."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    keyed = docs.withColumns({"_key": near_copies.row_key(), "_same": F.xxhash64("text")})
    counted = token_counts.with_document_counts(keyed, byte_pairs.default_ranks())
    copies = near_copies.groups(docs).withColumnRenamed("doc_id", "_key")
    # Equal texts without words and repeated rows are in no group, but have equal hashes.
    clustered = counted.join(copies, "_key", "left").withColumn("cluster", F.coalesce("component_id", "_same"))
    return packing.pack(clustered, n_docs=docs.count())


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every paragraph of every document."""
    return token_counts.section_counts(table(spark, root, "documents"), byte_pairs.default_ranks())


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    return byte_pairs.digests(table(spark, root, "documents"), byte_pairs.default_ranks())


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload length and digest, record type and original."""
    records = archives.archived(spark, table(spark, root, "pages"), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, by exact inner product."""
    vectors_ = vectors.whole_numbers(table(spark, root, "embeddings"))
    return vectors.nearest(vectors_, vectors_.where("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extraction.main_texts(table(spark, root, "pages").select("page_id", "url", "html"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Number of shingles and group of near copies of every document; one without an id is listed under its key."""
    docs = table(spark, root, "documents").select(near_copies.row_key().alias("doc_id"), "text")
    described = near_copies.describe(docs, run_folder(spark, "described"))
    sizes = described.sets.select("doc_id", F.col("n").alias("n_shingles"))
    found = sizes.join(near_copies.groups(docs, described=described), "doc_id", "left")
    return found.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur twice or more."""
    left = repeats.without_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return divergence.audit(table(spark, root, "documents"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text they decode to."""
    return sentence_pieces.digests(table(spark, root, "documents"), sentence_pieces.default_model())


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 word sequences of each language that stick together most."""
    return collocations.collocations(table(spark, root, "documents"))
