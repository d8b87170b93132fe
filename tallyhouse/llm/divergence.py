"""How far the sources of each language differ in the words they use.

A term is a run of letters and other characters beyond ASCII, with A-Z read as
a-z.  Each language keeps the terms that ``min_docs`` of its documents hold.
``CountVectorizer`` finds them and turns every document into an exact sparse
vector of counts.  The language is part of what it counts, so one pass serves
all languages.  The vectors are summed by language and source, and only the
entries above zero travel on.

Shares are whole numbers per ``SCALE``, smoothed by ``SMOOTH`` for terms that a
source does not use: 1 + floor(SCALE * (count + SMOOTH) / (N + SMOOTH * V)),
with N the source's count of kept terms and V their number.  All arithmetic is
exact.

- ``pair`` rows: the sum over all kept terms of the difference between the
  shares of two sources of one language.
- ``term`` rows: the terms that a source uses more than its language does.

Defined results: a null text, lang or source is an empty one; a source without
kept terms is compared like any other; where a language keeps no term, all
differences are 0; repeated rows count as often as they come; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import LOWER
from tallyhouse.session import run_folder

# Stands between the language and the term; neither holds it.
SEPARATOR = "\0"
SCALE = 1_000_000_000
SMOOTH = 5
CELLS = 1 << 18

# Terms are made of letters and of bytes beyond ASCII; all other bytes become spaces.
_READ = LOWER.copy()
_READ[[byte for byte in range(128) if not chr(byte).isalpha()]] = ord(" ")
READ = _READ.tobytes()


def marked_terms(docs: DataFrame, once: bool = False) -> DataFrame:
    """The terms of every text that has some, each after its language; with ``once``, without repeats.

    The language is quoted, so that it holds no space.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, marked = [], []
            for k, (lang, text) in enumerate(zip(*[batch.column(name).to_pylist() for name in ("lang", "text")], strict=True)):
                mark = (quote(lang, safe="") + SEPARATOR).encode()
                terms = text.encode().translate(READ).split()
                if terms:
                    kept.append(k)
                    marked.append((mark + (b" " + mark).join(set(terms) if once else terms)).decode())
            rows = batch.select(["lang", "source"]).take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pc.split_pattern(pa.array(marked, pa.string()), " ")], ["lang", "source", "terms"])

    return docs.mapInArrow(read, "lang string, source string, terms array<string>")


def _share(count: Column, total: str, kept: str) -> Column:
    """The smoothed share of a term, in decimals, since the product can pass 64 bits."""
    wide = "decimal(38,0)"
    above = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTH).cast("decimal(20,0)")
    below = F.col(total).cast(wide) + SMOOTH * F.col(kept).cast("decimal(18,0)")
    return 1 + F.call_function("div", above.cast(wide), below.cast(wide))


def source_counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """The kept terms (``lang``, ``term``, ``no``), and how often each source uses them (``lang``, ``source``, ``no``, ``n``)."""
    spark = docs.sparkSession
    # The vectorizer refuses an empty vocabulary, so these rows share a term that no text can hold.
    some = spark.range(min_docs).select(F.array(F.lit("")).alias("terms"))
    counter = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_docs), vocabSize=2**31 - 1)
    model = counter.fit(marked_terms(docs, once=True).select("terms").union(some))

    names = pd.DataFrame({"name": model.vocabulary})
    names["no"] = np.arange(len(names), dtype=np.int32)
    terms = (
        spark.createDataFrame(names, "name string, no int")
        .where("name <> ''")
        .select(F.url_decode(F.substring_index("name", SEPARATOR, 1)).alias("lang"), F.substring_index("name", SEPARATOR, -1).alias("term"), "no")
    )
    vector = F.unwrap_udt("vector")
    entries = F.explode(F.arrays_zip(vector["indices"].alias("no"), vector["values"].alias("n")))
    uses = model.transform(marked_terms(docs)).select("lang", "source", entries.alias("entry")).select("lang", "source", "entry.*")
    return terms, uses.groupBy("lang", "source", "no").agg(F.sum(F.col("n").cast("long")).alias("n"))


def _differences(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of all sources' shares over one block of a language's terms.

    Rows without a term give a source's share of terms that it does not use.
    """
    base = rows[rows["no"].isna()].sort_values("source_no")
    used = rows[rows["no"].notna()]
    sources = base["source_no"].to_numpy()
    column, names = pd.factorize(used["no"])
    shares = np.repeat(base["share"].to_numpy(np.int64)[:, None], len(names), axis=1)
    shares[np.searchsorted(sources, used["source_no"]), column] = used["share"]
    # Terms of the block that no source uses are not here, but every kept term is used by one source at least.
    sums = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame(
        {"lang": rows["lang"].iloc[0], "source_no": sources[one], "other_no": sources[other], "value": sums[one, other]}
    )


def audit(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """``lang``, ``source``, ``part`` (pair or term), ``item``, ``value``, ``rank``."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "divergence")
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    terms, counts = source_counts(docs, min_docs)
    terms.write.parquet(f"{folder}/terms")
    terms = spark.read.schema("lang string, term string, no int").parquet(f"{folder}/terms")
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.schema("lang string, source string, no int, n long").parquet(f"{folder}/counts")

    # One row per source of a language, and per language.
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(kept, "lang", "left").na.fill(0, ["total", "kept"])
        .withColumn("source_no", F.row_number().over(Window.partitionBy("lang").orderBy("source")))
    )
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.schema("source string, lang string, total long, kept long, source_no int").parquet(f"{folder}/groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), "total", "kept"))

    most = groups.agg(F.max("source_no")).first()[0] or 1
    block = F.floor(F.col("no") / max(1, CELLS // most)).cast("int")
    used = shares.select("lang", block.alias("block"), "source_no", "no", "share")
    blocks = terms.select("lang", block.alias("block")).union(groups.select("lang", F.lit(0))).distinct()
    unused = F.when(F.col("kept") > 0, _share(F.lit(0), "total", "kept")).otherwise(0)
    bases = blocks.join(groups, "lang").select("lang", "block", "source_no", F.lit(None).cast("int").alias("no"), unused.alias("share"))
    sums = (
        used.union(bases).groupBy("lang", "block")
        .applyInPandas(_differences, "lang string, source_no int, other_no int, value long")
        .groupBy("lang", "source_no", "other_no").agg(F.sum("value").alias("value"))
    )
    others = groups.select("lang", F.col("source_no").alias("other_no"), F.col("source").alias("item"))
    pairs = sums.join(groups.select("lang", "source_no", "source"), ["lang", "source_no"]).join(others, ["lang", "other_no"])

    whole = counts.groupBy("lang", "no").agg(F.sum("n").alias("n"))
    totals = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("kept").alias("kept"))
    usual = whole.join(totals, "lang").select("no", _share(F.col("n"), "total", "kept").alias("usual"))
    above = (
        shares.join(usual, "no").where("share > usual")
        .join(terms.select("no", F.col("term").alias("item")), "no")
        .select("lang", "source", "item", (F.col("share") - F.col("usual")).alias("value"))
    )
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [
        rows.withColumn("rank", F.row_number().over(first)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, rows in (("pair", pairs), ("term", above))
    ]
    return parts[0].union(parts[1].where(F.col("rank") <= top_terms))
