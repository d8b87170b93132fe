"""Near copies by the Jaccard similarity of word shingles.

Two documents are linked when their sets of shingles overlap by ``percent`` of
their union or more, and documents that links lead to form a group.

All links are found by prefix filtering.  Every document's shingles are put in
one common order, rare ones first; linked documents must then share a shingle
among their first quarter.  Documents meet on those prefix shingles:

1. Documents of equal sets are one class; one of them stands for all.
2. Copies meet on many shingles.  All shingles on which the same documents meet
   give one list, so the work grows with the documents, not with their shingles.
3. In each list, one document leads.  Everyone is compared with the leader they
   meet most often.  That joins nearly all of a large group of copies with as
   many comparisons as it has members, not with their square.
4. Of each two groups that meet in a list, the members that seem nearest are
   compared.  Short lists are paired once, for this and the next step; long ones
   are dealt into small hands.
5. Only documents of one list that are then still in different groups are
   compared with each other, so no link between groups is missed.

Length, position and parity filters drop pairs before they are written.  For
parity, every shingle flips one of 256 bits of its document; two sets differ in
at least as many shingles as their bits do.  Long documents have a second, finer
parity of a bit or more for each shingle.  Each remaining pair is verified once
with the whole sets.

Shingles are compared by 64-bit hashes.  The order uses the counts of the
``most_common`` frequent shingles; any order gives the same groups, only the
work differs.

Defined results: a document without words has no shingle and is linked with
nothing; a null text is an empty one; rows that repeat an id count as one
document; rows without an id are compared under a key made from their text; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import components
from tallyhouse.llm.hashing import STEP, few_texts, mixed, shingle_sets
from tallyhouse.session import run_folder

AT_ONCE = 1 << 18
SLOTS = 1 << 20
ENTRIES_AT_ONCE = 1 << 20
LONG = 256
SHORT_LIST = 50
BITS = ("b0", "b1", "b2", "b3")
COUNTED_AT_ONCE = 1 << 24
ABOUT = "shingle boolean, id long, n long, same long, b0 long, b1 long, b2 long, b3 long, fine binary"
ENTRIES = "h long, doc_id long, place int, weight long"
PACKED = "bucket int, h binary, new binary, place binary, ids binary"
SETS = "doc_id long, shingles binary"


def row_key() -> Column:
    """What a row is compared under: its ``doc_id`` or, without one, a number from 2^62 on made from its text."""
    of_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), of_text)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Document ids and shingle sets, about ``AT_ONCE`` bytes of text at a time."""
    for rows, texts in few_texts(batches, AT_ONCE):
        yield rows["doc_id"].to_numpy(), shingle_sets([text.encode() if text else b"" for text in texts], width)


def _batch(rows: pd.DataFrame, columns: str) -> pa.RecordBatch:
    """``rows`` for Spark, with ``columns`` as in a schema string."""
    kinds = {"boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    named = (column.split() for column in columns.split(", "))
    return pa.RecordBatch.from_pandas(rows, pa.schema([(name, kinds[kind]) for name, kind in named]), preserve_index=False)


class Described(NamedTuple):
    """What one reading of all texts tells about them."""

    sets: DataFrame  # doc_id, n (number of shingles), same (hash of the whole set), parity bits
    common: np.ndarray  # the shingles found most often, the most frequent last


def parity(shingles: np.ndarray) -> np.ndarray:
    """256 bits as four numbers; each shingle flips one of them."""
    flips = np.bincount((shingles >> np.uint64(40) & np.uint64(255)).astype(np.int64), minlength=256)
    return np.packbits((flips & 1).astype(np.uint8)).view("<i8")


def flips(x: bytes, y: bytes) -> int:
    """How many bits two fine parities differ in; the longer one is folded to the length of the other.  0, if one is empty."""
    a, b = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(b) > len(a) > 0:
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum()) if len(a) else 0


def fine_parity(shingles: np.ndarray) -> bytes:
    """One bit or more for each shingle of a long document, for which 256 bits say nothing; else none."""
    if len(shingles) <= LONG:
        return b""
    size = 1 << (len(shingles) - 1).bit_length()
    odd = np.bincount((shingles >> np.uint64(20) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def set_hash(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def describe(docs: DataFrame, folder: str, width: int = 5, most_common: int = 1 << 17) -> Described:
    """Reads all texts once.  A part of them reports only shingles that four of its documents share."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def shared() -> pa.RecordBatch:
            every = np.concatenate(held)
            held.clear()
            every.sort()
            # Of equal shingles in a row, all but three have one like them three places before.
            again, n = np.unique(every[3:][every[3:] == every[:-3]], return_counts=True)
            rows = pd.DataFrame({"shingle": True, "id": again.view(np.int64), "n": n + 3, "same": 0})
            return _batch(rows.assign(**dict.fromkeys(BITS, 0), fine=b""), ABOUT)

        for ids, sets in _sets(batches, width):
            rows = pd.DataFrame({"shingle": False, "id": ids, "n": list(map(len, sets)), "same": list(map(set_hash, sets))})
            bits = np.stack([parity(found) for found in sets])
            yield _batch(rows.assign(**{name: bits[:, k] for k, name in enumerate(BITS)}, fine=list(map(fine_parity, sets))), ABOUT)
            held.extend(sets)
            size += sum(map(len, sets))
            if size * 8 > COUNTED_AT_ONCE:
                yield shared()
                size = 0
        if held:
            yield shared()

    docs.select(row_key().alias("doc_id"), "text").mapInArrow(read, ABOUT).write.parquet(folder)
    about = docs.sparkSession.read.schema(ABOUT).parquet(folder)
    counted = about.where("shingle").groupBy("id").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "id").limit(most_common).toPandas()
    sets = about.where("not shingle").withColumnRenamed("id", "doc_id").drop("shingle")
    return Described(sets, top["id"].to_numpy(np.int64)[::-1].view(np.uint64))


def distinct_lists(shingle: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """The documents that meet on each shingle, one list for all shingles on which the same ones meet.

    A list has a row for each document, with its first place there and the
    number of shingles that the list stands for.
    """
    order = np.lexsort((place, doc, shingle))
    shingle, doc, place = shingle[order], doc[order], place[order]
    first = np.append(True, (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1]))
    shingle, doc, place = shingle[first], doc[first], place[first]
    starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    sizes = np.diff(np.append(starts, len(shingle)))
    sums = mixed(np.add.reduceat(mixed(doc.view(np.uint64) + STEP), starts) + sizes.astype(np.uint64))
    several = np.repeat(sizes > 1, sizes)
    key, doc, place = np.repeat(sums, sizes)[several], doc[several], place[several]
    order = np.lexsort((place, doc, key))
    key, doc, place = key[order], doc[order], place[order]
    starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))[: len(key)])
    weight = np.diff(np.append(starts, len(key)))
    return pd.DataFrame({"h": key[starts].view(np.int64), "doc_id": doc[starts], "place": place[starts], "weight": weight})


def _lists(docs: DataFrame, common: np.ndarray, width: int, percent: int, buckets: int) -> DataFrame:
    """The different lists of documents that meet on a prefix shingle: ``ENTRIES``.

    To shuffle little, the entries of a part of the text travel as one packed
    row for each bucket of hashes, with half of each hash; two shingles taken
    for one only make a list longer.  Of equal sets in a part, one travels.
    """
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order + 1))

    def planes(numbers: np.ndarray) -> bytes:
        """Small numbers with their bytes sorted by weight, so that the zeros compress."""
        return np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()

    def numbers(raw: bytes) -> np.ndarray:
        return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view("<u4").ravel()

    def packed(ids: list[int], chosen: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array(list(map(len, chosen)))
        h, doc = np.concatenate(chosen), np.repeat(np.arange(len(chosen), dtype=np.int32), sizes)
        place = np.concatenate([np.arange(size, dtype=np.int32) for size in sizes.tolist()])
        bucket = (h % np.uint64(buckets)).astype(np.uint16)
        by_bucket = np.argsort(bucket, kind="stable")
        h, doc, place = (h[by_bucket] >> np.uint64(32)).astype("<u4"), doc[by_bucket], place[by_bucket]
        edges = np.append(0, np.cumsum(np.bincount(bucket, minlength=buckets)))
        ids_, rows = np.array(ids, np.int64), []
        for k in np.flatnonzero(np.diff(edges)).tolist():
            part = slice(edges[k], edges[k + 1])
            new = np.append(True, doc[part][1:] != doc[part][:-1])
            rows.append((k, h[part].tobytes(), np.packbits(new).tobytes(), planes(place[part]), ids_[doc[part][new]].tobytes()))
        return _batch(pd.DataFrame(rows, columns=["bucket", "h", "new", "place", "ids"]), PACKED)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = shared.value
        taken = np.zeros(SLOTS, bool)
        taken[known & np.uint64(SLOTS - 1)] = True
        held: dict[int, tuple[int, np.ndarray]] = {}
        size = 0
        for ids, sets in _sets(batches, width):
            for doc, found in zip(ids.tolist(), sets, strict=True):
                n, same = len(found), set_hash(found)
                if not n or same in held:
                    continue
                # Few shingles are frequent, so only those of a frequent one's slot are looked up.
                maybe = np.flatnonzero(taken[found & np.uint64(SLOTS - 1)])
                if len(maybe):
                    at = np.minimum(np.searchsorted(known, found[maybe]), len(known) - 1)
                    hit = known[at] == found[maybe]
                    rare = np.ones(n, bool)
                    rare[maybe[hit]] = False
                    found = np.concatenate([found[rare], found[maybe[hit]][np.argsort(ranks[at[hit]], kind="stable")]])
                held[same] = doc, found[: n - -(-percent * n // 100) + 1].copy()
                size += len(held[same][1])
            if size > ENTRIES_AT_ONCE:
                yield packed(*map(list, zip(*held.values(), strict=True)))
                held, size = {}, 0
        if held:
            yield packed(*map(list, zip(*held.values(), strict=True)))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        h = np.concatenate([np.frombuffer(x, "<u4") for x in group["h"]])
        docs_of = []
        for raw, new, ids in zip(group["h"], group["new"], group["ids"], strict=True):
            at = np.cumsum(np.unpackbits(np.frombuffer(new, np.uint8), count=len(raw) // 4), dtype=np.int64) - 1
            docs_of.append(np.frombuffer(ids, np.int64)[at])
        order = np.argsort(h)
        ordered = h[order]
        again = ordered[1:] == ordered[:-1]
        order = order[np.append(False, again) | np.append(again, False)]
        if not len(order):
            return pd.DataFrame(columns=["h", "doc_id", "place", "weight"], dtype="int64")
        place = np.concatenate([numbers(x) for x in group["place"]]).astype(np.int32)
        return distinct_lists(h[order], np.concatenate(docs_of)[order], place[order])

    rows = docs.mapInArrow(pack, PACKED)
    met = rows.groupBy("bucket").applyInPandas(meet, ENTRIES)
    return met.groupBy("h", "doc_id").agg(F.min("place").alias("place"), F.sum("weight").alias("weight"))


def _may_link(a: str, b: str, percent: int) -> str:
    """SQL of the length and position filters for two entries of one shingle."""
    return (
        f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) and "
        f"{100 + percent} * least({a}.n - {a}.place, {b}.n - {b}.place) >= {percent} * ({a}.n + {b}.n)"
    )


def _flips(a: str, b: str) -> str:
    """SQL of the number of parity bits that differ."""
    return " + ".join(f"bit_count({a}.{name} ^ {b}.{name})" for name in BITS)


def _same_bits(a: str, b: str, percent: int) -> str:
    """SQL of the parity filter: linked sets differ in no more shingles than their sizes allow."""
    return f"{100 + percent} * ({_flips(a, b)}) <= {100 - percent} * ({a}.n + {b}.n)"


def needed(n: int, m: int, percent: int) -> int:
    """Common shingles that two sets of these sizes need to be linked."""
    return -(-percent * (n + m) // (100 + percent))


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets overlap enough."""
    at = np.searchsorted(a, b)
    return int((a[np.minimum(at, len(a) - 1)] == b).sum()) >= needed(len(a), len(b), percent)


def _verified(pairs: DataFrame, about: DataFrame, docs: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """Those of the stored ``pairs`` (``a``, ``b``) that are linked: fine parities first, then the whole sets."""
    spark = docs.sparkSession

    @F.pandas_udf("int")
    def apart(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([flips(a, b) for a, b in zip(x, y, strict=True)], dtype="int32")

    first, second = (about.select(F.col("doc_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("fine").alias(f"fine_{end}")) for end in "ab")
    near = pairs.join(first, "a").join(second, "b")
    near = near.where((100 + percent) * apart("fine_a", "fine_b") <= (100 - percent) * F.expr("n_a + n_b"))
    near.select("a", "b").distinct().write.parquet(f"{folder}-near")
    near = spark.read.schema("a long, b long").parquet(f"{folder}-near")

    # Most texts are in no pair.  A table of at most SLOTS hash slots, sent to every executor, passes
    # over nearly all of them without a shuffle; those it lets through too many find no pair to join.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int")
    slots = near.select(F.explode(F.array("a", "b")).alias("doc_id")).select(slot.alias("slot")).distinct()
    likely = docs.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi").select("doc_id", "text")

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches, width):
            yield _batch(pd.DataFrame({"doc_id": ids, "shingles": [found.tobytes() for found in sets]}), SETS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = zip(batch["x"], batch["y"], strict=True)
            yield batch.loc[[linked(np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8"), percent) for x, y in both], ["a", "b"]]

    likely.mapInArrow(make, SETS).write.parquet(f"{folder}-sets")
    sets = spark.read.schema(SETS).parquet(f"{folder}-sets")
    x = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return near.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInPandas(run, "a long, b long")


def groups(
    docs: DataFrame, width: int = 5, percent: int = 75, described: Described | None = None, bucket_docs: int = 2_000, turns: int = 3
) -> DataFrame:
    """The group of every document that is linked: ``doc_id`` and ``component_id``, the smallest id of the group.

    Both are values of ``row_key``, so rows without an id are compared too.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-copies")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    sets, common = described or describe(docs, f"{folder}/about", width)
    docs = docs.select(row_key().alias("doc_id"), "text")
    buckets = min(1 << 16, max(32, docs.count() // bucket_docs))
    lists = stored(_lists(docs, common, width, percent, buckets), "lists")

    # Documents of equal sets: the smallest id stands for its class.
    sets = sets.where("n > 0")
    heads = sets.groupBy("same").agg(F.min("doc_id").alias("head"))
    classes = stored(sets.join(heads, "same").select("doc_id", "head").distinct(), "classes")
    copies = classes.where("doc_id <> head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    met = lists.join(classes, "doc_id").groupBy("h", F.col("head").alias("doc_id"))
    met = met.agg(F.min("place").alias("place"), F.max("weight").alias("weight"))
    about = stored(sets.join(met.select("doc_id").distinct(), "doc_id").drop("same").distinct(), "about-heads")
    headed = stored(met.join(about.drop("fine"), "doc_id"), "headed")

    ordered = [F.expr("least(m.doc_id, l.doc_id) a"), F.expr("greatest(m.doc_id, l.doc_id) b")]
    chosen = F.min_by(F.struct("doc_id", "n", "place", *BITS), F.xxhash64("doc_id")).alias("leader")
    leaders = headed.groupBy("h").agg(chosen).select("h", "leader.*")
    met = (
        headed.alias("m").join(leaders.alias("l"), "h")
        .where(F.expr(f"m.doc_id <> l.doc_id and {_may_link('m', 'l', percent)} and {_same_bits('m', 'l', percent)}"))
        .groupBy(F.col("m.doc_id").alias("a"), F.col("l.doc_id").alias("b")).agg(F.sum("m.weight").alias("count"))
    )
    led = met.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    tried = stored(led.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "tried-0")
    links = stored(_verified(tried, about, docs, width, percent, f"{folder}/led"), "links-0")

    def still_split(lists: DataFrame, parts: DataFrame) -> DataFrame:
        """The entries of lists whose documents are in several groups, with their ``component`` and the list's ``size``."""
        placed = lists.join(parts, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        spread = F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")
        return placed.join(placed.groupBy("h").agg(*spread).where("low <> high").select("h", "size"), "h")

    def across(entries: DataFrame, by: list[str]) -> DataFrame:
        """Pairs of different groups that may be linked, and how far their parities differ for their size."""
        met = entries.alias("m").join(entries.alias("l"), by).where(
            F.expr(f"m.component < l.component and {_may_link('m', 'l', percent)} and {_same_bits('m', 'l', percent)}")
        )
        apart = F.expr(f"({_flips('m', 'l')}) / (m.n + l.n)").alias("apart")
        return met.select(F.col("m.component").alias("low"), F.col("l.component").alias("high"), *ordered, apart)

    pairs = long = None
    for turn in range(1, turns + 1):
        parts = components(links, f"{folder}/parts-{turn}")
        # From here on a link to the smallest id of its group stands for all links of a document.
        links = parts.select(F.col("id").alias("a"), F.col("component").alias("b"))
        parts = parts.withColumnRenamed("id", "doc_id")
        if pairs is None:
            split = stored(still_split(headed, parts), "open")
            short = across(split.where(F.col("size") <= SHORT_LIST), ["h"])
            pairs = stored(short.select("a", "b", "apart").distinct(), "pairs")
            long = split.where(F.col("size") > SHORT_LIST).drop("component", "size")
        # Long lists are dealt into hands of about ten documents, each compared like a list of its own.
        growing = turn < turns
        hand = F.pmod(F.xxhash64("doc_id", "h", F.lit(turn)), F.ceil(F.col("size") / 10)) if growing else F.lit(0)
        dealt = stored(still_split(long, parts).withColumn("hand", hand), f"dealt-{turn}")
        ends = (parts.select(F.col("doc_id").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab")
        placed = pairs.join(next(ends), "a", "left").join(next(ends), "b", "left")
        placed = placed.withColumns({"of_a": F.coalesce("of_a", "a"), "of_b": F.coalesce("of_b", "b")}).where("of_a <> of_b")
        near = placed.select(F.least("of_a", "of_b").alias("low"), F.greatest("of_a", "of_b").alias("high"), "a", "b", "apart")
        near = near.union(across(dealt, ["h", "hand"]))
        if growing:
            near = near.groupBy("low", "high").agg(F.min_by(F.struct("a", "b"), "apart").alias("pair")).select("pair.*")
        new = stored(near.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"), f"tried-{turn}")
        if new.isEmpty():
            continue
        tried = tried.union(new)
        links = links.union(stored(_verified(new, about, docs, width, percent, f"{folder}/across-{turn}"), f"links-{turn}"))
    found = components(links.union(copies), f"{folder}/parts")
    return found.select(F.col("id").alias("doc_id"), F.col("component").alias("component_id"))
