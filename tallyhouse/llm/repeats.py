"""Passages that occur more than once, and documents without them.

A byte is removed when a string of ``length`` bytes that covers it starts
anywhere else too, in another document or the same one.  All strings are
judged on the texts as given, so every copy goes, not all but one.

Suffixes of the whole corpus need not be sorted.  In each string of ``length``
bytes the 32-byte piece of lowest hash is its anchor; equal strings have equal
anchors at equal places, so only the surroundings of equal anchors can hold
repeats, and those are about one position in eighty:

1. Anchors meet by hash.  Anchors that occur once are done.  Where the whole
   surroundings recur, all of them are repeated text.
2. The other surroundings of a recurring anchor form a small enhanced suffix
   array: sorted by what follows the anchor, with the common prefixes of
   neighbours.  A stack scan of it gives the tree of common-prefix intervals.
   The members of an interval share its prefix on the right; how far they
   share the text on the left, where they differ, gives the maximal repeats,
   reported for all their occurrences.
3. The repeats of a document are united and cut out.

Texts are compared by 64-bit hashes in the first step and byte by byte in the
second.

Defined results: a null text is an empty one; texts shorter than ``length``
lose nothing; repeated rows are copies of each other, so both go; rows that
share an id with different texts are not told apart; rows without an id are
compared like all others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import Spans, few_texts
from tallyhouse.llm.near_copies import row_key
from tallyhouse.session import run_folder

PIECE = 32
AT_ONCE = 1 << 18
ENTRIES_AT_ONCE = 1 << 16
FOUND = "h long, doc_id long, at long, low long, high long"
SPANS = "doc_id long, low long, high long"


def anchors(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, Spans]:
    """Positions of the anchors in the texts that lie at ``starts`` to ``ends`` of ``raw``, and their hashes."""
    spans = Spans(raw)
    n, width = max(0, len(raw) - PIECE + 1), length - PIECE + 1
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), spans
    at = np.arange(n)
    hashes = spans.hashes(at, at + PIECE)
    # The place in the low half makes the leftmost of equal pieces the lowest.
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    rows = -(-n // width) + 1
    table = np.full(rows * width, np.uint64(2**64 - 1))
    table[:n] = keys
    table = table.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    inside = np.zeros(len(raw) + 1, np.int32)
    long_enough = ends - starts >= length
    np.add.at(inside, starts[long_enough], 1)
    np.add.at(inside, ends[long_enough] - length + 1, -1)
    begin = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    lowest = np.minimum(back[begin], ahead[begin + width - 1]) & np.uint64(0xFFFFFFFF)
    places = np.unique(lowest.astype(np.int64))
    return places, hashes[places], spans


ENTRY = np.dtype([("h", "<u8"), ("around", "<u8"), ("doc", "<i8"), ("at", "<i8"), ("low", "<u2"), ("high", "<u2")])


def _entries(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The anchors of all texts with hashes of their surroundings, packed by bucket of their hash."""

    def dealt(rows: np.ndarray) -> pa.RecordBatch:
        bucket = rows["h"] % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        rows, edges = rows[order], np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        filled = np.flatnonzero(np.diff(edges))
        entries = [rows[edges[k] : edges[k + 1]].tobytes() for k in filled]
        return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(entries, pa.binary())], ["bucket", "entries"])

    held: list[np.ndarray] = []
    for batch, strings in few_texts(batches, AT_ONCE):
        texts = [text.encode() if text else b"" for text in strings]
        ends = np.cumsum([len(text) for text in texts])
        starts = np.append(0, ends[:-1])
        at, h, spans = anchors(np.frombuffer(b"".join(texts), np.uint8), starts, ends, length)
        doc = np.searchsorted(ends, at, side="right")
        low, high = np.maximum(at - (length - PIECE), starts[doc]), np.minimum(at + length, ends[doc])
        rows = np.empty(len(at), ENTRY)
        rows["h"], rows["doc"], rows["at"] = h, batch["doc_id"].to_numpy()[doc], at - starts[doc]
        rows["around"] = spans.hashes(low, high) ^ (at - low).astype(np.uint64)
        rows["low"], rows["high"] = at - low, high - at
        held.append(rows)
        if sum(map(len, held)) > ENTRIES_AT_ONCE:
            yield dealt(np.concatenate(held))
            held = []
    if held:
        yield dealt(np.concatenate(held))


def _shared(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Recurring anchors: repeated surroundings (``low`` to ``high``), and with ``h`` those yet to be compared."""

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([np.frombuffer(x, ENTRY) for x in group["entries"]])
        rows = rows[np.lexsort((rows["around"], rows["h"]))]
        new_h = np.append(True, rows["h"][1:] != rows["h"][:-1])
        new_around = new_h | np.append(True, rows["around"][1:] != rows["around"][:-1])
        of_h, of_around = np.cumsum(new_h) - 1, np.cumsum(new_around) - 1
        kinds = np.bincount(of_h[new_around])[of_h]
        copied = np.bincount(of_around)[of_around] > 1
        whole = copied & (rows["low"].astype(int) + rows["high"] >= length)
        # One of each kind of surroundings is enough to compare the others with.
        compared = (kinds > 1) & new_around
        at = rows["at"]
        out = [
            pd.DataFrame({"h": None, "doc_id": rows["doc"], "at": at, "low": at - rows["low"], "high": at + rows["high"]})[whole],
            pd.DataFrame({"h": rows["h"].view(np.int64), "doc_id": rows["doc"], "at": at, "low": at - rows["low"], "high": at + rows["high"]})[compared],
        ]
        return pd.concat([x.astype({"h": "Int64"}) for x in out])

    packed = docs.mapInArrow(lambda batches: _entries(batches, length, buckets), "bucket int, entries binary")
    return packed.groupBy("bucket").applyInPandas(meet, FOUND)


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def prefix_intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """All common-prefix intervals (first, last, length) of a sorted list, by a stack scan of its neighbours' prefixes.

    ``prefixes[i]`` is the common prefix of items i and i + 1.  Inner intervals
    come before those around them.
    """
    stack: list[tuple[int, int]] = []
    for k, length in enumerate([*prefixes, 0]):
        first = k
        while stack and stack[-1][1] > length:
            first, longer = stack.pop()
            yield first, k, longer
        if length and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def repeats(rights: list[bytes], lefts: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Repeats of ``length`` bytes or more around one anchor: (occurrence, bytes before, bytes after).

    ``rights`` begin at the anchor; ``lefts`` are the bytes before it, last
    byte first.  Every occurrence of a maximal repeat is reported.
    """
    order = sorted(range(len(rights)), key=rights.__getitem__)
    prefixes = [common_prefix(rights[a], rights[b]) for a, b in zip(order, order[1:], strict=False)]
    best: dict[int, int] = {}
    for first, last, after in prefix_intervals(prefixes):
        members = sorted(order[first : last + 1], key=lefts.__getitem__)
        shared = [common_prefix(lefts[a], lefts[b]) for a, b in zip(members, members[1:], strict=False)]
        for k, member in enumerate(members):
            before = max(shared[k - 1] if k else 0, shared[k] if k < len(shared) else 0)
            # An interval around a smaller one only counts if it reaches further to the left.
            if before + after >= length and before > best.get(member, -1):
                best[member] = before
                yield member, before, after


def repeated_spans(docs: DataFrame, length: int = 200, bucket_docs: int = 2_000) -> DataFrame:
    """Spans of repeated text: ``doc_id`` (the ``row_key``), ``low`` and ``high`` in bytes.

    The spans of a document may overlap.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    docs = docs.where("octet_length(text) >= %d" % length).select(row_key().alias("doc_id"), "text")
    buckets = min(1 << 16, max(32, docs.count() // bucket_docs))
    _shared(docs, length, buckets).write.parquet(f"{folder}/anchors")
    found = spark.read.schema(FOUND).parquet(f"{folder}/anchors")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["h", "doc_id", "at", "before", "after"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        for batch, texts in few_texts(batches, AT_ONCE):
            out = []
            for text, doc_id, places in zip(texts, batch["doc_id"].to_pylist(), batch["places"].to_pylist(), strict=True):
                raw = text.encode()
                for place in places:
                    at, low, high = place["at"], place["low"], place["high"]
                    if high <= len(raw):
                        out.append((place["h"], doc_id, at, raw[low:at][::-1], raw[at:high]))
            if out:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out, strict=True), kinds)), names)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("h", kind="stable")
        h, doc, at = group["h"].to_numpy(), group["doc_id"].to_numpy(), group["at"].to_numpy()
        lefts, rights = group["before"].tolist(), group["after"].tolist()
        edges = [0, *(np.flatnonzero(h[1:] != h[:-1]) + 1).tolist(), len(h)]
        out = [
            (doc[a + k], at[a + k] - before, at[a + k] + after)
            for a, b in zip(edges, edges[1:], strict=False)
            if b - a > 1
            for k, before, after in repeats(rights[a:b], lefts[a:b], length)
        ]
        return pd.DataFrame(out, columns=["doc_id", "low", "high"], dtype="int64")

    places = found.where("h is not null").groupBy("doc_id").agg(
        F.collect_list(F.struct("h", "at", "low", "high")).alias("places")
    )
    around = docs.join(places, "doc_id").mapInArrow(
        surroundings, "h long, doc_id long, at long, before binary, after binary"
    )
    compared = around.groupBy(F.pmod("h", F.lit(4 * buckets)).alias("bucket")).applyInPandas(compare, SPANS)
    compared.write.parquet(f"{folder}/compared")
    return found.where("h is null").select("doc_id", "low", "high").union(
        spark.read.schema(SPANS).parquet(f"{folder}/compared")
    )


def united(spans: np.ndarray) -> np.ndarray:
    """Sorted spans (rows of low and high) without overlaps or seams."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.append(True, spans[1:, 0] > reach[:-1])
    last = np.append(first[1:], True)
    return np.column_stack([spans[first, 0], reach[last]])


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeats cut from ``text``, and ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (bytes) added.

    A cut may fall inside a character.  ``text`` then gets the remaining bytes
    without the broken character; ``kept`` has them as they are.  Columns of
    these names are replaced.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept")
    others = [name for name in docs.columns if name not in (*added, "text")]
    by_doc = repeated_spans(docs, length).groupBy(F.col("doc_id").alias("_key")).agg(
        F.collect_set(F.struct("low", "high")).alias("_spans")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch, texts in few_texts(batches, AT_ONCE):
            rows = []
            for text, spans in zip(texts, batch["_spans"].to_pylist(), strict=True):
                raw, parts, at = (text or "").encode(), [], 0
                pairs = [] if spans is None else [(span["low"], span["high"]) for span in spans]
                gone = united(np.array(pairs, dtype=np.int64).reshape(-1, 2))
                for low, high in gone.tolist():
                    parts.append(raw[at:low])
                    at = high
                kept = b"".join([*parts, raw[at:]])
                left = text if not len(gone) else kept.decode(errors="ignore")
                rows.append((left, len(raw), len(raw) - len(kept), len(gone), kept))
            columns = [*(batch[name] for name in others), *map(pa.array, zip(*rows, strict=True), kinds)]
            yield pa.RecordBatch.from_arrays(columns, [*others, "text", *added])

    schema = "".join(f"`{name}` {docs.schema[name].dataType.simpleString()}, " for name in others)
    keyed = docs.select(*(f"`{name}`" for name in (*others, "text")), row_key().alias("_key"))
    joined = keyed.join(by_doc, "_key", "left").drop("_key")
    return joined.mapInArrow(cut, f"{schema}text string, n_bytes long, n_removed long, n_spans long, kept binary")

