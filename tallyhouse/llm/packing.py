"""Packing documents into training sequences of a fixed number of tokens.

Best fit with conflicts: documents are placed from the longest down, each in
the fullest bin that still has room for it and that it does not conflict with.
The open bins are kept in order of their remaining room and carry two bitmaps,
of the sources and of the duplicate clusters they hold.  The search starts at
the first bin with room enough and moves to the next larger remainder until a
bin is compatible; if none is, a new bin is opened.  Two documents of one
duplicate cluster never share a bin, nor do more than ``per_source`` documents
of one source.

A document longer than a bin is cut: its whole lengths fill bins of their own,
and the rest is placed like any other document.

Documents are dealt at random to groups of about ``group_size``, packed each
on its own.  A source or cluster that holds a third of all rows is thus spread
over all groups, and no task sees more than a group's lengths; texts are never
moved.  Each group leaves a few bins half empty at most.

Defined results: documents of no tokens take no room and no part; a null
source or cluster conflicts with nothing; repeated rows are packed one by one;
an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "bin_id string, place int, doc_id long, start long, n_tokens long, bin_start long"


@dataclass
class Bins:
    """Open bins of one group, ordered by remaining room."""

    capacity: int
    per_source: int = 4
    rooms: list[tuple[int, int]] = field(default_factory=list)  # (remaining tokens, bin), sorted
    sources: list[int] = field(default_factory=list)  # a bitmap for each bin: per_source bits a source
    clusters: list[int] = field(default_factory=list)

    def open(self) -> int:
        self.sources.append(0)
        self.clusters.append(0)
        return len(self.sources) - 1

    def place(self, size: int, source: int | None, cluster: int | None) -> tuple[int, int]:
        """Puts a document into the tightest compatible bin; the bin and the offset in it.

        ``source`` and ``cluster`` are small numbers, unique in the group.
        """
        seats = 0 if source is None else ((1 << self.per_source) - 1) << (source * self.per_source)
        cluster_bit = 0 if cluster is None else 1 << cluster
        at = bisect_left(self.rooms, (size, -1))
        while at < len(self.rooms):
            room, found = self.rooms[at]
            if not self.clusters[found] & cluster_bit and (not seats or self.sources[found] & seats != seats):
                del self.rooms[at]
                break
            at += 1
        else:
            room, found = self.capacity, self.open()
        taken = self.sources[found] & seats
        self.sources[found] |= seats & ~taken & -(seats & ~taken)
        self.clusters[found] |= cluster_bit
        if room > size:
            insort(self.rooms, (room - size, found))
        return found, self.capacity - room


def pack_group(docs: pd.DataFrame, capacity: int, per_source: int) -> pd.DataFrame:
    """Bins of one group: ``bin``, ``place``, ``doc_id``, ``start``, ``n_tokens``, ``bin_start``."""
    docs = docs.sort_values(["n_tokens", "doc_id"], ascending=[False, True], kind="stable")
    source = pd.factorize(docs["source"])[0]
    cluster, _ = pd.factorize(docs["cluster"])
    # Only clusters of several documents can conflict, so only they need a bit.
    several = np.bincount(cluster[cluster >= 0], minlength=1)[cluster] > 1
    bits = np.full(len(docs), -1)
    bits[(cluster >= 0) & several] = pd.factorize(cluster[(cluster >= 0) & several])[0]
    bins, out = Bins(capacity, per_source), []
    for doc, size, of, bit in zip(docs["doc_id"], docs["n_tokens"], source, bits, strict=True):
        start = 0
        while size - start >= capacity:
            out.append((bins.open(), doc, start, capacity, 0))
            start += capacity
        if size > start:
            rest = int(size - start)
            found, offset = bins.place(rest, None if of < 0 else int(of), None if bit < 0 else int(bit))
            out.append((found, doc, start, rest, offset))
    placed = pd.DataFrame(out, columns=["bin", "doc_id", "start", "n_tokens", "bin_start"])
    placed = placed.sort_values(["bin", "bin_start"], kind="stable")
    placed["place"] = placed.groupby("bin").cumcount() + 1
    return placed


def pack(
    docs: DataFrame, capacity: int = 4096, per_source: int = 4, group_size: int = 4096, n_docs: int | None = None
) -> DataFrame:
    """Packs ``docs`` (``doc_id``, ``n_tokens``, ``source``, ``cluster``) into bins of ``capacity`` tokens.

    Returns a row for each piece of a document: ``bin_id``, ``place`` (from 1)
    in the bin, ``doc_id``, ``start`` in the document, ``n_tokens`` and
    ``bin_start``, its offset in the bin.  ``n_docs`` is the number of rows of
    ``docs`` if known; it only sets the number of groups.
    """
    groups = max(1, -(-(docs.count() if n_docs is None else n_docs) // group_size))
    dealt = docs.where("n_tokens > 0").select(
        F.pmod(F.xxhash64("doc_id", "n_tokens", "source", "cluster"), F.lit(groups)).alias("part"),
        F.col("doc_id").cast("long"),
        F.col("n_tokens").cast("long"),
        F.col("source").cast("string"),
        F.col("cluster").cast("string"),
    )

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        placed = pack_group(group, capacity, per_source)
        names = f"{key[0]}-" + placed["bin"].astype(str)
        return placed.assign(bin_id=names)[["bin_id", "place", "doc_id", "start", "n_tokens", "bin_start"]]

    return dealt.groupBy("part").applyInPandas(run, PIECES)
