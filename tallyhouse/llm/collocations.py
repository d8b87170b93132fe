"""The word sequences of each language that stick together most.

A phrase of ``a`` occurrences among ``n`` words scores SCALE * a * n / (l * r),
rounded down, with ``l`` and ``r`` the occurrences of its two parts; of all
places to cut it in two, the one with the lowest score counts.  No part is
rarer than the whole, so a phrase scores at most SCALE * n / f, with ``f`` the
count of its first word or, likewise, of its last.

The search follows that bound, best first.  It opens the rare words, whose
bound is high, and counts only phrases that begin or end with an open word.
These are all the phrases that open ones are cut into or lie in, so the scores
of phrases with two open ends are final.  Once ``top`` of them have survived,
the last one's score says how far the search must still open words; it ends when
no phrase left out could reach that score.  Phrases grow from pairs: a longer
one is counted only where its pairs are frequent enough.

Which words and pairs matter is told to the tasks by bitmaps of SLOTS bits,
whatever the size of the corpus.  A bit may stand for several words; what it
lets through too much is dropped once the exact counts are known.

Defined results: a null text is an empty one; a null language is ``und``;
repeated rows count as often as they come; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import LOWER, portions
from tallyhouse.session import run_folder

SCALE = 1000
LONGEST = 5
SLOTS = 1 << 27
BITMAP = 1 << 15
AT_ONCE = 1 << 23
EVERY = 2**62
STOP = b"."
COUNTS = "lang string, phrase string, n long"

# A-Z become a-z, every character that ends a piece becomes STOP.
_READ = LOWER.copy()
_READ[list(b".,;:!?\n\x0b\x0c\r")] = STOP[0]
READ = _READ.tobytes()


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts as numbers, and the distinct words; number 0 stands between pieces."""
    raw = STOP.join([b"", *[text.encode() for text in texts if text]]).translate(READ)
    codes, names = pd.factorize(np.array(raw.replace(STOP, b" . ").split() or [STOP], object))
    return codes, names


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            texts = rows["text"].tolist()
            for part in portions([len(text or "") for text in texts], AT_ONCE):
                yield lang, *_words(texts[part])


def _slot(phrase: str = "phrase") -> Column:
    return F.crc32(F.concat("lang", F.lit("\0"), phrase)) % SLOTS


class Marks:
    """A fixed-size bitmap of some phrases of each language, sent to every executor in compressed form."""

    def __init__(self, phrases: DataFrame):
        slot = phrases.select(_slot().alias("slot"))
        parts = slot.groupBy(F.floor(F.col("slot") / BITMAP).alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % BITMAP).alias("bits"))
        bits = np.zeros(SLOTS // 8, np.uint8)
        for part, found in parts.toLocalIterator():
            bits[part * BITMAP // 8 : (part + 1) * BITMAP // 8] = np.frombuffer(found, np.uint8)
        self.packed: Broadcast = phrases.sparkSession.sparkContext.broadcast(zlib.compress(bits.tobytes(), 1))
        self.bits: np.ndarray | None = None

    def of(self, lang: str, phrases: list[bytes]) -> np.ndarray:
        """Which of the phrases are marked."""
        if self.bits is None:
            self.bits = np.frombuffer(zlib.decompress(self.packed.value), np.uint8)
        start = zlib.crc32(lang.encode() + b"\0")
        slots = np.array([zlib.crc32(phrase, start) for phrase in phrases], np.int64) % SLOTS
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word; the empty word stands for all of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, codes, names in _by_language(batches):
            n = np.bincount(codes, minlength=len(names))
            words = names.tolist()
            words[0], n[0] = b"", n[1:].sum()
            yield pd.DataFrame({"lang": lang, "phrase": words, "n": n})

    return _summed(docs.mapInPandas(count, "lang string, phrase binary, n long"))


def _summed(counted: DataFrame) -> DataFrame:
    return counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, frequent: Marks, opened: Marks, pairs: Marks | None = None) -> DataFrame:
    """Occurrences of phrases of frequent words that begin or end with an open one.

    Pairs of words or, when the frequent ``pairs`` are known, phrases of three to ``LONGEST``.
    """

    def found(lang: str, codes: np.ndarray, names: np.ndarray, at: np.ndarray, keys: np.ndarray, size: int) -> pd.DataFrame:
        """Distinct phrases of ``size`` words that begin at some places, told apart by ``keys``."""
        _, first, n = np.unique(keys, return_index=True, return_counts=True)
        words = [names[codes[at[first] + k]].tolist() for k in range(size)]
        return pd.DataFrame({"lang": lang, "phrase": list(map(b" ".join, zip(*words, strict=True))), "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, codes, names in _by_language(batches):
            words = names.tolist()
            usable, open_ = frequent.of(lang, words), opened.of(lang, words)
            usable[0] = open_[0] = False
            usable, open_ = usable[codes], open_[codes] & usable[codes]
            joined, either = usable[:-1] & usable[1:], open_[:-1] | open_[1:]
            at = np.flatnonzero(joined & either if pairs is None else joined)
            if not len(at):
                continue
            key = codes[at] * len(names) + codes[at + 1]
            if pairs is None:
                yield found(lang, codes, names, at, key, 2)
                continue
            _, first, number = np.unique(key, return_index=True, return_inverse=True)
            ends = at[first]
            # Pairs without an open word were not counted, so they may be frequent.
            alive = ~either[ends]
            known = np.flatnonzero(~alive)
            left, right = names[codes[ends[known]]].tolist(), names[codes[ends[known] + 1]].tolist()
            alive[known] = pairs.of(lang, list(map(b" ".join, zip(left, right, strict=True))))
            pair = np.full(len(codes), -1)
            pair[at] = np.where(alive[number], number, -1)
            linked = pair >= 0
            for size in range(3, LONGEST + 1):
                starts = len(codes) - size + 1
                if starts <= 0:
                    break
                whole = np.logical_and.reduce([linked[k : k + starts] for k in range(size - 1)])
                at = np.flatnonzero(whole & (open_[:starts] | open_[size - 1 :]))
                # The number of a phrase's first pair, joined word by word with the next ones.
                key = pair[at]
                for k in range(2, size):
                    key = np.unique(key, return_inverse=True)[1] * len(names) + codes[at + k]
                if len(at):
                    yield found(lang, codes, names, at, key, size)

    return _summed(docs.mapInPandas(count, "lang string, phrase binary, n long"))


def _ratio(above: list[Column], below: list[Column]) -> Column:
    """SCALE times a quotient of products, rounded down, in decimals, since the products can pass 64 bits."""
    wide = "decimal(38,0)"

    def product(factors: list[Column]) -> Column:
        out = factors[0].cast("decimal(17,0)")
        for factor in factors[1:]:
            out = out * factor.cast("decimal(17,0)")
        return out.cast(wide)

    return F.call_function("div", (product(above) * F.lit(SCALE).cast("decimal(4,0)")).cast(wide), product(below))


def _scored(counts: DataFrame, opened: DataFrame, totals: DataFrame, covered: int) -> DataFrame:
    """Phrases with two open ends that no longer phrase covers: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``."""
    words = F.split("phrase", " ")
    several = counts.where(F.contains("phrase", F.lit(" ")))
    ends = opened.select("lang", F.col("phrase").alias("end"))
    both = (
        several.withColumn("end", F.substring_index("phrase", " ", 1)).join(ends, ["lang", "end"], "left_semi")
        .withColumn("end", F.substring_index("phrase", " ", -1)).join(ends, ["lang", "end"], "left_semi")
        .select("lang", "phrase", F.col("n").alias("a"))
    )
    # A phrase within a longer one also lies in one that has a single word more, which is as frequent or more.
    parts = F.array(F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.array_join(F.slice(words, 1, F.size(words) - 1), " "))
    longer = several.where(F.size(words) > 2).select("lang", F.explode(parts).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    alone = both.join(longer, ["lang", "phrase"], "left").where(F.expr(f"most is null or 100 * most < {covered} * a")).drop("most")

    cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")
    cuts = alone.select("*", cut).withColumns(
        {"left": F.array_join(F.slice(words, 1, F.col("k")), " "), "right": F.array_join(F.slice(words, F.col("k") + 1, LONGEST), " ")}
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    scored = scored.withColumn("score", _ratio([F.col("a"), F.col("n")], [F.col("l"), F.col("r")]))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("lowest")
    return scored.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, covered: int = 100, first_open: int = 2, widen: int = 8) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases have ``least`` occurrences or more.  One is dropped if a longer phrase that contains it has ``covered``
    percent of its occurrences.  Ties go to the more frequent phrase, then to the first in byte order.  The search
    begins with words of up to ``first_open`` times ``least`` occurrences.  Where that gives too few phrases, it goes on
    to words up to ``widen`` times as frequent, and then to all.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "collocations")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    counted = stored(count_words(docs).where(f"phrase = '' or n >= {least}"), "words")
    words, totals = counted.where("phrase <> ''"), counted.where("phrase = ''").select("lang", "n")
    frequent = Marks(words)
    reach = totals.select("lang", F.lit(first_open * least).cast("long").alias("reach"))
    settled = []
    while True:
        turn = len(settled)
        opened = stored(words.join(reach, "lang").where("n <= reach").select("lang", "phrase", "n"), f"open-{turn}")
        open_marks, some = Marks(opened), docs.join(reach, "lang", "left_semi")
        pairs = stored(count_phrases(some, frequent, open_marks).where(f"n >= {least}"), f"pairs-{turn}")
        longer = stored(count_phrases(some, frequent, open_marks, Marks(pairs)).where(f"n >= {least}"), f"longer-{turn}")
        found = _scored(words.union(pairs).union(longer), opened, totals, covered)
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), f"best-{turn}")

        closed = words.join(reach, "lang").where("n > reach").groupBy("lang").agg(F.min("n").alias("next"))
        last = best.groupBy("lang").agg(F.max("rank").alias("found"), F.min("score").alias("score"))
        bound = _ratio([F.col("n")], [F.col("next")])
        # With enough phrases found, only words whose bound reaches the last one's score can matter.
        enough = F.coalesce(F.col("found") == top, F.lit(False))
        wider = F.least(F.lit(widen), F.coalesce(F.ceil(2 * top / F.col("found")), F.lit(widen)))
        # A language still short of phrases after that has few in all; steps in between would count the same ones again.
        further = F.greatest("reach", "next") * wider if turn == 0 else F.lit(EVERY)
        needed = F.when(enough, _ratio([F.col("n")], [F.greatest("score", F.lit(1))])).otherwise(further)
        unsettled = closed.join(reach, "lang").join(totals, "lang").join(last, "lang", "left")
        unsettled = unsettled.where(~enough | (F.col("score") <= bound))
        reach = stored(unsettled.select("lang", needed.alias("reach")), f"reach-{turn}")
        settled.append(best.join(reach, "lang", "left_anti"))
        if reach.isEmpty():
            break
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
