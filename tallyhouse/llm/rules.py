"""Rule-based document quality: repetition counts and distance to language profiles.

Everything here is a DataFrame expression; no Python runs on the executors,
and each document is judged where it lies, without a shuffle.

A document's words are its runs of characters other than ASCII white space.
Besides plain counts, each document gets two histograms: the shares of its
characters by class, and the shares of its words that are common words of a
language.  A document is kept when both are close, by Jensen-Shannon distance,
to the reference profile of one language.  The histogram of a short document
says little, so each test applies from a minimum length on.

Defined results: a null or empty text has no words and fails the base rules;
repeated rows are judged one by one; extra columns pass through untouched,
except that a result column replaces a column of the same name; an empty table
gives an empty result.  Only the text is judged, never the stated language.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"

# Usual shares of lower-case letters, other letters, digits, white space,
# punctuation and other characters in prose of the languages below.
CHARACTER_CLASSES = (0.77, 0.03, 0.005, 0.165, 0.028, 0.002)

# Usual shares of the most frequent words in prose, by language code.
COMMON_WORDS = {
    "en": {
        "the": 0.060, "of": 0.032, "and": 0.028, "to": 0.025, "a": 0.021,
        "in": 0.020, "is": 0.010, "that": 0.010, "for": 0.009, "it": 0.009,
    },
    "fr": {
        "de": 0.050, "la": 0.030, "le": 0.026, "et": 0.022, "les": 0.020,
        "des": 0.017, "en": 0.014, "un": 0.013, "du": 0.012, "que": 0.011,
    },
    "de": {
        "der": 0.035, "die": 0.033, "und": 0.028, "in": 0.018, "den": 0.013,
        "von": 0.011, "das": 0.011, "zu": 0.010, "mit": 0.009, "sich": 0.008,
    },
    "es": {
        "de": 0.055, "la": 0.037, "que": 0.029, "el": 0.027, "en": 0.025,
        "y": 0.025, "a": 0.021, "los": 0.016, "se": 0.012, "del": 0.011,
    },
}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DISTANCES = ("class_distance", "word_distance")
VERDICTS = ("base_failed", "kept")


@dataclass(frozen=True)
class RuleSettings:
    """Limits of the rules.

    ``min_words`` and ``max_repeat_percent`` are the base rules.  The
    distances lie between 0 and 1; they are tested from
    ``min_chars_for_classes`` characters and ``min_words_for_words`` words on.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.19
    max_word_distance: float = 0.30
    min_chars_for_classes: int = 200
    min_words_for_words: int = 100
    character_classes: tuple[float, ...] = CHARACTER_CLASSES
    common_words: dict[str, dict[str, float]] = field(default_factory=lambda: COMMON_WORDS)


def _without(text: Column, parts: list[str]) -> Column:
    for part in parts:
        text = F.replace(text, F.lit(part), F.lit(""))
    return text


def _high(item: Column) -> Column:
    return F.shiftright(item, 32)


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of ``COUNTS``, the word list ``_words`` and ``_rest``, the text without small letters.

    ``n_repeat_words`` counts the words that lie in a window of three words
    found twice or more in the text.  The windows are first compared by a hash
    packed with their position and sorted as numbers; those whose hash recurs
    are then compared word by word, so the count is exact.
    """
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in COUNTS]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    split = docs.select(
        *kept,
        F.array_remove(F.split(text, WHITE_SPACE, -1), "").alias("_words"),
        F.regexp_replace(text, "\\p{Ll}+", "").alias("_rest"),
        lines.alias("_lines"),
    )
    words = F.col("_words")
    hashed = split.select(
        *kept,
        "_words",
        "_rest",
        (F.octet_length("_rest") - F.octet_length(_without(F.col("_rest"), list(SYMBOLS)))).cast("long").alias("n_symbols"),
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(words, lambda word: F.xxhash64(word)).alias("_hashes"),
    )
    one, size = F.col("_hashes"), F.size("_hashes")
    at_window = lambda item, at: F.shiftleft(
        F.xxhash64(item, F.get(one, at + 1), F.get(one, at + 2)), 32
    ) + at.cast("long")
    packed = F.slice(F.transform(one, at_window), F.lit(1), F.greatest(size - 2, F.lit(0)))
    ordered = hashed.withColumn("_sorted", F.sort_array(packed))
    near = F.col("_sorted")
    recurs = lambda item, at: _high(item).eqNullSafe(_high(F.get(near, at + 1))) | _high(item).eqNullSafe(
        _high(F.get(near, at - 1))
    )
    places = ordered.withColumn("_places", F.filter(near, recurs))
    window = lambda at: F.struct(
        F.concat_ws(" ", F.get(words, at), F.get(words, at + 1), F.get(words, at + 2)).alias("window"), at.alias("at")
    )
    low = lambda item: item.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    found = places.withColumn("_windows", F.sort_array(F.transform("_places", lambda item: window(low(item)))))
    same = F.col("_windows")
    twice = lambda item, at: item["window"].eqNullSafe(F.get(same, at + 1)["window"]) | item["window"].eqNullSafe(
        F.get(same, at - 1)["window"]
    )
    starts = found.withColumn("_starts", F.filter(same, twice)["at"])
    covered = F.concat("_starts", F.transform("_starts", lambda at: at + 1), F.transform("_starts", lambda at: at + 2))
    return starts.select(
        *kept, "_words", "_rest", *COUNTS[:-1], F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words")
    )


def jensen_shannon(shares: Column, reference: list[float]) -> Column:
    """Square root of the Jensen-Shannon divergence, in bits, of two lists of shares."""
    term = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(F.lit(0.0))
    both = F.zip_with(
        shares,
        F.array(*(F.lit(float(share)) for share in reference)),
        lambda p, q: (term(p, (p + q) / 2) + term(q, (p + q) / 2)) / 2,
    )
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def with_distances(docs: DataFrame, settings: RuleSettings = RuleSettings(), text_col: str = "text") -> DataFrame:
    """``docs`` as ``with_counts`` returns it plus ``class_distance`` and ``word_distance``.

    Both are null for documents shorter than their guard.
    """
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in DISTANCES]
    vocabulary = sorted({word for words in settings.common_words.values() for word in words})
    forms = [*vocabulary, *(word.capitalize() for word in vocabulary)]
    common = F.array_join(F.filter("_words", lambda word: word.isin(forms)), "  ")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rest = docs.select(
        *kept,
        F.length(text).alias("_length"),
        F.concat(F.lit(" "), F.lower(common), F.lit(" ")).alias("_common"),
    )
    counts, left = [F.col("_length") - F.length("_rest")], F.col("_rest")
    for k, pattern in enumerate(("\\p{L}+", "\\p{N}+", "\\s+", "[.,;:!?'\"()-]+")):
        rest = rest.withColumn(f"_rest{k}", F.regexp_replace(left, pattern, ""))
        counts.append(F.length(left) - F.length(f"_rest{k}"))
        left = F.col(f"_rest{k}")
    counts.append(F.length(left))
    classes = F.array(*(count / F.greatest("_length", F.lit(1)) for count in counts))
    size = {word: len(f" {word} ") for word in vocabulary}
    shares = rest.withColumns(
        {
            f"_share_{word}": (F.octet_length("_common") - F.octet_length(_without(F.col("_common"), [f" {word} "])))
            / size[word]
            / F.greatest("n_words", F.lit(1))
            for word in vocabulary
        }
    )
    by_language = []
    for profile in settings.common_words.values():
        found = [F.col(f"_share_{word}") for word in profile]
        others = F.greatest(F.lit(1.0) - sum(found[1:], found[0]), F.lit(0.0))
        by_language.append(jensen_shannon(F.array(*found, others), [*profile.values(), 1 - sum(profile.values())]))
    nearest = F.least(*by_language) if len(by_language) > 1 else by_language[0]
    return shares.select(
        *kept,
        F.when(
            F.col("_length") >= settings.min_chars_for_classes,
            jensen_shannon(classes, list(settings.character_classes)),
        ).alias("class_distance"),
        F.when(F.col("n_words") >= settings.min_words_for_words, nearest).alias("word_distance"),
    )


def judge(docs: DataFrame, settings: RuleSettings = RuleSettings(), text_col: str = "text") -> DataFrame:
    """``docs`` with the counts, the distances, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words, or with
    over ``max_repeat_percent`` of their words in repeated windows.  ``kept``
    is false for those and for texts far from every language profile.
    """
    results = (*COUNTS, *DISTANCES, *VERDICTS)
    names = [name for name in docs.columns if name not in (text_col, *results)]
    # The other columns travel in one struct, so none can clash with a working column.
    row = F.struct(*(F.col(f"`{name}`") for name in names)) if names else F.struct(F.lit(0).alias("none"))
    given = docs.select(row.alias("row"), F.col(f"`{text_col}`").alias("text"))
    measured = with_distances(with_counts(given), settings)
    failed = (F.col("n_words") < settings.min_words) | (
        100 * F.col("n_repeat_words") > settings.max_repeat_percent * F.col("n_words")
    )
    near = (F.coalesce("class_distance", F.lit(0.0)) <= settings.max_class_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= settings.max_word_distance
    )
    judged = measured.select(
        *(F.col("row")[name].alias(name) if name != text_col else F.col("text").alias(name)
          for name in docs.columns if name not in results),
        *COUNTS, *DISTANCES, failed.alias("base_failed"), (~failed & near).alias("kept"),
    )
    # A filter on the verdict must not be pushed below the steps it is made from: each would be
    # worked out again for every use in the next.  Observing the rows keeps it above them.
    return judged.observe(f"judged-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))
