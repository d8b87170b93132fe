"""Word statistics and piece encoding against brute-force versions, on small rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece

from tallyhouse.llm import collocations, divergence, sentence_pieces

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, phrase string"
SYLLABLES = ["an", "the", "of", "Re", "é", "漢", "ti", "x1"]


def lower_ascii(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng, out = random.Random(5), []
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 2))) for _ in range(40)]
    fixed = ["kept Together always here now", "new york", "New York city hall"]
    for i in range(240):
        parts = rng.choices(words, k=rng.randint(0, 60)) + rng.choices(fixed, k=rng.randint(0, 3))
        rng.shuffle(parts)
        text = "".join(part + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for part in parts)
        out.append((i, text, rng.choice(["en", "en", "fr", None, "", "und", "é +%2 "]), rng.choice(["a", "b", "é", None, "Z"])))
    out += [(900, None, "en", "a"), (901, "", "xx", "silent"), (902, " .;\n ", "fr", None), (903, "one " * 3000, "en", "b")]
    return out + out[:9]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "clash", 7, "clash") for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def divergence_by_hand(rows, min_docs, top):
    found, used, groups, out = defaultdict(Counter), defaultdict(Counter), set(), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        groups.add((lang, source))
        used[lang, source].update(terms)
        found[lang].update(set(terms))
    for lang in {lang for lang, _ in groups}:
        kept = {term for term, n in found[lang].items() if n >= min_docs}

        def shares(counts, kept=kept):
            total = sum(counts[term] for term in kept)
            return {term: 1 + 10**9 * (counts[term] + 5) // (total + 5 * len(kept)) for term in kept}

        counts = {source: used[key, source] for key, source in groups if key == lang}
        p, q = {source: shares(own) for source, own in counts.items()}, shares(sum(counts.values(), Counter()))
        for source in counts:
            pairs = sorted((-sum(abs(p[source][t] - p[other][t]) for t in kept), other.encode()) for other in counts if other != source)
            terms = sorted((q[t] - p[source][t], t.encode()) for t in kept if counts[source][t] and p[source][t] > q[t])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                out |= {(lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("min_docs, top", [(5, 50), (30, 3), (10_000, 50)])
def test_divergence_matches_plain_counts(docs, rows, min_docs, top):
    found = divergence.audit(docs, min_docs, top).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == divergence_by_hand(rows, min_docs, top)


def test_divergence_does_not_depend_on_blocks(docs, rows, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 40)
    assert {tuple(row) for row in divergence.audit(docs, 5).collect()} == divergence_by_hand(rows, 5, 50)


def phrases_by_hand(rows, least, top):
    found, total, out = defaultdict(Counter), Counter(), set()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    for lang, counts in found.items():
        scored = []
        for phrase, a in counts.items():
            covers = [p for p in counts if len(p) > len(phrase) and counts[p] >= max(a, least) and any(p[i : i + len(phrase)] == phrase for i in range(5))]
            if len(phrase) < 2 or a < least or covers:
                continue
            cuts = [(1000 * a * total[lang] // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top]):
            out.add((lang, rank + 1, phrase.decode(), -a, left, right, total[lang], -score))
    return out


# The search settles at once, after opening more words, and after opening all.
@pytest.mark.parametrize("least, top, first_open", [(8, 4, 50), (8, 4, 2), (10, 30, 3), (6, 2000, 1), (10**6, 5, 1)])
def test_collocations_match_plain_counts(docs, rows, least, top, first_open):
    found = collocations.collocations(docs, least, top, first_open=first_open).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == phrases_by_hand(rows, least, top)


def test_pieces_agree_with_the_library(spark, docs, rows):
    path, rng = sentence_pieces.default_model(), random.Random(2)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["".join(rng.choices([" ", "  ", "▁", "\n", "\t", "\0", "ing", "the", "é", "🙂", "漢"], k=rng.randint(0, 30))) for _ in range(500)]
    odd += ["x" * 20_000, " " * 999, "ab" * 9000 + " ", None, ""]
    texts = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    ids = {row["doc_id"]: row["ids"] for row in sentence_pieces.encoded(texts, path).collect()}
    assert ids == {i: library.encode(text or "") for i, text in enumerate(odd)}
    back = sentence_pieces.decoded(sentence_pieces.encoded(texts, path), path).collect()
    assert {row["doc_id"]: row["text"] for row in back} == {i: library.decode(found) for i, found in ids.items()}

    digests = Counter(tuple(row) for row in sentence_pieces.digests(docs, path).collect())
    wanted = Counter()
    for i, text, _, _ in rows:
        found = library.encode(text or "")
        parts = ",".join(map(str, found)), library.decode(found)
        wanted[(i, len(found), *[hashlib.sha256(part.encode()).hexdigest() for part in parts])] += 1
    assert digests == wanted


def test_a_full_table_starts_anew():
    pieces = sentence_pieces.SentencePieces(sentence_pieces.default_model(), remember=3)
    texts = ["one two three four", "five six one", "two two nine ten eleven"]
    assert list(pieces.encode(texts, at_once=1)) == pieces.model.encode(texts)


def test_empty_tables_give_empty_results(empty):
    path = sentence_pieces.default_model()
    for found in (divergence.audit(empty), collocations.collocations(empty), sentence_pieces.digests(empty, path), sentence_pieces.encoded(empty, path)):
        assert found.count() == 0
