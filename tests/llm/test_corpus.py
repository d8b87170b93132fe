"""Corpus operators against brute-force versions, on small rows made up for these tests."""

import base64
import hashlib
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from tallyhouse.llm import (
    archives, byte_pairs, extraction, near_copies, packing, quality, queries, repeats, rules, token_counts, vectors,
)
from tallyhouse.llm.blocks import blocks
from tallyhouse.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, _words string"
random = np.random.default_rng(3)
VOCABULARY = ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(400)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(120, 1), prose(60, 2)
    edited = base.replace(base.split()[60], "changed")
    return [
        None, "", "   \n\t", "one two", "One  TWO", base, base, edited, base.upper(), passage + " " + prose(80, 5),
        prose(70, 6) + "\n" + passage, "x" * 3000, "ab " * 400, prose(3000, 7), "é漢 " * 90, "line\nline\nline # $ |\n\n\n",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en" if i % 3 else None, "hot" if i % 2 else None, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_rules_count_like_a_plain_loop(docs, empty, texts):
    found = {row["doc_id"]: row for row in rules.judge(docs.drop("_words")).collect()}
    for i, text in enumerate(texts):
        own, row = words(text), found[i]
        windows = Counter(zip(own, own[1:], own[2:]))
        repeated = {k + j for k in range(len(own) - 2) if windows[tuple(own[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert (row["n_words"], row["word_chars"]) == (len(own), sum(map(len, own)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
        assert not (row["base_failed"] and row["kept"])
    assert rules.judge(empty).count() == 0


def test_byte_pairs_agree_with_the_tokenizer_library(docs, empty, texts):
    path = byte_pairs.default_ranks()
    ranks = byte_pairs.read_ranks(path)
    known = tiktoken.Encoding("t", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.digests(docs, path).collect():
        ids = known.encode_ordinary(texts[row["doc_id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()
    assert byte_pairs.digests(empty, path).count() == 0


def test_section_counts_add_up(docs):
    path = byte_pairs.default_ranks()
    whole = {row["doc_id"]: row["n_tokens"] for row in token_counts.with_document_counts(docs, path).collect()}
    for crossing in ("first", "last"):
        parts = token_counts.section_counts(docs, path, crossing).groupBy("doc_id").sum("n_tokens").collect()
        assert {row[0]: row[1] for row in parts} == {k: n for k, n in whole.items() if n}
    # A token over bytes 2 to 5 crosses the boundary at 3.
    assert token_counts.attribute(np.array([2, 3, 1]), np.array([3, 6]), "first").tolist() == [2, 1]
    assert token_counts.attribute(np.array([2, 3, 1]), np.array([3, 6]), "last").tolist() == [1, 2]


def test_white_space_before_words_does_not_change_token_counts():
    path = byte_pairs.default_ranks()
    plain, whole = token_counts.encoding(path, token_counts.PLAIN)[0], token_counts.encoding(path)[0]
    # Made-up runs of white space, with the separators \x1c and \x1d that only Python takes for it.
    for space in ("", " ", "  ", "   ", "\n", "\n\n", "\n ", " \n", " \n\n  ", "\t\t", "\u3000\xa0 ", "\x85 \u2003", "\x1c\x1d", " \x1c "):
        for text in (f"one{space}two", f"{space}one's{space}...{space}12{space}", f"a{space}\x1c{space}b"):
            assert token_counts.n_tokens(text, plain) == len(whole.encode_ordinary(text)), repr(text)


def test_near_copies_match_all_pairs(docs, empty, texts):
    def shingles(text):
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()

    sets, group = [shingles(text) for text in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {row["doc_id"]: row["component_id"] for row in near_copies.groups(docs).collect()}
    assert [found.get(i, i) for i in range(len(texts))] == group
    described = near_copies.describe(docs, run_folder(docs.sparkSession, "described"))
    assert {row["doc_id"]: row["n"] for row in described.sets.collect()} == dict(enumerate(map(len, sets)))
    assert near_copies.groups(empty).count() == 0


def test_near_copies_of_one_text_match_all_pairs(spark):
    # Made-up copies of one long text, each with other words changed: some are linked only through others.
    rng, base, texts = np.random.default_rng(11), prose(500, 9).split(), []
    for k in range(60):
        own = base.copy()
        for at in rng.choice(500, k // 2, replace=False):
            own[at] = f"new{k}x{at}"
        texts.append(" ".join(own) if k % 7 else " ".join(own[:90]) + " " + prose(300, 100 + k))
    sets = [{tuple(text.split()[k : k + 5]) for k in range(len(text.split()) - 4)} for text in texts]
    group, before = list(range(60)), None
    while group != before:
        before = group.copy()
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_copies.groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {row["doc_id"]: row["component_id"] for row in found}
    assert 3 < len(set(group)) < 50
    assert [found.get(i, i) for i in range(60)] == group


def test_long_and_short_lists_give_the_same_groups(spark, monkeypatch):
    # Made-up copies of two texts, each with some words changed.
    rng, rows = np.random.default_rng(5), []
    for k in range(40):
        own = prose(200, k % 2).split()
        for at in rng.choice(200, k // 4, replace=False):
            own[at] = f"new{k}x{at}"
        rows.append((k, " ".join(own)))
    docs, found = spark.createDataFrame(rows, "doc_id long, text string"), []
    for size in (2, 1000):
        monkeypatch.setattr(near_copies, "SHORT_LIST", size)
        found.append(sorted(map(tuple, near_copies.groups(docs).collect())))
    assert found[0] == found[1] and {0, 1} <= {component for _, component in found[0]}


def test_shingles_of_a_large_batch_are_made_a_few_texts_at_a_time():
    # Made-up prose, 16 MB in one batch: neither its strings nor its hashes are ever held all at once.
    text = prose(2600, 12)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": [text] * 999 + [None]})
    tracemalloc.start()
    sizes = [(len(ids), len(sets[-1])) for ids, sets in near_copies._sets(iter([batch]), 5)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(n for n, _ in sizes) == 1000 and sizes[-1][1] == 0
    assert peak < batch.nbytes


def test_copies_that_meet_on_many_shingles_give_one_list():
    shingle = np.repeat(np.arange(100, dtype="<u4"), 3)
    doc = np.tile(np.array([5, 7, 9]), 100)
    doc[-1] = 5
    found = near_copies.distinct_lists(shingle, doc, np.repeat(np.arange(100, dtype=np.int32), 3))
    assert sorted(zip(found["doc_id"], found["place"], found["weight"], strict=True)) == [(5, 0, 99), (5, 99, 1), (7, 0, 99), (7, 99, 1), (9, 0, 99)]
    assert found["h"].nunique() == 2


def test_repeats_match_every_window(docs, empty, texts):
    raws = [(text or "").encode() for text in texts]
    seen = Counter(raw[k : k + 200] for raw in raws for k in range(len(raw) - 199))
    for row in repeats.without_repeats(docs).collect():
        raw = raws[row["doc_id"]]
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 199):
            if seen[raw[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert (row["n_bytes"], row["n_removed"]) == (len(raw), int(gone.sum()))
        assert bytes(row["kept"]) == bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    assert repeats.without_repeats(empty).count() == 0


def test_passages_of_a_large_batch_are_found_a_few_texts_at_a_time():
    # Made-up prose, 60 MB in one batch: its strings are never held all at once.
    text = prose(2600, 12)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(4000)), "text": [text] * 3999 + [None]})
    tracemalloc.start()
    entries = sum(sum(map(len, part["entries"].to_pylist())) for part in repeats._entries(iter([batch]), 200, 32))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert entries and entries % (3999 * repeats.ENTRY.itemsize) == 0
    assert peak < batch.nbytes


def test_a_repeated_row_keeps_its_text(spark):
    first, second = prose(120, 1), prose(120, 2)
    rows = [(1, first), (1, first), (2, second), (3, second), (3, second)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.cut_repeats(spark, corpus_pipeline.keep_one_of_copies(spark, docs, ""), "")
    assert sorted((row["doc_id"], row["text"]) for row in left.collect()) == [(1, first), (2, second)]


def test_rows_without_an_id_are_compared(spark, tmp_path):
    base, passage = prose(120, 1), prose(60, 2)
    rows = [(1, base), (None, base), (None, base.upper()), (2, passage + " " + prose(80, 5)), (None, prose(80, 6) + " " + passage)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.near_copy_groups(spark, str(tmp_path)).collect()
    assert sorted(Counter(row["component_id"] for row in found).values()) == [1, 1, 3]
    assert sum(row["component_id"] == 1 for row in found) == 3
    kept = corpus_pipeline.keep_one_of_copies(spark, docs, "")
    assert sorted(row["text"] for row in kept.collect()) == sorted([base, rows[3][1], rows[4][1]])
    left = {row["doc_id"]: row["text"] for row in corpus_pipeline.cut_repeats(spark, kept, "").collect()}
    assert left[1] == base and passage not in left[2] and passage not in left[None]


def test_nearest_vectors_are_exact(spark):
    rows = [(i, [float(x) for x in random.integers(-3, 4, 6)]) for i in range(300)]
    rows += [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (303, rows[0][1]), (304, rows[0][1])]
    found = vectors.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1)
    got = vectors.nearest(found, found.where("vec_id % 50 = 0"), k=5, shard_rows=64, block_rows=4).collect()
    good = {i: np.array(v) for i, v in rows if v and None not in v and not np.isnan(v).any()}
    want = {
        (i, k + 1, j, int(good[i] @ good[j]))
        for i in good if i % 50 == 0
        for k, j in enumerate(sorted((j for j in good if j != i), key=lambda j: (-(good[i] @ good[j]), j))[:5])
    }
    assert {tuple(row) for row in got} == want


def test_packing_keeps_conflicts_apart(spark):
    rows = [(i, int(n), "hot" if i % 3 == 0 else f"s{i % 7}", "copy" if i % 4 == 0 else str(i)) for i, n in enumerate(random.integers(0, 250, 500))]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster string")
    by_id, bins = {row[0]: row for row in rows}, {}
    for row in packing.pack(docs, capacity=100, per_source=2, group_size=200).collect():
        bins.setdefault(row["bin_id"], []).append(row)
    for placed in bins.values():
        assert sum(row["n_tokens"] for row in placed) <= 100
        assert max(Counter(by_id[row["doc_id"]][2] for row in placed).values()) <= 2
        assert max(Counter(by_id[row["doc_id"]][3] for row in placed).values()) == 1
    total = Counter()
    for row in (row for placed in bins.values() for row in placed):
        total[row["doc_id"]] += row["n_tokens"]
    assert total == Counter({row[0]: row[1] for row in rows if row[1]})


def test_copies_never_share_a_sequence(spark, tmp_path):
    base = prose(120, 1)
    edited, blank = base.replace(base.split()[60], "changed"), " \n" * 9
    copies = [(1, base), (2, edited), (3, base.upper()), (None, base), (None, edited), (4, blank), (5, blank), (6, prose(90, 8)), (6, prose(90, 8))]
    rows = [(i, text, f"s{k}") for k, (i, text) in enumerate(copies)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    bins = {}
    for row in queries.packed_sequences(spark, str(tmp_path)).collect():
        bins.setdefault(row["bin_id"], []).append(row["doc_id"])
    assert sum(map(len, bins.values())) == len(rows)
    for placed in bins.values():
        assert len(placed) <= 3
        assert sum(i in (None, 1, 2, 3) for i in placed) <= 1
        assert sum(i in (4, 5) for i in placed) <= 1 and placed.count(6) <= 1


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 5000), (9, "u", "same\r\n\r\n")]
    found = {row["page_id"]: row for row in archives.archived(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {k: row["refers_to"] for k, row in found.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, 9: None}
    for page_id, _, html in pages:
        raw, row = (html or "").encode(), found[page_id]
        assert row["payload_bytes"] == len(raw)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert row["record_type"] == "revisit" or bytes(row["payload"]) == raw


def test_page_texts():
    page = (
        "<html><head><title>no</title><script>'</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        '<div class="ad">Buy this now.</div><article><h1>A &amp; B</h1><p><b>First\n  line<br><p>Second line here.</p>'
        "</article><footer>&copy; someone</footer>"
    )
    read = blocks(page)
    assert [block.text for block in read] == ["Home", "Buy this now.", "A & B", "First line", "Second line here.", "© someone"]
    assert extraction.train().label([read, []])[0].tolist() == [False, False, True, True, True, False]
    pages, wanted = extraction.examples(150, seed=77)
    right = np.concatenate([a == b for a, b in zip(extraction.train().label(pages), wanted, strict=True)])
    assert right.mean() > 0.97


def test_drawings_and_formulas_lose_no_text():
    page = (
        '<article><p>See <svg class="icon" /> here.</p><p>If <math><msup><mi>x</mi><mn>2</mn></msup><mspace/></math> grows.</p>'
        "<math/><p>Next.</p><svg><text>drawn</text></svg><p>Last.</p><svg/><p>End.</p></article>"
    )
    assert [block.text for block in blocks(page)] == ["See here.", "If x2 grows.", "Next.", "Last.", "End."]


def test_quality_scores_separate_held_out_documents(spark):
    rows = [(i, prose(80, i) if i % 2 else " ".join(w + "###" for w in prose(80, i).split()), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(docs.select("doc_id", "text"), docs.where("doc_id < 120").select("doc_id", "quality"))
    scored = quality.with_scores(docs.where("doc_id >= 120"), model).collect()
    assert all((row["score"] >= 0.7) == bool(row["quality"]) for row in scored)
    odd = quality.with_scores(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert all(0 <= row["score"] <= 1 for row in odd)


def test_only_good_documents_are_kept_by_score(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, prose(80, i), "en", "s", 1) for i in range(3)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_by_score(spark, docs, str(tmp_path)).count() == 3
    size = quality.N_STATISTICS
    for score, kept in ((0.6, 0), (0.7, 3)):
        model = quality.QualityModel(
            np.zeros(size), np.ones(size), np.zeros((size, 1)), np.zeros(1), np.ones(size + 2), np.array([0.0]), np.array([score])
        )
        monkeypatch.setattr(quality, "fit", lambda *_, model=model: model)
        assert corpus_pipeline.keep_by_score(spark, docs, str(tmp_path)).count() == kept
