"""Corpus operators against brute force, libraries and exact round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkpred.llm import (
    decontamination,
    inner_product,
    language_id,
    licenses,
    maxent_lm,
    ngram_join,
    token_files,
    toxicity,
    trie_bpe,
    warc,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Made-up texts: null, empty, white space only, special tokens, odd characters, repeats.
ODD = [None, "", " \n\t", "It's A <|endoftext|> test!!", "é é İstanbul 漢字 123", "don't don't", "don't don't", "x" * 5000]
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with extra columns named like those that the operators use inside."""
    rows = [(i, t, "a", i, "b") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, body string, text string, id bigint, key string")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


def little_endian(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_trie_encoding_equals_the_library(library):
    vocabulary = trie_bpe.Vocabulary(TOKENIZER)
    encoder = trie_bpe.PieceEncoder(vocabulary, trie_bpe.TrieEncoder(vocabulary))
    pick = random.Random(1)
    parts = ["'", "s", "t", "re", "ll", " ", "\n", "!", "<|endoftext|>", "é", "é", "İ", "Σ", "½", "7", "日本", "😀", "the", "ing", "<|"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(25))) for _ in range(3000)]
    ids, at = encoder.encode(texts)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == want


def test_every_character_is_encoded_as_the_library_does(library):
    vocabulary = trie_bpe.Vocabulary(TOKENIZER)
    encoder = trie_bpe.PieceEncoder(vocabulary, trie_bpe.TrieEncoder(vocabulary))
    points = [i for i in range(sys.maxunicode + 1) if not 0xD800 <= i < 0xE000]
    for k in range(0, len(points), 50_000):
        texts = [f"a{chr(i)}1" for i in points[k : k + 50_000]]
        ids, at = encoder.encode(texts)
        want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == want


def test_encode_and_decode(odd, library):
    rows = {r.id: r for r in trie_bpe.encode_and_decode(odd, "doc_id", "body", TOKENIZER).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(rows[i].token_bytes) == little_endian(ids)
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files(spark, odd, library, scratch):
    token_files.write_token_files(odd, "doc_id", "body", TOKENIZER, f"{scratch}/tokens", end_id=1)
    rows, start = {r.id: r for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}, 0
    for i, text in enumerate(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (rows[i].start, rows[i].n_tokens, bytes(rows[i].token_bytes)) == (start, len(ids), little_endian(ids))
        start += len(ids)


def test_code_lengths_are_limited_and_complete():
    lengths = token_files.code_lengths(np.array([2**i for i in range(30)]), longest=8)
    assert lengths.max() <= 8 and sum(2.0 ** -lengths) == 1


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_ngram_join_equals_brute_force(spark, size, percent):
    pick, texts = random.Random(size), []
    for _ in range(12):
        base = pick.choices(WORDS, k=pick.choice([4, 30, 200]))
        for _ in range(6):
            changed = list(base)
            for _ in range(pick.randrange(5)):
                changed[pick.randrange(len(changed))] = pick.choice(WORDS)
            texts.append(" ".join(changed))
    texts += [None, "", "one", "One"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    got = {r.id: (r.n_shingles, r.component) for r in ngram_join.link_components(docs, "id", "text", size=size, percent=percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("chunk", [50, 1_000_000])
def test_archives_give_payloads_back(spark, scratch, chunk):
    quoted = "WARC/1.1\r\nWARC-Type: x\r\n\r\nWARC/1.1\r\n" * 5
    pages = [(1, "u", "a" * 150), (2, None, "a" * 150), (3, "u\r\nX: y", quoted), (4, "u", None), (5, "u", "é漢" * 90), (6, "u", "b"), (7, "u", "b")]
    table = spark.createDataFrame(pages, "page bigint, url string, html string")
    warc.write_archives(table, "page", "url", "html", f"{scratch}/warc", chunk=chunk)
    got = {r.id: r for r in warc.read_payloads(spark, f"{scratch}/warc").collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1}


def test_top_products_equal_brute_force(spark):
    pick = np.random.default_rng(1)
    vectors = pick.integers(-9, 9, (300, 4)) * pick.integers(1, 40, (300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (900, None), (901, [1, None, 1, 1])], "id bigint, vector array<bigint>")
    got = [tuple(r) for r in inner_product.top_products(table, "id", "vector", F.col("id") % 20 == 0).collect()]
    want = []
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort([np.arange(300), -scores]) if i != q][:5]
        want += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert sorted(got) == sorted(want)


def test_benchmark_items_are_found_in_their_place(spark):
    pick = random.Random(2)
    item, other = pick.choices(WORDS, k=30), pick.choices(WORDS, k=12)
    near = [*item[:-1], "changed"]
    texts = [None, "", " ".join([*WORDS[:50], *item, *WORDS[50:80]]), " ".join([*WORDS[:9], *near]), " ".join(WORDS)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(item).upper()), (8, " ".join(other)), (9, None)], "id bigint, text string")
    rows = decontamination.find_benchmark_items(docs, "id", "text", bench, "id", "text").collect()
    assert {(r.id, r.item, r.first_word) for r in rows} == {(2, 7, 50), (3, 7, 8)}  # of equal windows the first
    assert {r.id: round(r.similarity, 3) for r in rows} == {2: 1.0, 3: round(25 / 27, 3)}


def test_license_notices(spark):
    texts = [None, "", "some words", "a\nReleased under the MIT License.\nb", "This work is licensed\nunder the GNU General Public License, version 3."]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    got = {r.id: r.license for r in licenses.scan_licenses(docs, "id", "text").collect()}
    assert got == {0: None, 1: None, 2: None, 3: "MIT", 4: "GPL-3.0"}


def test_close_licenses_are_told_apart(spark):
    templates = licenses.TEMPLATES
    docs = spark.createDataFrame([(i, f"Some words. {text} More words.") for i, (_, text) in enumerate(templates)], "id bigint, text string")
    got = {r.id: [n.license for n in r.notices] for r in licenses.scan_licenses(docs, "id", "text").collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(templates)}
    # Notices made up for the test: an unknown version, a changed word, and two licences side by side.
    texts = [
        "This work is licensed under the GNU General Public License, version 1.",
        templates[[n for n, _ in templates].index("GPL-3.0") + 1][1].replace("program", "file"),
        "This work is licensed under the GNU Affero General Public License, version 3. Released under the MIT License.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    got = {r.id: [n.license for n in r.notices] for r in licenses.scan_licenses(docs, "id", "text").collect()}
    assert got == {0: [], 1: ["GPL-3.0"], 2: ["AGPL-3.0", "MIT"]}


def test_license_similarity_equals_brute_force(spark):
    def grams(text):
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        return list(zip(words, words[1:]))

    def best(text, template):
        runs, wanted = grams(text), {*grams(template)}
        spans = [runs[a:b] for a in range(len(runs)) for b in range(a + 1, len(runs) + 1)]
        return max((2 * len({*s} & wanted) / (len(s) + len(wanted)) for s in spans), default=0.0)

    pick = random.Random(8)
    template = "one may use copy and share this work under the terms below"
    words = template.split()
    texts = []
    for _ in range(200):
        own = [w for w in words if pick.random() < 0.93]
        own.insert(pick.randrange(len(own) + 1), pick.choice(["extra", "copy", "the terms"]))
        texts.append(" ".join([*pick.choices(words, k=3), *own, *pick.choices(["other", *words], k=4)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    got = {r.id: r.similarity for r in licenses.scan_licenses(docs, "id", "text", templates=[("Own", template)]).collect()}
    want = {i: best(t, template) for i, t in enumerate(texts)}
    assert 20 < sum(w >= licenses.LEAST for w in want.values()) < 200
    assert got == {i: pytest.approx(w) if w >= licenses.LEAST else None for i, w in want.items()}


def test_license_notices_within_other_text(spark):
    # Made-up notices: amid a line, wrapped over two lines, with a word put in, and none.
    texts = [
        "Copyright 2024 Example Corp and contributors. Released under the MIT License. All else follows.",
        "one two three\nfour five This Source Code Form is subject to the\nterms of the Mozilla Public License, v. 2.0. six\n" + "seven " * 99,
        "Note: this project is licensed under the permissive MIT License, as before",
        "A license to fish, licensed under the law of the land",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    got = {r.id: (r.license, r.similarity) for r in licenses.scan_licenses(docs, "id", "text").collect()}
    assert got == {0: ("MIT", 1.0), 1: ("MPL-2.0", 1.0), 2: ("MIT", pytest.approx(0.857, abs=0.06)), 3: (None, None)}


def test_maximal_segments_equal_brute_force():
    def best(values, start, end):
        """Maximal segments by definition: take the best one, then look left and right of it."""
        spans = [(sum(values[a:b]), -(b - a), -a) for a in range(start, end) for b in range(a + 1, end + 1)]
        top = max(spans, default=(0, 0, 0))
        if top[0] <= 0:
            return []
        a = -top[2]
        b = a - top[1]
        return [*best(values, start, a), (a, b, top[0]), *best(values, b, end)]

    pick = random.Random(3)
    for _ in range(200):
        # Distinct powers of two give every segment a sum of its own.
        values = [pick.choice([-1, 1]) * 2.0**k for k in pick.sample(range(12), 8)]
        assert toxicity.maximal_segments(values) == best(values, 0, len(values))


def test_many_segments_take_linear_time():
    # Each segment begins lower than the one before, then each higher: the scan must not go through all of them again.
    falling, rising = [1.0, -2.0] * 200_000, [2.0, -1.0, -0.5] * 200_000
    assert len(toxicity.maximal_segments(falling)) == 200_000
    assert toxicity.maximal_segments(rising) == [(0, 599_998, 100_001.5)]


def test_toxic_passages(spark):
    pick = random.Random(4)
    # "badword" stands for an insult; all texts are made up.
    texts = [" ".join([*pick.choices(WORDS, k=40), *(["badword"] if i % 4 == 0 else [])]) for i in range(400)]
    rows = spark.createDataFrame([(i, t, int(i % 4 == 0)) for i, t in enumerate(texts)], "id bigint, text string, label int")
    model = toxicity.learn(rows, "text", "label")
    odd = spark.createDataFrame([(1, "a badword here"), (2, "nothing here"), (3, None), (4, "")], "id bigint, text string")
    got = {r.id: r for r in toxicity.find_toxic_passages(odd, "id", "text", model).collect()}
    assert got[1].score >= 0.5 and max(got[i].score for i in (2, 3, 4)) < 0.5
    assert [(p.start, p.end) for p in got[1].passages] == [(2, 9)]


def test_languages_on_held_out_texts(spark):
    pick = random.Random(5)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"]}
    rows = [(i, " ".join("".join(pick.choices(sounds[k], k=3)) for _ in range(30)), k) for i in range(120) for k in sounds]
    table = spark.createDataFrame(rows, "id bigint, text string, lang string")
    net = language_id.learn(table.where("id < 80"), F.col("text"), F.col("lang"), F.col("id"))
    got = language_id.identify(table.where("id >= 80").select(F.col("lang").alias("id"), "text"), "id", "text", net).collect()
    assert sum(r.id == r.language for r in got) >= 0.95 * len(got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "id bigint, text string")
    assert {r.language for r in language_id.identify(odd, "id", "text", net).collect()} == {"und"}


def test_language_model_counts_and_gain(spark):
    pick = random.Random(6)
    # Every "x<i>" is followed by "y<i>", which word frequencies alone can't tell.
    texts = [" ".join(w for i in pick.choices(range(8), k=40) for w in (f"x{i}", f"y{i}")) for _ in range(200)] + [None, "New words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    rows = {r.id: r for r in maxent_lm.score_texts(docs, "id", "text", docs.where("id < 150")).collect()}
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    counts = Counter(w for t in tokens[:150] for w in t)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert rows[i].base_score == pytest.approx(base)
    assert np.mean([rows[i].score - rows[i].base_score for i in range(150, 200)]) > 1


def test_language_model_learns_from_whole_texts(spark):
    pick = random.Random(7)
    pairs = lambda k: " ".join(f"x{i} y{i}" for i in pick.choices(range(8), k=k))
    # Made-up texts whose only pattern comes after a long beginning.
    texts = ["filler " * 600 + pairs(60) for _ in range(150)] + [pairs(40) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    rows = maxent_lm.score_texts(docs, "id", "text", docs.where("id < 150")).where("id >= 150").collect()
    follows = np.mean([r.score for r in rows])
    # The same words in another order, where no "y<i>" comes after its "x<i>".
    mixed = [" ".join(w[::2] + w[3::2] + w[1:2]) for w in (t.split() for t in texts[150:])]
    other = docs.where("id < 150").union(spark.createDataFrame([(150 + i, t) for i, t in enumerate(mixed)], docs.schema))
    rows = maxent_lm.score_texts(other, "id", "text", docs.where("id < 150")).where("id >= 150").collect()
    assert follows - np.mean([r.score for r in rows]) > 10


@pytest.mark.parametrize("head", [maxent_lm.HEAD, 20])
def test_language_model_learns_rare_words(spark, monkeypatch, head):
    monkeypatch.setattr(maxent_lm, "HEAD", head)
    pick = random.Random(8)
    # Made-up pairs of 1,500 equally frequent words.
    texts = [" ".join(f"x{i} y{i}" for i in pick.choices(range(750), k=100)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    rows = maxent_lm.score_texts(docs, "id", "text", docs.where("id < 250")).where("id >= 250").collect()
    assert np.mean([r.score - r.base_score for r in rows]) > 20


def test_language_model_chances_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(maxent_lm, "HEAD", 5)
    words = [f"w{i}" for i in range(40)]
    counts = maxent_lm.count_words(spark.createDataFrame([(" ".join(words[: i + 1]),) for i in range(40)], "text string"))
    model, _ = maxent_lm._start(counts)
    model.weights[:] = np.random.default_rng(1).normal(size=len(model.weights))
    # The leaves of the head, and each way through the bits below the last leaf, after the same word.
    ends = np.arange(1 << model.bits, dtype=np.uint64) << np.uint64(64 - model.bits)
    after = np.concatenate([model.head, ends])
    tokens, at = np.stack([np.full(len(after), 7, np.uint64), after], axis=1).ravel(), np.arange(len(after) + 1) * 2
    leaf = model.find(tokens)[1]
    assert (10 ** model.log10(tokens, leaf, at)[1::2]).sum() == pytest.approx(1, abs=1e-5)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "id bigint, text string, lang string, label int, vector array<bigint>")
    results = [
        trie_bpe.encode_and_decode(none, "id", "text", TOKENIZER),
        ngram_join.link_components(none, "id", "text"),
        decontamination.find_benchmark_items(none, "id", "text", none, "id", "text"),
        inner_product.top_products(none, "id", "vector", F.lit(True)),
        licenses.scan_licenses(none, "id", "text"),
        toxicity.find_toxic_passages(none, "id", "text", toxicity.learn(none, "text", "label")),
        language_id.identify(none, "id", "text", language_id.learn(none, F.col("text"), F.col("lang"), F.col("id"))),
        maxent_lm.score_texts(none, "id", "text", none),
    ]
    warc.write_archives(none, "id", "lang", "text", f"{scratch}/warc")
    token_files.write_token_files(none, "id", "text", TOKENIZER, f"{scratch}/tokens")
    results += [warc.read_payloads(spark, f"{scratch}/warc"), token_files.read_token_files(spark, f"{scratch}/tokens")]
    assert [df.count() for df in results] == [0] * len(results)
