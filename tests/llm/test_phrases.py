"""Collocations against plain counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkpred.llm import phrases, queries
from linkpred.plans.storage import shared_folder


def brute(rows, least=10, share=50, top=2000):
    counts, totals = {}, Counter()
    for group, text in rows:
        group = "und" if group is None else group
        counted = counts.setdefault(group, Counter())
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[group] += len(words)
            for k in (1, 2, 3):
                counted.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for group, f in counts.items():
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        covered = {q for p, n in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * n >= share * f[q]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((group, rank, phrase.decode(), -a, left, right, totals[group], -score))
    return sorted(out)


def text(rnd, n, vocabulary):
    words = [rnd.choice(vocabulary[: rnd.randint(1, len(vocabulary))]) for _ in range(n)]
    return "".join(w + rnd.choice([" ", " ", " ", " ", "  ", " \t", ". ", ",", "\n", "  "]) for w in words)


@pytest.mark.parametrize("index_words", [50, 1_000_000])
def test_equals_plain_counts(spark, index_words):
    rnd = random.Random(index_words)
    vocabulary = "the of New York city, état ÉTAT a b c D 我们 it's x-1 10  ".split(" ") + [f"w{i}" for i in range(40)]
    rows = [(rnd.choice(["en", "en", "de", None, "und", ""]), text(rnd, rnd.randint(0, 60), vocabulary)) for _ in range(500)]
    rows += [("en", None), ("en", ""), ("en", " .,! "), ("en", "Same same SAME same " * 9), ("rare", "once only")]
    # One long text, more than a task splits at once, with a few breaks.
    rows.append(("en", ("long text without breaks " * 60_000 + ". ") * 2))
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, keys int").repartition(3)
    found = phrases.mine_phrases(df, "text", "lang", index_words=index_words)
    assert sorted(map(tuple, found.collect())) == brute(rows)
    few = phrases.mine_phrases(df, "text", "lang", least=3, share=80, top=5)
    assert sorted(map(tuple, few.collect())) == brute(rows, 3, 80, 5)


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string"), "text", "lang").collect() == []


def test_documents(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, queries.collocations(spark, tiny).collect())) == brute(rows)


def test_indexes_are_read_one_by_one(spark):
    """A task's memory doesn't grow with the number of indexes in a file."""
    docs = spark.createDataFrame([(lang, "a b c") for lang in ("de", "en", "fr")], "lang string, text string")
    before = set(Path(shared_folder(spark).removeprefix("file:")).glob("phrase-index-*"))
    phrases.mine_phrases(docs.coalesce(1), "text", "lang")
    (folder,) = set(Path(shared_folder(spark).removeprefix("file:")).glob("phrase-index-*")) - before
    files = [pq.read_metadata(f) for f in folder.glob("*.parquet")]
    assert all(f.num_row_groups == f.num_rows for f in files)
    assert max(f.num_rows for f in files) > 1
