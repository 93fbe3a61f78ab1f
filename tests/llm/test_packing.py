"""Packing: every token in one piece, full sequences, most documents whole."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from linkpred.llm import packing


def check(pieces, lengths, capacity):
    """``pieces``: (document, start, length, sequence, offset)."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in pieces:
        assert length > 0
        by_doc[doc].append((start, length))
        by_sequence[sequence].append((offset, length))
    assert len(by_doc) == len(lengths)
    for doc, parts in by_doc.items():
        assert joined(parts) == lengths[doc]
    sizes = [joined(parts) for parts in by_sequence.values()]
    assert all(s <= capacity and (s == capacity or s & (s - 1) == 0) for s in sizes)
    return sizes


def joined(parts):
    end = 0
    for start, length in sorted(parts):
        assert start == end
        end += length
    return end


@pytest.mark.parametrize("capacity", [8, 100, 2048])
@pytest.mark.parametrize("kind", ["short", "half", "over half", "mixed", "long", "one", "equal"])
def test_lengths(capacity, kind):
    rng = np.random.default_rng(capacity)
    lengths = {
        "short": rng.integers(1, capacity // 3, 700),
        "half": np.full(31, capacity // 2),
        "over half": rng.integers(capacity // 2 + 1, capacity, 50),
        "mixed": np.minimum(rng.lognormal(np.log(capacity) - 1.5, 1.5, 3000).astype(int) + 1, 50 * capacity),
        "long": rng.integers(5 * capacity, 9 * capacity, 20),
        "one": np.array([1]),
        "equal": np.full(500, capacity // 3 + 1),
    }[kind]
    pieces = packing.pack_lengths(lengths.astype(np.int64), capacity)
    sizes = check(pieces.tolist(), lengths, capacity)
    assert sum(s < capacity for s in sizes) <= capacity.bit_length()
    # No more cuts than sequences, as if all texts were joined and then cut.
    assert len(pieces) <= len(lengths) + len(sizes)


def test_documents(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Some text, 12 times. " * 12, None, "", "<|endoftext|> isn't ͸  \n\n x", " " * 300_000 + "ÿ我", "a" * 90_000]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts * 40)]
    docs = spark.createDataFrame(rows, "k long, body string, tokens string, start int").repartition(3)
    found = packing.pack_documents(docs, "k", "body", path).collect()
    own = Tokenizer.from_file(path)
    want = [own.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    check([(r.id, r.start, r.length, r.sequence_id, r.offset) for r in found], [len(want[i % 6]) for i in range(240)], 2048)
    for r in found:
        assert np.frombuffer(r.tokens, "<u4").tolist() == want[r.id % 6][r.start : r.start + r.length]
        assert r.doc_tokens == len(want[r.id % 6])
    assert packing.pack_documents(docs.limit(0), "k", "body", path).collect() == []
