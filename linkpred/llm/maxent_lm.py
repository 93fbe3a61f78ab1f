"""A hashed maximum-entropy language model, trained and applied on Spark.

Every word has a place in a binary tree, and its probability is that of the
turns from the root to it.  The ``HEAD`` most frequent words are leaves of a
Huffman tree, so a frequent word takes few turns.  One more leaf leads to all
other words, which part by the bits of their hashes until about one is left at
each end.  Words at the same end have their shares of the counts, with one more
word for all that were never seen.

A turn is a logistic function of weights, one for each feature of the context:
the word before, the two before together, and single words further back (skip
features).  Turn and feature are hashed to a weight, in a table that grows with
the distinct words, up to ``MOST_WEIGHTS`` so that it fits into every task.

Counts are taken over the whole training text.  They give each turn its first
odds, so training starts from plain word frequencies.  In each of ``ROUNDS``
rounds, every task sums the gradient over its part of all training texts, and
the sums are added up per block of weights.  The step is one that can't
overshoot, however many features share a turn.

Counts of the most frequent words are sent to every task.  Those of the rest
are joined to the documents that use them, at any number.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpred.llm.arrays import Words, mix, offsets_of, slices
from linkpred.plans.storage import new_folder

ROUNDS = 3
HEAD = 500_000
#: Weights in the table: a power of two, at least ``PER_WORD`` for each distinct word within these bounds.
PER_WORD, LEAST_WEIGHTS, MOST_WEIGHTS = 4, 1 << 18, 1 << 24
#: Weights whose sums travel together.
BLOCK = 1 << 16
#: Features of a context.
FEATURES = 5
#: Strength of the pull of each weight to zero, in turns seen.
PULL = 1.0
#: Text bytes whose turns are followed at once.
TEXT_BYTES = 300_000
#: Distinct words that a task counts before it hands them on.
COUNTED = 1_000_000
#: Added to every count.
SMOOTHING = 0.1

#: The end of a text is a token too.
_END = np.uint64(0x656E64)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every text and its end, and where each text's begin."""
    words = Words(column)
    return np.insert(words.hashes, words.at[1:], _END), words.at + np.arange(len(words.at))


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over the whole texts of ``docs``, words by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

        for batch in slices(batches, "text"):
            new, n = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
            words, where = np.unique(np.concatenate([words, new]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, n]), len(words)).astype(np.int64)
            if len(words) > COUNTED:
                yield rows()
                words, counts = words[:0], counts[:0]
        yield rows()

    return docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _huffman(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every node, leaves first and the root last: its parent, the log odds of being taken there, and if it is the second branch."""
    parent, total = np.zeros(2 * len(counts) - 1, np.int32), [float(c) for c in counts]
    queue = [(c, i) for i, c in enumerate(total)]
    heapq.heapify(queue)
    odds, second = np.zeros(len(parent), np.float32), np.zeros(len(parent), bool)
    while len(queue) > 1:
        (a, i), (b, j) = heapq.heappop(queue), heapq.heappop(queue)
        parent[i] = parent[j] = len(total)
        odds[i], odds[j], second[j] = np.log(a / b), np.log(b / a), True
        heapq.heappush(queue, (a + b, len(total)))
        total.append(a + b)
    parent[-1] = len(parent) - 1
    return parent, odds, second


@dataclass
class Model:
    """Frequent words with their counts, the tree, and the weights of its turns."""

    head: np.ndarray  # sorted hashes; word i is leaf i of the tree
    counts: np.ndarray
    tokens: int
    distinct: int
    parent: np.ndarray
    odds: np.ndarray
    second: np.ndarray  # whether a node is the second branch of its parent
    bits: int  # of their hashes by which all other words part
    weights: np.ndarray

    def __setstate__(self, state: dict) -> None:
        # Arrays that were sent to a task have a data type object other than numpy's own,
        # with which adding at many places takes a far slower way.
        self.__dict__.update({k: v.view(v.dtype.type) if isinstance(v, np.ndarray) else v for k, v in state.items()})

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are head words, and the leaf of each word."""
        if not len(self.head):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.head, words), len(self.head) - 1)
        known = self.head[at] == words
        return known, np.where(known, at, len(self.head))

    def turns(self, words: np.ndarray, leaf: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """A step of many tokens at a time: which tokens, their weights (a row for each feature), log odds and branches."""
        features = _contexts(words, at)
        shift = np.uint32(33 - len(self.weights).bit_length())

        def step(tokens: np.ndarray, turn: np.ndarray, odds: np.ndarray | np.float32, second: np.ndarray) -> tuple[np.ndarray, ...]:
            turn = turn.astype(np.uint32) * np.uint32(0x85EBCA6B)
            rows = [((f[tokens] ^ turn) * np.uint32(0x9E3779B1) >> shift).astype(np.int64) for f in features]
            scores = sum((self.weights.take(r) for r in rows), np.where(second, odds, -odds))
            return tokens, rows, scores, second

        tokens, node = np.arange(len(words)), leaf
        while True:
            left = self.parent[node] != node
            tokens, node = tokens[left], node[left]
            if not len(tokens):
                break
            above = self.parent[node]
            yield step(tokens, above, self.odds[node], self.second[node])
            node = above
        tokens = np.flatnonzero(leaf == len(self.head))
        for bit in range(self.bits if len(tokens) else 0):
            path = words[tokens] >> np.uint64(63 - bit)
            # Nodes of this part are numbered from the top of the range, away from those of the tree.
            turn = ~((path >> np.uint64(1)) + np.uint64(1 << bit))
            yield step(tokens, turn, np.float32(0), (path & np.uint64(1)).astype(bool))

    def log10(self, words: np.ndarray, leaf: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log10 probability of each token's way through the tree."""
        out = np.zeros(len(words))
        for tokens, _, scores, second in self.turns(words, leaf, at):
            against = np.where(second, -scores, scores)
            out[tokens] -= np.maximum(against, 0) + np.log(1 + np.exp(-np.abs(against)))
        return out / np.log(10)

    def add_gradient(self, words: np.ndarray, at: np.ndarray, sums: np.ndarray, seen: np.ndarray | None) -> None:
        """Add to each weight's gradient and, if asked for, to the number of turns that it took part in."""
        for _, rows, scores, second in self.turns(words, self.find(words)[1], at):
            missed = second - 1 / (1 + np.exp(-scores))
            for r in rows:
                np.add.at(sums, r, missed)
                if seen is not None:
                    np.add.at(seen, r, np.float32(1))


def _contexts(words: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """For each feature, a 32-bit hash of it and its value at every token."""
    before = np.zeros((4, len(words)), np.uint64)
    position = np.arange(len(words)) - np.repeat(at[:-1], np.diff(at))
    for back in range(1, 5):
        here = np.flatnonzero(position >= back)
        before[back - 1, here] = words[here - back]
    keys = [before[0], mix(before[0]) + before[1], before[1], before[2], before[3]]
    return [(mix(k + np.uint64(i + 1)) >> np.uint64(32)).astype(np.uint32) for i, k in enumerate(keys)]


def _short(values: np.ndarray) -> bytes:
    """Numbers in half the space: the upper 16 bits of each, rounded, which keep its size to 0.4 %."""
    return ((values.view(np.uint32) + np.uint32(0x8000)) >> np.uint32(16)).astype(np.uint16).tobytes()


def _long(data: bytes) -> np.ndarray:
    return (np.frombuffer(data, np.uint16).astype(np.uint32) << np.uint32(16)).view(np.float32)


def _start(counts: DataFrame) -> tuple[Model, int]:
    """A model of plain word frequencies, and the least count of a head word."""
    # Counts are few different numbers, rarely more than a word's rank.
    levels = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toPandas()
    words, n = levels["words"].to_numpy(np.int64), levels["n"].to_numpy(np.int64)
    fitting = np.flatnonzero(np.cumsum(words) <= HEAD)
    least = int(n[fitting[-1]]) if len(fitting) else (int(n[0]) + 1 if len(n) else 1)
    head = counts.where(F.col("n") >= least).toPandas()
    hashes, own = head["word"].to_numpy(np.int64).view(np.uint64), head["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    hashes, own = hashes[order], own[order]
    tokens, distinct = int((words * n).sum()), int(words.sum())
    others = distinct - len(own)
    parent, odds, second = _huffman(np.append(own + SMOOTHING, tokens - own.sum() + SMOOTHING * (others + 1)))
    size = min(max(1 << (PER_WORD * distinct).bit_length(), LEAST_WEIGHTS), MOST_WEIGHTS)
    return Model(hashes, own, tokens, distinct, parent, odds, second, others.bit_length(), np.zeros(size, np.float32)), least


def _train(model: Model, docs: DataFrame) -> None:
    """Fit the weights to the whole texts of all ``docs``."""
    context = docs.sparkSession.sparkContext
    # A task for each core, since every task hands on sums for the whole table.
    texts = docs.select("text").coalesce(context.defaultParallelism)
    blocks = len(model.weights) // BLOCK
    kind = "block int, sums binary, seen binary"

    def row(block: int, *parts: np.ndarray | None) -> pa.RecordBatch:
        columns = [pa.array([None if p is None else _short(p)], pa.binary()) for p in parts]
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *columns], ["block", "sums", "seen"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list[np.ndarray | None]] = {}
        for batch in batches:
            for block, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                parts = [None if p is None else _long(p) for p in parts]
                old = totals.get(block)
                totals[block] = parts if old is None else [None if p is None else p + o for p, o in zip(parts, old)]
        for block, parts in totals.items():
            yield row(block, *parts)

    # How many turns each weight took part in is the same in every round.
    seen = np.zeros_like(model.weights)
    for number in range(ROUNDS):
        sent = context.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], first: bool = number == 0) -> Iterator[pa.RecordBatch]:
            own: Model = sent.value
            sums, turns = np.zeros_like(own.weights), np.zeros_like(own.weights) if first else None
            for batch in slices(batches, "text", TEXT_BYTES):
                own.add_gradient(*_tokens(batch.column("text")), sums, turns)
            for block in range(blocks):
                part = slice(block * BLOCK, (block + 1) * BLOCK)
                yield row(block, sums[part], turns[part] if first else None)

        for found in texts.mapInArrow(run, kind).repartition("block").mapInArrow(add, kind).toLocalIterator():
            part = slice(found.block * BLOCK, (found.block + 1) * BLOCK)
            if found.seen is not None:
                seen[part] = _long(found.seen)
            weights = model.weights[part]
            # The curve of a logistic function is 1/4 at most, and each of the features moves the score.
            weights += (_long(found.sums) - PULL / 4 * weights) / (FEATURES * seen[part] + PULL) * 4
        # Nothing of this round is needed again, so its files go too.
        sent.destroy()


def _end(bits: int) -> Column:
    """The end of the tree that a word outside the head comes to: the first ``bits`` bits of its hash."""
    return F.shiftrightunsigned(F.shiftrightunsigned("word", 1), 63 - bits)


def score_texts(docs: DataFrame, id_column: str, text_column: str, training: DataFrame) -> DataFrame:
    """Learn from the ``training`` rows and score all of ``docs``.

    Returns ``(id, n_tokens, n_known, train_tokens, base_score, score)`` per row:
    the log10 probability of the whole text with its end by word frequencies
    alone, and by the model.  A null or empty text is just its end.  Ids must
    not repeat; other columns are ignored.
    """
    spark = docs.sparkSession
    rows, taught = (
        d.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")) for d in (docs, training)
    )
    folder = new_folder(spark, "word-counts")
    count_words(taught).write.parquet(folder)
    counts = spark.read.parquet(folder)
    model, least = _start(counts)
    _train(model, taught)
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        logs = np.append(np.log10(model.counts + SMOOTHING), 0)
        for batch in slices(batches, "text", TEXT_BYTES):
            words, at = _tokens(batch.column("text"))
            known, leaf = model.find(words)
            each = known.astype(np.int64), logs[leaf], model.log10(words, leaf, at)
            sums = [np.add.reduceat(v, at[:-1]) if len(words) else np.zeros(0) for v in each]
            rare = offsets_of(~known)[at]
            tail = pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(words[~known].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(at)), *map(pa.array, sums), tail],
                ["id", "n_tokens", "n_known", "own", "chance", "tail"],
            )

    out = new_folder(spark, "text-scores")
    rows.mapInArrow(
        run, "id bigint, n_tokens bigint, n_known bigint, own double, chance double, tail array<bigint>"
    ).write.parquet(out)
    scored = spark.read.parquet(out)
    tail = counts.where(F.col("n") < least).groupBy(_end(model.bits).alias("end")).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("counts"),
        (F.sum("n") + SMOOTHING * (F.count("n") + 1)).alias("total"),
    )
    rare = scored.select("id", F.explode("tail").alias("word")).withColumn("end", _end(model.bits))
    rare = rare.join(tail, "end", "left").select("id", F.try_element_at("counts", "word").alias("n"), "total")
    own = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    missing = rare.groupBy("id").agg(
        F.sum(own).alias("more"),
        F.sum(own - F.log10(F.coalesce("total", F.lit(SMOOTHING)))).alias("share"),
        F.count("n").alias("found"),
    )
    base = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    return scored.drop("tail").join(missing, "id", "left").select(
        "id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.col("own") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * base).alias("base_score"),
        (F.col("chance") + F.coalesce("share", F.lit(0.0))).alias("score"),
    )
