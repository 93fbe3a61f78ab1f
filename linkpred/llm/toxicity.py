"""Toxic passages by maximum-scoring segments of token log-odds, and a calibrated score.

A token is the first ``STEM`` bytes of a word.  Its log-odds compare in how many
toxic and other documents it occurs, with a Dirichlet prior of ``PRIOR``
documents that hold it as often as chance would; so rare words say little.
Along a text each token adds its log-odds less ``DRIFT``, once per text, and a
linear scan finds every maximal segment of positive total.

In texts without toxic passages the best of many chance segments follows an
extreme-value distribution, whose location grows with the logarithm of the
number of words.  It is fitted to the documents labelled as not toxic and turns
segment totals into evidence that long and short texts share.  A logistic curve
on that evidence gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpred.llm.arrays import LETTERS, Words, offsets_of, slices
from linkpred.llm.sizes import small_side

STEM, PRIOR, DRIFT = 6, 30.0, 0.5
#: Tokens in the model at most: those with the highest log-odds.
TERMS = 200_000
#: Bins to one unit of evidence when the logistic curve is fitted.
BINS = 10


@dataclass
class Model:
    tokens: np.ndarray  # sorted hashes of the tokens that speak for toxicity
    odds: np.ndarray
    scale: float = 1.0  # of the extreme-value distribution of chance segments
    location: float = 0.0  # for a text of one word
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, totals: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How far segments exceed the best chance segment of a text of so many words."""
        return totals / self.scale - self.location - np.log(np.maximum(words, 1))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def maximal_segments(values: list[float]) -> list[tuple[int, int, float]]:
    """All maximal segments of positive sum as ``(start, end, sum)``, in linear time.

    After Ruzzo and Tompa: a new positive value is joined to the last segment
    that began lower and ended lower than it does, with all that lies between.
    Each segment remembers the last one before it that began lower, so the
    search never visits what lies between twice.  When none began lower, all
    segments so far are final.
    """
    final: list[tuple[int, int, float]] = []
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, last that began lower
    total = 0.0
    for i, value in enumerate(values):
        before, total = total, total + value
        if value <= 0:
            continue
        start, k = i, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            start, _, before, _, lower = found[k]
            del found[k:]
            k = lower
        if k < 0:
            final += [(a, b, after - low) for a, b, low, after, _ in found]
            found = []
        found.append((start, i + 1, before, total, k))
    return final + [(a, b, after - low) for a, b, low, after, _ in found]


def _segments(model: Model, column: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int, float]]], Words]:
    """Number of words and the maximal segments (in words) of each text."""
    words = Words(column, LETTERS, STEM)
    counts = np.diff(words.at)
    out: list[list[tuple[int, int, float]]] = [[] for _ in counts]
    if not len(model.tokens) or not len(words.hashes):
        return counts, out, words
    place = np.minimum(np.searchsorted(model.tokens, words.hashes), len(model.tokens) - 1)
    hits = np.flatnonzero(model.tokens[place] == words.hashes)
    text = np.searchsorted(words.at, hits, side="right") - 1
    # Only the first occurrence in a text counts.
    order = np.lexsort([hits, place[hits], text])
    first = np.ones(len(hits), dtype=bool)
    first[1:] = (np.diff(text[order]) != 0) | (np.diff(place[hits][order]) != 0)
    keep = np.sort(order[first])
    hits, text = hits[keep], text[keep]
    at = np.searchsorted(text, np.arange(len(counts) + 1))
    for i in np.unique(text):
        own = hits[at[i] : at[i + 1]]
        # What lies between two of these words is one step down.
        gaps = np.diff(own, prepend=own[0] - 1) - 1
        values = np.stack([-DRIFT * gaps, model.odds[place[own]] - DRIFT], axis=1).ravel()
        base = words.at[i]
        out[i] = [
            (int(own[a // 2] - base), int(own[(b - 1) // 2] - base) + 1, total)
            for a, b, total in maximal_segments(values.tolist())
        ]
    return counts, out, words


def _total_evidence(model: Model, counts: np.ndarray, segments: list[list[tuple[int, int, float]]]) -> np.ndarray:
    """The evidence of a text's best segment, and of any other that exceeds chance."""
    at = offsets_of(np.array([max(len(s), 1) for s in segments], dtype=np.int64))
    if len(at) < 2:
        return np.zeros(0)
    totals = np.array([t for s in segments for t in ([x[2] for x in s] or [0.0])])
    evidence = model.evidence(totals, np.repeat(counts, np.diff(at)))
    best = np.maximum.reduceat(evidence, at[:-1])
    return best + np.add.reduceat(np.maximum(evidence, 0), at[:-1]) - np.maximum(best, 0)


def _log_odds(labelled: DataFrame) -> Model:
    """Count in how many documents of either label each token occurs, and keep what speaks for toxicity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), LETTERS, STEM)
            sets = [np.unique(words.hashes[a:b]) for a, b in zip(words.at[:-1], words.at[1:])]
            toxic = np.repeat(batch.column("label").to_numpy(zero_copy_only=False) == 1, [len(s) for s in sets])
            tokens, where = np.unique(np.concatenate(sets), return_inverse=True)
            hits = np.bincount(where, toxic, len(tokens)).astype(np.int64)
            other = np.bincount(where, ~toxic, len(tokens)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens.view(np.int64)), pa.array(hits), pa.array(other)], ["token", "toxic", "other"]
            )

    sizes = labelled.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    if not sizes.toxic or sizes.toxic == sizes.all:
        return Model(np.zeros(0, np.uint64), np.zeros(0), offset=30.0 if sizes.toxic else -30.0, slope=0.0)
    share = sizes.toxic / sizes.all
    counts = labelled.mapInArrow(run, "token bigint, toxic bigint, other bigint").groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    odds = F.log((F.col("toxic") + PRIOR * share) / share) - F.log((F.col("other") + PRIOR * (1 - share)) / (1 - share))
    rows = (
        counts.select("token", odds.alias("odds"))
        .where(F.col("odds") > DRIFT)
        .orderBy(F.desc("odds"), "token")
        .limit(TERMS)
        .toPandas()
    )
    tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return Model(tokens[order], rows["odds"].to_numpy(float)[order])


def _logistic(x: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through weighted points, by Newton's method."""
    b = np.zeros(2)
    design = np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ b, -30, 30)))
        slack = np.array([0.1, 0.001])
        gradient = design.T @ (weight * (wanted - p)) - slack * b
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag(slack)
        step = np.linalg.solve(curve, gradient)
        b += np.clip(step, -2, 2)
    return float(b[0]), float(b[1])


def learn(labelled: DataFrame, text_column: str, label_column: str) -> Model:
    """Learn from every row whose label is 0 or 1 (1: toxic); a null text counts as empty."""
    labelled = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
    labelled = labelled.where(F.col("label").isin(0, 1))
    model = _log_odds(labelled)
    if not len(model.tokens):
        return model

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, segments, _ = _segments(model, batch.column("text"))
            totals = [max((t for _, _, t in s), default=0.0) for s in segments]
            logs = np.log(np.maximum(counts, 1))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(totals, pa.float64()), pa.array(logs)], ["label", "total", "log"])

    chance = labelled.where("label = 0").mapInArrow(best, "label int, total double, log double")
    fit = chance.agg(F.stddev_pop("total").alias("spread"), F.avg("total").alias("total"), F.avg("log").alias("log")).first()
    # Moments of the extreme-value distribution.
    model.scale = max(fit.spread * 6**0.5 / np.pi, 0.1)
    model.location = fit.total / model.scale - fit.log - np.euler_gamma

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, segments, _ = _segments(model, batch.column("text"))
            bins = np.round(np.clip(_total_evidence(model, counts, segments), -100, 100) * BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(bins)], ["label", "bin"])

    # At most 2,001 bins for either label.
    rows = labelled.mapInArrow(evidence, "label int, bin bigint").groupBy("label", "bin").count().toPandas()
    model.slope, model.offset = _logistic(rows["bin"].to_numpy() / BINS, rows["label"].to_numpy(), rows["count"].to_numpy())
    return model


def find_toxic_passages(docs: DataFrame, id_column: str, text_column: str, model: Model) -> DataFrame:
    """Per row: ``(id, score, passages)``.

    ``passages`` has every segment that exceeds chance as ``(start, end, evidence)``,
    in bytes of the UTF-8 text.  A null or empty text has none, and the score of
    a text without evidence.  Repeated rows are scored each, and other columns
    are ignored.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, segments, words = _segments(model, batch.column("text"))
            passages = []
            for i, (n, found) in enumerate(zip(counts, segments)):
                above = [(a, b, float(model.evidence(np.float64(t), n))) for a, b, t in found]
                at, begin = words.at[i], words.text_starts[i]
                passages.append(
                    [
                        {"start": int(words.starts[at + a] - begin), "end": int(words.ends[at + b - 1] - begin), "evidence": e}
                        for a, b, e in above
                        if e > 0
                    ]
                )
            scores = model.score(_total_evidence(model, counts, segments))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, pa.float64()), pa.array(passages, spans)], ["id", "score", "passages"]
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double, passages array<struct<start: bigint, end: bigint, evidence: double>>")


def with_labels(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str) -> DataFrame:
    """``(text, label)`` of the documents that have a label; of several, each counts."""
    known = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.join(small_side(known), "id").select("text", "label")
