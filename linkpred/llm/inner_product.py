"""Exact top-k inner products of a set of query vectors with all vectors.

The vectors are dealt out by length, longest first, so a task works through
buckets of similar length.  Once a query has ``k`` results, its lowest score
tells what cosine a vector of the next bucket needs (its local threshold):

* over 1, the bucket is skipped for the query;
* if high, only vectors whose coordinate at the query's largest one lies in the
  range that this cosine allows are multiplied;
* else the whole bucket is.

All products that remain are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpred.llm.arrays import offsets_of

#: Vectors in a bucket, and queries that are sent to the tasks at once.
BUCKET, QUERIES = 4_096, 16_384
#: Local threshold from which a bucket is pruned by a coordinate.
COORDINATE = 0.7

_RESULT = "query_id bigint, vec_id bigint, score bigint"


def _matrix(ids: np.ndarray, column: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and rows of whole numbers by number of components."""
    at = column.offsets.to_numpy()
    values, sizes = column.values.to_numpy(zero_copy_only=False), np.diff(at)
    out = {}
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        out[int(size)] = ids[rows], values[at[rows][:, None] + np.arange(size)]
    return out


class Search:
    """Best results so far of queries with the same number of components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.whole, self.vectors = vectors, vectors.astype(np.float64)
        self.length = np.sqrt((self.vectors**2).sum(axis=1))
        self.focus = np.abs(self.vectors).argmax(axis=1)
        self.query = np.zeros(0, np.int64)
        self.found = np.zeros(0, np.int64)
        self.score = np.zeros(0, np.int64)
        self.lowest = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in a bucket of vectors."""
        values = vectors.astype(np.float64)
        lengths = np.sqrt((values**2).sum(axis=1))
        longest = lengths.max()
        with np.errstate(divide="ignore", invalid="ignore"):
            threshold = np.where(self.lowest > 0, self.lowest / (self.length * longest), -1.0)
        # Doubles add whole numbers exactly up to 2 ** 53; room for rounding is left in the bounds.
        exact = self.length.max() * longest < 2**52
        full = np.flatnonzero(threshold < COORDINATE)
        if len(full):
            scores = self.vectors[full] @ values.T if exact else self.whole[full] @ vectors.T
            self._keep(full, ids, scores)
        units = values / np.maximum(lengths, 1e-300)[:, None]
        for q in np.flatnonzero((threshold >= COORDINATE) & (threshold <= 1 + 1e-9)):
            # The angle to the query bounds how far a coordinate can be from the query's.
            at, t = self.focus[q], min(threshold[q], 1.0)
            own = self.vectors[q, at] / self.length[q]
            reach = np.sqrt((1 - t * t) * max(1 - own * own, 0)) + 1e-6
            near = np.flatnonzero(units[:, at] * np.sign(own) >= abs(own) * t - reach)
            if len(near):
                self._keep(np.array([q]), ids[near], self.whole[q : q + 1] @ vectors[near].T)

    def _keep(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = np.where(self.ids[queries][:, None] == ids, -np.inf, scores) if scores.dtype == float else np.where(
            self.ids[queries][:, None] == ids, np.iinfo(np.int64).min, scores
        )
        if len(ids) > self.k:
            kth = np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
        else:
            kth = scores.min(axis=1)
        row, col = np.nonzero(scores >= np.maximum(kth, self.lowest[queries])[:, None])
        own = self.ids[queries[row]] != ids[col]
        row, col = row[own], col[own]
        query = np.concatenate([self.query, queries[row]])
        found = np.concatenate([self.found, ids[col]])
        score = np.concatenate([self.score, scores[row, col].astype(np.int64)])
        order = np.lexsort([found, -score, query])
        query, found, score = query[order], found[order], score[order]
        first = np.searchsorted(query, query)
        best = np.arange(len(query)) - first < self.k
        self.query, self.found, self.score = query[best], found[best], score[best]
        count = np.bincount(self.query, minlength=len(self.ids))
        ends = offsets_of(count)[1:] - 1
        filled = count == self.k
        self.lowest[filled] = self.score[ends[filled]]


def top_products(vectors: DataFrame, id_column: str, vector_column: str, queries, *, k: int = 5) -> DataFrame:
    """Per query and rank from 1: ``(query_id, rank, vec_id, score)``.

    ``queries`` is a condition on the rows of ``vectors``; every other row is a
    candidate for each.  Components are whole numbers.  Of equal scores the
    smaller id comes first.  Vectors that are null, empty or hold a null take no
    part, and vectors with different numbers of components aren't compared.
    Rows that repeat an id count as one vector each, but never for a query of
    that id.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    vector, i = F.col(vector_column), F.col(id_column).cast("bigint")
    usable = vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull()) & i.isNotNull()
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    rows = vectors.where(usable).select(i.alias("id"), vector.cast("array<bigint>").alias("vector"), queries.alias("is_query"))
    asked = rows.where("is_query")
    parts = -(-asked.count() // QUERIES)
    dealt = rows.select("id", "vector", length.alias("length")).repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))

    def search(part: int) -> DataFrame:
        table = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).select("id", "vector").toArrow().combine_chunks()
        block = {
            size: found
            for size, found in _matrix(table["id"].to_numpy(), table["vector"].combine_chunks()).items()
        } if table.num_rows else {}
        sent = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = {size: Search(*found, k) for size, found in sent.value.items()}
            for batch in batches:
                for first in range(0, batch.num_rows, BUCKET):
                    bucket = batch.slice(first, BUCKET)
                    for size, (ids, values) in _matrix(bucket["id"].to_numpy(), bucket["vector"]).items():
                        if size in searches:
                            searches[size].add(ids, values)
            for s in searches.values():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s.ids[s.query]), pa.array(s.found), pa.array(s.score)], ["query_id", "vec_id", "score"]
                )

        return dealt.select("id", "vector").mapInArrow(run, _RESULT)

    found = [search(part) for part in range(parts)]
    every = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], _RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        every.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
