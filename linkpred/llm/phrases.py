"""Phrases whose words stand together more often than their parts alone explain.

Each task indexes stretches of its text, one per group (a language), as word
numbers: a Burrows-Wheeler transform has the word before every occurrence, in
order of the words, and a second one of the reversed text has the word after
it, in order of the word and the one before.  A word's occurrences are an
interval of the first.  Sorted by the words before, it becomes the intervals of
all two-word phrases in the second, and the words after these give the phrases
of three words.  So a phrase costs as much as it has occurrences, and no phrase
is ever spelled out until its count over all indexes is known.

Only phrases whose parts are frequent in the whole corpus are extended.  Tasks
know these by a bitmap of fixed size, which may let others pass but misses none.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpred.llm.arrays import SLICE_BYTES, Words, mix, offsets_of, ranges, slices
from linkpred.llm.sizes import small_side
from linkpred.plans.storage import materialize, new_folder

#: Phrases don't reach over these characters, and words end at them and at blanks.
BREAKS = b".,;:!?\n\v\f\r"
#: Bits of the bitmap that tells frequent words or phrases from others.
FILTER_BITS = 1 << 24
#: Parts in which a group's phrases are ranked before the best of all parts are.
PARTS = 64

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(BREAKS)] = True
_WORD = ~_BREAK
_WORD[list(b" \t")] = False
_AT_BREAK = re.compile(b"[" + re.escape(BREAKS) + b"]")
_INDEX = "group string, keys array<bigint>, words array<string>, counts array<bigint>, before binary, after binary"


def _short_texts(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[tuple[list[str], pa.Array]]:
    """The batch's groups and texts; a text over ``limit`` bytes comes in parts that end at a break."""
    groups, texts = batch.column("group").to_pylist(), batch.column("text")
    if batch.num_rows != 1 or not texts[0].is_valid or len(data := texts[0].as_buffer().to_pybytes()) <= limit:
        yield groups, texts
        return
    at = 0
    while at < len(data):
        found = _AT_BREAK.search(data, at + limit)
        end = found.end() if found else len(data)
        yield groups, pa.array([data[at:end].decode()], pa.string())
        at = end


class _Stretch:
    """Words of one group that wait to be indexed: their keys, with a zero before each unbroken run, and spellings."""

    def __init__(self):
        self.keys, self.seen, self.words = [], [], []

    def add(self, words: Words, keys: np.ndarray, chosen: np.ndarray, first: np.ndarray) -> None:
        keys, first = keys[chosen], first[chosen]
        run = np.zeros(len(keys) + int(first.sum()), dtype=np.uint64)
        run[np.arange(len(keys)) + np.cumsum(first)] = keys
        self.keys.append(run)
        distinct, at = np.unique(keys, return_index=True)
        starts, lengths = words.starts[chosen][at], (words.ends - words.starts)[chosen][at]
        data = pa.py_buffer(np.ascontiguousarray(words.data[ranges(starts, lengths)]))
        cuts = pa.py_buffer(offsets_of(lengths).astype(np.int32))
        self.seen.append(distinct)
        self.words.append(pa.StringArray.from_buffers(len(distinct), cuts, data))

    def index(self, group: str) -> list:
        # The first key is a zero, so zeros get number 0, and words the numbers from 1 on.
        number, keys = pd.factorize(np.concatenate(self.keys))
        number, size = number.astype(np.int32), len(keys)
        before, after = np.roll(number, 1), np.roll(number, -1)
        forward = np.argsort(number, kind="stable")
        backward = np.argsort(number * np.int64(size) + before, kind="stable")
        counts = np.bincount(number, minlength=size)
        seen = np.concatenate(self.seen)
        first = np.flatnonzero(~pd.Series(seen).duplicated().to_numpy())
        at = first[pd.Index(seen[first]).get_indexer(keys[1:])]
        spelled = pa.concat_arrays(self.words).take(pa.array(at))
        columns = (before[forward][counts[0] :], after[backward][counts[0] :])
        return [group, keys[1:].view(np.int64), spelled, counts[1:], *(c.astype("<i4").tobytes() for c in columns)]


def _index(batches: Iterator[pa.RecordBatch], index_words: int) -> Iterator[pa.RecordBatch]:
    stretches, held, names = defaultdict(_Stretch), 0, ["group", "keys", "words", "counts", "before", "after"]
    longs = pa.list_(pa.int64())
    kinds = [pa.string(), longs, pa.list_(pa.string()), longs, pa.binary(), pa.binary()]

    def indexed() -> Iterator[pa.RecordBatch]:
        for group, stretch in stretches.items():
            row = stretch.index(group)
            row[2] = pa.ListArray.from_arrays(pa.array([0, len(row[2])], pa.int32()), row[2])
            columns = [c if isinstance(c, pa.Array) else pa.array([c], kind) for c, kind in zip(row, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names)

    for batch in slices(batches, "text"):
        for groups, texts in _short_texts(batch):
            words = Words(texts, _WORD)
            if not len(words.starts):
                continue
            text, run = words.text_index(), np.searchsorted(np.flatnonzero(_BREAK[words.data]), words.starts)
            first = np.ones(len(text), dtype=bool)
            first[1:] = (text[1:] != text[:-1]) | (run[1:] != run[:-1])
            code, distinct = pd.factorize(np.array(groups, dtype=object))
            own = [int.from_bytes(blake2b(g.encode(), digest_size=8).digest()) for g in distinct]
            group = code[text]
            keys = mix(words.hashes ^ np.array(own, dtype=np.uint64)[group])
            for g, name in enumerate(distinct):
                if (chosen := group == g).any():
                    stretches[name].add(words, keys, chosen, first)
            held += len(text)
        if held >= index_words:
            yield from indexed()
            stretches.clear()
            held = 0
    yield from indexed()


class _Filter:
    """A bitmap that holds a bit for each frequent key."""

    def __init__(self, bits: DataFrame):
        """``bits`` has one column of numbers below ``FILTER_BITS``; their bitmap has a fixed size at most."""
        at = F.col(bits.columns[0]) + 1
        rows = bits.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bitmap")
        )
        self.bytes = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for part, bitmap in rows.collect():
            self.bytes[(part - 1) * len(bitmap) : part * len(bitmap)] = np.frombuffer(bitmap, np.uint8)

    def has(self, bits: np.ndarray) -> np.ndarray:
        return self.bytes[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1


def _word_bit(key):
    """The bit of a word, for numpy arrays as for columns."""
    return key.bitwiseAND(F.lit(FILTER_BITS - 1)) if isinstance(key, Column) else (key & (FILTER_BITS - 1))


def _pair_bit(a, b):
    """The bit of a two-word phrase, for numpy arrays as for columns."""
    if isinstance(a, Column):
        return _word_bit(a.bitwiseXOR(F.shiftright(b, 20)))
    return _word_bit(a ^ (b >> 20))


def _groups(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts, and its length."""
    start = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    return start, np.diff(start, append=len(sorted_keys))


class _Reader:
    """One index: extends words to the left and two-word phrases to the right."""

    def __init__(self, row: dict):
        self.keys = np.concatenate([[0], row["keys"].values.to_numpy()])
        self.counts = row["counts"].values.to_numpy()
        self.before = np.frombuffer(row["before"].as_buffer(), "<i4")
        self.after = np.frombuffer(row["after"].as_buffer(), "<i4") if "after" in row else None

    def pairs(self, frequent: _Filter) -> tuple[np.ndarray, ...]:
        """``(first word, second word, start, count)`` of two-word phrases; ``start`` is that of their interval in ``after``."""
        size = len(self.keys)
        word = np.repeat(np.arange(1, size), self.counts)
        extended = np.sort(word * size + self.before)
        start, count = _groups(extended)
        second, first = np.divmod(extended[start], size)
        known = frequent.has(_word_bit(self.keys))
        known[0] = False
        kept = known[first] & known[second]
        return first[kept], second[kept], start[kept], count[kept]

    def triples(self, frequent: _Filter, frequent_pairs: _Filter) -> tuple[np.ndarray, ...]:
        """``(first, second, third word, count)`` of phrases whose two halves are both frequent."""
        size = len(self.keys)
        first, second, start, count = self.pairs(frequent)
        kept = frequent_pairs.has(_pair_bit(self.keys[first], self.keys[second]))
        first, second, start, count = first[kept], second[kept], start[kept], count[kept]
        extended = np.repeat(np.arange(len(first)), count) * size + self.after[ranges(start, count)]
        extended.sort()
        at, count = _groups(extended)
        pair, third = np.divmod(extended[at], size)
        kept = (third > 0) & frequent_pairs.has(_pair_bit(self.keys[second[pair]], self.keys[third]))
        pair, third = pair[kept], third[kept]
        return first[pair], second[pair], third, count[kept]


def _counted(index: DataFrame, names: list[str], least: int, extend) -> DataFrame:
    """Sums over all indexes of what ``extend`` finds in each: word keys under ``names``, and ``n`` of ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                reader = _Reader({c: batch.column(c)[i] for c in batch.schema.names})
                *words, count = extend(reader)
                columns = [pa.array(reader.keys[w]) for w in words] + [pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, [*names, "n"])

    rows = index.mapInArrow(run, ", ".join(f"{c} bigint" for c in [*names, "n"]))
    return materialize(rows.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _cut_score(whole: Column, left: Column, right: Column) -> Column:
    """``floor(1,000,000 * whole ** 2 / (left * right))``, in exact decimals."""
    a, l, r = (c.cast("decimal(15,0)") for c in (whole, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)


def mine_phrases(
    docs: DataFrame,
    text_column: str,
    group_column: str,
    *,
    least: int = 10,
    share: int = 50,
    top: int = 2000,
    index_words: int = 1_000_000,
) -> DataFrame:
    """The ``top`` phrases of two and three words of each group: ``(group, rank, phrase, count, left, right, words, score)``.

    ``count`` covers all occurrences in the group, overlapping ones too, and is
    ``least`` or more.  A phrase is cut in two where that gives it the lowest
    score, a million times ``count ** 2 / (left * right)`` rounded down, with
    ``left`` and ``right`` the counts of its parts.  It is left out if a longer
    phrase of that many occurrences holds it in ``share`` percent of its own.
    ``words`` counts all words of the group.  A task indexes about
    ``index_words`` words together, which changes no result.

    Words are in lower case (A-Z) and end at blanks and at the characters in
    ``BREAKS``, which no phrase spans.  Equal scores rank by count, then by
    phrase.  Null texts are empty, a null group is called ``und``, and other
    columns are ignored.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "phrase-index")
    rows = docs.select(
        F.coalesce(F.col(group_column).cast("string"), F.lit("und")).alias("group"),
        F.col(text_column).cast("string").alias("text"),
    )
    # Spark holds a whole row group in memory, and by default that is a hundred indexes.
    write = rows.mapInArrow(partial(_index, index_words=index_words), _INDEX).write
    write.option("compression", "zstd").option("parquet.block.row.count.limit", 1).parquet(folder)
    index = spark.read.parquet(folder)

    entries = index.select("group", F.inline(F.arrays_zip("keys", "words", "counts")))
    totals = index.groupBy("group").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("words"))
    words = materialize(
        entries.groupBy(F.col("keys").alias("key"))
        .agg(
            F.min("group").alias("group"),
            F.sum("counts").alias("n"),
            F.min("words").alias("word"),
            (F.min(F.struct("group", "words")) == F.max(F.struct("group", "words"))).alias("one"),
        )
        .where((F.col("n") >= least) | ~F.col("one"))
    )
    if words.where(~F.col("one")).limit(1).count():
        raise RuntimeError("two words have the same 64-bit key")
    frequent = _Filter(words.select(_word_bit(F.col("key"))))
    left = index.select("keys", "counts", "before")
    pairs = _counted(left, ["a", "b"], least, lambda r: (lambda p: (p[0], p[1], p[3]))(r.pairs(frequent)))
    frequent_pairs = _Filter(pairs.select(_pair_bit(F.col("a"), F.col("b"))))
    triples = _counted(index.select(*left.columns, "after"), ["a", "b", "c"], least, lambda r: r.triples(frequent, frequent_pairs))

    def with_word(phrases: DataFrame, key: str) -> DataFrame:
        named = words.select(F.col("key").alias(key), F.col("word").alias(f"word_{key}"), F.col("n").alias(f"n_{key}"))
        return phrases.join(named, key)

    def with_pair(phrases: DataFrame, a: str, b: str) -> DataFrame:
        return phrases.join(pairs.select(F.col("a").alias(a), F.col("b").alias(b), F.col("n").alias(f"n_{a}{b}")), [a, b])

    def scored(phrases: DataFrame, words: list[str], cuts: list[tuple[str, str]]) -> DataFrame:
        # The first of the lowest-scoring cuts is the least of these.
        options = [
            F.struct(_cut_score(F.col("n"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("left"), F.col(r).alias("right"))
            for k, (l, r) in enumerate(cuts)
        ]
        return phrases.select(
            "a", F.concat_ws(" ", *words).alias("phrase"), F.col("n").alias("count"), F.array_min(F.array(*options)).alias("cut")
        )

    longest = (
        triples.select("a", "b", F.col("n").alias("longer"))
        .unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), F.col("n").alias("longer")))
        .groupBy("a", "b")
        .agg(F.max("longer").alias("longer"))
    )
    alone = pairs.join(longest, ["a", "b"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * share)
    )
    two = scored(with_word(with_word(alone, "a"), "b"), ["word_a", "word_b"], [("n_a", "n_b")])
    three = triples
    for key in "abc":
        three = with_word(three, key)
    three = with_pair(with_pair(three, "a", "b"), "b", "c")
    three = scored(three, ["word_a", "word_b", "word_c"], [("n_a", "n_bc"), ("n_ab", "n_c")])
    found = two.unionByName(three).join(words.select(F.col("key").alias("a"), "group"), "a").select(
        "group", "phrase", "count", "cut.left", "cut.right", "cut.score"
    )
    order = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    # The best of each part first, so that no task ranks all phrases of a large group.
    part = Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(
        F.col("rank") <= top
    )
    return ranked.join(small_side(materialize(totals)), "group").select(
        "group", F.col("rank").cast("bigint").alias("rank"), "phrase", "count", "left", "right", "words", "score"
    )
