"""Token-id files: whole texts as Huffman-coded ids in id order, and a reader.

A file set is a folder of three Parquet tables.

``codes``: ``(token, length)``, the code length of each token id in bits.  The
codes are canonical: assigned in order of length, then id.

``blocks``: ``(shard, block, ids, n_tokens, first_token, checkpoints, payload)``.
A block holds some whole documents and decodes on its own.  ``payload`` is
their ids' codes, most significant bit first, and ``checkpoints`` has the bit
offset of each ``STEP``-th token, so that many stretches decode side by side.

``shards``: ``(shard, base)``, the number of tokens before each shard.  Shards
and the blocks in them follow document order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpred.llm.arrays import offsets_of, ranges, slices
from linkpred.llm.pieces import PieceEncoder, Vocabulary, byte_alphabet
from linkpred.plans.storage import new_folder

#: Tokens between checkpoints, and in a block (a longer document has its own).
STEP, BLOCK = 128, 65_536
#: No code is longer, which bounds the decoding table to 2 ** LONGEST entries.
LONGEST = 18

_BLOCK_SCHEMA = (
    "shard int, block int, ids array<bigint>, n_tokens array<bigint>, first_token bigint, "
    "checkpoints array<bigint>, payload binary"
)


@cache
def _encoder(path: str) -> PieceEncoder:
    from tokenizers import Tokenizer

    model, alphabet = Tokenizer.from_file(path).model, {i: c for i, c in enumerate(byte_alphabet())}

    def encode(words: list[bytes]) -> list[list[int]]:
        return [[t.id for t in model.tokenize(w.decode("latin-1").translate(alphabet))] for w in words]

    return PieceEncoder(Vocabulary(path), encode)


def encode_texts(docs: DataFrame, id_column: str, text_column: str, tokenizer: str, end_id: int) -> DataFrame:
    """``(id, tokens)`` per row: the text's ids and ``end_id`` as little-endian 16-bit or 32-bit integers."""
    width = "<u2" if max(Vocabulary(tokenizer).tokens) < 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in slices(batches, "text"):
            ids, at = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            ids = np.insert(ids, at[1:], end_id).astype(width)
            data = pa.py_buffer(ids)
            at = (at + np.arange(len(at))) * ids.itemsize
            tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(at), data])
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens.cast(pa.binary())], ["id", "tokens"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id bigint, tokens binary"), width


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code with none over ``longest`` bits, by package-merge.

    ``counts`` are positive.  Round by round, the cheapest items are paired to
    packages and merged with the symbols; walking back from the last round
    tells how many of the rarest symbols need one more bit.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    longest = max(longest, (n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    rounds, costs = [np.ones(n, dtype=bool)], leaves
    for _ in range(longest - 1):
        packages = costs[: len(costs) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        place = np.argsort(merged, kind="stable")
        costs = merged[place]
        rounds.append(place < n)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_leaf in reversed(rounds):
        used = int(is_leaf[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


class Codes:
    """Canonical codes for token ids, from their lengths."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        order = np.lexsort([tokens, lengths])
        tokens, lengths = tokens[order], lengths[order]
        self.longest = int(lengths[-1]) if len(lengths) else 1
        # In code order, each code takes up its share of all strings of the longest length.
        share = np.int64(1) << (self.longest - lengths)
        first = offsets_of(share)
        size = int(tokens.max()) + 1 if len(tokens) else 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[tokens] = (first[:-1] >> (self.longest - lengths)).astype(np.uint64)
        self.length[tokens] = lengths
        self.token_at = np.zeros(1 << self.longest, np.uint32)
        self.length_at = np.ones(1 << self.longest, np.int64)
        self.token_at[: first[-1]] = np.repeat(tokens, share)
        self.length_at[: first[-1]] = np.repeat(lengths, share)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes of ``ids`` one after the other, and the bit offset of each ``STEP``-th."""
        length = self.length[ids]
        total = offsets_of(length)
        start = total[:-1]
        word, room = start >> 6, 64 - (start & 63) - length
        code = self.code[ids]
        here = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
        # Codes are shorter than a 64-bit word, so one starts in each word, and only the last runs over.
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.append(np.add.reduceat(here, first), np.uint64(0))
        over = np.flatnonzero(room < 0)
        words[word[over] + 1] += code[over] << (64 + room[over]).astype(np.uint64)
        return words.astype(">u8").tobytes(), start[::STEP]

    def unpack(self, payload: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of every stretch of ``counts`` codes from the bit offsets ``starts``, side by side."""
        data = np.concatenate([payload, np.zeros(4, np.uint8)]).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        out = np.zeros((STEP, len(starts)), dtype=np.uint32)
        at = starts.copy()
        for k in range(STEP):
            bits = (window[np.minimum(at >> 3, len(window) - 1)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)
            out[k] = self.token_at[bits]
            at += self.length_at[bits]
        return out.T[np.arange(STEP) < counts[:, None]]


def _count(encoded: DataFrame, width: str) -> tuple[np.ndarray, np.ndarray]:
    """Every token id in use and how often; no more rows than the vocabulary has tokens."""

    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), dtype=width)
            found = np.bincount(ids, minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    per_task = encoded.select("tokens").mapInArrow(run, "token bigint, n bigint")
    rows = per_task.groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toPandas()
    return rows["token"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def write_token_files(
    docs: DataFrame, id_column: str, text_column: str, tokenizer: str, folder: str, *, end_id: int = 1
) -> None:
    """Write every text's token ids and an ``end_id`` as a file set in the new ``folder``.

    A null or empty text is just its end id.  Rows without id are left out, rows
    that repeat an id are written each, and other columns are ignored.
    ``tokenizer`` is the path of the tokenizer file, which every executor must
    have.
    """
    spark = docs.sparkSession
    encoded, width = encode_texts(docs, id_column, text_column, tokenizer, end_id)
    plain = new_folder(spark, "token-ids")
    encoded.where(F.col("id").isNotNull()).write.option("compression", "zstd").parquet(plain)
    encoded = spark.read.parquet(plain)
    tokens, counts = _count(encoded, width)
    lengths = code_lengths(counts)
    spark.createDataFrame(
        pa.table({"token": tokens, "length": lengths})
    ).coalesce(1).write.parquet(f"{folder}/codes")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        codes, shard, block, written = Codes(tokens, lengths), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            ids, texts = batch.column("id").to_numpy(), batch.column("tokens").to_pylist()
            sizes = np.array([len(t) for t in texts]) // np.dtype(width).itemsize
            total, first = offsets_of(sizes), 0
            while first < len(sizes):
                last = max(first + 1, int(np.searchsorted(total, total[first] + BLOCK, side="right")) - 1)
                payload, checkpoints = codes.pack(np.frombuffer(b"".join(texts[first:last]), dtype=width))
                row = [shard, block, ids[first:last], sizes[first:last], written, checkpoints, payload]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(row, _block_types())], _block_names()
                )
                written, block, first = written + int(sizes[first:last].sum()), block + 1, last

    ordered = encoded.repartitionByRange("id").sortWithinPartitions("id", "tokens")
    ordered.mapInArrow(blocks, _BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{folder}/blocks")
    # One row per shard, that is, per written partition.
    per_shard = (
        spark.read.parquet(f"{folder}/blocks")
        .groupBy("shard")
        .agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
        .orderBy("shard")
        .collect()
    )
    bases = [0, *accumulate(r.n for r in per_shard)]
    spark.createDataFrame(
        [(r.shard, base) for r, base in zip(per_shard, bases)], "shard int, base bigint"
    ).coalesce(1).write.parquet(f"{folder}/shards")


def _block_names() -> list[str]:
    return ["shard", "block", "ids", "n_tokens", "first_token", "checkpoints", "payload"]


def _block_types() -> list[pa.DataType]:
    longs = pa.list_(pa.int64())
    return [pa.int32(), pa.int32(), longs, longs, pa.int64(), longs, pa.binary()]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a file set: ``(id, start, n_tokens, token_bytes)``.

    ``start`` counts the tokens of all documents before it, and ``token_bytes``
    holds its ids as little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(f"{folder}/codes").toPandas()
    tokens, lengths = table["token"].to_numpy(np.int64), table["length"].to_numpy(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes(tokens, lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                ids, sizes, checkpoints = (
                    block[c].values.to_numpy() for c in ("ids", "n_tokens", "checkpoints")
                )
                n = int(sizes.sum())
                stretches = np.minimum(n - np.arange(len(checkpoints)) * STEP, STEP)
                payload = np.frombuffer(block["payload"].as_buffer(), dtype=np.uint8)
                found = codes.unpack(payload, checkpoints, stretches)
                at = offsets_of(sizes)
                data = pa.BinaryArray.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(found)]
                )
                start = block["base"].as_py() + block["first_token"].as_py() + at[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(start), pa.array(sizes), data], ["id", "start", "n_tokens", "token_bytes"]
                )

    blocks = spark.read.parquet(f"{folder}/blocks").drop("block").join(
        F.broadcast(spark.read.parquet(f"{folder}/shards")), "shard"
    )
    return blocks.mapInArrow(run, "id bigint, start bigint, n_tokens bigint, token_bytes binary")
