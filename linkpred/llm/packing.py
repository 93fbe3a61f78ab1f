"""Documents packed into training sequences of a fixed number of tokens, without padding.

Every worker packs the documents it reads on its own, so nothing is shuffled.
A document of ``n`` tokens first fills ``n // capacity`` sequences.  Its rest
belongs to a class by its length: at most one ``k``-th of the capacity, but
more than one ``k + 1``-th.  A sequence of that class takes exactly ``k`` such
rests, uncut.  The gaps that remain are then filled with pieces of other
documents: those of over half a sequence, which would leave the largest gaps
themselves, and those left over from the classes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpred.llm.arrays import offsets_of, ranges, slices
from linkpred.llm.pieces import byte_alphabet

#: Tokens that a worker packs at once.
BATCH_TOKENS = 4_000_000
#: The split pattern of byte-level vocabularies with leading spaces.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@cache
def byte_encoder(path: str):
    """The byte-level tokenizer file ``path`` (``tokenizers`` JSON, ids in order of merging) as a ``tiktoken`` encoding."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec["pre_tokenizer"]
    if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
        raise ValueError(f"{path} is not a byte-level byte-pair tokenizer")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = {c: b for b, c in enumerate(byte_alphabet())}
    ranks = {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _powers(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pieces of documents of ``lengths`` tokens (1 or more), as rows ``(document, start, length, sequence, offset)``.

    Every sequence is full, but for up to one of each smaller power of two.
    """
    whole, rest = lengths // capacity, lengths % capacity
    doc = np.repeat(np.arange(len(lengths)), whole)
    start = ranges(np.zeros(len(lengths), np.int64), whole) * capacity
    used = len(doc)
    found = [np.stack([doc, start, np.full(used, capacity), np.arange(used), np.zeros(used, np.int64)], axis=1)]

    # Rests by class: complete groups of k share a sequence, the others are cut to fill gaps.
    docs = np.flatnonzero(rest)
    k = capacity // rest[docs]
    docs, k = docs[order := np.argsort(k, kind="stable")], k[order]
    first = np.searchsorted(k, k)
    in_class = np.arange(len(k)) - first
    complete = (in_class < (np.searchsorted(k, k, side="right") - first) // k * k) & (k > 1)
    filler, docs = docs[~complete], docs[complete]
    begins = in_class[complete] % k[complete] == 0
    group = np.cumsum(begins) - 1
    total = np.add.reduceat(rest[docs], np.flatnonzero(begins)) if len(docs) else np.zeros(0, np.int64)

    # Too few tokens for all gaps: the emptiest sequences are taken apart to fill the others.
    by_gap = np.argsort(total, kind="stable")
    tokens = rest[filler].sum() + offsets_of(total[by_gap])
    gaps = (capacity - total).sum() - offsets_of(capacity - total[by_gap])
    apart = np.zeros(len(total), dtype=bool)
    apart[by_gap[: int(np.argmax(tokens >= gaps))]] = True
    filler, docs, group = np.append(filler, docs[apart[group]]), docs[~apart[group]], group[~apart[group]]
    number = np.cumsum(~apart) - 1
    total = total[~apart]
    group = number[group]
    length = rest[docs]
    before = offsets_of(length)[:-1]
    place = before - (offsets_of(total)[:-1])[group]
    found.append(np.stack([docs, whole[docs] * capacity, length, used + group, place], axis=1))

    # The fillers, laid end to end over the gaps and then over new sequences.
    ends = offsets_of(rest[filler])
    left = int(ends[-1] - (capacity - total).sum())
    new = [capacity] * (left // capacity) + _powers(left % capacity)
    room = offsets_of(np.append(capacity - total, np.array(new, np.int64)))
    cuts = np.union1d(ends, room)
    at, length = cuts[:-1], np.diff(cuts)
    source, sequence = (np.searchsorted(x, at, side="right") - 1 for x in (ends, room))
    offset = np.append(total, np.zeros(len(new), np.int64))[sequence] + at - room[sequence]
    start = whole[filler][source] * capacity + at - ends[source]
    found.append(np.stack([filler[source], start, length, used + sequence, offset], axis=1))
    return np.concatenate(found).astype(np.int64)


def pack_documents(
    docs: DataFrame, id_column: str, text_column: str, tokenizer: str, *, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row per piece: ``(id, start, length, tokens, doc_tokens, sequence_id, offset)``.

    A document is its text's ids and ``end_id``.  A piece holds ``length`` of
    them from ``start`` on, as little-endian unsigned 32-bit integers in
    ``tokens``, and stands at ``offset`` in its sequence.  The pieces of a
    sequence join without gaps to ``capacity`` tokens or, for a few of each
    worker, to a smaller power of two.

    A null or empty text is just its end id.  Rows without an id, or that repeat
    one, are packed each for itself, and other columns are ignored.
    ``tokenizer`` is the path of a byte-level tokenizer file, which every executor must have.
    """

    def packed(batch: list[tuple[pa.Array, list[np.ndarray]]], sequence: int) -> tuple[pa.RecordBatch, int]:
        ids = pa.concat_arrays([i for i, _ in batch])
        tokens = [t for _, texts in batch for t in texts]
        lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        flat, at = np.concatenate(tokens), offsets_of(lengths)
        doc, start, length, seq, offset = pack_lengths(lengths, capacity).T
        data = flat[ranges(at[doc] + start, length)]
        cuts = pa.py_buffer((offsets_of(length) * 4).astype(np.int32))
        pieces = pa.BinaryArray.from_buffers(pa.binary(), len(length), [None, cuts, pa.py_buffer(data)])
        longs = (start, length, lengths[doc], seq + sequence, offset)
        start, length, doc_tokens, seq, offset = (pa.array(np.ascontiguousarray(x)) for x in longs)
        columns = [ids.take(pa.array(np.ascontiguousarray(doc))), start, length, pieces, doc_tokens, seq, offset]
        names = ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays(columns, names), int(longs[3].max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = byte_encoder(tokenizer), np.array([end_id], dtype="<u4")
        # Each task numbers its sequences in a range of its own.
        sequence, waiting, held = TaskContext.get().partitionId() << 33, [], 0
        for batch in slices(batches, "text"):
            texts = [
                np.append(encoder.encode_to_numpy(t or "", allowed_special="all"), end).astype("<u4", copy=False)
                for t in batch.column("text").to_pylist()
            ]
            waiting.append((batch.column("id"), texts))
            held += sum(map(len, texts))
            if held >= BATCH_TOKENS:
                out, sequence = packed(waiting, sequence)
                waiting, held = [], 0
                yield out
        if waiting:
            yield packed(waiting, sequence)[0]

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(
        run, "id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
