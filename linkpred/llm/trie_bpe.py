"""Byte-pair encoding of whole texts by walking a trie of their distinct words, and decoding.

For each beginning of a word, the last token of its encoding is enough: what
stands before that token is the encoding of a shorter beginning.  Distinct
words in byte order are a depth-first walk of their trie, so each shared
beginning gets its last token once, and only the rest of a word is new work.

A token can follow another if encoding the two together keeps them apart.
That is decided by their merges alone: merges happen in order of rank, so the
two stay apart unless the symbols that face each other merge before either is
used up by a merge on its own side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpred.llm.arrays import slices
from linkpred.llm.pieces import END, REMEMBERED, PieceEncoder, Vocabulary, byte_alphabet


class TrieEncoder:
    """Encodes lists of distinct words, given as UTF-8."""

    def __init__(self, vocabulary: Vocabulary):
        ids, alphabet = vocabulary.ids, byte_alphabet()
        byte_of = {c: bytes([b]) for b, c in enumerate(alphabet)}
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        made = {a + b for a, b in vocabulary.merges}
        for token, i in ids.items():
            ends = token.endswith(END) and token != END
            body = token[: -len(END)] if ends else token
            if token in made or len(body) == 1:
                (self.final if ends else self.inner)[b"".join(map(byte_of.__getitem__, body))] = i
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(vocabulary.merges):
            self.rank[ids[a], ids[b]] = rank
            self.parts[ids[a + b]] = (ids[a], ids[b], rank)
        self.apart: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols at one side of a token as it grows, each with the rank of the merge that uses it up."""
        edge: list[tuple[int, float]] = [(token, float("inf"))]
        while token in self.parts:
            rank = self.parts[token][2]
            token = self.parts[token][side]
            edge.append((token, rank))
        return edge[::-1]

    def stay_apart(self, left: int, right: int) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            a, b, i, j, known = self._edge(left, 1), self._edge(right, 0), 0, 0, None
            while known is None:
                (x, x_used), (y, y_used) = a[i], b[j]
                rank = self.rank.get((x, y), float("inf"))
                # Of equal merges the leftmost goes first.
                if rank < x_used and rank <= y_used and rank != float("inf"):
                    known = False
                elif x_used == y_used == float("inf"):
                    known = True
                elif x_used <= y_used:
                    i += 1
                else:
                    j += 1
            self.apart[left, right] = known
        return known

    def _last(self, word: bytes, end: int, tokens: dict[bytes, int], last: list[int]) -> tuple[int, int]:
        """The one token that can end ``word[:end]``, and its length; most are short."""
        apart = self.apart
        for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
            token = tokens.get(word[start:end])
            if token is None:
                continue
            fits = apart.get((last[start], token)) if start else True
            if fits or (fits is None and self.stay_apart(last[start], token)):
                return token, end - start
        raise ValueError(f"the vocabulary lacks bytes of {word!r}")

    def __call__(self, words: list[bytes]) -> list[list[int]]:
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        out: list[list[int]] = [[]] * len(words)
        longest = max(map(len, words), default=0) + 1
        last, size = [0] * longest, [0] * longest
        before, known = b"", 0
        for place in sorted(range(len(words)), key=words.__getitem__):
            word = words[place]
            # States up to the beginning shared with the word before still hold.
            shared = 0
            for x, y in zip(word, before[:known]):
                if x != y:
                    break
                shared += 1
            for end in range(shared + 1, len(word)):
                last[end], size[end] = self._last(word, end, self.inner, last)
            before, known = word, max(len(word) - 1, shared)
            token, length = self._last(word, len(word), self.final, last)
            ids, at = [token], len(word) - length
            while at:
                ids.append(last[at])
                at -= size[at]
            out[place] = ids[::-1]
        return out


class Decoder:
    """Texts of token ids, written as the vocabulary spells them, with a blank between tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.spelled = [vocabulary.tokens.get(i, "") for i in range(max(vocabulary.tokens) + 1)]

    def __call__(self, ids: np.ndarray) -> str:
        return " ".join(map(self.spelled.__getitem__, ids.tolist()))


@cache
def _tools(path: str) -> tuple[PieceEncoder, Decoder]:
    vocabulary = Vocabulary(path)
    return PieceEncoder(vocabulary, TrieEncoder(vocabulary)), Decoder(vocabulary)


def encode_and_decode(docs: DataFrame, id_column: str, text_column: str, tokenizer: str) -> DataFrame:
    """Per row: ``(id, n_tokens, token_bytes, decoded)``.

    ``token_bytes`` holds the ids as little-endian unsigned 32-bit integers and
    ``decoded`` is the text read back from them.  ``tokenizer`` is the path of
    the tokenizer file, which every executor must have.  A null or empty text
    has no tokens; repeated rows are encoded each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _tools(tokenizer)
        for batch in slices(batches, "text"):
            ids, at = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            spans = [ids[a:b] for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.diff(at)),
                    pa.array([s.astype("<u4").tobytes() for s in spans], pa.binary()),
                    pa.array([decoder(s) for s in spans], pa.string()),
                ],
                ["id", "n_tokens", "token_bytes", "decoded"],
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens bigint, token_bytes binary, decoded string")
