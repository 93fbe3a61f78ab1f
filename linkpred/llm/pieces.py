"""Word pieces of texts, as a lower-casing byte-pair tokenizer with word ends sees them.

Such a tokenizer file (``tokenizers`` JSON: NFC, white space folded, lower
case, split into words, byte-level alphabet, ``</w>`` at word ends) encodes
each word on its own.  Texts are split here on flat numpy arrays, every
distinct word is encoded once and remembered, and the ids of whole texts are
gathered from that.  How a distinct word is encoded is up to the caller.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
from tokenizers import Regex, normalizers

from linkpred.llm.arrays import offsets_of, ranges, span_hashes

END = "</w>"
#: Words, and pairs of tokens, remembered by a task before it starts afresh.
REMEMBERED = 200_000
#: Code points that are looked up in the tokenizer library at once.
CODE_POINTS = 1 << 14
#: The pre-tokenizer's pattern, which the splitting below follows.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPACE, _LETTER, _NUMBER, _OTHER, _SPECIAL = range(5)
# Special tokens stand in a text as lone surrogates, which valid UTF-8 never holds.
_FIRST_SPECIAL = 0xD800
_SURROGATES = re.compile("([\ud800-\udfff])")


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """The kind and the lower-case form of every code point, by the tokenizer library's own Unicode tables.

    The library takes far more memory than its text does, so it gets a part of the code points at a time.
    """
    kinds = np.full(sys.maxunicode + 1, _OTHER, dtype=np.uint8)
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    # Surrogates stand for special tokens, and İ is taken apart before.
    every = np.delete(lower, [ord("İ"), *range(0xD800, 0xE000)])
    replaced = [
        (normalizers.Replace(Regex(pattern), "\0"), kind)
        for pattern, kind in ((r"\p{L}", _LETTER), (r"\p{N}", _NUMBER), (r"\s", _SPACE))
    ]
    for first in range(0, len(every), CODE_POINTS):
        points = every[first : first + CODE_POINTS]
        text = _text(points)
        lower[points] = _codes(normalizers.Lowercase().normalize_str(text))
        for replace, kind in replaced:
            left = _codes(replace.normalize_str(text))
            kinds[points[(left == 0) & (points != 0)]] = kind
    kinds[_FIRST_SPECIAL : _FIRST_SPECIAL + 1024] = _SPECIAL
    return kinds, lower


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _text(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def _compose(text: str) -> str:
    return text if _SURROGATES.match(text) else normalizers.NFC().normalize_str(text)


class Vocabulary:
    """What a tokenizer file says, checked to be of the kind described above."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END or split["pattern"]["Regex"] != PATTERN:
            raise ValueError(f"{path} is not a lower-casing byte-pair tokenizer with word ends")
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**self.ids, **self.special}.items()}


@cache
def byte_alphabet() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b if b in own else next(rest)) for b in range(256)]


class PieceEncoder:
    """Token ids of whole texts, from ``encode_words`` for distinct words.

    ``encode_words`` takes a list of lower-case words as UTF-8 and returns a
    list of id lists.
    """

    def __init__(self, vocabulary: Vocabulary, encode_words: Callable[[list[bytes]], list[list[int]]]):
        self.vocabulary, self.encode_words = vocabulary, encode_words
        self.special_ids = list(vocabulary.special.values())
        self.special = re.compile("|".join(map(re.escape, vocabulary.special))) if vocabulary.special else None
        self.numbers = {s: chr(_FIRST_SPECIAL + i) for i, s in enumerate(vocabulary.special)}
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = [np.zeros(0, np.int32)]
        self.lengths = [np.zeros(0, np.int64)]

    def _clean(self, text: str) -> str:
        """The text with its special tokens marked, composed (NFC), and without capitals that lower to two characters."""
        if self.special and "<" in text:
            text = self.special.sub(lambda m: self.numbers[m[0]], text)
        if not text.isascii():
            if not unicodedata.is_normalized("NFC", text):
                # Newer Unicode tables, such as Python's, order a few marks differently.
                text = "".join(_compose(part) for part in _SURROGATES.split(text))
            text = text.replace("İ", "i̇")
        return text

    def _spans(self, kinds: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words start and end, by the pattern; texts are parted by white space."""
        start = np.ones(len(kinds), dtype=bool)
        start[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _NUMBER) | (kinds[1:] == _SPECIAL)
        # An apostrophe that is no part of a longer run of signs takes some endings with it.
        for i in np.flatnonzero((low == 39) & start):
            after = low[i + 1 : i + 3]
            if len(after) and chr(after[0]) in "stmd":
                length = 2
            elif len(after) == 2 and chr(after[0]) + chr(after[1]) in ("re", "ve", "ll"):
                length = 3
            else:
                continue
            start[i + 1] = False
            if i + length < len(start):
                start[i + length] = True
        first = np.flatnonzero(start)
        last = np.append(first[1:], len(kinds))
        words = kinds[first] != _SPACE
        return first[words], last[words]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after the other, and where each text's begin."""
        cleaned = [self._clean(t) for t in texts]
        flat = _codes("\n".join(cleaned))
        kinds, lower = _characters()
        low = lower[flat]
        first, last = self._spans(kinds[low], low)
        codes, distinct = pd.factorize(span_hashes(low, first, last))
        if len(self.slots) > REMEMBERED:
            self._forget()
        slots = np.array([self.slots.get(h, -1) for h in distinct.tolist()], dtype=np.int64)
        new = np.flatnonzero(slots < 0)
        if len(new):
            where = np.empty(len(distinct), dtype=np.int64)
            where[codes[::-1]] = np.arange(len(codes))[::-1]
            slots[new] = self._learn(distinct[new], low, first[where[new]], last[where[new]])
        ids, lengths = np.concatenate(self.ids), np.concatenate(self.lengths)
        self.ids, self.lengths = [ids], [lengths]
        starts = offsets_of(lengths)
        word = slots[codes]
        out = ids[ranges(starts[word], lengths[word])]
        text_ends = np.cumsum([len(t) + 1 for t in cleaned]) if cleaned else np.zeros(0, np.int64)
        words_before = np.concatenate([[0], np.searchsorted(first, text_ends)]).astype(np.int64)
        return out, offsets_of(lengths[word])[words_before]

    def _learn(self, hashes: np.ndarray, low: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        at = len(self.slots) + np.arange(len(hashes))
        special = (low[first] >= _FIRST_SPECIAL) & (low[first] < _FIRST_SPECIAL + len(self.special_ids))
        plain = ~special
        joined = _text(low[ranges(first[plain], last[plain] - first[plain])])
        cuts = offsets_of(last[plain] - first[plain]).tolist()
        found = iter(self.encode_words([joined[a:b].encode() for a, b in zip(cuts, cuts[1:])]))
        ids = [[self.special_ids[low[f] - _FIRST_SPECIAL]] if s else next(found) for s, f in zip(special, first)]
        self.slots.update(zip(hashes.tolist(), at.tolist()))
        self.lengths.append(np.array([len(i) for i in ids], dtype=np.int64))
        self.ids.append(np.array([t for i in ids for t in i], dtype=np.int32))
        return at
