"""Language of documents by a small bidirectional gated recurrent network over bytes.

Texts are read in stretches of ``STRETCH`` bytes, each once forwards and once
backwards.  The two states at a byte give that position's probability of each
language, and a document's probabilities are the mean over all its positions.
Thousands of stretches advance together, one byte a step, as numpy arrays with
a column for each.

The network is trained by backpropagation through time on a bounded sample of
labelled documents: about ``SAMPLE`` rows, of which ``SAMPLE_BYTES`` characters
from a random place each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpred.llm.arrays import offsets_of, slices, text_bytes
from linkpred.llm.sizes import even_sample

STRETCH, HIDDEN = 64, 6
SAMPLE, SAMPLE_BYTES = 4_000, 256
STEPS, BATCH, RATE = 160, 256, 0.03
#: What a text without letters gets.
UNDETERMINED = "und"


@dataclass
class Direction:
    """One reading direction: what each byte adds to the gates, and what the state adds.

    Both hold three blocks, for the update gate, the reset gate and the
    candidate state.  A gate is ``(1 + tanh(x)) / 2``.
    """

    byte: np.ndarray  # (3, 256, hidden)
    state: np.ndarray  # (3, hidden, hidden)

    def steps(self, data: np.ndarray, keep: bool = False) -> tuple[list[np.ndarray], list[tuple]]:
        """The state after each row of ``data``, an array of byte by stretch."""
        state, states, kept = np.zeros((data.shape[1], self.state.shape[1]), np.float32), [], []
        for row in data:
            update = np.tanh(self.byte[0].take(row, axis=0) + state @ self.state[0])
            reset = np.tanh(self.byte[1].take(row, axis=0) + state @ self.state[1])
            u = state @ self.state[2]
            candidate = np.tanh(self.byte[2].take(row, axis=0) + u + reset * u)
            new = ((state + candidate) + update * (state - candidate)) * np.float32(0.5)
            if keep:
                kept.append((state, u, update, reset, candidate))
            state = new
            states.append(new)
        return states, kept

    def gradient(self, data: np.ndarray, kept: list[tuple], above: list[np.ndarray]) -> list[np.ndarray]:
        """Gradients of the weights, given those of each state from above, back through time."""
        d_byte, d_weights = np.zeros_like(self.byte), np.zeros_like(self.state)
        d_state, one_hot = np.zeros_like(above[0]), np.eye(256, dtype=np.float32)
        for t in range(len(data) - 1, -1, -1):
            state, u, update, reset, candidate = kept[t]
            d_new = (above[t] + d_state) * np.float32(0.5)
            d_candidate = d_new * (1 - update) * (1 - candidate**2)
            d_update = d_new * (state - candidate) * (1 - update**2)
            d_reset = d_candidate * u * (1 - reset**2)
            d_state, bytes_here = d_new * (1 + update), one_hot[data[t]].T
            inner = (d_update, d_reset, d_candidate * (1 + reset))
            for k, (d_x, d_u) in enumerate(zip((d_update, d_reset, d_candidate), inner)):
                d_byte[k] += bytes_here @ d_x
                d_weights[k] += state.T @ d_u
                d_state += d_u @ self.state[k].T
        return [d_byte, d_weights]


@dataclass
class Network:
    languages: list[str]
    forwards: Direction
    backwards: Direction
    out: np.ndarray  # (languages, 2 * hidden + 1), the last column added as is

    def weights(self) -> list[np.ndarray]:
        return [self.forwards.byte, self.forwards.state, self.backwards.byte, self.backwards.state, self.out]

    def positions(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Probabilities of each language at one position of every stretch.

        States lie between -1 and 1, so the scores are bounded and need no scaling.
        """
        h = ahead.shape[1]
        scores = np.exp(self.out[:, :h] @ ahead.T + (self.out[:, h:-1] @ back.T + self.out[:, -1:]))
        scores /= scores.sum(axis=0)
        return scores

    def read(self, stretches: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The sum of the position probabilities over each stretch, a column each.

        ``stretches`` has a column of bytes for each; those from ``lengths`` on are padding.
        """
        ahead, _ = self.forwards.steps(stretches)
        total = np.zeros((len(self.languages), stretches.shape[1]), np.float32)
        back, _ = self.backwards.steps(stretches[::-1])
        for t, (a, b) in enumerate(zip(ahead, reversed(back))):
            total += self.positions(a, b) * (lengths > t)
        return total


def train(texts: list[bytes], labels: list[str], *, seed: int = 1) -> Network:
    """Fit a network to labelled texts; every position of a text has its label."""
    random = np.random.default_rng(seed)
    # Without labels, every text is undetermined.
    languages = sorted(set(labels)) or [UNDETERMINED]

    def start(*shape: int) -> np.ndarray:
        return random.normal(0, 0.3, shape).astype(np.float32)

    net = Network(
        languages,
        Direction(start(3, 256, HIDDEN), start(3, HIDDEN, HIDDEN)),
        Direction(start(3, 256, HIDDEN), start(3, HIDDEN, HIDDEN)),
        start(len(languages), 2 * HIDDEN + 1),
    )
    pieces = [(t[i : i + STRETCH], k) for t, k in zip(texts, labels) for i in range(0, len(t), STRETCH)]
    if len(languages) == 1 or not pieces:
        return net
    data = np.stack([np.frombuffer(p.ljust(STRETCH), dtype=np.uint8) for p, _ in pieces], axis=1).astype(np.intp)
    wanted = np.array([languages.index(k) for _, k in pieces])
    # Languages count alike, however many texts each has.
    share = 1 / np.bincount(wanted, minlength=len(languages))[wanted]
    mean, square = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    for step in range(1, STEPS + 1):
        chosen = random.choice(len(pieces), BATCH, p=share / share.sum())
        rows, target = data[:, chosen], np.eye(len(languages), dtype=np.float32)[wanted[chosen]].T
        ahead, kept_ahead = net.forwards.steps(rows, keep=True)
        back, kept_back = net.backwards.steps(rows[::-1], keep=True)
        d_out, d_ahead, d_back = np.zeros_like(net.out), [], []
        for a, b in zip(ahead, reversed(back)):
            d = (net.positions(a, b) - target) / (BATCH * STRETCH)
            d_out += np.concatenate([d @ a, d @ b, d.sum(axis=1, keepdims=True)], axis=1)
            d_ahead.append(d.T @ net.out[:, :HIDDEN])
            d_back.append(d.T @ net.out[:, HIDDEN:-1])
        gradients = [
            *net.forwards.gradient(rows, kept_ahead, d_ahead),
            *net.backwards.gradient(rows[::-1], kept_back, d_back[::-1]),
            d_out,
        ]
        # Adam, with a rate that falls to zero.
        rate = RATE * (1 - step / (STEPS + 1))
        for w, g, m, s in zip(net.weights(), gradients, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def predict(net: Network, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and its probability for each text."""
    data, at = text_bytes(column)
    counts = -(-np.diff(at) // STRETCH)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(offsets_of(counts)[:-1], counts)
    start = at[:-1][text] + place * STRETCH
    lengths = np.minimum(at[1:][text] - start, STRETCH)
    padded = np.concatenate([data, np.full(STRETCH, 32, np.uint8)])
    total = np.zeros((len(net.languages), len(counts)))
    steps = np.arange(STRETCH)[:, None]
    for first in range(0, len(text), 1024):
        part = slice(first, first + 1024)
        rows = padded[start[part] + steps].astype(np.intp)
        rows[steps >= lengths[part]] = 32
        found = net.read(rows, lengths[part])
        for k, sums in enumerate(found):
            total[k] += np.bincount(text[part], sums, len(counts))
    share = total / np.maximum(np.diff(at), 1)
    letters = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122), out=letters[1:])
    known = letters[at[1:]] > letters[at[:-1]]
    for i in np.flatnonzero(~known & (np.diff(at) > 0)):
        known[i] = _has_letter(data[at[i] : at[i + 1]].tobytes())
    best = share.argmax(axis=0)
    languages = [net.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
    return languages, np.where(known, np.clip(share.max(axis=0), 0, 1), 0.0)


def learn(docs: DataFrame, text: Column, language: Column, key: Column) -> Network:
    """Train on an even sample by ``key`` of the rows that have a text and a language."""
    span = F.greatest(F.length(text) - SAMPLE_BYTES, F.lit(1))
    part = F.substring(text, (F.pmod(F.hash(key), span) + 1).cast("int"), F.lit(SAMPLE_BYTES))
    labelled = docs.where(text.isNotNull() & (F.length(text) > 0) & language.isNotNull())
    sample = even_sample(labelled, key, SAMPLE).select(F.xxhash64(key).alias("order"), part.alias("text"), language.alias("language"))
    rows = sorted(sample.collect())
    return train([r.text.encode() for r in rows], [r.language for r in rows])


def identify(docs: DataFrame, id_column: str, text_column: str, net: Network) -> DataFrame:
    """Per row: ``(id, language, score)``, the likeliest language and its probability.

    A text that is null or has no letter is ``und`` with score 0.  Repeated rows
    are read each, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            languages, scores = predict(net, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(languages, pa.string()), pa.array(scores)], ["id", "language", "score"]
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, language string, score double")
