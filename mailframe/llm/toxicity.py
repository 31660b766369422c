"""Score texts for toxicity with a bidirectional gated recurrent network.

A text is read in overlapping windows of words.  Each word enters as an
embedding of itself and the mean embedding of its character trigrams.  A
recurrent layer reads the window in both directions, attention pools its
states, and the pooled state gives the window's logit.  A text is as toxic as
its most toxic windows.  The network is trained in numpy on a bounded sample
of labelled texts and applied to all texts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.llm.inputs import held_out, text_passes
from mailframe.llm.word_hashes import hash_split, split_words

WINDOW = 32
STRIDE = 24
STATE = 8
WORD_SIZE = CHAR_SIZE = 8
WORD_BUCKETS = 1 << 14
CHAR_BUCKETS = 1 << 12
# Labelled texts of each class that the network learns from.
TRAINING_TEXTS = 1500
EPOCHS = 10
TEXTS_PER_STEP = 32
LEARNING_RATE = 0.01
DECAY = 1e-4
WINDOWS_PER_PASS = 4096

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Words:
    """The words of some texts as network inputs, and the windows over them."""

    def __init__(self, texts: list[bytes]):
        data, at, self.lengths, counts = split_words([t.translate(_PLAIN) for t in texts])
        self.word = (hash_split(data, at, self.lengths) >> np.uint64(50)).astype(np.int64)
        trigram = data[at - 1].astype(np.uint32) * np.uint32(0x9E3779B1) + data[at].astype(np.uint32) * np.uint32(0x85EBCA77) + data[at + 1].astype(np.uint32) * np.uint32(0xC2B2AE3D)
        self.chars = (trigram >> np.uint32(20)).astype(np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        # The last window of a text ends with its last word; a text shorter than a window is filled with blanks.
        windows = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
        self.owner = np.repeat(np.arange(len(texts)), windows)
        number = np.arange(len(self.owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        offset = np.minimum(number * STRIDE, np.maximum(counts[self.owner] - WINDOW, 0))
        place = offset + np.arange(WINDOW)[:, None]
        self.blank = place >= counts[self.owner]
        self.at = np.where(self.blank, len(self.word), place + (np.cumsum(counts) - counts)[self.owner])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class RecurrentScorer:
    """The network; ``weights`` maps names to arrays."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.weights = {
            "word": draw(WORD_BUCKETS, WORD_SIZE, scale=0.1),
            "char": draw(CHAR_BUCKETS, CHAR_SIZE, scale=0.1),
            "input": draw(WORD_SIZE + CHAR_SIZE, 6 * STATE, scale=0.3),
            "bias": np.zeros(6 * STATE, dtype=np.float32),
            "state": draw(2, STATE, 3 * STATE, scale=0.3),
            "look": draw(2 * STATE, scale=0.3),
            "out": draw(2 * STATE, scale=0.3),
            "shift": np.full(1, -1.0, dtype=np.float32),
        }
        self.prior = 0.0

    def _inputs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Embedding of each word, and what it adds to the gates; a last row stands for the blank."""
        w = self.weights
        embedded = np.zeros((len(words.word) + 1, WORD_SIZE + CHAR_SIZE), dtype=np.float32)
        if len(words.word):
            embedded[:-1, :WORD_SIZE] = w["word"][words.word]
            embedded[:-1, WORD_SIZE:] = np.add.reduceat(w["char"][words.chars], words.first, axis=0) / words.lengths[:, None]
        return embedded, embedded @ w["input"] + w["bias"]

    def _read(self, gates: np.ndarray, at: np.ndarray, way: int, keep: list | None) -> np.ndarray:
        """States (step, window, unit) in one direction; ``keep`` collects what the gradient needs."""
        u = self.weights["state"][way]
        own = gates[:, way * 3 * STATE : (way + 1) * 3 * STATE]
        h = np.zeros((at.shape[1], STATE), dtype=np.float32)
        states = np.empty((WINDOW, *h.shape), dtype=np.float32)
        for t in range(WINDOW) if way == 0 else reversed(range(WINDOW)):
            x, past = own[at[t]], h @ u
            both = _sigmoid(x[:, : 2 * STATE] + past[:, : 2 * STATE])
            update, reset = both[:, :STATE], both[:, STATE:]
            new = np.tanh(x[:, 2 * STATE :] + reset * past[:, 2 * STATE :])
            if keep is not None:
                keep.append((t, h, update, reset, new, past[:, 2 * STATE :]))
            h = new + update * (h - new)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        look = states @ self.weights["look"] - 30 * blank
        look = np.exp(look - look.max(axis=0))
        look /= look.sum(axis=0)
        pooled = np.einsum("tb,tbk->bk", look, states)
        return look, pooled, pooled @ self.weights["out"] + self.weights["shift"][0]

    @staticmethod
    def _worst(logits: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Smooth maximum of each text's window logits, and each window's part in it."""
        top = np.full(texts, -np.inf)
        np.maximum.at(top, owner, logits)
        part = np.exp(2 * (logits - top[owner]))
        part /= np.bincount(owner, weights=part, minlength=texts)[owner]
        return np.bincount(owner, weights=part * logits, minlength=texts), part

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        words = Words(texts)
        _, gates = self._inputs(words)
        logits = []
        for start in range(0, words.at.shape[1], WINDOWS_PER_PASS):
            part = slice(start, start + WINDOWS_PER_PASS)
            states = np.concatenate([self._read(gates, words.at[:, part], way, None) for way in (0, 1)], axis=2)
            logits.append(self._pool(states, words.blank[:, part])[2])
        return _sigmoid(self._worst(np.concatenate(logits), words.owner, len(texts))[0] + self.prior)

    def gradient(self, texts: list[bytes], toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over some texts."""
        w, words = self.weights, Words(texts)
        embedded, gates = self._inputs(words)
        kept: tuple[list, list] = ([], [])
        states = np.concatenate([self._read(gates, words.at, way, kept[way]) for way in (0, 1)], axis=2)
        look, pooled, logits = self._pool(states, words.blank)
        text_logits, part = self._worst(logits, words.owner, len(texts))
        d_logits = (((_sigmoid(text_logits) - toxic) / len(texts))[words.owner] * part).astype(np.float32)
        grad = {"out": pooled.T @ d_logits, "shift": np.array([d_logits.sum()])}
        d_pooled = d_logits[:, None] * w["out"]
        d_look = np.einsum("tbk,bk->tb", states, d_pooled)
        d_look = look * (d_look - (look * d_look).sum(axis=0))
        grad["look"] = np.einsum("tb,tbk->k", d_look, states)
        d_states = look[:, :, None] * d_pooled + d_look[:, :, None] * w["look"]
        d_gates, grad["state"] = np.zeros_like(gates), np.zeros_like(w["state"])
        for way in (0, 1):
            u, d_h = w["state"][way], np.zeros((len(logits), STATE), dtype=np.float32)
            d_x = np.empty((WINDOW, len(logits), 3 * STATE), dtype=np.float32)
            for t, h, update, reset, new, past in reversed(kept[way]):
                d_h = d_h + d_states[t, :, way * STATE : (way + 1) * STATE]
                d_new = d_h * (1 - update) * (1 - new * new)
                d_update = d_h * (h - new) * update * (1 - update)
                d_reset = d_new * past * reset * (1 - reset)
                d_x[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_past = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                grad["state"][way] += h.T @ d_past
                d_h = d_h * update + d_past @ u.T
            d_gates[:, way * 3 * STATE : (way + 1) * 3 * STATE] = _sum_rows(words.at.reshape(-1), d_x.reshape(-1, 3 * STATE), len(gates))
        grad["input"], grad["bias"] = embedded.T @ d_gates, d_gates.sum(axis=0)
        d_embedded = (d_gates @ w["input"].T)[:-1]
        grad["word"] = _sum_rows(words.word, d_embedded[:, :WORD_SIZE], WORD_BUCKETS)
        grad["char"] = _sum_rows(words.chars, np.repeat(d_embedded[:, WORD_SIZE:] / words.lengths[:, None], words.lengths, axis=0), CHAR_BUCKETS)
        return grad

    def fit(self, texts: list[bytes], toxic: np.ndarray, toxic_share: float, seed: int = 0) -> RecurrentScorer:
        """Train with Adam; ``toxic_share`` of all texts is what the scores are adjusted to."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, steps = 0, EPOCHS * -(-len(texts) // TEXTS_PER_STEP)
        for _ in range(EPOCHS):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), TEXTS_PER_STEP):
                own = order[start : start + TEXTS_PER_STEP]
                step += 1
                rate = LEARNING_RATE * (1 - step / (steps + 1))
                for k, g in self.gradient([texts[i] for i in own], toxic[own]).items():
                    g = g + DECAY * self.weights[k]
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.001 * (g * g - spread[k])
                    self.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        sampled = toxic.mean()
        self.prior = float(np.log(toxic_share / (1 - toxic_share)) - np.log(sampled / (1 - sampled)))
        return self


def _sum_rows(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows that share a place."""
    return np.stack([np.bincount(at, weights=rows[:, k], minlength=size) for k in range(rows.shape[1])], axis=1).astype(np.float32)


def learn_toxicity(docs: DataFrame, labels: DataFrame, seed: int = 0) -> RecurrentScorer | None:
    """Train on up to ``TRAINING_TEXTS`` whole texts of each class outside the held-out fold; None if a class has none."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    counts = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    chosen = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(TRAINING_TEXTS) for k in (0, 1)]
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").toPandas().sort_values(["doc_id", "toxic"])
    if sample["toxic"].nunique() < 2:
        return None
    texts = [bytes(t or b"") for t in sample["text"]]
    return RecurrentScorer(seed).fit(texts, sample["toxic"].to_numpy(np.float32), counts[1] / sum(counts.values()), seed)


def score_toxicity(docs: DataFrame, scorer: RecurrentScorer | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic; a column of that name is replaced.

    Null and empty texts are scored as a window of blanks.  Without a trained
    scorer every text gets 0.
    """
    if scorer is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.concatenate([shared.value.score(texts) for texts in text_passes(batch)] or [np.empty(0)]))

    return docs.withColumn("toxicity", score.asNondeterministic()(F.col(text_col).cast("binary")))
