"""Toxicity of texts from a small recurrent network, trained and run in numpy.

Overlapping windows of words cover a text. Two gated recurrent layers read each
window, one from either end; attention pools their states into one score, and the highest
window decides. A word comes in as its own vector, if training knew it, and as the mean of
vectors of its letter groups, so that unseen and misspelt words have an input too.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.batches import Memo, map_batches
from cartwheel.llm.labelled import fit_logistic, labelled_sample, logistic

WINDOW, STRIDE = 32, 16
WORD_SIZE, LETTER_SIZE, STATE = 6, 6, 8
LETTER_GROUPS = 4096
LETTERS = re.compile(r"[^\W_]+")


def plain_word(chunk: str) -> str:
    """The letters and digits of a piece of text, in small letters."""
    return chunk.lower() if chunk.isalnum() else "".join(LETTERS.findall(chunk)).lower()


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all groups of three bytes in the words, their ends marked, and whose they are."""
    text = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-8"), np.uint8).astype(np.uint32)
    opens = text == ord("<")
    owner = np.cumsum(opens) - 1
    first, second, third = text[:-2], text[1:-1], text[2:]
    inside = ~(opens[1:-1] | opens[2:])
    buckets = (first * 0x9E3779B1 ^ second * 0x85EBCA6B ^ third * 0xC2B2AE35) >> 13
    return (buckets % LETTER_GROUPS)[inside], owner[:-2][inside]


def gate(x: np.ndarray) -> np.ndarray:
    """Logistic function through tanh, which numpy computes faster."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Parameters, forward pass and gradients. Arrays have a leading axis for the two directions."""

    def __init__(self, known: dict[str, int], evidence: np.ndarray, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.known = known  # row 0 of ``words`` is for unknown ones and for padding
        words = np.zeros((len(known) + 1, WORD_SIZE))
        words[1:] = draw(0, 0.05, (len(known), WORD_SIZE))
        words[1:, 0] = evidence
        size = WORD_SIZE + LETTER_SIZE
        self.p = {
            "words": words, "letters": draw(0, 0.1, (LETTER_GROUPS, LETTER_SIZE)),
            "enter": draw(0, 0.4, (2, size, 3 * STATE)), "bias": np.zeros((2, 1, 3 * STATE)),
            "again": draw(0, 0.3, (2, STATE, 3 * STATE)), "look": draw(0, 0.3, 2 * STATE), "out": draw(0, 0.3, 2 * STATE), "shift": np.full(1, -1.0),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def vectors(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        """Inputs for words, the empty word (padding) being all zeros."""
        rows = np.array([self.known.get(w, 0) for w in words])
        flat, owner = letter_groups(words)
        sizes = np.bincount(owner, minlength=len(words))
        letters = np.zeros((len(words), LETTER_SIZE), np.float32)
        np.add.at(letters, owner, self.p["letters"][flat])
        letters /= np.maximum(sizes, 1)[:, None]
        return np.c_[self.p["words"][rows], letters], (rows, owner, flat, sizes)

    def entered(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, for either direction."""
        return vectors @ self.p["enter"] + self.p["bias"]

    def forward(self, gates: np.ndarray, ids: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores (log odds) of windows ``ids`` (window x word), which index ``gates``; 0 is padding."""
        again, n, steps = self.p["again"], len(ids), ids.shape[1]
        states = np.zeros((2, steps + 1, n, STATE), np.float32)
        h = states[:, 0]
        for t in range(steps):
            x = np.stack([gates[0][ids[:, t]], gates[1][ids[:, steps - 1 - t]]])
            s = h @ again
            zr = gate(x[..., : 2 * STATE] + s[..., : 2 * STATE])
            z, r = zr[..., :STATE], zr[..., STATE:]
            c = np.tanh(x[..., 2 * STATE :] + r * s[..., 2 * STATE :])
            if keep is not None:
                keep.append((h, s, z, r, c))
            h = c + z * (h - c)
            states[:, t + 1] = h
        both = np.concatenate([states[0, 1:], states[1, :0:-1]], axis=2)
        look = np.where(ids.T > 0, both @ self.p["look"], np.float32(-30))
        look = np.exp(look - look.max(0))
        look /= look.sum(0)
        pooled = np.einsum("tn,tnh->nh", look, both)
        if keep is not None:
            keep.append((both, look, pooled))
        return pooled @ self.p["out"] + self.p["shift"]

    def gradients(self, words: list[str], ids: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss, by backpropagation through the windows."""
        p, steps = self.p, ids.shape[1]
        vectors, (rows, owner, flat, sizes) = self.vectors(words)
        gates, keep = self.entered(vectors), []
        error = (weights * (logistic(self.forward(gates, ids, keep)) - labels) / len(ids)).astype(np.float32)
        both, look, pooled = keep.pop()
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["out"], g["shift"] = pooled.T @ error, np.array([error.sum()])
        pull = error[:, None] * p["out"]
        by_look = look * (np.einsum("tnh,nh->tn", both, pull) - np.einsum("nh,nh->n", pooled, pull))
        by_look *= ids.T > 0
        g["look"] = np.einsum("tn,tnh->h", by_look, both)
        by_state = look[..., None] * pull + by_look[..., None] * p["look"]
        by_state = np.stack([by_state[..., :STATE], by_state[::-1, :, STATE:]])
        by_gates, back = np.zeros_like(gates), np.zeros((2, len(ids), STATE), np.float32)
        for t in reversed(range(steps)):
            h, s, z, r, c = keep[t]
            back = back + by_state[:, t]
            dc = back * (1 - z) * (1 - c * c)
            dz = back * (h - c) * z * (1 - z)
            dr = dc * s[..., 2 * STATE :] * r * (1 - r)
            ds = np.concatenate([dz, dr, dc * r], axis=2)
            dx = np.concatenate([dz, dr, dc], axis=2)
            g["again"] += h.transpose(0, 2, 1) @ ds
            for side, at in ((0, t), (1, steps - 1 - t)):
                np.add.at(by_gates[side], ids[:, at], dx[side])
            back = back * z + ds @ p["again"].transpose(0, 2, 1)
        g["enter"], g["bias"] = vectors.T @ by_gates, by_gates.sum(1, keepdims=True)
        by_vector = np.einsum("dvg,dsg->vs", by_gates, p["enter"])
        np.add.at(g["words"], rows, by_vector[:, :WORD_SIZE])
        g["words"][0] = 0
        np.add.at(g["letters"], flat, (by_vector[:, WORD_SIZE:] / np.maximum(sizes, 1)[:, None])[owner])
        return g


def windows(lengths: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows over texts whose word ids stand one after another, and how many each text has."""
    counts = np.maximum(1, -(-(lengths - (WINDOW - STRIDE)) // STRIDE))
    owner = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = (nth * STRIDE)[:, None] + np.arange(WINDOW)
    inside = places < lengths[owner][:, None]
    starts = np.cumsum(lengths) - lengths
    padded = np.append(ids, 0)
    return padded[np.where(inside, starts[owner][:, None] + places, len(ids))], counts


class Reader:
    """Scores texts; keeps the gates' inputs of words that it has met, and starts over when full."""

    LIMIT = 300_000

    def __init__(self, network: Network):
        self.network = network
        self.reset()

    def reset(self) -> None:
        self.rows = Memo(self._row, 10**9, 10**9)
        self.words: dict[str, int] = {"": 0}
        self.gates = np.zeros((2, 1024, 3 * STATE), np.float32)
        self.filled = 0

    def _row(self, chunk: str) -> int:
        word = plain_word(chunk)
        return self.words.setdefault(word, len(self.words)) if word else -1

    def ids(self, text: str) -> list[int]:
        return [i for i in map(self.rows.__getitem__, text.split()) if i >= 0]

    def best(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The highest window score of each text and its number of windows."""
        if len(self.rows) > self.LIMIT:
            self.reset()
        by_text = [self.ids(t) for t in texts]
        new = list(self.words)[self.filled :]
        if new:
            if len(self.words) > self.gates.shape[1]:
                more = np.zeros((2, 2 * len(self.words), 3 * STATE), np.float32)
                more[:, : self.filled] = self.gates[:, : self.filled]
                self.gates = more
            self.gates[:, self.filled : len(self.words)] = self.network.entered(self.network.vectors(new)[0])
            self.filled = len(self.words)
        lengths = np.array([len(x) for x in by_text])
        ids, counts = windows(lengths, np.array([i for x in by_text for i in x], np.int32))
        scores = np.concatenate([self.network.forward(self.gates, ids[i : i + 1024]) for i in range(0, len(ids), 1024)])
        return np.maximum.reduceat(scores, np.cumsum(counts) - counts), counts


class ToxicityModel:
    """The network and the regression that turns a text's highest window into a probability."""

    def __init__(self, network: Network, coefficients: np.ndarray):
        self.network, self.coefficients = network, coefficients

    def score(self, reader: Reader, texts: list[str]) -> np.ndarray:
        best, counts = reader.best(texts)
        return logistic(np.c_[best, np.log(counts), np.ones(len(best))] @ self.coefficients)


def fit_toxicity(texts: list[str], labels: np.ndarray, toxic_share: float | None = None, epochs: int = 8, seed: int = 0) -> ToxicityModel | None:
    """Fit on labelled texts; None if either label has fewer than four.

    Labels are for whole texts, so a toxic text teaches by its most suspicious window: at
    first by the words that toxic texts use more often, then by the network's own scores. A
    fifth of the texts is kept for the final regression.
    """
    if min((labels == 1).sum(), (labels == 0).sum()) < 4:
        return None
    share = labels.mean() if toxic_share is None else toxic_share
    random = np.random.default_rng(seed)
    kept = np.zeros(len(texts), bool)
    for y in (0, 1):
        kept[np.flatnonzero(labels == y)[::5]] = True
    train = np.flatnonzero(~kept)
    split = {i: [w for c in texts[i].split() if (w := plain_word(c))] for i in train}
    seen = {y: Counter(w for i in train if labels[i] == y for w in set(split[i])) for y in (0, 1)}
    n1, n0 = (labels[train] == 1).sum(), (labels[train] == 0).sum()
    known, evidence = {}, []
    for word in seen[0] | seen[1]:
        a, b = seen[1][word], seen[0][word]
        if a + b > 2:
            p = (a + b) / (n1 + n0)
            known[word] = len(known) + 1
            evidence.append(np.clip((a / n1 - b / n0) / np.sqrt(p * (1 - p) * (1 / n1 + 1 / n0) + 1e-9), -4, 8) / 4)
    network = Network(known, np.array(evidence), seed)
    vocabulary = {"": 0} | {w: i for i, w in enumerate({w for i in train for w in split[i]} - {""}, 1)}
    names = list(vocabulary)
    hints = np.array([0.0] + [evidence[known[w] - 1] if w in known else 0.0 for w in names[1:]])
    ids, counts = windows(np.array([len(split[i]) for i in train]), np.array([vocabulary[w] for i in train for w in split[i]], np.int64))
    first = np.cumsum(counts) - counts
    suspicion = hints[ids].max(1)
    # One word over and over is junk, not abuse: such windows, of words from clean texts, are clean.
    plain = ids[np.repeat(labels[train] == 0, counts)]
    drawn = plain[random.integers(0, len(plain), len(train) // 4), 0]
    ids, drawn = np.concatenate([ids, np.repeat(drawn[:, None], WINDOW, axis=1)]), np.arange(len(ids), len(ids) + len(drawn))
    epochs = max(epochs, 12_000 // len(train))
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.p.items()}
    step = 0
    for epoch in range(epochs):
        if epoch in (epochs // 3, 2 * epochs // 3):
            gates = network.entered(network.vectors(names)[0])
            suspicion = np.concatenate([network.forward(gates, ids[i : i + 1024]) for i in range(0, len(ids), 1024)])
        top = np.array([f + np.argmax(suspicion[f : f + c]) for f, c in zip(first, counts)])
        clean = labels[train] == 0
        other = first[clean] + (random.random(clean.sum()) * counts[clean]).astype(int)
        chosen, y = np.r_[top, other, drawn], np.r_[labels[train], np.zeros(len(other) + len(drawn))]
        weights = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        order = random.permutation(len(chosen))
        for at in range(0, len(order), 128):
            part = order[at : at + 128]
            used, local = np.unique(np.append(ids[chosen[part]].ravel(), 0), return_inverse=True)
            g = network.gradients([names[i] for i in used], local[:-1].reshape(-1, WINDOW), y[part], weights[part])
            step += 1
            for k, v in network.p.items():
                mean, square = moments[k]
                mean += 0.1 * (g[k] - mean)
                square += 0.01 * (g[k] ** 2 - square)
                v -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    held = np.flatnonzero(kept)
    best, counts = Reader(network).best([texts[i] for i in held])
    y = labels[held]
    weights = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    return ToxicityModel(network, fit_logistic(np.c_[best, np.log(counts)], y, weights))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> ToxicityModel | None:
    """Fit on at most ``per_label`` documents of either ``toxic`` label in ``labels``."""
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    return fit_toxicity(*labelled_sample(docs, labels, "toxic", per_label), toxic_share=share)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each whole text is toxic: ``id_col``, score.

    A null text counts as empty and gets the score of one empty window. Without a model (too
    few labels to fit one) every score is 0.5. Repeated rows get equal scores; other columns
    are ignored whatever their names.
    """

    def start():
        reader = Reader(model.network) if model else None

        def work(keys, texts):
            return keys, model.score(reader, [t or "" for t in texts]) if model else [0.5] * len(keys)

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col), F.col(text_col)), start, f"`{id_col}` {kind}, score double", most=1 << 20)
