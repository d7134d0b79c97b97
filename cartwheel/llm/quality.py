"""Text quality by compression with two dictionaries.

One zstandard dictionary is built from good texts and one from bad ones. A text is like the
kind whose dictionary makes it smaller; the difference of the two compressed sizes, relative
to their sum, is turned into a probability by a logistic regression.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.batches import keep_rows, map_batches
from cartwheel.llm.labelled import fit_logistic, labelled_sample, logistic

#: Bytes compressed at a time: a dictionary helps most with the beginning of its input.
BLOCK = 1500
DICTIONARY_BYTES = 110_000


def blocks(text: str, size: int = BLOCK) -> list[bytes]:
    raw = text.encode("utf-8")
    return [raw[i : i + size] for i in range(0, len(raw), size)] or [b""]


def dictionary(texts: list[str], others: list[str]) -> bytes:
    """A dictionary of the lines that only ``texts`` have, each once: lines that many
    documents share say nothing about a kind."""
    shared = {line for t in others for line in t.split("\n")}
    own = ["\n".join(x for x in dict.fromkeys(t.split("\n")) if x not in shared) for t in texts]
    samples = [b for t in own for b in blocks(t, 1000)]
    random.Random(0).shuffle(samples)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it stands
        return b"".join(samples)[:DICTIONARY_BYTES] + b"\0" * 8


@dataclass
class QualityModel:
    """Two dictionaries and the regression over what they give."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        return [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), **plain) for d in (self.good, self.bad)]

    def score(self, measures: np.ndarray) -> np.ndarray:
        x = (measures - self.centre) / self.spread
        return logistic(np.c_[x, np.ones(len(x))] @ self.coefficients)


def measure(text: str, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, ...]:
    """The normalised difference of the compressed sizes, how far the text can be compressed
    at all, and its length, which says how much the difference means."""
    parts = blocks(text)
    by_good, by_bad = (sum(len(c.compress(b)) for b in parts) for c in compressors)
    size = sum(map(len, parts))
    difference = (by_bad - by_good) / (by_bad + by_good)
    rate, length = np.log((by_good + by_bad) / 2 / max(size, 1)), np.log(size + 10)
    return difference, rate, max(rate, -1.5), length, difference * length


def fit_quality(texts: list[str], labels: np.ndarray, good_share: float | None = None) -> QualityModel | None:
    """Fit on labelled texts: half of them make the dictionaries, half the regression.

    ``good_share`` is the share of good texts where the model is used, by default theirs here.
    Returns None if either label has fewer than four texts.
    """
    good, bad = ([t for t, y in zip(texts, labels) if y == k] for k in (1, 0))
    if min(len(good), len(bad)) < 4:
        return None
    share = len(good) / len(texts) if good_share is None else good_share
    model = QualityModel(dictionary(good[::2], bad[::2]), dictionary(bad[::2], good[::2]), np.zeros(5), np.ones(5), np.zeros(6))
    compressors = model.compressors()
    rest = good[1::2] + bad[1::2]
    y = np.r_[np.ones(len(good) // 2), np.zeros(len(bad) // 2)]
    x = np.array([measure(t, compressors) for t in rest])
    model.centre, model.spread = x.mean(0), x.std(0) + 1e-6
    weights = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    model.coefficients = fit_logistic((x - model.centre) / model.spread, y, weights)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> QualityModel | None:
    """Fit on at most ``per_label`` documents of either ``quality`` in ``labels``."""
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return fit_quality(*labelled_sample(docs, labels, "quality", per_label), good_share=share)


def scorer(model: QualityModel | None) -> Callable[[list[str | None]], np.ndarray]:
    """A function that scores lists of texts, for one task."""
    compressors = model.compressors() if model else []

    def score(texts: list[str | None]) -> np.ndarray:
        if not model or not texts:
            return np.full(len(texts), 0.5)
        return model.score(np.array([measure(t or "", compressors) for t in texts]))

    return score


def good_texts(docs: DataFrame, model: QualityModel | None, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, unchanged; see :func:`score_quality`.

    Each row is judged by its text alone, so null and repeated ids make no difference.
    """

    def start():
        score = scorer(model)
        return lambda texts: score(texts) >= least

    return keep_rows(docs, start, text_col)


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each whole text is good: ``id_col``, score.

    A null text counts as empty and gets the score of an empty text. Without a model (too few
    labels to fit one) every score is 0.5. Repeated rows get equal scores; other columns are
    ignored whatever their names.
    """

    def start():
        score = scorer(model)
        return lambda keys, texts: (keys, score(texts))

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col), F.col(text_col)), start, f"`{id_col}` {kind}, score double")
