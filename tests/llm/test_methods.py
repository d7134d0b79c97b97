"""Inner workings of corpus operators against plain, slow versions of the same definitions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from cartwheel.llm import fingerprints as fp
from cartwheel.llm import language as lang
from cartwheel.llm import toxicity as tox
from cartwheel.llm.scratch import Scratch


def inner_hash(run: str) -> int:
    value = 0
    for i, letter in enumerate(run):
        value = (value * int(fp.ODD) + ord(letter)) % 2**64 if i else ord(letter)
    value = (value ^ value >> 32) * int(fp.ODD) % 2**64
    return value ^ value >> 29


@pytest.mark.parametrize("letters, size", [("ab", 90), ("abcdefgh 日é", 600), ("xyz", 16), ("xyz", 15)])
def test_anchors_are_the_closed_syncmers(letters, size):
    draw = random.Random(size)
    text = "".join(draw.choice(letters) for _ in range(size))
    expected = {}
    for at in range(len(text) - fp.K + 1):
        run = text[at : at + fp.K]
        hashes = [inner_hash(run[i : i + fp.S]) for i in range(fp.K - fp.S + 1)]
        # Whether a run is an anchor, and its hash, must not depend on what surrounds it.
        alone = fp.anchors(run).tolist()
        assert len(alone) == (min(hashes) in (hashes[0], hashes[-1]))
        for h in alone:
            expected.setdefault(h, at)
    found = fp.anchors(text).tolist()
    smallest = sorted(expected)[: max(fp.LEAST, sum(h < fp.CUT for h in expected))]
    assert found == sorted(smallest, key=expected.get)


def test_gradients_of_the_toxicity_network():
    words = ["", "river", "dimwit", "stone", "unseen", "garden"]
    network = tox.Network({"river": 1, "dimwit": 2, "stone": 3}, np.array([0.1, 1.0, -0.2]), seed=3)
    draw = np.random.default_rng(5)
    ids = draw.integers(1, len(words), (7, 6))
    ids[2, 3:] = ids[4, 1:] = 0  # shorter windows
    labels, weights = draw.integers(0, 2, 7), draw.uniform(0.5, 2, 7)

    def loss() -> float:
        odds = network.forward(network.entered(network.vectors(words)[0]), ids).astype(float)
        return float((weights * (np.logaddexp(0, odds) - labels * odds)).sum() / len(ids))

    gradients = network.gradients(words, ids, labels, weights)
    assert set(gradients) == set(network.p)
    for name, gradient in gradients.items():
        kept = network.p[name]
        # Along the gradient the loss must rise by its length. The row of unknown words is never trained.
        length = float(np.sqrt((gradient.astype(float) ** 2).sum()))
        step = gradient / length * 0.02
        network.p[name] = (kept + step).astype(np.float32)
        above = loss()
        network.p[name] = (kept - step).astype(np.float32)
        below = loss()
        network.p[name] = kept
        assert (above - below) / 0.04 == pytest.approx(length, rel=0.02, abs=1e-4), name


def posteriors(pages, model):
    """Languages and confidences of (id, text, declared, host, suffix), page by page."""
    names = [*model.languages, lang.UNKNOWN]
    own = {}
    for key, text, declared, _, _ in pages:
        odds = [float(s) for s in model.scores([text or ""])[0][0]]
        if declared in model.languages:
            odds = [s + math.log(1 - lang.WRONG if n == declared else lang.WRONG / len(names)) for s, n in zip(odds, names)]
        likely = [math.exp(s - max(odds)) for s in odds]
        own[key] = [p / sum(likely) for p in likely]
    hosts, suffixes = defaultdict(list), defaultdict(list)
    for key, _, _, host, suffix in pages:
        hosts[suffix or "", host or ""].append(own[key])
        suffixes[suffix or ""].append(own[key])

    def total(rows, i):
        return sum(r[i] for r in rows)

    for key, text, _, host, suffix in pages:
        on_host, under_suffix, joint = hosts[suffix or "", host or ""], suffixes[suffix or ""], []
        for i in range(len(names)):
            everywhere = (total(own.values(), i) + 1) / (len(pages) + len(names))
            near = (total(under_suffix, i) + lang.PRIOR_PAGES * everywhere) / (len(under_suffix) + lang.PRIOR_PAGES)
            others = total(on_host, i) - own[key][i]
            joint.append(own[key][i] * (others + lang.PRIOR_PAGES * near) / (len(on_host) - 1 + lang.PRIOR_PAGES))
        yield key, names[joint.index(max(joint))], max(joint) / sum(joint)


def test_language_posteriors_equal_those_page_by_page(spark):
    draw = random.Random(8)
    # Made-up languages that share most of their words.
    shared = ["tora", "minu", "salek", "doru"]
    own = {"aa": [*shared, "ventik", "ollo"], "bb": [*shared, "grüsch", "hemp"], "cc": [*shared, "zazi", "quop"]}

    def text(language, n):
        return " ".join(draw.choice(own[language]) for _ in range(n))

    model = lang.train_language(spark.createDataFrame([(text(k, 200), k) for k in own], "text string, lang string"))
    pages = []
    for i in range(120):
        language = draw.choice(list(own))
        # Half of all pages lie on one host; some have no address.
        host, suffix = draw.choice([("big.x", "x")] * 3 + [(f"{language}.x", "x"), (f"{language}.y", "y"), (None, None)])
        pages.append((i, text(language, draw.choice([1, 2, 6])), draw.choice([None, language, "aa", "zz"]), host, suffix))
    table = spark.createDataFrame(pages, "id long, text string, declared string, host string, suffix string")
    with Scratch(spark) as scratch:
        found = {r.id: (r.lang, r.confidence) for r in lang.identify_languages(table, model, scratch, least=0.0).collect()}
    expected = {key: (name, pytest.approx(p, rel=1e-6)) for key, name, p in posteriors(pages, model)}
    assert found == expected
