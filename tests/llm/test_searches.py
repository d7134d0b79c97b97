"""Searches and the conversation trie against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm.conversation_trie import numbered_turns, prefix_trie
from cartwheel.llm.lexical_search import search
from cartwheel.llm.nearest_vectors import nearest_vectors
from cartwheel.llm.scratch import Scratch
from tests.llm.test_operators import ODD, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(texts, items, top):
    """Brute force: items are (id, text) pairs with distinct ids."""
    docs = [(i, terms_of(t)) for i, t in enumerate(texts)]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    words, held = sum(n for _, _, n in docs), Counter(t for _, c, _ in docs for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, counts, n in docs:
            m = 10 + 90 * n * len(docs) // words
            score = sum(
                math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms_of(text) if t in counts
            )
            if score:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


def test_search_equals_brute_force(spark):
    texts = [*ODD, *(prose(i % 40, 60) for i in range(300))]
    items = [(1, prose(5, 20)), (2, "River STONE river"), (3, None), (4, "..."), (None, "日本語 a x"), (6, "nowhere")]
    table = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, score string")
    docs = documents(spark, texts).repartition(5)
    for postings in (200_000, 5):  # the second needs several blocks of items
        with Scratch(spark) as scratch:
            found = search(docs, table, scratch, top=7, postings=postings).collect()
            assert sorted(map(tuple, found), key=str) == ranked(texts, items, 7)
    with Scratch(spark) as scratch:
        assert search(docs.limit(0), table, scratch).count() == 0
    with Scratch(spark) as scratch:
        assert search(docs, table.limit(0), scratch).count() == 0


def test_items_that_share_an_id_are_one(spark):
    texts = ["red stone", "green river", "red river", "blue"]
    with Scratch(spark) as scratch:
        table = spark.createDataFrame([(1, "red"), (1, "river"), (1, "red")], "item_id long, text string")
        assert sorted(map(tuple, search(documents(spark, texts), table, scratch).collect())) == ranked(texts, [(1, "red river")], 10)


def nearest_by_scan(rows, k):
    for query, x in rows:
        if query % 5 == 0:
            scores = sorted((-float((np.array(y) * x).sum()), i) for i, y in rows if i != query and len(y) == len(x))[:k]
            yield from ((query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1))


def test_nearest_vectors_equal_a_scan(spark):
    draw = np.random.default_rng(6)
    centres = 3 * draw.normal(size=(15, 12))
    # Lengths differ widely, so that the largest product is not the smallest angle.
    rows = [(i, (centres[i % 15] * draw.uniform(0.1, 3) + draw.normal(size=12)).round(3).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[5][1]) for i in range(60)]  # copies: ties go by id
    rows += [(2000 + i, draw.normal(size=3).tolist()) for i in range(8)]  # fewer than asked for
    odd = [(3000, None), (3005, []), (3010, [0.0] * 12), (3015, [float("nan")] * 12), (3020, [None] * 12), (3025, [float("inf")] * 12), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, score string").repartition(6)
    with Scratch(spark) as scratch:
        found = nearest_vectors(table, F.col("vec_id") % 5 == 0, scratch, k=10, query_bytes=8000).collect()
        assert nearest_vectors(table.limit(0), F.lit(True), Scratch(spark)).count() == 0
    expected = {(q, rank): (i, s) for q, rank, i, s in nearest_by_scan(rows, 10)}
    assert {(r.query_id, r["rank"]) for r in found} == set(expected)
    near, got = defaultdict(set), defaultdict(set)
    for (q, _), (i, _) in expected.items():
        near[q].add(i)
    vectors = dict(rows)
    for r in found:
        got[r.query_id].add(r.vec_id)
        assert math.isclose(r.score, np.dot(vectors[r.query_id], vectors[r.vec_id]), rel_tol=1e-9, abs_tol=1e-9)
    assert sum(len(near[q] & got[q]) for q in near) >= 0.97 * len(expected)


def trie_by_sets(conversations):
    """Brute force: conversations are lists of (role, text)."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    children, leaves, saved = Counter(), Counter(), Counter()
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] += not children[prefix]
        if prefix:
            saved[prefix] += (len(members[prefix]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1]))
            children[prefix[:-1]] += 1
            leaves[prefix[:-1]] += leaves[prefix]
            saved[prefix[:-1]] += saved[prefix]
    for prefix, own in members.items():
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        yield own[0], len(prefix), parent, len(own), children[prefix], leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()


def test_conversation_trie_equals_sets(spark):
    draw = random.Random(8)
    # Made-up turns from few texts, so that many conversations share beginnings; one is very long.
    said = ["yes", "no  thanks", "tell me\x1cmore", "", "a b c\n"]
    rows = [(c, t, draw.choice(["user", None]), draw.choice(said[: 1 + t % 5])) for c in range(-3, 400) for t in range(draw.randrange(7))]
    rows += [(c, t, "user", "again") for c in (900, 901) for t in range(70)] + [(902, None, None, None), (902, None, None, None), (902, 1, "user", "yes")]
    draw.shuffle(rows)
    conversations = {c: [] for c in [*range(-3, 400), 555]}
    for c, _, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        conversations.setdefault(c, []).append((role or "", text or ""))
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, depth string")
    known = spark.createDataFrame([(c,) for c in [*conversations, 555, None]], "conv_id long")
    for piece in (256, 3):  # the second cuts most conversations
        with Scratch(spark) as scratch:
            found = prefix_trie(numbered_turns(table), known, scratch, piece=piece)
            assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, trie_by_sets(conversations)))
    with Scratch(spark) as scratch:
        assert prefix_trie(numbered_turns(table.limit(0)), known.limit(0), scratch).count() == 0
