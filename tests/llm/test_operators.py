"""Corpus operators against the tokenizers library, brute force and held-out texts, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm.bpe_codec import encode_texts
from cartwheel.llm.components import connected_components
from cartwheel.llm.embedding_links import vector_links
from cartwheel.llm.fingerprints import fingerprint, fingerprint_neighbours, likeness, with_half_of
from cartwheel.llm.language import UNKNOWN, page_languages, train_language, visible_text
from cartwheel.llm.license_scan import evaluate, postfix, scan_licenses
from cartwheel.llm.near_duplicates import duplicate_classes
from cartwheel.llm.packing import pack
from cartwheel.llm.quality import score_quality, train_quality
from cartwheel.llm.scratch import Scratch
from cartwheel.llm.token_count import count_tokens
from cartwheel.llm.toxicity import score_toxicity, train_toxicity
from cartwheel.llm.vocabulary import tokenizer_path
from cartwheel.session import checkpoint_dir

WORDS = "river stone garden window paper silver morning letter winter market bridge yellow music summer forest table".split()


def prose(seed: int, n: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "er"]) for _ in range(n))


#: Null, empty, blank, repeated, very long, unusual signs, special tokens in the text.
ODD = [
    None, "", " \n\t ", "a", "same text", "same text", "x" * 30_000, prose(1, 20_000), "ΣΑΣ İst é ́x 日本語 👩‍👩‍👧 ١٢³",
    "a\x1cb !\x1c! \x85 c", "<|endoftext|>one<|startoftext|> two  <|endoftext|>", "don't I'LL '''s   ...   end  ", "aaaa" * 99,
]
SCHEMA = "doc_id long, text string, score string, n_tokens string, part string"


def documents(spark, texts):
    """Rows with columns that clash with the operators' own."""
    return spark.createDataFrame([(i, t, "x", "y", None) for i, t in enumerate(texts)], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_token_counts_and_ids_match_the_library(spark):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    draw = random.Random(2)
    texts = ODD + ["".join(draw.choice("aAbBstre lLmM09 ²\n\x1céÉΣςß中<|>.,!?'") for _ in range(40)) for _ in range(500)]
    docs = documents(spark, texts)
    counts, encoded = by_id(count_tokens(docs, path)), by_id(encode_texts(docs, path))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert counts[i].n_tokens == encoded[i].n_tokens == len(ids)
        assert np.frombuffer(encoded[i].ids, "<u4").tolist() == ids
        assert encoded[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert count_tokens(docs.limit(0), path).count() == 0


def test_packing_places_every_token_once(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, " " * 2_000_000 + "x"]
    with Scratch(spark) as scratch:
        pieces = pack(documents(spark, texts).repartition(3), path, scratch, length=64).collect()
        assert pack(documents(spark, []), path, Scratch(spark)).count() == 0
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    at = 0
    for sequence, offset, length in places:
        assert (sequence, offset) == divmod(at, 64) and offset + length <= 64
        at += length
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]


def test_licences_and_expressions(spark):
    texts = [*ODD, "Under the MIT-license. under the mit license", "Apache License, Version 2.0", "SPDX-License-Identifier: (GPL-2.0 WITH Classpath-exception-2.0 OR MIT) AND ISC */"]
    found = by_id(scan_licenses(documents(spark, texts)))
    first, second, third = (found[len(ODD) + i] for i in range(3))
    assert (first.n_words, first.n_base, first.first_word, first.last_word, first.base_labels) == (8, 2, 0, 4, "mit")
    assert (second.base_labels, second.open_terms) == ("apache-2", True)
    assert third.labels == "gpl-2.0,isc,mit" and third.open_terms and third.score == 1.0
    assert all(found[i].n_base == 0 and found[i].first_word is None and found[i].labels == "" for i in range(len(ODD)))
    assert evaluate(postfix("MIT and GPL-3.0 or ISC"))[1] and not evaluate(postfix("MIT and (GPL-3.0 or LGPL-3.0)"))[1]
    assert postfix("and MIT") == postfix("(MIT") == postfix("see LICENSE file") == postfix("(see MIT)") == []
    assert postfix("MIT or later versions apply") == postfix("MIT with thanks") == ["mit"]
    assert postfix("LicenseRef-own-1 and (ISC or GPL-2.0+) for all") == ["licenseref-own-1", "isc", "gpl-2.0+", "or", "and"]


def test_licence_words_and_places_equal_a_search(spark):
    draw = random.Random(9)
    parts = ["under", "the", "MIT", "mit", "license", "License", "apache", "version", "2", "cc", "by", "nc", "é", "x2"]
    texts = ["".join(draw.choice(parts) + draw.choice([" ", " ", "-", "\n", ", ", "ß"]) for _ in range(400)) for _ in range(60)]
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    texts += [" ".join(draw.choices([*phrases, "by", "the"], k=30)) for _ in range(20)]
    found = by_id(scan_licenses(documents(spark, texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        at = [(n, label) for n in range(len(words)) for phrase, label in phrases.items() if words[n : n + len(phrase.split())] == phrase.split()]
        places = [n for n, _ in at]
        expected = len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at}))
        assert (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) == expected


def test_fingerprints_follow_edits(spark):
    texts = [*ODD, *(prose(i) for i in range(20, 40))]
    with Scratch(spark) as scratch:
        found = by_id(fingerprint_neighbours(documents(spark, texts).repartition(4), scratch))
        assert fingerprint_neighbours(documents(spark, []), scratch=Scratch(spark)).count() == 0
    for i, text in enumerate(texts):
        text, other = text or "", texts[(i + 1) % len(texts)] or ""
        edited = with_half_of(text, other)
        assert found[i].n_chars == len(text) and found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == fingerprint(text) and found[i].near_next == likeness(fingerprint(text), fingerprint(other))
    assert all(0.3 < found[i].near_edited < 0.7 and found[i].near_next < 0.2 for i in range(len(ODD), len(texts) - 1))


def test_fingerprints_of_edited_texts_take_little_room(spark):
    texts = [prose(i) for i in range(300)]
    with Scratch(spark) as scratch:
        found = by_id(fingerprint_neighbours(documents(spark, texts).repartition(2), scratch))
        folder = scratch.root.removeprefix("file:") + "/seen"
        stored = sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.endswith(".parquet"))
    marks = [(found[i].fingerprint, found[i].edited_fingerprint) for i in range(len(texts))]
    assert marks == [(fingerprint(t), fingerprint(with_half_of(t, texts[(i + 1) % len(texts)]))) for i, t in enumerate(texts)]
    assert stored < 0.8 * sum(len(a) + len(b) for a, b in marks) * 3 / 4  # base64 holds 3 bytes in 4 letters


def test_fingerprints_of_long_texts_show_shared_passages_and_small_edits():
    def unlike(seed, n):  # made-up words, so that texts share nothing by chance
        draw = random.Random(seed)
        return ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n)]

    for seed in range(20):
        words, passage = unlike(seed, 6000), unlike(100 + seed, 60)
        mark = fingerprint(" ".join(words))
        with_passage = fingerprint(" ".join(words[:2000] + passage + words[2000:]))
        assert 0 < likeness(with_passage, fingerprint(" ".join(unlike(200 + seed, 5000) + passage))) < 0.05
        assert 0.97 < likeness(mark, with_passage) < 1
        assert 0.99 < likeness(mark, fingerprint(" ".join(words[:3000] + ["changed"] + words[3001:]))) < 1


def shingle_set(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(3), []
    for i in range(30):  # copies with zero to four changed words each
        words = prose(i, 150).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(150)] = f"changed{draw.random()}".replace(".", "")
            texts.append(" ".join(copy))
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    with Scratch(spark) as scratch:
        found = by_id(duplicate_classes(documents(spark, texts), scratch))
        assert [found[i].class_id for i in range(len(texts))] == root
        odd = by_id(duplicate_classes(documents(spark, ODD), Scratch(spark)))
        assert duplicate_classes(documents(spark, []), Scratch(spark)).count() == 0
    assert len(odd) == len(ODD) and odd[5].class_id == 4 and odd[1].class_id == 0 and odd[3].kept


def test_near_duplicates_with_a_line_repeated_more_often(spark):
    texts = []
    for i in range(40):
        words = prose(1000 + i, 200).split()
        texts += [" ".join(words), " ".join(words[:100] + words[90:100] * 40 + words[100:])]
    assert all(len(shingle_set(a) & shingle_set(b)) > 0.9 * len(shingle_set(a) | shingle_set(b)) for a, b in zip(texts[::2], texts[1::2]))
    with Scratch(spark) as scratch:
        found = by_id(duplicate_classes(documents(spark, texts), scratch))
        assert [found[i].class_id for i in range(len(texts))] == [i - i % 2 for i in range(len(texts))]


def test_near_duplicates_in_scripts_without_spaces(spark):
    draw = random.Random(11)
    texts = []
    for _ in range(20):  # made-up lines of Chinese and Japanese characters, and each with one character changed
        line = "".join(chr(draw.choice([0x3041, 0x4E00]) + draw.randrange(80)) for _ in range(200))
        texts += [line, line[:90] + "龍" + line[91:]]
    with Scratch(spark) as scratch:
        found = by_id(duplicate_classes(documents(spark, texts), scratch))
        assert [found[i].class_id for i in range(len(texts))] == [i - i % 2 for i in range(len(texts))]


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(20, 16))
    x = np.concatenate([centres[i % 20] + 0.12 * draw.normal(size=(1, 16)) for i in range(400)]).round(3)
    x[1] = x[0]
    rows = [(i, v.tolist(), i % 2, "z") for i, v in enumerate(x)]
    rows[:2] = [(0, rows[0][1], 0, "z"), (1, rows[1][1], 0, "z")]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, [None] * 16, 1), (905, rows[0][1], None)]
    table = spark.createDataFrame(rows + [(*r, "z") for r in odd], "vec_id long, embedding array<double>, label int, bucket string")
    with Scratch(spark) as scratch:
        found = by_id(vector_links(table, scratch), "vec_id")
    u, labels = x / np.linalg.norm(x, axis=1, keepdims=True), np.array([r[2] for r in rows])
    near = (u @ u.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    got, true = np.array([found[i].n_links for i in range(400)]), near.sum(1)
    assert (got <= true).all() and got.sum() >= 0.98 * true.sum() > 0
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in odd)
    root = np.arange(400)
    while (least := np.where(near, root[None, :], 400).min(1).clip(max=root)).tolist() != root.tolist():
        root = least
    assert [found[i].component_id for i in range(400)] == root.tolist()
    assert all(found[i].kept == (root[i] == i) for i in range(400))


def test_vector_links_of_extreme_lengths(spark):
    x, y = np.array([1.0, 2.0, 3.0]), np.array([3.0, -2.0, 1.0])
    rows = [(i, (v * scale).tolist(), 1) for i, (v, scale) in enumerate([(x, 1e-200), (y, 1e-200), (x, 1e200), (y, 1e200), (x, 1.0)])]
    with Scratch(spark) as scratch:
        found = by_id(vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), scratch), "vec_id")
        assert [found[i].component_id for i in range(5)] == [0, 1, 0, 1, 0]
        assert vector_links(spark.createDataFrame([], "vec_id long, embedding array<double>, label int"), Scratch(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(7, 7), (500, 400), (400, 500)], "a long, b long")
    with Scratch(spark) as scratch:
        found = {r.a: r.component for r in connected_components(links, scratch).collect()}
    assert found == {**{i: 0 for i in range(1, 101)}, 500: 400}


def test_page_languages(spark):
    samples = {"en": "the weather was good and they were walking through the old town ", "de": "das wetter war gut und sie gingen durch die alte stadt ", "": "x"}
    docs = spark.createDataFrame([(t * 20, k or None) for k, t in samples.items()], "text string, lang string")
    pages = [
        (1, "http://a.example.de/1", "<html lang=en><p>" + samples["de"] * 3), (2, "http://a.example.de/2", "<html lang=de><script>the the</script><p>" + samples["de"]),
        (3, None, "<p>" + samples["en"] * 2 + "</p>"), (4, "no address", None), (5, "http://b.example.com", "<html lang=''>12 34</html>"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    with Scratch(spark) as scratch:
        found = by_id(page_languages(table, train_language(docs), scratch), "page_id")
        assert page_languages(table.limit(0), train_language(docs), Scratch(spark)).count() == 0
        nothing = by_id(page_languages(table, train_language(docs.limit(0)), Scratch(spark)), "page_id")
    assert [found[i].lang for i in range(1, 6)] == ["de", "de", "en", UNKNOWN, UNKNOWN]
    assert {r.lang for r in nothing.values()} == {UNKNOWN}


@pytest.mark.parametrize("train, score, label", [(train_quality, score_quality, "quality"), (train_toxicity, score_toxicity, "toxic")])
def test_classifiers_on_held_out_texts(spark, train, score, label):
    # Made-up texts: for quality, rows of a broken table; for toxicity, an insult in the middle.
    def text(i):
        if label == "toxic":
            words = prose(i).split()
            return " ".join(words[:60] + ["dimwit"] * (i % 2) + words[60:])
        return prose(i) if i % 2 else " | ".join(prose(i).upper().split()) + " ###"

    docs = documents(spark, [text(i) for i in range(400)])
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(300)] + [(5000, 1, "x"), (301, None, "x")], f"doc_id long, {label} int, text string")
    found = by_id(score(docs, train(docs, labels)))
    assert np.mean([(found[i].score >= 0.5) == bool(i % 2) for i in range(300, 400)]) > 0.95
    model = train(docs, labels)
    odd = score(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in score(docs, train(docs, labels.limit(0))).collect()} == {0.5}


def test_markup_is_removed_in_one_pass():
    page = "a<HEAD><title>t</title></head >b<header>c</header><!-- x > y -->d<p class='e'>f</p>&amp;<nav>g<nav>h</nav>i<script>j"
    assert visible_text(page).split() == ["a", "b", "c", "d", "f", "&", "i", "j"]
    assert visible_text("1 < 2 <b>3</b> < 4").split() == ["1", "3", "<", "4"]
    for opened in ("<nav>", "<script>", "<!--", "<", "</nav"):  # a few seconds at most, not hours
        start = time.perf_counter()
        visible_text(opened * (5_000_000 // len(opened)))
        assert time.perf_counter() - start < 20


def odd_documents(spark):
    """Made-up rows for the pipeline: all good English, but some without id, text, language or source."""
    said = {n: prose(n, 200) for n in range(30)}
    rows = [(n, t, "en", "site") for n, t in said.items()]
    rows += [(None, said[3], "en", None), (None, said[4], None, "site"), (100, said[5] + " and more", "en", "site")]
    rows += [(7, said[7], "en", "site"), (8, "z " + prose(77, 200), "en", "site"), (200, None, "en", "site"), (201, "", None, None)]
    return spark.createDataFrame([(*r, "kept", 1) for r in rows], "doc_id long, text string, lang string, source string, id string, score int")


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    import corpus_pipeline

    stages = dict(corpus_pipeline.STAGES)
    docs = odd_documents(spark)
    spark.createDataFrame([(n, 1) for n in range(30)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    # Without bad texts to learn from, all are kept, whatever their ids.
    assert stages["quality"](spark, docs, str(tmp_path)).exceptAll(docs).count() == 0 == docs.exceptAll(stages["quality"](spark, docs, str(tmp_path))).count()
    spoken = stages["language"](spark, docs, str(tmp_path))
    assert spoken.schema == docs.schema
    assert spoken.exceptAll(docs).count() == 0 and docs.exceptAll(spoken).select("doc_id").distinct().count() == 2  # 200 and 201
    single = stages["near_duplicates"](spark, docs, str(tmp_path))
    assert single.columns == docs.columns and single.exceptAll(docs).count() == 0
    ids = [r.doc_id for r in single.collect()]
    # Both rows without an id stay; 100 is a near copy of 5, 7 is there twice, 8 twice with unlike texts, 201 is a copy of 200.
    assert sorted(ids, key=str) == sorted([*range(30), None, None, 200], key=str)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_pipeline_keeps_clean_documents_and_leaves_only_its_result(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tables = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "tables")
    before = set(os.listdir(tables)) if os.path.exists(tables) else set()
    packed = corpus_pipeline.run(spark, folder)
    (made,) = set(os.listdir(tables)) - before
    assert [f for f in os.listdir(os.path.join(tables, made)) if not f.startswith(".")] == ["result"]
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    good = docs.join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"), "doc_id").where("lang is not null and length(text) > 200")
    good = {r.doc_id for r in good.dropDuplicates(["text"]).collect()}
    assert len(kept & good) > 0.8 * len(good)
