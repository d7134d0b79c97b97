"""Language of texts by Bayesian fusion of what they say with where they come from.

Four kinds of evidence meet in one posterior: the text's letter groups under each language,
the language that the markup declares, and the languages of pages on the same host, smoothed
towards those under its address suffix and those of the whole table.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartwheel.llm.batches import map_batches
from cartwheel.llm.scratch import Scratch
from cartwheel.operators.joins import join_key_totals

GROUPS = 1 << 13
UNKNOWN = "und"
#: Letter groups overlap and repeat, so each counts for less than an independent observation.
TEXT_WEIGHT = 0.3
#: How often a declared language is wrong, and how many pages a prior weighs as much as.
WRONG, PRIOR_PAGES = 0.1, 5.0

LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
#: What begins a part of a page that is left out as a whole, and what ends it.
OPENING = re.compile(r"<(?:(script|style|nav|footer|head)\b|(!--))?", re.I)
CLOSING = {n: re.compile(rf"</{n}\s*>", re.I) for n in ("script", "style", "nav", "footer", "head")} | {"!--": re.compile("-->")}


def visible_text(page: str) -> str:
    """The text of a web page without its markup, comments, scripts, menus and footer.

    One pass from front to back: an end that was looked for in vain isn't looked for again, so
    the time grows with the page's length whatever is left open in it.
    """
    kept, at, never_closed = [], 0, set()
    while opened := OPENING.search(page, at):
        kind, end = (opened[1] or opened[2] or "").lower(), -1
        if kind and kind not in never_closed:
            if closed := CLOSING[kind].search(page, opened.end()):
                end = closed.end()
            else:
                never_closed.add(kind)
        if end < 0:  # a single tag
            end = page.find(">", opened.start() + 1) + 1
            if not end:
                break
        kept += page[at : opened.start()], " "
        at = end
    return html.unescape("".join([*kept, page[at:]]))


def letter_counts(texts: list[str]) -> np.ndarray:
    """How often each bucket of three-letter groups occurs in each text (text x bucket)."""
    letters = [t.lower().encode("utf-8").translate(LETTERS) for t in texts]
    # A group belongs to the text of its middle letter; spaces keep those of neighbouring texts apart.
    raw = np.frombuffer(b" " + b"  ".join([*letters, b"  "]), np.uint8).astype(np.uint32)
    sizes = np.array([len(x) + 2 for x in letters], int)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
    middle = raw[1 : len(owner) + 1]
    hashes = (raw[: len(owner)] * 0x9E3779B1 ^ middle * 0x85EBCA6B ^ raw[2 : len(owner) + 2] * 0xC2B2AE35) >> 15
    inside = middle != 32
    return np.bincount(owner[inside] * GROUPS + hashes[inside] % GROUPS, minlength=len(texts) * GROUPS).reshape(-1, GROUPS)


@dataclass
class LanguageModel:
    """Log probabilities of letter groups (language x bucket); the last row is for none of them."""

    languages: list[str]
    log_p: np.ndarray

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts = letter_counts(texts)
        return TEXT_WEIGHT * (counts @ self.log_p.T), counts.sum(1)


def main_tag(column: Column) -> Column:
    """``en`` of ``en-GB`` or `` EN``; null if there is nothing."""
    tag = F.lower(F.regexp_extract(column, r"^\s*([A-Za-z]{2,3})\b", 1))
    return F.when(tag != "", tag)


class GroupCounter:
    """Sums letter groups per language over a task's texts."""

    def __init__(self) -> None:
        self.totals: dict[str, np.ndarray] = {}

    def __call__(self, tags, texts):
        for tag in set(tags):
            counts = letter_counts([t for k, t in zip(tags, texts) if k == tag]).sum(0)
            self.totals[tag] = self.totals.get(tag, 0) + counts
        return (), (), ()

    def finish(self):
        rows = [(tag, int(b), int(c[b])) for tag, c in self.totals.items() for b in np.flatnonzero(c)]
        return tuple(zip(*rows)) if rows else ((), (), ())


def train_language(docs: DataFrame, tag_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn letter groups from all texts whose language is known.

    Counts are added up by Spark; what comes to the driver is one number per language and
    bucket, however many texts there are. Texts without a tag teach nothing. Without any, every text is of unknown language.
    """
    rows = docs.select(main_tag(F.col(tag_col)).alias("tag"), F.col(text_col).alias("text")).where("tag is not null and text is not null")
    counts = map_batches(rows, GroupCounter, "tag string, bucket int, n long", most=1 << 20).groupBy("tag", "bucket").agg(F.sum("n").alias("n"))
    by_tag = counts.groupBy("tag").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("groups"))
    found = by_tag.collect()
    languages = sorted(r.tag for r in found)
    table = np.zeros((len(languages) + 1, GROUPS))
    for r in found:
        for bucket, n in r.groups.items():
            table[languages.index(r.tag), bucket] = n
    table[:-1] += 0.5 + table[:-1].sum(1, keepdims=True) * 1e-7
    table[-1] = 1
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)))


def identify_languages(rows: DataFrame, model: LanguageModel, scratch: Scratch, markup: bool = False, least: float = 0.5) -> DataFrame:
    """The language of every row: id, lang, confidence, text_lang, declared, n_groups.

    ``rows`` has the columns id, text (a web page's source if ``markup``), declared, host and
    suffix; the last three may be null. lang is ``und`` if no language reaches ``least`` or the
    text has no letters at all; confidence is the posterior of the best one. A null text counts
    as empty. A host's own page is taken out of the prior that it gets. Repeated rows count as
    often as they occur; other columns are ignored whatever their names. ``id`` may be of any
    type, such as a struct of the whole row. Rows of hosts with many pages are not shuffled.
    """
    names = [*model.languages, UNKNOWN]
    each = range(len(names))

    def start():
        def work(keys, texts, *others):
            texts = [visible_text(t or "") if markup else t or "" for t in texts]
            scores, sizes = model.scores(texts)
            return keys, scores - scores.max(1, keepdims=True) if len(texts) else [], sizes, *others

        return lambda *columns: tuple(list(c) for c in work(*columns))

    found = StructType([StructField("id", rows.schema["id"].dataType)])
    found = StructType([*found, *StructType.fromDDL("score array<double>, n_groups long, declared string, host string, suffix string")])
    wanted = rows.select("id", "text", main_tag(F.col("declared")).alias("declared"), F.coalesce("host", F.lit("")), F.coalesce("suffix", F.lit("")))
    seen = map_batches(wanted, start, found, most=1 << 20)
    # What the page itself says: its text, and its declaration if that names a known language.
    said = [F.when(F.col("declared").isin(model.languages), F.log(F.when(F.col("declared") == n, 1 - WRONG).otherwise(WRONG / len(each)))).otherwise(0.0) for n in names]
    own = F.transform(F.arrays_zip(F.col("score").alias("a"), F.array(*said).alias("b")), lambda x: F.exp(x["a"] + x["b"]))
    whole = F.aggregate("own", F.lit(0.0), lambda a, x: a + x)
    seen = seen.withColumn("own", own).withColumn("own", F.transform("own", lambda x: x / whole))
    seen = scratch.save(seen, "evidence")

    def sums(*by: str) -> DataFrame:
        return seen.groupBy(*by).agg(*(F.sum(F.col("own")[i]).alias(f"{'_'.join(by) or 'all'}{i}") for i in each), F.count("*").alias(f"{'_'.join(by) or 'all'}_n"))

    everywhere = sums().first()
    n = everywhere["all_n"] or 1
    overall = [((everywhere[f"all{i}"] or 0.0) + 1.0) / (n + len(names)) for i in each]
    hosts = sums("suffix", "host")
    suffixes = hosts.groupBy("suffix").agg(*(F.sum(f"suffix_host{i}").alias(f"s{i}") for i in each), F.sum("suffix_host_n").alias("s_n"))
    place = F.struct("suffix", "host").alias("place")
    priors = hosts.join(suffixes, "suffix").select(
        place, F.array(*(F.col(f"suffix_host{i}") for i in each)).alias("on_host"), F.col("suffix_host_n").alias("pages"),
        F.array(*((F.col(f"s{i}") + PRIOR_PAGES * overall[i]) / (F.col("s_n") + PRIOR_PAGES) for i in each)).alias("on_suffix"),
    )
    placed = join_key_totals(seen.withColumn("place", place), scratch.save(priors, "priors"), "place", "pages")
    prior = [(F.greatest(F.col("on_host")[i] - F.col("own")[i], F.lit(0.0)) + PRIOR_PAGES * F.col("on_suffix")[i]) / (F.col("pages") - 1 + PRIOR_PAGES) for i in each]
    joint = placed.withColumn("joint", F.array(*(F.col("own")[i] * prior[i] for i in each)))
    total = F.aggregate("joint", F.lit(0.0), lambda a, x: a + x)
    best = F.array_max("joint")
    name = F.element_at(F.array(*map(F.lit, names)), F.array_position("joint", best).cast("int"))
    text_name = F.element_at(F.array(*map(F.lit, names)), F.array_position("score", F.array_max("score")).cast("int"))
    confidence = F.when(total > 0, best / total).otherwise(0.0)
    certain = (F.col("n_groups") > 0) & (confidence >= least)
    return joint.select(
        "id", F.when(certain, name).otherwise(UNKNOWN).alias("lang"), confidence.alias("confidence"),
        F.when(F.col("n_groups") > 0, text_name).otherwise(UNKNOWN).alias("text_lang"), "declared", "n_groups",
    )


def page_languages(pages: DataFrame, model: LanguageModel, scratch: Scratch) -> DataFrame:
    """:func:`identify_languages` for web pages with page_id, url and html.

    The declared language is the ``lang`` of the ``html`` element, the host that of the
    address, and the suffix the part of the host after its last dot. Pages without an address
    share an empty host.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    rows = pages.select(F.col("page_id").alias("id"), F.col("html").alias("text"), declared.alias("declared"), host.alias("host"))
    rows = rows.withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))
    return identify_languages(rows, model, scratch, markup=True).withColumnRenamed("id", "page_id")
