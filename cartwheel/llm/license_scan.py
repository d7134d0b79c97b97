"""Find licence notices and identifier tags in texts.

One Aho-Corasick automaton looks for all notice phrases at once among a text's words. Where
it meets an identifier tag, the expression after the tag is read by a shunting-yard parser.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.batches import held, map_batches

#: Notices that corpora are commonly checked for, and the label of each.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Further notices. They add labels but don't count as base places.
MORE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

#: Labels under which a text may be used for any purpose.
OPEN_LABELS = {"mit", "apache-2", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "unlicense", "public-domain", "cc0-1.0"}

#: First parts of licence identifiers: of those that are complete alone, and of those that need a version or variant.
COMPLETE = {
    "0bsd", "beerware", "curl", "fsfap", "hpnd", "ijg", "intel", "isc", "jam", "json", "libpng", "libtiff", "mit", "naumen", "ncsa", "openssl",
    "php", "postgresql", "ruby", "sendmail", "sleepycat", "tcl", "unlicense", "vim", "w3c", "wtfpl", "x11", "xnet", "zlib",
}
VERSIONED = {
    "afl", "agpl", "apache", "apsl", "artistic", "blueoak", "bsd", "bsl", "cc", "cc0", "cddl", "cecill", "cpal", "cpl", "ecl", "efl", "epl",
    "eupl", "gfdl", "gpl", "ipl", "lgpl", "lpl", "lppl", "mit", "mpl", "ms", "mulanpsl", "nasa", "ncgl", "npl", "odbl", "odc", "ofl", "ogl",
    "oldap", "osl", "php", "psf", "python", "qpl", "rpl", "spl", "sspl", "unicode", "upl", "w3c", "zpl",
}

TAG = "spdx license identifier"
TAG_TEXT = re.compile(r"spdx[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+license[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+identifier[ \t]*:?[ \t]*([^\r\n]*)", re.I | re.A)
SYMBOL = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
RANKS = {"or": 1, "and": 2, "with": 3}

#: Byte by byte: capitals A-Z become small, all ASCII but digits and letters becomes a space.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def label_of(identifier: str) -> str:
    """The label of a licence identifier, the same as its notice's where it has one."""
    name = identifier.lower()
    return {"apache-2.0": "apache-2"}.get(name, name)


def is_identifier(word: str) -> bool:
    """Whether a word names a licence, an exception or a licence of the text's own (``LicenseRef-``)."""
    first, dash, _ = word.lower().partition("-")
    return first in VERSIONED | {"licenseref"} if dash else first in COMPLETE


def postfix(expression: str) -> list[str]:
    """Order an ``A or (B and C with D)`` expression for evaluation; ``[]`` if it isn't one.

    Reading stops where the expression does, so text after it on the line does no harm: ``MIT or
    later versions`` is ``MIT``.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next, end = True, 0
    for found in SYMBOL.finditer(expression):
        word = found[0]
        low = word.lower()
        if expression[end : found.start()].strip() or operand_next != (low not in RANKS and word != ")"):
            break
        exception = waiting[-1:] == ["with"] and "exception" in low
        if operand_next and word != "(" and not exception and not is_identifier(word):
            break
        end = found.end()
        if word == "(":
            waiting.append(word)
        elif word == ")":
            if "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif low in RANKS:
            while waiting and waiting[-1] != "(" and RANKS[waiting[-1]] >= RANKS[low]:
                output.append(waiting.pop())
            waiting.append(low)
            operand_next = True
        else:
            output.append(label_of(word))
            operand_next = False
    if operand_next and output and waiting and waiting[-1] != "(":
        waiting.pop()  # nothing that could be read follows the last operator
        operand_next = False
    if operand_next or "(" in waiting:
        return []
    return output + waiting[::-1]


def evaluate(ordered: list[str]) -> tuple[set[str], bool]:
    """The licences that an expression names, and whether one may choose open terms under it."""
    stack: list[tuple[set[str], bool]] = []
    for word in ordered:
        if word in RANKS:
            (b, b_open), (a, a_open) = stack.pop(), stack.pop()
            if word == "with":  # an exception only adds permissions
                stack.append((a, a_open))
            else:
                stack.append((a | b, a_open or b_open if word == "or" else a_open and b_open))
        else:
            stack.append(({word}, word in OPEN_LABELS))
    return stack[0] if stack else (set(), False)


class Scanner:
    """The automaton and what a text's matches add up to."""

    def __init__(self) -> None:
        self.phrases = ahocorasick.Automaton()
        for phrase, label in {**MORE_PHRASES, **BASE_PHRASES, TAG: ""}.items():
            self.phrases.add_word(f" {phrase} ", (phrase, label))
        self.phrases.make_automaton()

    def scan(self, text: str) -> tuple:
        words = text.encode("utf-8").translate(FOLD).split()
        # One character a byte: the phrases are ASCII, and nothing else has to be read.
        line = (b" " + b" ".join(words) + b" ").decode("latin-1")
        places, base, labels, terms, tagged = [], set(), set(), [], False
        word = seen = 0
        for end, (phrase, label) in self.phrases.iter(line):
            start = end - len(phrase) - 1
            if phrase in BASE_PHRASES:
                word += line.count(" ", seen, start) if start >= seen else -line.count(" ", start, seen)
                seen = start
                places.append(word)
                base.add(label)
            if label:
                labels.add(label)
            else:
                tagged = True
        for found in TAG_TEXT.finditer(text) if tagged else ():
            names, usable = evaluate(postfix(found[1]))
            if names:
                labels |= names
                terms.append(usable)
        # A tag is a statement of its own; each kind of notice halves the doubt that is left.
        score = 1.0 if terms else 1 - 0.5 ** (2 * len(base) + len(labels - base))
        terms += [x in OPEN_LABELS for x in labels] if not terms else []
        return (
            len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, all(terms) if terms else None,
        )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every text.

    Words are runs of ASCII digits, letters (A-Z as a-z) and all characters beyond ASCII.
    Returns ``id_col``, n_words, n_base (places of :data:`BASE_PHRASES`), first_word and
    last_word (words before the first and the last such place, else null), base_labels and
    labels (sorted, joined by commas; empty if none), score (0 without any notice, 1 with a
    readable identifier tag) and open_terms (whether the terms found allow any use; null if
    none). A null text counts as empty. Repeated rows give repeated results; other columns
    are ignored whatever their names.
    """

    def start():
        scanner = held("licenses", Scanner)

        def work(keys, texts):
            return keys, *zip(*(scanner.scan(t or "") for t in texts))

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    made = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, open_terms boolean"
    return map_batches(docs.select(F.col(id_col), F.col(text_col)), start, f"`{id_col}` {kind}, {made}")
