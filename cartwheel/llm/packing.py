"""Concatenate the tokens of all documents and cut them into sequences of one length.

Two passes. The first tokenises each partition and numbers its tokens from 0; the sum over
earlier partitions' totals then gives every document its place in one global row of tokens.
The second pass cuts documents where that row passes a multiple of the sequence length. The
texts are never shuffled, and only the last sequence can have room left.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.batches import held, map_batches
from cartwheel.llm.scratch import Scratch
from cartwheel.llm.vocabulary import byte_letters

#: How a byte-level vocabulary splits texts before it merges bytes: contractions, runs of letters,
#: digits or other signs with the space before them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Ids of texts under a byte-level vocabulary from the file of the tokenizers library.

    Tokens are numbered in the order of their merges, which is all that the faster tiktoken
    library needs. It gives up on texts with millions of white-space characters in a row; those
    are left to the tokenizers library.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.path = path

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; names of special tokens in the text count as these."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            library = Tokenizer.from_file(self.path)
            library.no_truncation()
            library.no_padding()
            return np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def tokenise(docs: DataFrame, path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """First pass: ids of every text and ``end_id`` after it, with the tokens before it in its partition."""
    closing = array("I", [end_id]).tobytes()

    def start():
        encoder = held(("pack", path), lambda: Encoder(path))
        part, before = TaskContext.get().partitionId(), 0

        def work(keys, texts):
            nonlocal before
            ids, starts = [], []
            for text in texts:
                ids.append(encoder.encode(text or "") + closing)
                starts.append(before)
                before += len(ids[-1]) // 4
            return keys, [part] * len(keys), starts, ids

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col), F.col(text_col)), start, f"`{id_col}` {kind}, part int, before long, ids binary")


def cut(tokens: DataFrame, length: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """Second pass over the written result of :func:`tokenise`: one row per piece of a document."""
    totals = tokens.groupBy("part").agg(F.max(F.col("before") + F.octet_length("ids") / 4).cast("long").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task of the first pass, so small enough to number in one task and to broadcast.
    bases = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    def start():
        def work(keys, places, texts):
            rows = []
            for key, place, ids in zip(keys, places, texts):
                size, at = len(ids) // 4, 0
                while at < size:
                    sequence, offset = divmod(place + at, length)
                    n = min(length - offset, size - at)
                    rows.append((key, at, n, ids[4 * at : 4 * (at + n)], size, sequence, offset))
                    at += n
            return tuple(zip(*rows)) if rows else ((),) * 7

        return work

    placed = tokens.join(F.broadcast(bases), "part").select(F.col(id_col), F.col("base") + F.col("before"), "ids")
    kind = tokens.schema[id_col].dataType.simpleString()
    return map_batches(placed, start, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack(
    docs: DataFrame, path: str, scratch: Scratch, length: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row per piece.

    ``path`` is a tokenizers file with byte-level tokens. Each document is its ids, then
    ``end_id``; a null or empty text is that id alone. A piece has the document's id, start
    (the document's ids before it), length, ids (little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id and offset in that sequence. Sequences are full but for the last,
    which the trainer pads to ``length``. Repeated rows are packed as often as they occur; an
    empty table gives no pieces; other columns are ignored whatever their names. The ids lie
    in ``scratch``, which must stay until the result has been written.
    """
    return cut(scratch.save(tokenise(docs, path, end_id, id_col, text_col), "ids"), length, id_col)
