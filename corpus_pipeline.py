"""Prepare a training corpus: good texts of known language, near-duplicates removed, packed.

``run(spark, folder)`` applies the stages to documents.parquet in ``folder``. Each stage
takes what its predecessor kept, written as Parquet, and all but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.language import UNKNOWN, identify_languages, train_language
from cartwheel.llm.near_duplicates import BROADCAST_IDS, duplicate_classes
from cartwheel.llm.packing import pack
from cartwheel.llm.quality import good_texts, train_quality
from cartwheel.llm.queries import LIKELY
from cartwheel.llm.scratch import Scratch
from cartwheel.llm.vocabulary import tokenizer_path
from cartwheel.operators.joins import broadcast_if_bounded
from cartwheel.session import deletes_checkpoints


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score says that they are probably good.

    Each row is judged by its text; a null text counts as empty.
    """
    return good_texts(docs, train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")), LIKELY)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages; the source stands in for a host.

    Each row is judged by its text, tag and source and travels with the evidence, so ids may be
    null or repeated. Texts without letters are of no language and go.
    """
    rows = docs.select(F.struct("*").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit("").alias("suffix"))
    found = identify_languages(rows, train_language(docs), Scratch(spark).leave())
    return found.where(F.col("lang") != UNKNOWN).select("id.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates.

    Documents without an id can't be compared and stay. Of rows that repeat an id, the one with the
    smallest text stands for the others.
    """
    with Scratch(spark) as scratch:
        dropped = Scratch(spark).leave().save(duplicate_classes(docs, scratch).where("not kept").select("doc_id").distinct(), "dropped")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    dropped, repeated = (broadcast_if_bounded(ids, BROADCAST_IDS) for ids in (dropped, repeated))
    kept = docs.join(dropped, "doc_id", "left_anti")
    firsts = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(firsts.select("row.*"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 tokens, with their ids."""
    return pack(docs, tokenizer_path("byte_bpe_50k.json"), Scratch(spark).leave())


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("packing", packed),
]


@deletes_checkpoints
def _written(spark: SparkSession, stage: Callable, docs: DataFrame, folder: str, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Save what a stage returns; the tables that it worked with are deleted then."""
    return save(stage(spark, docs, folder))


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages; what each keeps is written once, read by the next and deleted in the end."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *filters, (_, last) = STAGES
    with Scratch(spark) as scratch:
        for name, stage in filters:
            docs = _written(spark, stage, docs, folder, lambda df: scratch.save(df, name))
        return _written(spark, last, docs, folder, scratch.keep)
