"""Each operator over a whole table: ``(spark, folder)`` to a DataFrame.

``folder`` holds documents.parquet, labels.parquet, embeddings.parquet, pages.parquet,
conversations.parquet and benchmark.parquet.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.bpe_codec import encode_texts
from cartwheel.llm.embedding_links import vector_links
from cartwheel.llm.fingerprints import fingerprint_neighbours
from cartwheel.llm.language import page_languages, train_language
from cartwheel.llm.lexical_search import search
from cartwheel.llm.license_scan import scan_licenses
from cartwheel.llm.near_duplicates import duplicate_classes
from cartwheel.llm.nearest_vectors import nearest_vectors
from cartwheel.llm.packing import pack
from cartwheel.llm.quality import score_quality, train_quality
from cartwheel.llm.scratch import Scratch
from cartwheel.llm.token_count import count_tokens
from cartwheel.llm.toxicity import score_toxicity, train_toxicity
from cartwheel.llm.vocabulary import tokenizer_path

#: Tokens that a training sequence can hold, and the score from which a label is predicted.
TOKEN_LIMIT = 2048
LIKELY = 0.3


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(parts: int) -> Column:
    """A document's fold for held-out tests, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def web_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page; letter groups are learnt from the tagged documents."""
    with Scratch(spark) as scratch:
        model = train_language(_read(spark, folder, "documents"))
        return scratch.keep(page_languages(_read(spark, folder, "pages"), model, scratch))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-equal vectors."""
    with Scratch(spark) as scratch:
        return scratch.keep(vector_links(_read(spark, folder, "embeddings"), scratch))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(_read(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they pass a sequence's limit."""
    counts = count_tokens(_read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt without the fold that is held out."""
    docs, held_out = _read(spark, folder, "documents"), _fold(4) == 2
    model = train_toxicity(docs, _read(spark, folder, "labels").where(~held_out))
    return _predicted(score_toxicity(docs, model), held_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt without the fold that is held out."""
    docs, held_out = _read(spark, folder, "documents"), _fold(5) == 0
    model = train_quality(docs, _read(spark, folder, "labels").where(~held_out))
    return _predicted(score_quality(docs, model), held_out)


def _predicted(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, with checksums in place of the ids."""
    with Scratch(spark) as scratch:
        pieces = pack(_read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), scratch)
        return scratch.keep(
            pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
        )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return fingerprint_neighbours(_read(spark, folder, "documents"), Scratch(spark))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    with Scratch(spark) as scratch:
        return scratch.keep(duplicate_classes(_read(spark, folder, "documents"), scratch))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_texts(_read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), digests=True)


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    with Scratch(spark) as scratch:
        return scratch.keep(search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), scratch))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    with Scratch(spark) as scratch:
        return scratch.keep(nearest_vectors(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, scratch))
