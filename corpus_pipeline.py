"""Turn a table of documents into packed training sequences.

Each stage gets what the one before kept, as a Parquet table, and its decision
takes effect: documents of low quality go, then those in no known language,
then all but one of each class of near copies. The rest are packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm import language, packing, quality, similar_texts
from farpoint.llm.core import store, table, tokenizer_path


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose labelled neighbours are mostly good, or all if none is labelled; the labels lie in ``sf_dir``.

    A null or empty text resembles no good document and goes. Repeated rows
    get the same score, so all of them stay or go.
    """
    score = _unused(docs, "score")
    scored = quality.rate_quality(docs, table(spark, sf_dir, "labels"), to=score)
    return scored.where(F.col(score) >= quality.THRESHOLD).drop(score)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like one of the languages that the table names, or all if it names none.

    A text without letters, a null one too, is in no language and goes.
    Repeated rows all stay or go.
    """
    language_of = _unused(docs, "language")
    found = language.name_languages(docs, to=language_of)
    return found.where(~F.col(language_of)["rejected"]).drop(language_of)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, the one with the least id.

    Documents without words, null ones too, all stay; of repeated rows one does.
    """
    return similar_texts.drop_similar(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its sequence and its place there.

    A null or empty text still has its end id, and repeated rows are packed each.
    """
    return packing.pack(packing.token_pieces(docs, tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("similar", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's table stays in the run's folder."""
    out = store(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = out.write(stage(spark, docs, sf_dir), name)
    return docs
