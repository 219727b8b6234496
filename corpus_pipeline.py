"""Turns raw documents into training tokens: five stages, each written and read again by the next.

Every stage takes (spark, docs, folder), works on all documents that the stage before kept, and returns
the same columns; the last one returns the tokens instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.llm import bpe, decontamination, jaccard, language, toxicity
from natalstat.llm.jobs import word_vocabulary
from natalstat.llm.tables import stored
from natalstat.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents but those with the ids, which are written first so that a short list is sent around."""
    return docs.join(stored(ids.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, null ones included, and those unlike every language that the labelled ones are in.

    Without any labelled document all that have letters stay.
    """
    found = docs.withColumn("_found", language.identify(language.train(docs)))
    return found.where(~F.col("_found.rejected")).select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic; null and empty ones stay, and all do without toxic labels to learn from."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    found = docs.withColumn("_score", toxicity.toxicity(model))
    return found.where(F.col("_score") < toxicity.TOXIC_AT).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest id of every group of near copies; null and blank ones are copies of none."""
    return _without(docs, jaccard.similar_groups(docs).where("component_id != doc_id"))


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and blank ones hold none."""
    return _without(docs, decontamination.find_passages(docs, read_table(spark, folder, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, decoded): the token ids of every document and the text they stand for; null counts as empty."""
    return docs.select("doc_id", bpe.round_trip(word_vocabulary()).alias("_found")).select("doc_id", "_found.*")


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near copies", one_of_each_group),
    ("benchmark", no_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
