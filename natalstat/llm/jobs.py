"""Each operator applied to its whole table: functions of (spark, folder) returning a DataFrame."""

from __future__ import annotations

import functools
import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from natalstat.llm import (
    bpe,
    decontamination,
    fingerprints,
    hard_negatives,
    jaccard,
    language,
    library,
    markov,
    near_vectors,
    packing,
    pages,
    token_counts,
    toxicity,
    whitening,
)
from natalstat.llm.tables import per_text, remainder
from natalstat.llm.vectors import is_finite, whole_steps
from natalstat.sources.tables import read_table


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 3) == 1
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_AT).cast("int"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.similar_groups(read_table(spark, folder, "documents"))


def word_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """The lower-casing vocabulary in the folder of public tokenizers (default: TOKENIZER_DIR)."""
    return bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


ENCODED = pa.struct({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()})


def _digests(vocabulary: bpe.Vocabulary, texts: pa.Array) -> pa.Array:
    ids = bpe.encode(vocabulary, texts)
    decoded = [hashlib.sha256(t.encode()).hexdigest() for t in bpe.decode(vocabulary, ids).to_pylist()]
    offsets, data = ids.offsets.to_numpy(), memoryview(ids.values.to_numpy().astype("<u4"))
    hashed = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return pa.StructArray.from_arrays([pa.array(np.diff(offsets).astype(np.int64)), pa.array(hashed), pa.array(decoded)], fields=list(ENCODED))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with the lower-casing vocabulary, as digests of both."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", per_text(_digests, ENCODED, word_vocabulary())("text").alias("found")).select("doc_id", "found.*")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level ids, written to packed files in the order of doc_id and read back."""
    docs = read_table(spark, folder, "documents")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        data = file.read()
    largest = Tokenizer.from_str(data).get_vocab_size() - 1
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = packing.write_ids(docs, functools.partial(library.encode_with_end, data, 0), largest, files)
    return packing.read_ids(written).withColumnRenamed("key", "doc_id")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited copy and with the next document."""
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.compare_with_next(read_table(spark, folder, "documents"), blocks=blocks)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(read_table(spark, folder, "pages"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a hidden Markov model learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 7) == 2
    found = markov.score(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document under a unigram model."""
    known = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", token_counts.token_count(known).alias("n_tokens"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 main components of all, in steps of 1/64 so that sums are exact."""
    rows = read_table(spark, folder, "embeddings").where(is_finite("embedding"))
    return whitening.whiten(rows.select("vec_id", whole_steps("embedding", 64, 1_000_000).alias("steps")), "vec_id", "steps")


def group_near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal embeddings of one label that every embedding belongs to."""
    return near_vectors.near_groups(read_table(spark, folder, "embeddings"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, with every seventh moved to the next of ten labels to add false ones."""
    rows = read_table(spark, folder, "embeddings").where(is_finite("embedding"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    anchor = F.col("vec_id") % 50 == 0
    steps = whole_steps("embedding", 256, largest=1 << 24)
    rows = rows.select("vec_id", moved.alias("label"), steps.alias("steps"), anchor.alias("anchor"))
    return hard_negatives.hard_negatives(rows, "vec_id", "label", "steps", "anchor")
