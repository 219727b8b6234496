"""Each stage of the corpus pipeline on null, blank and repeated texts; all texts here are made up."""

from __future__ import annotations

import os
import sys

import pytest
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline as pipeline

WORDS = "the cat sat with three other birds near water while seven boats went by".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BLANK = [None, "", " \n", "12 34"]


@pytest.fixture(scope="module")
def folder(spark, make_sentences, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    item = make_sentences([f"q{i}" for i in range(90)], 1, 3)[0]
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base, item


@pytest.fixture(scope="module")
def docs(spark, make_sentences, folder):
    texts = make_sentences(WORDS, 30, 1, 60)
    texts += [texts[0], texts[0] + " again", f"{texts[1]} {folder[1]} {texts[2]}", *BLANK, *BLANK[:2]]
    return lambda lang: spark.createDataFrame([(i, t, lang, "s", 1) for i, t in enumerate(texts)], SCHEMA)


def kept(stage, spark, docs, folder):
    found = dict(pipeline.STAGES)[stage](spark, docs, folder[0])
    assert found.columns == docs.columns
    return sorted(r["doc_id"] for r in found.collect())


@pytest.mark.parametrize("lang", ["en", None])
def test_language_keeps_texts_with_letters(spark, docs, folder, lang):
    assert kept("language", spark, docs(lang), folder) == list(range(33))


def test_toxicity_keeps_all_without_toxic_labels(spark, docs, folder):
    assert kept("toxicity", spark, docs("en"), folder) == list(range(39))


def test_near_copies_leave_one_of_each_group(spark, docs, folder):
    assert kept("near copies", spark, docs("en"), folder) == [i for i in range(39) if i not in (30, 31)]


def test_benchmark_items_are_found(spark, docs, folder):
    assert kept("benchmark", spark, docs("en"), folder) == [i for i in range(39) if i != 32]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the folder of tokenizers")
def test_encoding_equals_the_library(spark, docs, folder):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r["doc_id"]: r for r in pipeline.encoded(spark, docs("en"), folder[0]).collect()}
    for r in docs("en").collect():
        ids = known.encode(r["text"] or "", add_special_tokens=False).ids
        assert (found[r["doc_id"]]["ids"], found[r["doc_id"]]["decoded"]) == (ids, known.decode(ids, skip_special_tokens=False))
    assert len(found) == 39


def test_all_stages_in_a_row(spark, docs, folder):
    docs(None).write.mode("overwrite").parquet(f"{folder[0]}/documents.parquet")
    if os.environ.get("TOKENIZER_DIR"):
        assert sorted(r["doc_id"] for r in pipeline.run(spark, folder[0]).collect()) == list(range(30))
