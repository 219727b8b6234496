"""Helpers for the tests of text preparation; all texts here are made up."""

from __future__ import annotations

import random

import pytest

#: Odd texts: missing, blank, short, repeated, very long, and characters that change when lower-cased.
ODD = [None, "", " \n\t ", "one", "a b c d", "İstanbul ΟΔΟΣ ẞ", "é é ﬁ 👩‍👧 ½ don't", "x" * 30_000, "of the " * 20_000, "<|endoftext|> a<|startoftext|>b"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, some twice, with columns whose names operators also use."""
    rows = [(i, t, "size", i % 3) for i, t in enumerate([*ODD, *ODD[3:7]])]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")


def sentences(words: list[str], number: int, seed: int, length: int = 40) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(length)) for _ in range(number)]


@pytest.fixture(scope="session")
def make_sentences():
    return sentences
