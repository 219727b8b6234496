"""Five-word shingles of a text column as an array of hashes, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 5
WHITE = " \t\n\x0b\f\r"
BLANK = "[ \\t\\n\\x0B\\f\\r]+"


def with_terms(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the hashes of the shingles of a text column in order, repeats included.

    A text of fewer words has one term of all its words; without words, or null, one of an empty word. The
    words are a column of their own, so that they are not hashed again for each shingle.
    """
    words = F.split(F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE)), BLANK)
    out = texts.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    shingle = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WORDS)])
    places = F.sequence(F.lit(0), F.greatest(F.size("_words") - WORDS, F.lit(0)))
    return out.withColumn(name, F.transform(places, shingle)).drop("_words")
