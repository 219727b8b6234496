"""Passages of benchmark items in texts, with built-in functions only.

An item is looked for in windows of as many words as it has; a shorter text is one window. Only windows
with enough shingles of items can be similar to one, so only those get a SimHash fingerprint. A window
moved on until it starts or ends at such a shingle holds no fewer of them, so no others are tried. A window and an item of
its size are compared if their fingerprints are nearly equal in one of six blocks of bits, which finds
every pair whose fingerprints differ in up to RADIUS bits. The exact similarity of their weighted shingles
then decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.llm.tables import among, stored
from natalstat.llm.terms import BLANK, WHITE, WORDS, with_terms

BITS, BLOCKS, FLIPS = 64, 6, 2
#: Any two fingerprints that differ in up to so many bits differ in at most FLIPS bits of some block.
#: At a similarity of 0.75 fingerprints differ in 11 bits on average, and seldom in more than this.
RADIUS = BLOCKS * (FLIPS + 1) - 1
SIMILARITY = 0.75


def simhash(terms: Column | str) -> Column:
    """64 bits: each is set if more than half of the terms, by weight, have it set in their hash."""
    votes = lambda b: F.aggregate(terms, F.lit(0), lambda n, t: n + F.getbit(t, b).cast("int") * 2 - 1)
    bits = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda b: F.when(votes(b) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0)))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda total, b: total.bitwiseOR(b))


def _block(fingerprint: str) -> Column:
    """The bits of the block that the column block names."""
    edge = lambda block: F.floor(block * BITS / BLOCKS).cast("int")
    first, end = edge(F.col("block")), edge(F.col("block") + 1)
    return F.call_function("shiftrightunsigned", F.col(fingerprint), first).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), end - first) - 1)


def weighted_similarity(a: str, b: str) -> Column:
    """Generalised Jaccard similarity of two arrays of terms: shared occurrences by all occurrences."""
    times = lambda terms, t: F.size(F.filter(terms, lambda x: x == t))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, t: n + F.least(times(a, t), times(b, t)))
    return shared / (F.size(a) + F.size(b) - shared)


def _places(hits: DataFrame) -> DataFrame:
    """(id, size, start) of the windows to compare, from the places (at) of the shingles of items of that size."""
    shared = SIMILARITY / (1 + SIMILARITY) * (F.least("n", "size") + F.col("size"))
    least = F.greatest(F.lit(1), F.ceil(shared - 1e-6).cast("int"))
    texts = hits.groupBy("id", "size", "n").agg(F.sort_array(F.collect_list("at")).alias("at")).withColumn("least", least)
    texts = texts.where(F.size("at") >= F.col("least"))
    last = lambda i: F.get("at", i + F.col("least") - 1)
    dense = F.filter(F.sequence(F.lit(0), F.size("at") - F.col("least")), lambda i: last(i) - F.get("at", i) < F.col("size"))
    starts = F.flatten(F.transform(dense, lambda i: F.array(F.get("at", i), last(i) - F.col("size") + 1)))
    inside = F.transform(starts, lambda s: F.greatest(F.lit(0), F.least(s, F.col("n") - F.col("size"))))
    return texts.select("id", "size", F.explode(F.array_distinct(inside)).alias("start"))


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """(key, item, word, n_words, similarity): where a text holds an item or nearly so, once for each pair.

    word is the place of the window's first word. Case counts for nothing. An item of fewer than five
    words is found only in texts of just these words; null and blank texts and items never are. Items of equal text are
    all named.
    """
    lower = lambda name: F.lower(F.col(name)).alias("text")
    words = F.split(F.trim(F.col(text), F.lit(WHITE)), BLANK)
    known = with_terms(items.where(words[0] != "").select(F.col(item).alias("item"), F.size(words).alias("words"), lower(text)), "text", "grams").drop("text")
    known = known.withColumn("size", F.size("grams")).withColumn("print", simhash("grams")).withColumn("same", F.xxhash64("grams"))
    known = stored(known, "items")
    rows = docs.select(F.col(key).alias("id"), lower(text))
    # The outer form: for the other one Spark adds a filter on the array's size that computes it anew for each word.
    terms = with_terms(rows, "text", "terms").select("id", F.size("terms").alias("n"), F.posexplode_outer("terms").alias("at", "gram"))
    parts = known.select("size", F.explode("grams").alias("gram")).distinct()
    hits = among(terms, "gram", parts.select("gram")).join(parts, "gram").where(F.col("n") >= F.col("size") * SIMILARITY)
    places = stored(_places(hits), "places")
    texts = with_terms(among(rows, "id", places.select("id")), "text", "terms").select("id", "terms")
    windows = places.join(texts, "id").select("id", "size", "start", F.slice("terms", F.col("start") + 1, F.col("size")).alias("window"))
    windows = stored(windows.withColumn("seen", simhash("window")), "windows")
    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    width = -(-BITS // BLOCKS)
    near = [sum(1 << b for b in flips) for n in range(FLIPS + 1) for flips in combinations(range(width), n)]
    probes = windows.drop("window").select("*", blocks).withColumn("bits", _block("seen"))
    index = known.select("size", "print", "same").distinct().select("*", blocks)
    index = index.withColumn("bits", F.explode(F.transform(F.array(*[F.lit(f).cast("long") for f in near]), lambda flip: _block("print").bitwiseXOR(flip))))
    pairs = probes.join(index, ["size", "block", "bits"]).where(F.bit_count(F.col("seen").bitwiseXOR(F.col("print"))) <= RADIUS)
    pairs = pairs.select("id", "size", "start", "same").distinct().join(windows.drop("seen"), ["id", "size", "start"])
    found = pairs.join(known.drop("size", "print"), "same").withColumn("similarity", weighted_similarity("window", "grams")).where(F.col("similarity") >= SIMILARITY)
    best = found.groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), F.size("window").alias("length"), "words")).alias("best"))
    place = (-F.col("best.back")).alias("word")
    return best.select(F.col("id").alias(key), F.col("item").alias(item), place, F.when(F.col("best.words") < WORDS, F.col("best.words")).otherwise(F.col("best.length") + WORDS - 1).alias("n_words"), "best.similarity")
