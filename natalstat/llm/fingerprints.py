"""Fingerprints of texts by consistent weighted sampling, with built-in functions only.

The terms of a text are its five-word shingles, weighted by how often they occur. A term's weight is dealt to
SLOTS one occurrence after another, from a slot that its hash names; so two texts share as much of a term in each
slot as they share of it altogether. A term's hash also seeds two gamma variates and a uniform one; from these and
the weight in a slot follows its draw, an exponential variate whose rate is the weight and which two texts share as
far as their weights agree. Each slot keeps its least draw. Two texts agree in a slot with a chance equal to
their generalised Jaccard similarity (the sum of smaller over the sum of larger weights).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalstat.llm.terms import with_terms

SLOTS = 128
UNIT = 1 << 31
DRAW = 1 << 50


def _uniform(bits: Column, shift: int) -> Column:
    """31 bits of a hash as a number above 0 and up to 1."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(UNIT - 1)) + F.lit(1)) / F.lit(float(UNIT))


def _draw(term: Column, weight: Column, after: Column | None = None) -> Column:
    """The slot in the high bits and the term's draw there, as a share of all draws, in the low ones.

    The slot is the first one of the term, or the given number of slots after it.
    """
    last = F.xxhash64(term, F.lit(2))
    slot = F.shiftrightunsigned(last, 31)
    if after is not None:
        slot, term = F.pmod(slot, F.lit(SLOTS)) + after, F.xxhash64(term, after + 2)
        last = F.xxhash64(term, F.lit(2))
    more = F.xxhash64(term, F.lit(1))
    rate = -F.log(_uniform(term, 0) * _uniform(term, 31))
    scale = -F.log(_uniform(more, 0) * _uniform(more, 31))
    shift = _uniform(last, 0)
    level = F.when(weight == 1, F.lit(0.0)).otherwise(F.floor(F.log(weight) / rate + shift).cast("double"))
    draw = scale * F.exp(-rate * (level - shift + 1))
    share = F.least(-F.expm1(-draw), F.lit(1 - 1e-12))
    return F.pmod(slot, F.lit(SLOTS)) * F.lit(DRAW) + (share * F.lit(float(DRAW))).cast("long")


def with_signature(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the array of the least draws of a text column: a slot and 16 bits that identify the draw each.

    Every step is a column of its own, so that no array is computed again for each of its elements.
    A text without words has one empty term, and null counts as empty.
    """
    out = with_terms(texts, text, "_terms").withColumn("_terms", F.sort_array("_terms"))
    new = lambda i: (i == 0) | (F.get("_terms", i) != F.get("_terms", i - 1))
    out = out.withColumn("_first", F.filter(F.sequence(F.lit(0), F.size("_terms") - 1), new))
    times = lambda p, j: F.coalesce(F.get("_first", j + 1), F.size("_terms")) - p
    part = lambda count, after: F.ceil((count - after) / SLOTS)  # of count occurrences, those in the slot so many after the first
    draw = lambda p, j: _draw(F.get("_terms", p), part(times(p, j), F.lit(0)))
    again = F.filter(F.transform("_first", lambda p, j: F.when(times(p, j) > 1, F.struct(F.get("_terms", p).alias("term"), times(p, j).alias("times")))), lambda x: x.isNotNull())
    out = out.withColumn("_again", again).withColumn("_draws", F.transform("_first", draw)).drop("_terms", "_first")
    slots = lambda x: F.sequence(F.lit(1), F.least(x["times"], F.lit(SLOTS)) - 1)
    others = F.flatten(F.transform("_again", lambda x: F.transform(slots(x), lambda after: _draw(x["term"], part(x["times"], after), after))))
    out = out.withColumn("_draws", F.sort_array(F.when(F.size("_again") > 0, F.concat("_draws", others)).otherwise(F.col("_draws")))).drop("_again")
    slot = lambda x: F.shiftright(x, 50)
    least = F.filter("_draws", lambda x, i: (i == 0) | (slot(x) != slot(F.coalesce(F.get("_draws", i - 1), F.lit(-1)))))
    entry = lambda x: (slot(x) * 65536 + F.xxhash64(x).bitwiseAND(F.lit(65535))).cast("int")
    return out.withColumn(name, F.transform(least, entry)).drop("_draws")


def as_text(signature: str | Column) -> Column:
    """A signature as a string: six hexadecimal digits for each slot in use."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def likeness(a: str, b: str) -> Column:
    """The share of slots in use by either signature in which both agree: an estimate of the similarity."""
    slots = lambda x: F.transform(x, lambda v: F.shiftright(v, 16))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(slots(a), slots(b)))


def with_next(docs: DataFrame, key: str, text: str, blocks: int) -> tuple[DataFrame, Window]:
    """Rows (key, text, next_text, extra) and the window that orders them by falling key.

    Texts are dealt to ranges of the key of about equal size. Each range also gets the text that follows
    its last one, marked as extra; the text after the very last is the first.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    cuts = rows.agg(F.percentile_approx("key", [i / blocks for i in range(1, blocks)] or [0.5], 10_000)).first()[0] or []
    block = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<long>"), lambda c: c < F.col("key")))
    tops = rows.groupBy(block.alias("block")).agg(F.max("key").alias("key")).orderBy(F.desc("block")).collect()
    follow = [(tops[i - 1].block, top.key) for i, top in enumerate(tops)]  # at most one for each range
    extra = rows.join(F.broadcast(docs.sparkSession.createDataFrame(follow, "block int, key long")), "key")
    both = rows.select("key", "text", block.alias("block"), F.lit(False).alias("extra"))
    both = both.unionByName(extra.withColumn("extra", F.lit(True)))
    order = Window.partitionBy("block").orderBy("extra", F.desc("key"))
    return both.withColumn("next_text", F.lead("text").over(order)), order


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text", blocks: int = 48) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they and the next text are.

    The copy's last half is replaced by as many characters from the start of the next text in the order of
    falling key. Null counts as an empty text; other columns of docs are ignored.
    """
    rows, order = with_next(docs, key, text, blocks)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left(F.coalesce("next_text", F.lit("")), half))
    rows = rows.select("*", F.length("text").cast("long").alias("n_chars"), edited.alias("edited")).drop("next_text")
    rows = with_signature(rows, "text", "own").drop("text")
    rows = rows.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    rows = with_signature(rows, "edited", "changed").drop("edited")
    rows = rows.withColumn("next", F.lead("own").over(order)).where(~F.col("extra"))
    return rows.select(
        F.col("key").alias(key), "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"),
    )
