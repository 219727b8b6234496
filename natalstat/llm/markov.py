"""Hidden Markov language model over words, trained by Baum-Welch counts from all partitions.

States emit the most frequent words one by one. Their number grows with the square root of the number of distinct
words, so the model grows with the texts but stays small enough to send around. All others are one rare symbol, as
a few uses tell little about states. A rare word's share of that symbol follows its count; words never seen in training
share what the words seen once suggest. So every text has a probability over the known words and one unknown word.
The model starts from the counts of neighbouring words in all training texts, a table of bounded size as it tells apart
the PAIRED most frequent words only, and then makes PASSES passes over all these texts. A pass sums expected counts by word.
Scores use the forward recursion in parts of SPAN words, whose matrices are multiplied in order, which gives
the exact likelihood of texts of any length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstat.llm.tables import stored
from natalstat.llm.words import U64, blank_words, slices

STATES, SPAN = 8, 32
#: Words with emissions of their own: so many, and so many more for each square root of the number of distinct words.
FREQUENT, MORE = 10_000, 64
#: Bytes of text that a task takes apart at a time.
PART = 1_000_000
#: Words told apart in the counts of neighbouring words, and the first passes, which run over these counts.
PAIRED, FIRST_PASSES = 2_000, 100
#: Passes over all training texts.
PASSES = 2
#: Spans whose expected counts are worked out at a time.
COLUMNS = 4096
#: Makes Spark delete the files of a shuffle once its query has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The word that stands for the end of a text. No word has this key but for a chance of 1 in 2**64.
END = U64(1)


class Model(NamedTuple):
    """Sorted keys and counts of frequent words; start, move and emit are probabilities, emit by symbol: frequent words, then the rare one."""

    keys: np.ndarray
    counts: np.ndarray
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of all texts, an end after each, and the number of each text."""
    words = blank_words(texts)
    count = np.bincount(words.doc, minlength=words.texts)
    return np.insert(words.keys, np.cumsum(count), END), count + 1


def _places(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key among the sorted known ones, and their number for every other."""
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, len(known))


def _spans(symbols: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols in columns of up to SPAN words, which of them exist, and each column's text and number in it."""
    number = -(-count // SPAN)
    doc = np.repeat(np.arange(len(count)), number)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
    place = nth * SPAN + np.arange(SPAN)[:, None]
    there = place < count[doc]
    first = np.cumsum(count) - count
    return symbols[np.where(there, first[doc] + place, 0)], there, doc, nth


def likelihood(model: Model, symbols: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Natural log-probability of the symbols of every text."""
    grid, there, doc, nth = _spans(symbols, count)
    matrix = np.broadcast_to(np.eye(STATES), (len(doc), STATES, STATES)).copy()
    scale = np.zeros(len(doc))
    for t in range(SPAN):
        on = there[t]
        matrix[on] = (matrix[on] @ model.move) * model.emit[grid[t][on], None, :]
        if t % 8 == 7 or t == SPAN - 1:
            top = matrix.max(axis=(1, 2))
            matrix /= top[:, None, None]
            scale += np.log(top)
    total = np.bincount(doc, scale, len(count))
    state = np.broadcast_to(model.start, (len(count), STATES)).copy()
    order = np.argsort(nth, kind="stable")
    edges = np.searchsorted(nth[order], np.arange(nth.max(initial=-1) + 2))
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        part = order[low:high]
        state[doc[part]] = np.einsum("nk,nkj->nj", state[doc[part]], matrix[part])
        top = state[doc[part]].sum(axis=1)
        state[doc[part]] /= top[:, None]
        total[doc[part]] += np.log(top)
    return total


def expected(model: Model, symbols: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of the states before the first word, of moves and of emissions by symbol; each span is a sequence."""
    grid, there, _, _ = _spans(symbols, count)
    start, moves, emitted = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((len(model.emit), STATES))
    for at in range(0, grid.shape[1], COLUMNS):
        part = slice(at, at + COLUMNS)
        first, steps, symbol, seen = _expected(model, grid[:, part], there[:, part])
        start += first
        moves += steps
        for k in range(STATES):
            emitted[:, k] += np.bincount(symbol, seen[:, k], len(emitted))
    return start, moves, emitted


def _expected(model: Model, grid: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of first states and moves, and every symbol with the chances of its states."""
    emit = model.emit[grid] * there[:, :, None] + ~there[:, :, None]
    ahead = np.empty((SPAN, grid.shape[1], STATES))
    state = np.broadcast_to(model.start, ahead.shape[1:])
    for t in range(SPAN):
        state = (state @ model.move) * emit[t]
        state = ahead[t] = state / state.sum(axis=1, keepdims=True)
    back = np.ones(ahead.shape[1:])
    moves, seen = np.zeros((STATES, STATES)), np.empty_like(ahead)
    for t in range(SPAN - 1, -1, -1):
        both = ahead[t] * back
        seen[t] = both / both.sum(axis=1, keepdims=True) * there[t][:, None]
        from_ = ahead[t - 1] if t else np.broadcast_to(model.start, back.shape)
        next_ = emit[t] * back
        step = from_ @ model.move * next_
        weight = there[t] / step.sum(axis=1)
        moves += model.move * ((from_ * weight[:, None]).T @ next_)
        back = np.where(there[t][:, None], next_ @ model.move.T, back)
        back /= back.sum(axis=1, keepdims=True)
    first = model.start * back  # the state before the first move
    return (first / first.sum(axis=1, keepdims=True)).sum(axis=0), moves, grid[there], seen[there]


def _updated(model: Model, start: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> Model:
    """Probabilities from expected counts; the words' overall shares keep rare emissions above zero."""
    share = (emitted.sum(axis=1) + 0.1) / (emitted.sum() + 0.1 * len(emitted))
    emit = (emitted + 50 * share[:, None]) / (emitted.sum(axis=0) + 50)
    return model._replace(start=(start + 1) / (start + 1).sum(), move=(moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emit=emit)


def _fit_pairs(pairs: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of two states in a row and emissions that make the counted pairs of symbols likely, from emissions to start with."""
    both = np.full((STATES, STATES), 0.1 / STATES**2) + 0.9 / STATES * np.eye(STATES)
    for _ in range(FIRST_PASSES):
        weight = pairs / (emit @ both @ emit.T)
        before, after = weight @ emit @ both.T, weight.T @ emit @ both
        both = both * (emit.T @ weight @ emit) + 1 / STATES
        both /= both.sum()
        emit = emit * (before + after)
        share = (emit.sum(axis=1) + 0.1) / (emit.sum() + 0.1 * len(emit))
        emit = (emit + 50 * share[:, None]) / (emit.sum(axis=0) + 50)
    return both, emit


def _begin(docs: DataFrame, keys: np.ndarray, counts: np.ndarray, rare: int) -> Model:
    """A model from the words' counts, most frequent first, and the pairs of neighbours in all texts.

    States start as random shades of the words' shares. Words that the pairs don't tell apart share out their common symbol.
    """
    order = np.argsort(keys[:PAIRED])
    pairs = _neighbours(docs, keys[:PAIRED][order])
    share = np.append(counts[:PAIRED][order], max(counts[PAIRED:].sum() + rare, 1)).astype(float)
    emit = share[:, None] * np.random.default_rng(3).gamma(2.0, size=(len(share), STATES))
    both, emit = _fit_pairs(pairs, emit / emit.sum(axis=0))
    other = np.append(counts[PAIRED:], max(rare, 1))[:, None] / share[-1] * emit[-1]
    known = np.empty((len(order), STATES))
    known[order] = emit[:-1]
    emit = np.concatenate([known, other])
    order = np.argsort(keys)
    emit = np.concatenate([emit[:-1][order], emit[-1:]])
    start = both.sum(axis=1)
    return Model(keys[order], counts[order], start, both / start[:, None], emit / emit.sum(axis=0))


def count_words(docs: DataFrame) -> DataFrame:
    """(key, count) of every token of the text column, ends included."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(tokens(x)[0], return_counts=True) for x in slices(batch.column(0), PART)]
            if parts:
                keys, back = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                count = np.bincount(back, np.concatenate([n for _, n in parts]), len(keys))
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(count.astype(np.int64))], ["key", "count"])

    return docs.select("text").mapInArrow(rows, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def _neighbours(docs: DataFrame, keys: np.ndarray) -> np.ndarray:
    """How often each of the sorted keys, or any other word, stands before each in the texts."""
    shared, size = docs.sparkSession.sparkContext.broadcast(keys), len(keys) + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for texts in slices(batch.column(0), PART):
                found, count = tokens(texts)
                symbols = _places(shared.value, found)
                pair = symbols[:-1] * size + symbols[1:]
                total += np.bincount(np.delete(pair, np.cumsum(count)[:-1] - 1), minlength=len(total))
        used = np.flatnonzero(total)
        if len(used):
            yield pa.record_batch([pa.array(used), pa.array(total[used])], ["pair", "count"])

    sums = docs.select("text").mapInArrow(rows, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros(size * size)
    total[sums["pair"].to_numpy()] = sums["count"].to_numpy()
    return total.reshape(size, size)


def _pass(docs: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The expected counts of all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + STATES + len(shared.value.emit), STATES))
        for batch in batches:
            for texts in slices(batch.column(0), PART):
                keys, count = tokens(texts)
                start, moves, emitted = expected(shared.value, _places(shared.value.keys, keys), count)
                total[0] += start
                total[1 : STATES + 1] += moves
                total[STATES + 1 :] += emitted
        used = np.flatnonzero(total.any(axis=1))
        if len(used):
            yield pa.record_batch([pa.array(used), *(pa.array(total[used, k]) for k in range(STATES))], ["row", *names])

    names = [f"s{k}" for k in range(STATES)]
    sums = docs.select("text").mapInArrow(rows, "row long, " + ", ".join(f"{n} double" for n in names))
    sums = sums.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow()  # a row for each frequent word at most
    total = np.zeros((1 + STATES + len(model.emit), STATES))
    total[sums["row"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], axis=1)
    return total[0], total[1 : STATES + 1], total[STATES + 1 :]


def _fitted(docs: DataFrame, model: Model) -> Model:
    """The model after passes over all texts."""
    conf = docs.sparkSession.conf
    cleanup = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")  # or the disk fills with the sums of every pass
    try:
        for _ in range(PASSES):
            model = _updated(model, *_pass(docs, model))
    finally:
        conf.set(CLEANUP, cleanup)
    return model


def score(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every text, with training to learn from.

    base_score is the log10 probability by single words with one added to each count, score that of the model.
    Null counts as an empty text, which has only its end.
    """
    learn = training.select(F.col(key).alias("id"), F.col(text).alias("text"))
    words = stored(count_words(learn), "words")
    size = words.agg(F.sum("count").alias("n"), F.count("*").alias("v"), F.count_if(F.col("count") == 1).alias("once")).first()
    total, known = size.n or 0, size.v
    top = words.orderBy(F.desc("count"), "key").limit(FREQUENT + MORE * math.ceil(math.sqrt(known))).toArrow()
    keys, counts = top["key"].to_numpy(), top["count"].to_numpy()
    rare = int(total - counts.sum())
    model = _fitted(learn, _begin(learn, keys.view(U64), counts, rare))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1), PART):
                found, count = tokens(texts)
                symbols = _places(shared.value.keys, found)
                doc = np.repeat(np.arange(len(texts)), count)
                often = symbols < len(shared.value.keys)
                base = np.bincount(doc[often], np.log10(shared.value.counts[symbols[often]] + 1), len(texts))
                other = np.bincount(doc[~often], minlength=len(texts))
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(other)]).astype(np.int32), pa.array(found[~often].view(np.int64)))
                columns = [batch.column(0).slice(at, len(texts)), pa.array(count), pa.array(base, pa.float64()), pa.array(likelihood(shared.value, symbols, count) / np.log(10)), lists]
                at += len(texts)
                yield pa.record_batch(columns, ["id", "n", "base", "score", "others"])

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    scored = stored(texts.mapInArrow(rows, "id long, n long, base double, score double, others array<long>"), "scores")
    # Words seen once show how much of the rare symbol new words take.
    once = size.once - int((counts == 1).sum())
    new = min(max(once / max(rare, 1), 1e-6), 0.5) if rare else 1.0
    share = F.log10(F.coalesce(F.col("count") * ((1 - new) / max(rare, 1)), F.lit(new)))
    others = scored.select("id", F.explode("others").alias("key")).groupBy("id", "key").agg(F.count("*").alias("times"))
    others = others.join(words, "key", "left").groupBy("id").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("more"),
        F.sum(F.col("times") * share).alias("shares"),
        F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("seen"),
        F.sum("times").alias("all"),
    )
    out = scored.drop("others").join(others, "id", "left").na.fill(0)
    base = F.col("base") + F.col("more") - F.col("n") * float(np.log10(total + known + 1))
    return out.select(
        F.col("id").alias(key), F.col("n").alias("n_tokens"), (F.col("n") - F.col("all") + F.col("seen")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("score") + F.col("shares")).alias("score"),
    )
