"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of the characters of its words: the probability of a letter given up
to ORDER - 1 letters before it in the same word. N-grams of all languages lie in one sorted array
of hashes per order, with a column of probabilities for each language. A text gets the language
of the lowest cross-entropy per character, and is rejected where even that lies above what texts
of the language reach in a calibration sample.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.llm.tables import hashed_share, per_text
from natalstat.llm.words import U64, Words, letter_words, mix, span_keys

ORDER = 5
DISCOUNT = 0.75
UNKNOWN = "und"
START, END = 1, 2
#: Excess entropy that a text of one character may have by chance; it falls with the root of the length.
SLACK = 8.0
#: Probability of a character that no text to learn from has.
UNSEEN = 1e-5
#: Calibration texts from which a language has a rejection limit of its own.
ENOUGH = 20
#: Texts per language to learn from, and as many again to set the rejection limits.
SAMPLE_TEXTS = 200
RESULT = pa.struct({"lang_pred": pa.string(), "score": pa.float64(), "cross_entropy": pa.float64(), "rejected": pa.bool_()})


class Order(NamedTuple):
    """N-grams of one length: probabilities by language; contexts: the weight left to shorter n-grams."""

    grams: np.ndarray
    prob: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    orders: list[Order]
    mean: np.ndarray
    limit: np.ndarray


def _framed(words: Words, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the picked words, each between a start and an end mark: values, word, position."""
    length = words.ends[pick] - words.starts[pick] + 2
    word = np.repeat(np.arange(len(pick)), length)
    place = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    source = np.minimum(words.starts[pick][word] + np.maximum(place - 1, 0), max(len(words.values) - 1, 0))
    out = words.values[source].astype(U64) + U64(16) if len(word) else np.zeros(0, U64)
    out[place == 0] = START
    out[place == length[word] - 1] = END
    return out, word, place


def _keys(values: np.ndarray, place: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where n-grams end that lie within one word, and their hashes."""
    ends = np.flatnonzero(place >= n - 1)
    return ends, span_keys(mix(values + U64(1)), ends - n + 1, ends + 1)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys if len(table) else np.zeros(len(keys), bool))


def _probabilities(orders: list[Order], values: np.ndarray, place: np.ndarray, languages: int, upto: int) -> np.ndarray:
    """Probability of every character in each language from n-grams of up to upto letters."""
    prob = np.full((len(values), languages), UNSEEN)
    for n, order in enumerate(orders[:upto], start=1):
        ends, keys = _keys(values, place, n)
        at, known = _find(order.grams, keys)
        if n > 1:
            context = span_keys(mix(values + U64(1)), ends - n + 1, ends)
            to, seen = _find(order.contexts, context)
            rest = ends[seen & ~known]
            prob[rest] *= order.left[to[seen & ~known]]
        prob[ends[known]] = order.prob[at[known]]
    return prob


def _entropies(orders: list[Order], languages: int, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character of every text in each language, and the number of characters."""
    _, pick, back = np.unique(words.keys, return_index=True, return_inverse=True)
    values, word, place = _framed(words, pick)
    logs = np.log(_probabilities(orders, values, place, languages, ORDER))
    logs[place == 0] = 0
    length = np.bincount(words.doc, words.ends - words.starts + 1, words.texts)
    out = np.empty((words.texts, languages))
    for k in range(languages):
        each = np.bincount(word, logs[:, k], len(pick))
        out[:, k] = -np.bincount(words.doc, each[back], words.texts) / np.maximum(length, 1)
    return out, length


def _orders(languages: list[str], texts: list[str], names: list[str]) -> list[Order]:
    """The n-grams of the named texts, from the shortest on."""
    label = np.searchsorted(languages, names)
    words = letter_words(texts)
    pair = mix(words.keys + U64(7919) * label[words.doc].astype(U64))
    _, pick, times = np.unique(pair, return_index=True, return_counts=True)
    values, word, place = _framed(words, pick)
    lang, weight = label[words.doc[pick]][word], times[word].astype(float)
    orders: list[Order] = []
    for n in range(1, ORDER + 1):
        ends, keys = _keys(values, place, n)
        if n == 1:  # the start mark is given, never predicted
            ends, keys = ends[place[ends] > 0], keys[place[ends] > 0]
        grams, first, back = np.unique(keys, return_index=True, return_inverse=True)
        raw = np.zeros((len(grams), len(languages)))
        np.add.at(raw, (back, lang[ends]), weight[ends])
        if n < ORDER:  # the number of distinct letters before it, where any can precede
            inner = place[ends] >= n
            before = mix(values[ends[inner] - n] + keys[inner]) ^ (lang[ends[inner]].astype(U64) << U64(56))
            _, one = np.unique(before, return_index=True)
            spread = np.zeros_like(raw)
            np.add.at(spread, (back[inner][one], lang[ends[inner]][one]), 1)
            anchored = place[ends[first]] == n - 1
            counts = np.where(anchored[:, None] & (n > 1), raw, spread)
        else:
            counts = raw
        tail = ends[first]
        context = span_keys(mix(values + U64(1)), tail - n + 1, tail)
        contexts, to = np.unique(context, return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, to, counts)
        np.add.at(kinds, to, counts > 0)
        left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        shorter = _probabilities(orders, values, place, len(languages), n - 1)[tail]
        prob = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[to] + left[to] * shorter
        orders.append(Order(grams, prob, contexts, left))
    return orders


def _limits(orders: list[Order], languages: list[str], held: list[str], names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Mean cross-entropy of each language's held texts, and by how much a text may exceed it.

    Languages with few held texts share a limit from those of all languages. Without any held text, those
    texts are too far whose characters are mostly unseen.
    """
    count = len(languages)
    mean, limit = np.zeros(count), np.full(count, -np.log(UNSEEN) / 2)
    parts = [_entropies(orders, count, letter_words(held[at : at + 100])) for at in range(0, max(len(held), 1), 100)]
    entropy, length = (np.concatenate(x) for x in zip(*parts, strict=True))
    use = np.flatnonzero(length[: len(held)] > 0)
    if not len(use):
        return mean, limit
    own = np.searchsorted(languages, names)[use]
    entropy, length = entropy[use, own], length[use]
    weight = np.bincount(own, length, count)
    mean = np.bincount(own, entropy * length, count) / np.maximum(weight, 1)
    excess = entropy - mean[own] - SLACK / np.sqrt(length)
    times = np.bincount(own, minlength=count)
    mean = np.where(times < ENOUGH, np.maximum(mean, np.average(entropy, weights=length)), mean)
    for k in range(count):
        limit[k] = max(1.0, 1.5 * np.max(excess[own == k] if times[k] >= ENOUGH else excess))
    return mean, limit


def fit(texts: list[str], names: list[str], held: list[str], held_names: list[str]) -> Model:
    """Models of the named texts, with rejection limits from the held texts.

    Languages with few held texts learn from these too, once the limits are set.
    """
    languages = sorted({*names, *held_names})
    orders = _orders(languages, texts, names)
    known, times = set(names), Counter(held_names)
    fair = [i for i, name in enumerate(held_names) if name in known]
    mean, limit = _limits(orders, languages, [held[i] for i in fair], [held_names[i] for i in fair])
    more = [i for i, name in enumerate(held_names) if times[name] < ENOUGH]
    if more:
        orders = _orders(languages, texts + [held[i] for i in more], names + [held_names[i] for i in more])
    return Model(languages, orders, mean, limit)


def predict(model: Model, texts: pa.Array) -> pa.Array:
    """Language, its posterior probability, cross-entropy and rejection of every text."""
    entropy, length = _entropies(model.orders, len(model.languages), letter_words(texts.to_pylist()))
    best = entropy.argmin(axis=1)
    lowest = entropy[np.arange(len(best)), best]
    score = 1 / np.exp(-(entropy - lowest[:, None]) * length[:, None]).sum(axis=1)
    with np.errstate(invalid="ignore"):
        far = lowest - model.mean[best] - SLACK / np.sqrt(np.maximum(length, 1)) > model.limit[best]
    empty = length == 0
    names = np.array([*model.languages, UNKNOWN], object)[np.where(empty, len(model.languages), best)]
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(np.where(empty, 0.0, score)), pa.array(lowest, mask=empty), pa.array(far | empty)],
        fields=list(RESULT),
    )


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = SAMPLE_TEXTS) -> Model | None:
    """A model from about sample texts of each language (and as many to calibrate); None without rows."""
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[lang]: r["n"] for r in known.groupBy(lang).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 2 * sample / n))]), F.col(lang))
    rows = known.where(hashed_share(key, 7, share)).select(key, lang, text).toArrow().sort_by(key).to_pydict()
    learn, held = range(0, len(rows[text]), 2), range(1, len(rows[text]), 2)
    pick = lambda name, ids: [rows[name][i] for i in ids]
    return fit(pick(text, learn), pick(lang, learn), pick(text, held), pick(lang, held)) if learn else None


def identify(model: Model | None, text: str | Column = "text") -> Column:
    """A struct column: lang_pred, score, cross_entropy, rejected.

    A text that is null or has no letter gets `und`, score 0, no cross-entropy, and is rejected. Where there was
    nothing to learn from every text gets `und`, but only those without letters are rejected.
    """
    if model is None:
        letters = F.coalesce(F.regexp(text, F.lit(r"\p{L}")), F.lit(False))
        values = [F.lit(UNKNOWN), F.lit(0.0), F.lit(None).cast("double"), ~letters]
        return F.struct(*[v.alias(f.name) for v, f in zip(values, RESULT, strict=True)])
    return per_text(predict, RESULT, model)(text)
