"""Toxicity scores from a bidirectional gated recurrent network over words and their characters.

Every word enters the network as evidence drawn from labelled texts: how much more often toxic than
clean texts hold the word itself, and the character n-grams in it, so that unseen inflections count
too. The network reads overlapping windows of words in both directions, pools each window with
attention, and a text scores as its worst window. Evidence for a training text leaves that text out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.llm.tables import among, hashed_share, per_text, stored
from natalstat.llm.words import U64, Words, letter_words, mix, span_keys

WINDOW, STEP = 64, 32
GRAMS = (4, 5, 6)
UNITS, INPUTS = 8, 3
TOXIC_AT = 0.7
#: Toxic texts to learn from, and half as many as the clean ones.
SAMPLE_TEXTS = 800
BATCH, STEPS = 64, 600
#: Texts whose words are taken apart at a time while learning.
PART = 100
RESULT = pa.float64()


class Evidence(NamedTuple):
    """Sorted hashes with the number of toxic and clean texts that hold each."""

    keys: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray


class Model(NamedTuple):
    words: Evidence
    grams: Evidence
    texts: tuple[int, int]
    weights: dict[str, np.ndarray]
    middle: float


def _grams(words: Words, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of the picked words, a start mark included, and their word."""
    length = words.ends[pick] - words.starts[pick] + 1
    word = np.repeat(np.arange(len(pick)), length)
    place = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    source = words.starts[pick][word] + np.maximum(place - 1, 0)
    codes = mix(np.where(place == 0, 1, words.values[source].astype(U64) + U64(16)).astype(U64))
    ends = [np.flatnonzero(place >= n - 1) for n in GRAMS]
    keys = np.concatenate([span_keys(codes, e - n + 1, e + 1) for n, e in zip(GRAMS, ends, strict=True)])
    return keys, word[np.concatenate(ends)]


def _count(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Evidence:
    """Texts of either label that hold each key, from parts of (keys, toxic texts, all texts)."""
    keys, toxic, total = (np.concatenate(x) for x in zip(*parts, strict=True))
    names, back = np.unique(keys, return_inverse=True)
    toxic, total = np.bincount(back, toxic, len(names)), np.bincount(back, total, len(names))
    often = total > 1  # a key of one text says nothing once that text is left out
    return Evidence(names[often], toxic[often], (total - toxic)[often])


def _held(keys: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys, each with the number of toxic and of all texts that hold it."""
    _, one = np.unique(mix(keys + doc.astype(U64) * U64(0x9E3779B97F4A7C15)), return_index=True)
    names, back = np.unique(keys[one], return_inverse=True)
    return names, np.bincount(back, toxic[doc[one]], len(names)), np.bincount(back, minlength=len(names))


def _evidence(texts: list[str], toxic: np.ndarray) -> tuple[Evidence, Evidence]:
    """Evidence of words and of character n-grams, gathered from a few texts at a time."""
    whole, inner = [], []
    for at in range(0, len(texts), PART):
        words, label = letter_words(texts[at : at + PART]), toxic[at : at + PART]
        whole.append(_held(words.keys, words.doc, label))
        _, seen = np.unique(mix(words.keys + words.doc.astype(U64)), return_index=True)
        grams, word = _grams(words, seen)
        inner.append(_held(grams, words.doc[seen][word], label))
    return _count(whole), _count(inner)


def _weigh(known: Evidence, keys: np.ndarray, texts: tuple[int, int], own: int | None) -> np.ndarray:
    """Log-odds of a toxic text for each key, near zero where few texts hold it.

    own is the label of the text that the keys come from, if the evidence was counted over it too.
    """
    if not len(known.keys):
        return np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known.keys, keys), len(known.keys) - 1)
    found = known.keys[at] == keys
    toxic, clean = known.toxic[at] * found, known.clean[at] * found
    if own is not None:
        toxic, clean = np.maximum(toxic - own, 0), np.maximum(clean - (1 - own), 0)
    seen = toxic + clean
    odds = np.log((toxic + 0.5) / (texts[0] + 1)) - np.log((clean + 0.5) / (texts[1] + 1))
    return odds * seen / (seen + 3)


def _inputs(words: Words, model: Model, own: int | None) -> np.ndarray:
    """The network's input for every word: evidence of the word, and the most and mean of its n-grams."""
    _, pick, back = np.unique(words.keys, return_index=True, return_inverse=True)
    out = np.zeros((len(pick), INPUTS))
    out[:, 0] = _weigh(model.words, words.keys[pick], model.texts, own)
    keys, word = _grams(words, pick)
    odds = _weigh(model.grams, keys, model.texts, own)
    if len(keys):
        order = np.argsort(word, kind="stable")
        first = np.flatnonzero(np.diff(word[order], prepend=-1))
        held = word[order][first]
        out[held, 1] = np.maximum.reduceat(odds[order], first)
        out[held, 2] = np.add.reduceat(odds[order], first) / np.diff(np.append(first, len(order)))
    return out[back].astype(np.float32)


def _windows(count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts of count words: the words of each window (time by window), which exist, and its text."""
    number = np.maximum(1, -(-(count - WINDOW) // STEP) + 1) * (count > 0)
    doc = np.repeat(np.arange(len(count)), number)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
    first = np.repeat(np.cumsum(count) - count, number)
    place = nth * STEP + np.arange(WINDOW)[:, None]
    there = place < count[doc]
    return np.where(there, first + place, 0), there, doc


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, there: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one direction of the gated recurrent layer; keep gathers what the gradient needs."""
    h = np.zeros((x.shape[1], UNITS), np.float32)
    out = np.empty((*x.shape[:2], UNITS), np.float32)
    for t in range(len(x)):
        a, r = x[t] @ w + b, h @ u
        gates = _sigmoid(a[:, : 2 * UNITS] + r[:, : 2 * UNITS])
        z, reset = gates[:, :UNITS], gates[:, UNITS:]
        new = np.tanh(a[:, 2 * UNITS :] + reset * r[:, 2 * UNITS :])
        if keep is not None:
            keep.append((h, z, reset, new, r[:, 2 * UNITS :]))
        h = np.where(there[t][:, None], h + z * (new - h), h)
        out[t] = h
    return out


def _unread(grad: np.ndarray, x: np.ndarray, there: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, ...]:
    """Gradients of w, u and b for the gradient of the states."""
    dw, du, db = np.zeros((INPUTS, 3 * UNITS)), np.zeros_like(u), np.zeros(3 * UNITS)
    back = np.zeros(grad.shape[1:], np.float32)
    for t in reversed(range(len(x))):
        h, z, reset, new, r = kept[t]
        total = grad[t] + back
        on = total * there[t][:, None]
        dn = on * z * (1 - new**2)
        dz, dr = on * (new - h) * z * (1 - z), dn * r * reset * (1 - reset)
        da, dh = np.hstack([dz, dr, dn]), np.hstack([dz, dr, dn * reset])
        dw, du, db = dw + x[t].T @ da, du + h.T @ dh, db + da.sum(0)
        back = total - on * z + dh @ u.T
    return dw, du, db


def _forward(p: dict[str, np.ndarray], x: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """The logit of every window; x is time by window by input."""
    kept = ([], []) if keep is not None else (None, None)
    ahead = _read(x, there, p["w0"], p["u0"], p["b0"], kept[0])
    behind = _read(x[::-1], there[::-1], p["w1"], p["u1"], p["b1"], kept[1])[::-1]
    states = np.concatenate([ahead, behind], axis=2)
    focus = np.where(there, states @ p["focus"], -1e9)
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = np.einsum("tn,tnk->nk", focus, states)
    if keep is not None:
        keep.update(kept=kept, states=states, focus=focus, pooled=pooled)
    return pooled @ p["out"] + p["bias"]


def _gradient(p: dict[str, np.ndarray], x: np.ndarray, there: np.ndarray, target: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    keep: dict = {}
    error = ((_sigmoid(_forward(p, x, there, keep)) - target) * weight / len(target)).astype(np.float32)
    states, focus, pooled = keep["states"], keep["focus"], keep["pooled"]
    toward = error[:, None] * p["out"]
    attend = focus * (np.einsum("nk,tnk->tn", toward, states) - (toward * pooled).sum(1))
    grad = focus[:, :, None] * toward + attend[:, :, None] * p["focus"]
    g = {"out": pooled.T @ error, "bias": error.sum(), "focus": np.einsum("tn,tnk->k", attend, states)}
    g["w0"], g["u0"], g["b0"] = _unread(grad[:, :, :UNITS], x, there, p["u0"], keep["kept"][0])
    g["w1"], g["u1"], g["b1"] = _unread(grad[::-1, :, UNITS:], x[::-1], there[::-1], p["u1"], keep["kept"][1])
    return g


def _scores(model: Model, x: np.ndarray, windows: tuple[np.ndarray, np.ndarray, np.ndarray], texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Highest logit of each text's windows (minus infinity without words), and every window's logit."""
    place, there, doc = windows
    logits = np.empty(len(doc))
    for at in range(0, len(doc), 4096):
        part = slice(at, at + 4096)
        logits[part] = _forward(model.weights, x[place[:, part]], there[:, part])
    best = np.full(texts, -np.inf)
    np.maximum.at(best, doc, logits)
    return best, logits


def fit(texts: list[str], labels: list[int], steps: int = STEPS, seed: int = 1) -> Model:
    """A model of labelled texts (label 1: toxic)."""
    toxic = np.array(labels, int)
    rng = np.random.default_rng(seed)
    weights = {}
    for k in "01":
        weights["w" + k] = rng.normal(0, 0.5, (INPUTS, 3 * UNITS)).astype(np.float32)
        weights["u" + k] = rng.normal(0, 0.3, (UNITS, 3 * UNITS)).astype(np.float32)
        weights["b" + k] = np.zeros(3 * UNITS, np.float32)
    weights |= {"focus": rng.normal(0, 0.3, 2 * UNITS).astype(np.float32), "out": rng.normal(0, 0.3, 2 * UNITS).astype(np.float32), "bias": np.float32(0)}
    model = Model(*_evidence(texts, toxic), (int(toxic.sum()), int((1 - toxic).sum())), weights, 0.0)
    inputs, counts = [], []
    for at in range(0, len(texts), PART):
        words = letter_words(texts[at : at + PART])
        own = toxic[at : at + PART][words.doc]
        inputs.append(np.where(own[:, None] == 1, _inputs(words, model, 1), _inputs(words, model, 0)))
        counts.append(np.bincount(words.doc, minlength=words.texts))
    x = np.concatenate(inputs)
    place, there, doc = windows = _windows(np.concatenate(counts))
    logits = (x[place, 0] * there).max(axis=0) if len(doc) else np.zeros(0)
    moments = {k: [np.zeros_like(v, float), np.zeros_like(v, float)] for k, v in weights.items()}
    best, step, balance = np.full(len(texts), -np.inf), 0, np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-3), 0.5 / max(1 - toxic.mean(), 1e-3))
    while step < steps and len(doc):
        order = np.lexsort((-logits, doc))  # each text learns from its worst window
        worst = order[np.flatnonzero(np.diff(doc[order], prepend=-1))]
        rng.shuffle(worst)
        for part in np.array_split(worst, max(1, len(worst) // BATCH)):
            if not len(part):
                continue
            grads = _gradient(weights, x[place[:, part]], there[:, part], toxic[doc[part]], balance[doc[part]])
            step += 1
            for k, g in grads.items():  # Adam
                m = moments[k]
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g**2
                weights[k] = (weights[k] - 0.01 * m[0] / (1 - 0.9**step) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        best, logits = _scores(model, x, windows, len(texts))
    return _calibrated(model, best, toxic)


def _calibrated(model: Model, best: np.ndarray, toxic: np.ndarray) -> Model:
    """The cut that separates the labels best gets the score TOXIC_AT; it lies nearer to the toxic side."""
    order = np.argsort(-best)
    hits = np.cumsum(toxic[order])
    quality = 2 * hits / (np.arange(1, len(order) + 1) + max(hits[-1], 1))
    at = int(quality.argmax())
    above, below = best[order[at]], best[order[min(at + 1, len(order) - 1)]]
    middle = above - (above - below) / 4 if np.isfinite(below) else above - 1
    return model._replace(middle=float(middle) if np.isfinite(middle) else 0.0)


def score(model: Model, texts: pa.Array) -> pa.Array:
    """The score of every text, 0 to 1; a text without words scores 0."""
    words = letter_words(texts.to_pylist())
    if not len(words.keys):
        return pa.array(np.zeros(len(texts)))
    best, _ = _scores(model, _inputs(words, model, None), _windows(np.bincount(words.doc, minlength=words.texts)), len(texts))
    return pa.array(_sigmoid(best - model.middle + np.log(TOXIC_AT / (1 - TOXIC_AT))) * np.isfinite(best))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", sample: int = SAMPLE_TEXTS) -> Model | None:
    """A model from about sample toxic and twice as many clean texts; None unless both labels occur.

    The sample is drawn from the labels alone, so that only its texts are moved.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
    counts = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col("label") == 1, min(1.0, sample / counts[1])).otherwise(min(1.0, 2 * sample / counts[0]))
    chosen = stored(known.where(hashed_share("id", 10, share)), "labels")
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = among(texts, "id", chosen.select("id")).join(chosen, "id").toArrow().sort_by("id").to_pydict()
    return fit(rows["text"], rows["label"]) if len(set(rows["label"])) == 2 else None


def toxicity(model: Model | None, text: str | Column = "text") -> Column:
    """The toxicity of a text column, 0 to 1; from TOXIC_AT on a text counts as toxic.

    Null texts, texts without letters, and all texts where there was nothing to learn from score 0.
    """
    return F.lit(0.0) if model is None else per_text(score, RESULT, model)(text)
