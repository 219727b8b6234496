"""Token counts under a unigram model, by dynamic programming over a trie of distinct words.

The words of many texts are put in a trie, so that words with a common start share its nodes. The best score
of a node, over all ways to cut the text up to it into pieces, needs only the nodes above it and is computed
once. A node where a word ends tells the number of its tokens. Pieces come from a vocabulary file and get
probabilities by their rank (Zipf's law); a character without a piece counts as its UTF-8 bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column

from natalstat.llm.pieces import split
from natalstat.llm.tables import per_text
from natalstat.llm.words import U64, mix, span_keys

SPACE = "▁"
#: A word with a space before it, or white space up to the one before a word.
WORD = regex.compile(r" ?\S+|\s+(?!\S)|\s")
#: Bytes of text whose words share a trie.
PART = 4_000_000


class Vocabulary(NamedTuple):
    """Sorted hashes of pieces, the log-probability of each, the length of the longest, and that of a byte."""

    keys: np.ndarray
    score: np.ndarray
    longest: int
    byte: float


def _codes(text: str) -> np.ndarray:
    return mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(U64) + U64(1))


def vocabulary(pieces: dict[str, int]) -> Vocabulary:
    """A vocabulary from pieces and their ranks, from 1."""
    size = np.array([len(p) for p in pieces])
    ends = np.cumsum(size)
    keys = span_keys(_codes("".join(pieces)), ends - size, ends)
    order = np.argsort(keys)
    return Vocabulary(keys[order], -np.log(np.array(list(pieces.values()), float))[order], int(size.max()), -float(np.log(len(pieces) + 1)))


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a sentencepiece file, but for control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return vocabulary({model.id_to_piece(i): i + 1 for i in plain})


def word_tokens(known: Vocabulary, words: list[str]) -> np.ndarray:
    """The number of tokens of each word, without a space before it being added."""
    size = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(size)
    text = "".join(words)
    codes = _codes(text)
    start = np.repeat(ends - size, size)
    place = np.arange(len(codes))
    depth = place - start + 1
    _, rep, node = np.unique(span_keys(codes, start, place + 1), return_index=True, return_inverse=True)
    reach = np.minimum(depth[rep], known.longest)
    row = np.repeat(np.arange(len(rep)), reach)
    back = np.arange(len(row)) - np.repeat(np.cumsum(reach) - reach, reach) + 1
    keys = span_keys(codes, rep[row] + 1 - back, rep[row] + 1)
    at = np.minimum(np.searchsorted(known.keys, keys), len(known.keys) - 1)
    found = known.keys[at] == keys
    plain = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)[rep]
    width = 1 + (plain > 0x7F) + (plain > 0x7FF) + (plain > 0xFFFF)
    score = np.where(found, known.score[at], np.where(back == 1, known.byte * width[row], -np.inf))
    tokens = np.where(found, 1, width[row])
    use = np.isfinite(score)
    row, back, score, tokens = row[use], back[use], score[use], tokens[use]
    above = np.where(back < depth[rep[row]], node[rep[row] - back], len(rep))  # the root comes last
    best, count = np.zeros(len(rep) + 1), np.zeros(len(rep) + 1, np.int64)
    order = np.argsort(depth[rep[row]], kind="stable")
    row, score, tokens, above = row[order], score[order], tokens[order], above[order]
    level = np.flatnonzero(np.diff(depth[rep[row]], prepend=0))
    for low, high in zip(level, np.append(level[1:], len(row)), strict=True):
        part = slice(low, high)
        total = best[above[part]] + score[part]
        first = np.flatnonzero(np.diff(row[part], prepend=-1))
        top = np.maximum.reduceat(total, first)
        chosen = np.flatnonzero(total == np.repeat(top, np.diff(np.append(first, high - low))))
        best[row[part][first]] = top
        count[row[part][chosen[::-1]]] = (count[above[part]] + tokens[part])[chosen[::-1]]  # ties: the shortest last piece
    return count[node[ends - 1]]


def words(text: str) -> list[str]:
    """The text with a space before it, cut into words and white space; texts of spaces alone have neither."""
    return WORD.findall(" " + text) if text.strip(" ") else []


def count(known: Vocabulary, texts: pa.Array) -> pa.Array:
    """The number of tokens of every text, white space included."""
    pieces = split(texts.to_pylist(), words, [])
    if not pieces.names:
        return pa.array(np.zeros(len(texts), np.int64))
    tokens = word_tokens(known, [w.replace(" ", SPACE) for w in pieces.names])
    total = np.concatenate([[0], np.cumsum(tokens[pieces.order])])
    return pa.array(np.diff(total[np.concatenate([[0], np.cumsum(pieces.count)])]))


def token_count(known: Vocabulary, text: str | Column = "text") -> Column:
    """The number of tokens of a text column; null texts and those of spaces alone have none."""
    return per_text(count, pa.int64(), known, PART)(text)
