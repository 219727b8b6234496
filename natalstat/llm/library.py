"""Encoding with a tokenizers file of byte-level pairs, each distinct piece of many texts once.

Pieces are what stands between single spaces, each with the space before it: no token reaches from a word
over the space behind it, so their ids in a row are those of the text. Where white space comes in longer runs,
a text is cut by the vocabulary's own pattern instead.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from natalstat.llm.pieces import Numbers, cut, split, spread

PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A space after white space that does not begin a word: it shares a token with what is before it.
LOOSE = regex.compile(r"\s (?:\s|\Z)")

WHITE = regex.compile(r"\s")
#: Pieces whose ids a process keeps before it starts anew, and new words that are encoded as one text.
KEPT, JOINED = 500_000, 200


def _pieces(text: str, special: list[str]) -> list[str]:
    """Names of the pieces in order: "word" for one with a space before it, "word " for one without."""
    if any(s in text for s in special):
        return [x + " " for part in cut(text, special) for x in ([part] if part in special else PIECE.findall(part))]
    if LOOSE.search(text):
        return [x + " " for x in PIECE.findall(text)]
    pieces = text.split(" ")
    pieces[0] += " "
    return pieces


class Known:
    """Pieces met before in this process, their ids in a row and the number of each."""

    def __init__(self, data: str) -> None:
        self.tokenizer = Tokenizer.from_str(data)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ids = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(ids.values()) + 1, bool)
        self.spaced[[at for token, at in ids.items() if token.startswith("Ġ")]] = True  # Ġ stands for a space
        self.forget()

    def forget(self) -> None:
        self.seen, self.ids, self.size = Numbers(), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def learn(self, names: list[str]) -> None:
        """Add the ids of new pieces: many words as one text, in which each begins at a token with a space."""
        odd = np.fromiter((not n or WHITE.search(n) is not None for n in names), bool, len(names))
        words = [n for n, x in zip(names, odd, strict=True) if not x]
        texts = [" " + " ".join(words[at : at + JOINED]) for at in range(0, len(words), JOINED)]
        joined = self._encode(texts)
        ids = np.concatenate([np.zeros(0, np.uint32), *joined])
        size = np.zeros(len(names), np.int64)
        size[~odd] = np.diff(np.append(np.flatnonzero(self.spaced[ids]), len(ids)))
        rest = self._encode([n[:-1] if n.endswith(" ") else " " + n for n, x in zip(names, odd, strict=True) if x])
        before = (np.cumsum(size) - size)[odd]
        size[odd] = [len(x) for x in rest]
        ids = np.insert(ids, np.repeat(before, size[odd]), np.concatenate([np.zeros(0, np.uint32), *rest]))
        self.ids, self.size = np.concatenate([self.ids, ids]), np.concatenate([self.size, size])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


_known = functools.lru_cache(maxsize=1)(Known)


def encode_with_end(data: str, end: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, the end id after each, and the number of each text; data is the file's content."""
    known = _known(data)
    if len(known.seen) > KEPT or len(known.seen) != len(known.size):  # full, or left half done by an error
        known.forget()
    pieces = split(texts.to_pylist(), functools.partial(_pieces, special=known.special), [], known.seen)
    known.learn(pieces.names[len(known.size) :])
    ids, count = spread(pieces, known.ids, known.size)
    return np.insert(ids, np.cumsum(count), end), count + 1
