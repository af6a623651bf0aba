"""Encodes texts piece by piece, so that a repeated piece is encoded once.

Byte-level BPE tokenizers never join a character to white space that follows
it, nor the last letter of a word to a sign or digit. A text can therefore be
cut at these places, and the ids of the pieces, one after another, are the ids
of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

#: Unicode's white space; unlike Python's, it leaves out the separators 1C to 1F.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
#: The first form is the commonest one and is found faster than the general ones.
PIECE = re.compile(f" ?[{LATIN}]++(?![^\\x00-\\x7f])|[{WHITE_SPACE}]*[{LATIN}]++(?![^\\x00-\\x7f])|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
#: A worker forgets its pieces once they hold so many characters.
MOST_CHARACTERS = 6_000_000
#: New pieces are encoded in lists of about so many characters.
AT_ONCE = 1_000_000


class _Numbers(dict):
    """Numbers pieces in order of appearance."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class PieceEncoder:
    """Encodes batches of texts with a function for lists of distinct pieces.

    The function returns all ids in one array and the number of ids per piece.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most_characters: int = MOST_CHARACTERS):
        self.encode_pieces, self.most_characters = encode, most_characters
        self.forget()

    def forget(self) -> None:
        self.numbers, self.characters = _Numbers(), 0
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids per text; null is empty."""
        if self.characters > self.most_characters:
            self.forget()
        known, find = len(self.numbers), self.numbers.__getitem__
        found = [np.fromiter(map(find, PIECE.findall(t or "")), np.int32) for t in texts]
        if len(self.numbers) > known:
            new = list(self.numbers)[known:]
            lengths = np.cumsum([len(p) for p in new])
            self.characters += int(lengths[-1])
            cuts = [0, *(np.flatnonzero(np.diff(lengths // AT_ONCE)) + 1).tolist(), len(new)]
            done = [self.encode_pieces(new[low:high]) for low, high in zip(cuts, cuts[1:])]
            self.ids = np.concatenate([self.ids, *(ids for ids, _ in done)])
            self.sizes = np.concatenate([self.sizes, *(sizes for _, sizes in done)])
        starts = np.cumsum(self.sizes) - self.sizes
        ids, counts = [], []
        for pieces in found:
            sizes = self.sizes[pieces]
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            ids.append(self.ids[np.repeat(starts[pieces] - ends + sizes, sizes) + np.arange(total)])
            counts.append(total)
        return np.concatenate(ids) if ids else np.zeros(0, np.uint32), np.array(counts, np.int64)
