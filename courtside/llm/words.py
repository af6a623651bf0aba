"""Words and word shingles of a batch of texts, found with array operations.

A word is a maximal run of characters other than ASCII control characters,
spaces and punctuation, after lower-casing A-Z; that is, a run of digits,
letters and non-ASCII characters. The whole batch is one byte buffer, so no
Python code runs per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPACE, END = 32, 10
#: 0xFF never occurs in UTF-8, so it can mark where a text ends.
MARK = b" \xff "

_FOLD = np.full(256, SPACE, np.uint8)
_FOLD[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[0xFF] = END

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class WordBuffer:
    """Normalised texts in one buffer: every word has one space on each side.

    ``data`` holds the texts one after another, each followed by a newline;
    ``starts`` and ``ends`` bound the words in it, and ``first`` gives the
    position of each text's first word among all words, with the total last.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(texts: list[str | None]) -> WordBuffer:
    """Finds the words of every text; a null text has none."""
    joined = MARK.join([b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts])
    data = _FOLD[np.frombuffer(MARK + joined + MARK, np.uint8)][2:]
    blank = data == SPACE
    repeated = np.empty(len(data), bool)
    repeated[0] = False
    np.logical_and(blank[1:], blank[:-1], out=repeated[1:])
    data = data[~repeated]
    inside = data > SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    stops = np.flatnonzero(data == END)
    first = np.concatenate(([0], np.searchsorted(starts, stops))) if len(texts) else np.zeros(1, np.int64)
    return WordBuffer(data, starts, ends, first)


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64; kept, since every batch needs them."""
    if len(_known_powers.get(base, ())) >= n:
        return _known_powers[base][:n]
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    _known_powers[base] = out
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: WordBuffer) -> np.ndarray:
    """A 64-bit hash per word that depends on its characters only."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    n = len(words.data) + 1
    letters = mix(np.arange(1, 257, dtype=np.uint64))[words.data]
    sums = np.zeros(n, np.uint64)
    np.cumsum(letters * _powers(_BASE, n - 1), out=sums[1:])
    back = _powers(_INVERSE, n)[words.starts]
    lengths = (words.ends - words.starts).astype(np.uint64)
    return mix((sums[words.ends] - sums[words.starts]) * back + lengths)


def shingle_hashes(words: WordBuffer, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of runs per text.

    A text with fewer words, but not none, has one run of all its words.
    """
    hashes, counts = word_hashes(words), words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    total = int(runs.sum())
    if not total:
        return np.zeros(0, np.uint64), runs
    offsets = np.cumsum(runs) - runs
    at = np.repeat(words.first[:-1] - offsets, runs) + np.arange(total)
    last = np.repeat(words.first[1:], runs)
    out = np.zeros(total, np.uint64)
    for k in range(size):
        inside = at + k < last
        value = hashes[np.minimum(at + k, len(hashes) - 1)]
        out = out * np.uint64(_BASE) + np.where(inside, value, np.uint64(0))
    return mix(out), runs
