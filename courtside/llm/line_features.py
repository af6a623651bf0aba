"""Numbers that describe each line of a batch of texts, computed on whole buffers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from courtside.llm.words import split_words, word_hashes

SYMBOLS = b"#*$%&|<>!@^~_=+{}[]\\/"
STOPS = b".,;:?"
NAMES = (
    "short", "letters", "capitals", "digits", "symbols", "stops", "spaces", "table_bars",
    "long_words", "short_words", "repeats_in_line", "repeats_next",
)


def _class(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[np.frombuffer(chars, np.uint8)] = 1
    return table


_TABLES = [
    _class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(0xC3, 0xF5))),
    _class(bytes(range(65, 91))),
    _class(b"0123456789"),
    _class(SYMBOLS),
    _class(STOPS),
    _class(b" \t"),
    _class(b"|\t"),
]


@dataclass
class Lines:
    """One row of ``values`` per line; ``first`` gives each text's first line, with the total last."""

    values: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def line_features(texts: list[str | None]) -> Lines:
    """Describes every line that is not blank; a null or blank text has none.

    All figures are shares between 0 and 1, so that long lines don't dominate.
    """
    lines: list[str] = []
    counts = []
    for text in texts:
        own = [x for x in (text or "").split("\n") if x.strip()]
        lines += own
        counts.append(len(own))
    first = np.concatenate(([0], np.cumsum(counts))).astype(np.int64)
    if not lines:
        return Lines(np.zeros((0, len(NAMES))), np.zeros(0), first)
    encoded = [x.encode("utf-8", "surrogatepass") for x in lines]
    lengths = np.array([len(x) for x in encoded], np.float64)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    starts = np.concatenate(([0], np.cumsum(lengths[:-1]))).astype(np.int64)
    counted = [np.add.reduceat(table[data], starts) / lengths for table in _TABLES]

    words = split_words(lines)
    n_words = np.maximum(words.counts, 1)
    line_of = np.repeat(np.arange(len(lines)), words.counts)
    sizes = words.ends - words.starts
    hashes = word_hashes(words)
    in_line = hashes + line_of.astype(np.uint64)
    order = np.argsort(in_line)
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = in_line[order[1:]] == in_line[order[:-1]]
    same_next = np.zeros(len(hashes), bool)
    if len(hashes):
        same_next[1:] = in_line[1:] == in_line[:-1]

    def share(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.bincount(at[mask], minlength=len(lines))

    values = [
        1 / (1 + lengths / 40),
        *counted,
        share(sizes > 14, line_of) / n_words,
        share(sizes < 3, line_of) / n_words,
        share(again, line_of) / n_words,
        share(same_next, line_of) / n_words,
    ]
    return Lines(np.stack(values, 1), lengths, first)
