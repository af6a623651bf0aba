"""Multi-pattern search with block shift tables, over whole buffers at once.

The last bytes of the current window pick a shift. A positive shift skips
positions where no pattern can begin. A zero shift picks a bucket of patterns
whose own window ends in the same bytes; their first bytes and then the whole
pattern are compared directly.

Many places of the text are searched side by side, so that each step is one
array operation and not a Python loop over characters.
"""

from __future__ import annotations

import numpy as np

#: Patterns are searched in groups of similar length, because the shortest
#: pattern of a group limits how far the search can skip.
LENGTH_CLASSES = (8, 32)
#: Slots of a shift table per distinct block, so that most slots allow the longest shift,
#: and the logarithm of the fewest slots of a table.
SLOTS_PER_BLOCK, TABLE_BITS = 8, 17
#: The longest shift; a slot takes one byte.
LONGEST_SHIFT = 255
LANE = 1024


def _blocks(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes at each position as one integer."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[at]
    return words & np.uint64((1 << (8 * width)) - 1) if width < 8 else words


def _slot(blocks: np.ndarray, bits: int) -> np.ndarray:
    return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def _table_bits(entries: int) -> int:
    return max(TABLE_BITS, (SLOTS_PER_BLOCK * entries - 1).bit_length())


class _Group:
    """Tables for patterns of similar length."""

    def __init__(self, numbers: list[int], patterns: list[bytes]):
        self.window = min(map(len, patterns))
        self.width = min(8, max(1, self.window // 2))
        heads = np.frombuffer(b"".join(p[: self.window] for p in patterns) + bytes(8), np.uint8)
        starts = np.arange(len(patterns)) * self.window
        reach = self.window - self.width
        # Windows overlap, so they share most blocks.
        blocks = np.sort(np.concatenate([_blocks(heads, starts + k, self.width) for k in range(reach + 1)]))
        distinct = 1 + int(np.count_nonzero(blocks[1:] != blocks[:-1]))
        self.shift_bits, self.bucket_bits = _table_bits(distinct), _table_bits(len(patterns))
        self.shift = np.full(1 << self.shift_bits, min(reach + 1, LONGEST_SHIFT), np.uint8)
        for k in range(reach + 1):  # later blocks allow shorter shifts and overwrite earlier ones
            self.shift[_slot(_blocks(heads, starts + k, self.width), self.shift_bits)] = min(reach - k, LONGEST_SHIFT)
        slots = _slot(_blocks(heads, starts + reach, self.width), self.bucket_bits)
        order = np.argsort(slots, kind="stable")
        self.bucket = np.searchsorted(slots[order], np.arange((1 << self.bucket_bits) + 1))
        self.numbers = np.asarray(numbers)[order]
        self.patterns = [patterns[k] for k in order]
        self.prefix_width = min(8, self.window)
        self.prefix = _blocks(heads, starts, self.prefix_width)[order]

    def candidates(self, data: np.ndarray, end: int) -> np.ndarray:
        """Positions before ``end`` where the shift table cannot rule a pattern out."""
        at = np.arange(0, end, LANE)
        stop = np.minimum(at + LANE, end)
        found = []
        reach = self.window - self.width
        while len(at):
            shift = self.shift[_slot(_blocks(data, at + reach, self.width), self.shift_bits)]
            hit = shift == 0
            if hit.any():
                found.append(at[hit])
            at = at + np.maximum(shift, 1)
            active = at < stop
            at, stop = at[active], stop[active]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def find(self, data: np.ndarray, text: bytes, end: int) -> tuple[list[int], list[int]]:
        at = self.candidates(data, end)
        slots = _slot(_blocks(data, at + self.window - self.width, self.width), self.bucket_bits)
        low, sizes = self.bucket[slots], self.bucket[slots + 1] - self.bucket[slots]
        prefix = _blocks(data, at, self.prefix_width)
        positions, numbers = [], []
        while len(at):  # one pattern of every bucket at a time
            same = np.flatnonzero((sizes > 0) & (self.prefix[np.minimum(low, len(self.prefix) - 1)] == prefix))
            for p, k in zip(at[same].tolist(), low[same].tolist()):
                if text.startswith(self.patterns[k], p):
                    positions.append(p)
                    numbers.append(int(self.numbers[k]))
            low, sizes = low + 1, sizes - 1
            left = sizes > 0
            at, low, sizes, prefix = at[left], low[left], sizes[left], prefix[left]
        return positions, numbers


class PatternSearch:
    """Finds every occurrence of every pattern; patterns are distinct and not empty."""

    def __init__(self, patterns: list[bytes]):
        classes: dict[int, list[int]] = {}
        for number, pattern in enumerate(patterns):
            classes.setdefault(sum(len(pattern) >= n for n in LENGTH_CLASSES), []).append(number)
        self.lengths = np.array([len(p) for p in patterns], np.int64)
        self.groups = [_Group(v, [patterns[k] for k in v]) for _, v in sorted(classes.items())]

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of the occurrences, and the number of the pattern at each."""
        positions: list[int] = []
        numbers: list[int] = []
        text = data.tobytes()
        padding = max((g.window for g in self.groups), default=0) + 8
        data = np.concatenate((data, np.zeros(padding, np.uint8)))
        for group in self.groups:
            p, n = group.find(data, text, len(text))
            positions += p
            numbers += n
        return np.array(positions, np.int64), np.array(numbers, np.int64)
