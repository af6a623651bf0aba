"""Byte-level BPE by replaying merges over a whole list of words.

An index leads from each merge to the places in all words where it applies.
Merges are taken in rank order, each at all its places at once; only the pairs
that touch a merged place are looked up anew and enter the index.
"""

from __future__ import annotations

import base64
import heapq

import numpy as np

NONE = np.int64(1 << 40)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The ranks of a vocabulary file: one base64 token and its rank per line."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines.splitlines() if line)}


class MergeReplay:
    """Encodes words by the ranks of a vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.width = max(ranks.values()) + 2
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()] + [NONE], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.width + right
        at = np.searchsorted(self.pairs, pair)
        found = self.pairs[np.minimum(at, len(self.pairs) - 1)] == pair
        return np.where(found, self.merged[at], NONE)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in one array, and the number of ids per word; no word is empty."""
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        n = len(data)
        ends = np.cumsum(sizes)
        # Place n stands for what lies beyond a word; nothing merges with it.
        token = np.append(self.bytes[data], self.width - 1)
        right, left = np.append(np.arange(1, n + 1), n), np.append(np.arange(-1, n - 1), n)
        right[ends - 1] = n
        left[ends - sizes] = n
        rank = self._rank(token, token[right])
        alive = np.ones(n + 1, bool)
        odd: list[np.ndarray] = []

        index: dict[int, list[np.ndarray]] = {}

        def enter(places: np.ndarray, ranks: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for low, high in zip(cuts, cuts[1:]):
                merge = int(ranks[low])
                if merge not in index:
                    index[merge] = []
                    heapq.heappush(queue, merge)
                index[merge].append(places[low:high])

        queue: list[int] = []
        some = np.flatnonzero(rank < NONE)
        if len(some):
            enter(some, rank[some])
        while queue:
            merge = heapq.heappop(queue)
            held = index.pop(merge)
            at = held[0] if len(held) == 1 else np.concatenate(held)
            at = at[rank[at] == merge]
            if not len(at):
                continue
            if len(at) > 1:
                at = np.sort(at)
                at = at[np.append(True, at[1:] != at[:-1])]
                linked = at[1:] == right[at[:-1]]
                if linked.any():  # in a row of overlapping places, every other one merges
                    place = np.arange(len(at))
                    first = np.maximum.accumulate(np.where(np.append(False, linked), 0, place))
                    at = at[(place - first) % 2 == 0]
            gone = right[at]
            token[at] = merge
            alive[gone] = False
            rank[gone] = NONE
            after = right[gone]
            right[at] = after
            left[after] = at
            touched = np.concatenate((left[at], at))
            touched = touched[touched < n]
            new = self._rank(token[touched], token[right[touched]])
            rank[touched] = new
            some = new < NONE
            if some.any():
                touched, new = touched[some], new[some]
                if (new < merge).any():
                    odd.append(touched[new < merge])
                enter(touched, new)
        return self._finish(words, token[:n], alive[:n], ends, sizes, odd)

    def _finish(self, words, token, alive, ends, sizes, odd) -> tuple[np.ndarray, np.ndarray]:
        counts = np.add.reduceat(alive.astype(np.int64), ends - sizes) if len(words) else np.zeros(0, np.int64)
        ids = token[alive].astype(np.uint32)
        if not odd:
            return ids, counts
        # A merge that gave way to an earlier one: in such words, the order of equal merges matters.
        again = np.unique(np.searchsorted(ends, np.concatenate(odd), side="right"))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for k in again.tolist():
            parts[k] = np.array(self.encode_alone(words[k]), np.uint32)
            counts[k] = len(parts[k])
        return np.concatenate(parts), counts

    def encode_alone(self, word: bytes) -> list[int]:
        """One word, merging the leftmost pair of the lowest rank until none is left."""
        parts = [word[k : k + 1] for k in range(len(word))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, NONE) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least == NONE:
                break
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]
