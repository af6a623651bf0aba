"""A compact coding of token ids: frequent ids take one byte, others more.

Ids are replaced by their frequency rank within a block. Each rank takes one to
four bytes; a control byte ahead of the data holds the lengths of four ranks.
Decoding looks control bytes up in a table and gathers all ranks at once.
"""

from __future__ import annotations

import struct

import numpy as np

#: Lengths of the four ranks that each control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
_HEAD = struct.Struct("<QQQ")


def encode_ids(ids: np.ndarray) -> bytes:
    """One block of ids."""
    counts = np.bincount(ids)  # as long as the vocabulary at most
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    ranks = rank[ids]
    lengths = 1 + (ranks > 0xFF).astype(np.int64) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    raw = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = raw[np.arange(4) < lengths[:, None]]
    return b"".join((_HEAD.pack(len(ids), len(by_rank), len(data)), by_rank.astype("<u4").tobytes(), control.tobytes(), data.tobytes()))


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block that ``encode_ids`` made."""
    n, n_distinct, n_data = _HEAD.unpack_from(block)
    at = _HEAD.size
    by_rank = np.frombuffer(block, "<u4", n_distinct, at)
    control = np.frombuffer(block, np.uint8, -(-n // 4), at + 4 * n_distinct)
    lengths = _LENGTHS[control].ravel()[:n]
    data = np.concatenate((np.frombuffer(block, np.uint8, n_data, at + 4 * n_distinct + len(control)), np.zeros(3, np.uint8)))
    starts = np.cumsum(lengths) - lengths
    words = np.ndarray((n_data,), "<u4", data, strides=(1,)) if n_data else np.zeros(0, np.uint32)
    return by_rank[words[starts] & _MASKS[lengths]]
