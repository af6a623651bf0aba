"""Byte-level BPE encoding and decoding of whole tables of texts."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.frames import stored, text_function
from courtside.llm.merge_replay import MergeReplay, read_ranks
from courtside.llm.pieces import PieceEncoder

#: Contractions, words, numbers and other signs with one space in front, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Words are merged together over so many bytes of text.
BATCH_BYTES = 8_000_000


class ByteBpe:
    """A vocabulary with its split pattern; sent to the tasks as ranks, prepared there once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def _encoder(self) -> PieceEncoder:
        split, replay = regex.compile(self.pattern), MergeReplay(self.ranks)

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            words = [split.findall(p) for p in pieces]
            ids, sizes = replay.encode([w.encode("utf-8", "replace") for own in words for w in own])
            held = np.array([len(own) for own in words])
            return ids, np.add.reduceat(sizes, np.cumsum(held) - held)

        return PieceEncoder(encode)

    @cached_property
    def _tokens(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        sizes = np.array([len(t) for t in tokens], np.int64)
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Ids of each text as little-endian 32-bit integers; a null text has none."""
        ids, counts = self._encoder.encode(texts)
        offsets = np.concatenate(([0], np.cumsum(counts))) * 4
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])

    def decode(self, encoded: list[bytes | None]) -> list[bytes]:
        """Bytes of each text; null has none."""
        data, starts, sizes = self._tokens
        out = []
        for one in encoded:
            ids = np.frombuffer(one or b"", "<u4")
            ends = np.cumsum(sizes[ids])
            total = int(ends[-1]) if len(ends) else 0
            out.append(data[np.repeat(starts[ids] - ends + sizes[ids], sizes[ids]) + np.arange(total)].tobytes())
        return out


def load_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> ByteBpe:
    """Reads a rank file on the driver; the folder defaults to TOKENIZER_DIR."""
    return ByteBpe(read_ranks(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()))


def encode_texts(docs: DataFrame, vocabulary: ByteBpe, text: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text as little-endian 32-bit integers.

    Null and empty texts have no ids. Other columns and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.withColumn(output, text_function(lambda t: shared.value.encode(t), T.BinaryType(), BATCH_BYTES)(text))


def decode_ids(docs: DataFrame, vocabulary: ByteBpe, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids stand for; null ids give no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.withColumn(output, text_function(lambda t: shared.value.decode(t), T.BinaryType())(ids))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and of the text decoded from them."""
    vocabulary = load_vocabulary()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = stored(encode_texts(docs, vocabulary).select("doc_id", "token_ids"), "token-ids")
    done = decode_ids(encoded, vocabulary)
    return done.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
