"""Writes token ids of documents as files in document order, and reads them back."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm.frames import slices, stored
from courtside.llm.pieces import PieceEncoder
from courtside.llm.ranked_ids import decode_ids, encode_ids
from courtside.llm.shared_files import open_input, open_output
from courtside.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
#: Most pieces that are encoded as one text.
JOINED = 200
#: Text of one block; blocks are written, found and decoded one by one.
BLOCK_BYTES = 8_000_000

BLOCKS = "file int, path string, offset long, size long, n_docs long, n_ids long"
TOKENS = "doc_id long, start long, ids binary"
_HEAD = struct.Struct("<4sQQ")


class LibraryTokenizer:
    """A tokenizer file of the tokenizers library, sent to the tasks as text."""

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def encoder(self) -> PieceEncoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True

        vocabulary = tokenizer.get_vocab()
        n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            n_bytes[number] = len(token)  # a byte-level token has one character per byte

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            # Pieces that begin with a space are encoded together with those before them, as
            # in a text, which is faster. Token lengths then tell where each piece ends.
            alone = np.fromiter((p.isspace() for p in pieces), bool, len(pieces))
            begins = np.fromiter((p[0] != " " for p in pieces), bool, len(pieces)) | alone
            begins[1:] |= alone[:-1]
            cuts = [*np.flatnonzero(begins[1:] | (np.arange(1, len(pieces)) % JOINED == 0)) + 1, len(pieces)]
            texts = ["".join(pieces[low:high]) for low, high in zip([0, *cuts], cuts)]
            own = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(own), np.uint32)
            ends = np.cumsum(np.fromiter((len(p.encode()) for p in pieces), np.int64, len(pieces)))
            last = np.searchsorted(np.cumsum(n_bytes[ids]), ends, side="right")
            return ids, np.diff(last, prepend=0)

        return PieceEncoder(encode, most_characters=12_000_000)  # new pieces are what takes the time here


def load_tokenizer(folder: str | None = None, name: str = VOCABULARY) -> LibraryTokenizer:
    """Reads a tokenizer file on the driver; the folder defaults to TOKENIZER_DIR."""
    return LibraryTokenizer(Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))


def _block(doc_ids: pa.Array, texts: list[str | None], tokenizer: LibraryTokenizer, end_id: int) -> tuple[bytes, int]:
    ids, counts = tokenizer.encoder.encode(texts)
    ids = np.insert(ids, np.cumsum(counts), end_id)
    known = np.array(doc_ids.is_valid())
    head = np.stack((doc_ids.fill_null(0).to_numpy(), counts + 1, known.astype(np.int64))).astype("<i8")
    body = encode_ids(ids)
    return _HEAD.pack(b"TOKB", len(texts), len(body)) + head.tobytes() + body, len(ids)


def write_token_files(docs: DataFrame, folder: str, tokenizer: LibraryTokenizer, text: str = "text", doc_id: str = "doc_id", end_id: int = END_ID) -> DataFrame:
    """Writes the ids of every text, each followed by ``end_id``, in ascending order of the ids.

    Returns a row per block: its file and place in it, and what it holds. Rows
    without an id come first; among rows that repeat an id, any order may
    result. A null or empty text has the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, offset, rows, number = "", None, 0, [], TaskContext.get().partitionId()
        for batch in batches:
            for low, high in slices(batch.column(1), BLOCK_BYTES):
                if out is None:
                    path, out = open_output(folder, ".tokens")
                part = batch.slice(low, high - low)
                block, n_ids = _block(part.column(0), part.column(1).to_pylist(), shared.value, end_id)
                out.write(block)
                rows.append({"file": number, "path": path, "offset": offset, "size": len(block), "n_docs": len(part), "n_ids": n_ids})
                offset += len(block)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, BLOCKS), "token-blocks")


BLOCK_SCHEMA = pa.schema(
    [("file", pa.int32()), ("path", pa.string()), ("offset", pa.int64()), ("size", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]
)


def _documents(block: bytes, before: int) -> pa.RecordBatch:
    _, n_docs, size = _HEAD.unpack_from(block)
    doc_ids, counts, known = np.frombuffer(block, "<i8", 3 * n_docs, _HEAD.size).reshape(3, -1)
    ids = decode_ids(block[_HEAD.size + 24 * n_docs :][:size]).astype("<u4")
    ends = np.cumsum(counts)
    offsets = pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32))
    values = pa.Array.from_buffers(pa.binary(), n_docs, [None, offsets, pa.py_buffer(ids)])
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, mask=known == 0), pa.array(before + ends - counts), values], ["doc_id", "start", "ids"])


def read_token_files(blocks: DataFrame) -> DataFrame:
    """Per document, its ids (end id included) as little-endian 32-bit integers, and how many ids precede it.

    ``blocks`` is what ``write_token_files`` returned; every block is read on
    its own. Without blocks there are no documents.
    """
    up_to_here = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("all"))  # one row per file
    files = files.select("file", (F.sum("all").over(up_to_here.orderBy("file")) - F.col("all")).alias("earlier"))
    inside = F.sum("n_ids").over(up_to_here.partitionBy("file").orderBy("offset")) - F.col("n_ids")
    placed = blocks.withColumn("inside", inside).join(files, "file").select("path", "offset", "size", (F.col("inside") + F.col("earlier")).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_input(row["path"]) as file:
                    yield _documents(file.read_at(row["size"], row["offset"]), row["before"])

    spread = max(1, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return placed.repartition(spread, "path", "offset").mapInArrow(read, TOKENS)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its place and length in the token files, and a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    blocks = write_token_files(docs, scratch_path(spark, "token-files"), load_tokenizer())
    done = read_token_files(blocks)
    return done.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
