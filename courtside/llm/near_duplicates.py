"""Joins documents whose sets of five-word runs are at least 0.8 alike (Jaccard).

Texts with the same words are one class from the start. For each class, banded
MinHash values give buckets in which alike texts meet; how many bands and rows
follows from the wanted recall. Every pair in a bucket is then compared on its
whole sets. Large buckets are cut into blocks that are compared two by two in
separate tasks, and pairs are counted where they are found, never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.frames import stored, text_function
from courtside.llm.words import WordBuffer, mix, shingle_hashes, split_words, word_hashes
from courtside.operators.graph import components

RUN_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 100
#: Documents of a bucket that one task compares with as many others at once.
BLOCK = 200

SIGNATURE = T.StructType([T.StructField("node", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])
CONTENT = T.StructType(
    [T.StructField("node", T.LongType()), T.StructField("bands", T.BinaryType()), T.StructField("runs", T.BinaryType())]
)
LINKS = T.StructType([T.StructField("node", T.LongType()), T.StructField("root", T.LongType()), T.StructField("links", T.LongType())])


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """Number of bands and rows per band.

    Two texts of the given similarity share a band with at least the given
    probability. More rows make fewer unlike texts meet, so it takes as many
    as ``most`` hash functions allow.
    """
    best = None
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= most:
            best = bands, rows
    if best is None:
        raise ValueError("too few hash functions for this recall")
    return best


def _text_keys(words: WordBuffer) -> np.ndarray:
    """One key per text from its words in order."""
    hashes = word_hashes(words)
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + (place.astype(np.uint64) << np.uint64(24)) + np.uint64(1)))))
    return mix(sums[words.first[1:]] - sums[words.first[:-1]] + words.counts.astype(np.uint64)).view(np.int64)


def _bands(runs: np.ndarray, n_runs: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Hash of each band of the MinHash values, for the texts that have runs."""
    some = n_runs > 0
    starts = (np.cumsum(n_runs) - n_runs)[some]
    factors = np.random.default_rng(7).integers(1, 1 << 62, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(starts), bands), np.uint64)
    for band in range(bands):
        for row in range(rows):
            least = np.minimum.reduceat((runs * factors[band, row]) >> np.uint64(32), starts)
            out[:, band] = mix(out[:, band] + least + np.uint64(row + 1))
    return out.view(np.int64)


def _signatures(texts: list[str | None], bands: int, rows: int) -> pa.Array:
    words = split_words(texts)
    runs, n_runs = shingle_hashes(words, RUN_WORDS)
    some = n_runs > 0
    values = _bands(runs, n_runs, bands, rows)
    offsets = np.concatenate(([0], np.cumsum(some * bands))).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
    nodes = pa.array(_text_keys(words), mask=~some)
    return pa.StructArray.from_arrays([nodes, lists], ["node", "bands"])


def _contents(texts: list[str | None], bands: int, rows: int) -> list[dict]:
    words = split_words(texts)
    runs, n_runs = shingle_hashes(words, RUN_WORDS)
    keys, values = _text_keys(words).tolist(), iter(_bands(runs, n_runs, bands, rows))
    ends = np.cumsum(n_runs).tolist()
    return [
        {"node": key, "bands": next(values).tobytes() if n else b"", "runs": np.unique(runs[end - n : end]).tobytes()}
        for key, n, end in zip(keys, n_runs.tolist(), ends)
    ]


def _shared_runs(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """How many runs each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(every := np.concatenate(sets), kind="stable")
    every, owner = every[order], owner[order]
    new = np.concatenate(([True], every[1:] != every[:-1]))
    run = np.cumsum(new) - 1
    often = np.bincount(run)[run] > 1
    run, owner = run[often], owner[often]
    run = np.unique(run, return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(run.max(initial=-1)) + 1, columns):
        a, b = np.searchsorted(run, (low, low + columns))
        held = np.zeros((len(sets), columns), np.float32)
        held[owner[a:b], run[a:b] - low] = 1
        shared += held @ held.T
    return shared


def compare_block(band: int, blocks: np.ndarray, nodes: np.ndarray, copies: np.ndarray, bands: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int, int]]:
    """Links among texts that share a band: (text, smallest text it connects to, documents it links to).

    Pairs that already share an earlier band are left to that band. With two
    blocks, only pairs across them count.
    """
    shared, sizes = _shared_runs(sets), np.array([len(s) for s in sets], float)
    alike = shared >= similarity * (sizes[:, None] + sizes[None] - shared) - 1e-9
    np.fill_diagonal(alike, False)
    if blocks.min() != blocks.max():
        alike &= blocks[:, None] != blocks[None]
    for earlier in range(band):
        alike &= bands[:, earlier, None] != bands[None, :, earlier]
    root = nodes.copy()
    while True:
        near = np.where(alike, root[None], root[:, None]).min(1)
        near = np.minimum(near, root)
        if (near == root).all():
            break
        root = near
    linked = alike.any(1)
    return list(zip(nodes[linked].tolist(), root[linked].tolist(), (alike @ copies)[linked].tolist()))


def _compare(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Compares the groups of a partition sorted by group, one at a time."""

    def links(rows: pa.Table) -> list[tuple[int, int, int]]:
        band, block, node, copies = (rows.column(c).to_numpy() for c in ("band", "block", "node", "copies"))
        bands = np.stack([np.frombuffer(b, np.int64) for b in rows.column("bands").to_pylist()])
        sets = [np.frombuffer(b, np.uint64) for b in rows.column("runs").to_pylist()]
        return compare_block(int(band[0]), block, node, copies, bands, sets, similarity)

    def emit(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        values = np.array(found, np.int64).reshape(-1, 3)
        return pa.RecordBatch.from_arrays([pa.array(values[:, k]) for k in range(3)], LINKS.names)

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        keys = np.stack([rows.column(c).to_numpy() for c in ("band", "bucket", "low", "high")], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist()]
        found = []
        for low, high in zip(cuts, cuts[1:]):
            found += links(rows.slice(low, high - low))
        rest = rows.slice(cuts[-1])
        yield emit(found)
    if rest is not None and rest.num_rows:
        yield emit(links(rest))


def link_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: its id, ``body`` (a hash of the text), ``class_id`` and ``n_links``.

    Documents that are linked, directly or through others, share a class, named
    by its smallest document id. ``n_links`` counts the other documents that a
    document is at least ``similarity`` like, copies included. Texts under five
    words have one run of all words. A text without words is like no other and
    is a class of its own. Repeated rows count as copies; a class without any
    id has a null name.
    """
    spark = docs.sparkSession
    bands, rows = choose_bands(similarity, recall)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = source.withColumn("s", text_function(lambda t: _signatures(t, bands, rows), SIGNATURE)("text"))
    signed = stored(signed.select("doc_id", F.xxhash64("text").alias("body"), "s.*"), "signatures")
    texts = signed.where(F.col("node").isNotNull()).groupBy("node", "bands")
    texts = stored(texts.agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-texts")

    places = texts.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = places.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
    # Of buckets with the same members, the one of the first band does for all.
    buckets = buckets.where("n > 1").groupBy("n", "members").agg(F.min(F.struct("band", "bucket")).alias("b")).select("n", "b.*")
    met = places.join(buckets, ["band", "bucket"])
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = met.withColumn("block", F.pmod(F.xxhash64("node", "band"), blocks).cast("int"))
    met = stored(met.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))), "shared-bands")

    wanted = texts.join(met.select("node").distinct(), "node", "left_semi").select(F.col("node").alias("wanted"), "first", "copies")
    content = source.join(wanted, F.col("doc_id").eqNullSafe(F.col("first")))
    content = content.withColumn("c", text_function(lambda t: _contents(t, bands, rows), CONTENT)("text"))
    content = content.where(F.col("c.node") == F.col("wanted")).select("copies", "c.*").dropDuplicates(["node"])
    pairs = met.join(content, "node").select(
        "band", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "bands", "runs"
    )
    group = ["band", "bucket", "low", "high"]
    links = pairs.repartition(*group).sortWithinPartitions(*group).mapInArrow(lambda b: _compare(b, similarity), LINKS)
    links = stored(links, "links")

    edges = links.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct()
    labels = components(links.select(F.explode(F.array("node", "root")).alias("node")).distinct(), edges)
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = texts.select("node", "first", "copies").join(labels, "node", "left").join(counted, "node", "left")
    found = found.withColumn("label", F.coalesce("label", "node"))
    names = found.groupBy("label").agg(F.min("first").alias("class_id"))
    classes = found.join(names, "label").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    classes = stored(classes, "near-duplicate-classes")
    out = signed.select("doc_id", "body", "node").join(classes, "node", "left")
    alone = F.col("node").isNull()
    return out.select("doc_id", "body", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each_class(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without near-duplicates: of each class, the smallest id stays.

    Rows that repeat both id and text of the one that stays, stay too. A row
    without an id goes if its class has one with an id.
    """
    found = link_near_duplicates(docs, text, doc_id)
    extra = found.where(~F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id", "body").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    return rows.join(extra, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("body")), "left_anti").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its class of near-duplicates and how many documents it is like."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return link_near_duplicates(docs).select("doc_id", "class_id", "n_links")
