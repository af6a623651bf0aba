"""Drops lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth, as log lines are: first by their number
of words, then by their leading words, then by one half of the rest or by all words
without digits. A leaf of the tree is one 64-bit key, so that its lines meet by a
plain aggregation. Only a leaf with many different lines becomes a template with
open fields: words that vary among them are left open, and nearly all others must
be the same. Any other line recurs only as it is.

Near copies of one document count as one document: what only they share does not
recur, and what they share with others goes from all of them alike. Only documents
with a good part of their text in another one are compared for that.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.frames import stored, text_function
from courtside.llm.near_duplicates import link_near_duplicates
from courtside.llm.words import mix, split_words, word_hashes

LEADING_WORDS = 2
#: Shorter lines must recur in more documents, and have no open fields but numbers.
LONG_LINE_WORDS = 12
LONG_LINE_DOCUMENTS = 2
SHORT_LINE_DOCUMENTS = 5
#: A template with open fields has so many different lines, in as many documents.
DIFFERENT_LINES = 5
#: A field is open unless this share of a leaf's lines has the same word there.
SAME_WORD = 0.8
#: At most this share of a template's words is open.
OPEN_WORDS = 0.25
#: A line that may differ in its numbers has so many other words at least, and as many as numbers.
CONSTANT_WORDS = 2
#: A near copy has this share of its text in lines of another document at least.
COPIED_TEXT = 0.1

LINES = T.ArrayType(
    T.StructType(
        [
            T.StructField("line", T.IntegerType()),
            T.StructField("n_words", T.IntegerType()),
            T.StructField("same", T.LongType()),
            T.StructField("numbered", T.LongType()),
            T.StructField("left", T.LongType()),
            T.StructField("right", T.LongType()),
            T.StructField("fresh", T.IntegerType()),
            T.StructField("share", T.FloatType()),
            T.StructField("words", T.BinaryType()),
        ]
    )
)


def parse_lines(lines: list[str]) -> dict[str, pa.Array]:
    """Keys of every line: ``same`` for its words, the others for leaves it falls into.

    ``numbered`` leaves words with digits open; ``left`` and ``right`` are kept by one
    half of a long line. A leaf that says nothing of the line is null. Lines that are
    mostly numbers, as rows of tables are, have only the key of their exact text.
    ``words`` holds two bytes per word of a long line.
    """
    words = split_words(lines)
    n = words.counts
    digit = (words.data >= ord("0")) & (words.data <= ord("9"))
    seen = np.concatenate(([0], np.cumsum(digit)))
    number = seen[words.ends] > seen[words.starts]
    hashes = word_hashes(words)
    place = (np.arange(len(hashes)) - np.repeat(words.first[:-1], n)).astype(np.uint64) << np.uint64(20)

    def summed(values: np.ndarray) -> np.ndarray:
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values + place + np.uint64(1)))))

    start, end = words.first[:-1], words.first[1:]
    lead = np.minimum(start + LEADING_WORDS, end)
    middle = lead + (end - lead) // 2
    every, open_ = summed(hashes), summed(np.where(number, np.uint64(0), hashes))
    size = n.astype(np.uint64)
    same = mix(every[end] - every[start] + size)
    numbered = mix(open_[end] - open_[start] + size + np.uint64(1 << 40))
    left = mix(open_[middle] - open_[start] + size + np.uint64(2 << 40))
    right = mix(open_[end] - open_[middle] + mix(open_[lead] - open_[start]) + size + np.uint64(3 << 40))

    count = np.concatenate(([0], np.cumsum(number)))
    numbers = count[end] - count[start]
    table = (numbers > 0) & ((n - numbers < CONSTANT_WORDS) | (n < 2 * numbers))
    for k in np.flatnonzero(table).tolist():
        text = lines[k].strip().encode("utf-8", "surrogatepass")
        same[k] = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")
    long = (n >= LONG_LINE_WORDS) & ~table
    short_words = (hashes >> np.uint64(48)).astype(np.uint16)[np.repeat(long, n)]
    offsets = np.concatenate(([0], np.cumsum(np.where(long, 2 * n, 0)))).astype(np.int32)
    return {
        "n_words": pa.array(n.astype(np.int32)),
        "same": pa.array(same.view(np.int64)),
        "numbered": pa.array(numbered.view(np.int64), mask=table | (numbers == 0)),
        "left": pa.array(left.view(np.int64), mask=~long),
        "right": pa.array(right.view(np.int64), mask=~long),
        "words": pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(short_words)]),
    }


def _lines(texts: list[str | None]) -> pa.Array:
    lines, numbers, owner = [], [], []
    for k, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            if line and not line.isspace():
                lines.append(line)
                numbers.append(number)
                owner.append(k)
    keys = parse_lines(lines)
    same, owner = keys["same"].to_numpy(), np.asarray(owner, np.int64)
    order = np.lexsort((same, owner))
    fresh = np.ones(len(lines), np.int32)
    fresh[order[1:][(same[order[1:]] == same[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])]] = 0
    size = np.array([len(x) for x in lines], float)
    share = size / np.bincount(owner, size, len(texts))[owner]
    keys |= {"line": pa.array(numbers, pa.int32()), "fresh": pa.array(fresh), "share": pa.array(share.astype(np.float32))}
    names = LINES.elementType.names
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([keys[c] for c in names], names))


def open_templates(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Which lines (``same``) match a template with open fields (``template``).

    ``known`` has one row per different line. Leaves by half of a line are looked
    into word by word: their lines must agree in nearly all places, and a line
    belongs to the template if it has the usual word in each of these.
    """
    numbered = known.where("numbered IS NOT NULL").groupBy("numbered").agg(F.count(F.lit(1)).alias("n"))
    numbered = numbered.where(F.col("n") >= DIFFERENT_LINES).select("numbered")
    by_number = known.join(numbered, "numbered").select("same", F.col("numbered").alias("template"))

    halves = known.where("left IS NOT NULL").select("same", "n_words", F.explode(F.array("left", "right")).alias("template"))
    many = halves.groupBy("template").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= DIFFERENT_LINES)
    members = stored(halves.join(many, "template"), "template-lines")
    words = lines.join(members.select("same").distinct(), "same").groupBy("same").agg(F.min("words").alias("words"))
    places = F.transform(F.sequence(F.lit(0), F.col("n_words") - 1), lambda k: F.substr("words", 2 * k + 1, F.lit(2)))
    fields = members.join(words, "same").select("template", "same", "n", "n_words", F.posexplode(places).alias("place", "word"))
    fields = stored(fields, "template-words")
    usual = fields.groupBy("template", "place", "n", "n_words", "word").agg(F.count(F.lit(1)).alias("often"))
    usual = usual.where(F.col("often") >= SAME_WORD * F.col("n"))
    fixed = usual.groupBy("template", "n_words").agg(F.count(F.lit(1)).alias("n_fixed"))
    fixed = fixed.where(F.col("n_words") - F.col("n_fixed") <= OPEN_WORDS * F.col("n_words"))
    held = fields.join(usual.select("template", "place", "word"), ["template", "place", "word"]).groupBy("template", "same").agg(F.count(F.lit(1)).alias("n_held"))
    by_half = held.join(fixed, "template").where("n_held = n_fixed").select("same", "template")
    return by_number.unionByName(by_half)


def _without(texts: list[str | None], dropped: list[list[int] | None]) -> list[dict]:
    out = []
    for text, numbers in zip(texts, dropped):
        lines = (text or "").split("\n")
        gone = set(numbers or ())
        kept = text if not gone else "\n".join(x for k, x in enumerate(lines) if k not in gone)
        out.append({"text": kept, "n_lines": 0 if text is None else len(lines), "n_dropped": len(gone)})
    return out


CLEANED = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])


def _copies(docs: DataFrame, order: Column, shared: DataFrame, text: str, doc_id: str) -> DataFrame:
    """``doc``, ``body`` and ``source`` of near-duplicates: the smallest id of their class.

    ``shared`` has the lines that recur as they are, and the first document with each.
    """
    copied = shared.where("doc != first").groupBy("doc", "body", "first").agg(F.sum("share").alias("share"))
    pairs = copied.where(F.col("share") >= COPIED_TEXT).select(F.explode(F.array("doc", "first")).alias("_like")).distinct()
    alike = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), order.alias("_doc")).join(pairs, F.col("_doc") == F.col("_like"), "left_semi")
    linked = link_near_duplicates(stored(alike.drop("_doc"), "partly-copied-documents")).where("n_links > 0 AND class_id IS NOT NULL")
    last = F.lit((1 << 63) - 1)
    return linked.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), "body", F.col("class_id").cast("long").alias("source")).distinct()


def drop_recurring_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", output: str = "cleaned") -> DataFrame:
    """``docs`` with a struct of the text without recurring lines, its number of lines, how many went, and ``copy_of``.

    A line recurs if 2 documents have it (5 if it has under 12 words), or if it fits
    a template with open fields that 5 documents fill differently. The document with
    the smallest id keeps the line and all others lose it; rows without an id come
    last. Lines without words always stay. A null text stays null. Other columns stay,
    whatever their names.

    A class of near-duplicates counts as one document with the smallest id among
    them, so copies keep what they have from each other. ``copy_of`` is that id
    for all but the first: without the lines that go, copies can be less alike.
    """
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    found = docs.select(order.alias("doc"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    found = found.select("doc", "body", F.explode(text_function(_lines, LINES)("text")).alias("l"))
    lines = stored(found.select("doc", "body", "l.*").where("n_words > 0"), "lines")
    known = lines.groupBy("same").agg(
        F.sum("fresh").alias("documents"), F.min("doc").alias("first"), *(F.min(c).alias(c) for c in ("n_words", "numbered", "left", "right"))
    )
    known = stored(known, "different-lines")

    needs = F.when(F.col("n_words") >= LONG_LINE_WORDS, LONG_LINE_DOCUMENTS).otherwise(SHORT_LINE_DOCUMENTS)
    repeated = known.where("documents > 1").select("same", F.col("same").alias("template"), needs.alias("needs"), "first")
    filled = open_templates(lines, known).select("same", "template", F.lit(DIFFERENT_LINES).alias("needs"), F.lit(None).cast("long").alias("first"))
    templates = stored(repeated.unionByName(filled), "line-templates")
    shared = stored(lines.select("doc", "body", "line", "share", "same").join(templates, "same").drop("same"), "shared-lines")

    copies = stored(_copies(docs, order, shared, text, doc_id), "copied-documents")
    own = shared.select("doc", "body", "line", "template", "needs").join(copies, ["doc", "body"], "left")
    own = own.withColumn("source", F.coalesce("source", "doc"))
    recurring = own.groupBy("template", "needs", "source").agg(F.lit(1).alias("one")).groupBy("template", "needs")
    recurring = recurring.agg(F.count(F.lit(1)).alias("documents"), F.min("source").alias("keeper")).where(F.col("documents") >= F.col("needs"))
    lost = own.join(stored(recurring.select("template", "keeper"), "recurring-templates"), "template").where("source != keeper")
    marks = lost.select("doc", "body", "line", F.lit(None).cast("long").alias("source")).unionByName(copies.withColumn("line", F.lit(None).cast("int")))
    marks = marks.groupBy("doc", "body").agg(F.collect_set("line").alias("lost"), F.max("source").alias("source"))

    # The caller's columns travel as one, so that no name can clash.
    rows = docs.select(F.struct(F.col(text).alias("text"), order.alias("doc"), F.xxhash64(text).alias("body")).alias("key"), F.struct(*docs.columns).alias("row"))
    marked = rows.join(marks, (F.col("key.doc") == F.col("doc")) & (F.col("key.body") == F.col("body")), "left")
    marked = marked.select("row", "doc", "source", F.col("key.text").alias("text"), "lost")
    cleaned = marked.withColumn("cleaned", text_function(_without, CLEANED)("text", "lost"))
    first = F.when(F.col("source") != F.col("doc"), F.col("source"))
    return cleaned.select("row.*", F.col("cleaned").withField("copy_of", first).alias(output))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that it shares with earlier ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "cleaned.text", "cleaned.n_lines", "cleaned.n_dropped")
