"""Compares how the sources of each language use words, to find sources that stand out.

Every slice of texts is one byte buffer with a pointer to the start of each word.
Sorting the pointers by the words they point to, eight characters at a time, brings
equal words together: a run of them gives the number of documents and occurrences
per source. Runs of all slices are added up. Words that enough documents of a
language hold are then dealt into blocks, and each block compares all sources of
its language at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.frames import slices, stored

LEAST_DOCUMENTS = 30
#: Added to every count, so that a word a source never uses has a share as well.
PRIOR = 5
#: Shares are given in these parts of one.
UNIT = 10**9
MOST_WORDS = 50
SLICE_BYTES = 8_000_000
#: Counts that a block of words holds for the sources of its language.
BLOCK_COUNTS = 1_000_000
AT_ONCE = 1_000_000

_FOLD = np.zeros(256, np.uint8)
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)

USES = "lang string, source string, word string, uses long, documents long"
FOUND = "lang string, source string, part string, item string, value long"
FOUND_COLUMNS = ["lang", "source", "part", "item", "value"]


def word_pointers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The folded bytes of all texts; start, length and text number of every word in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    data = _FOLD[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets -= offsets[0]
    inside = np.concatenate(([False], data > 0, [False]))
    starting, ending = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # A text ends its last word, also where the next one begins with a letter.
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starting[borders] = inside[1:-1][borders]
    ending[borders - 1] = inside[1:-1][borders - 1]
    starts = np.flatnonzero(starting)
    lengths = np.flatnonzero(ending) + 1 - starts
    return data, starts, lengths, np.searchsorted(offsets, starts, side="right") - 1


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal words are neighbours, and the number of each one's run.

    A quicksort over keys of eight characters: only runs of words that are equal so
    far and go on are sorted by their next eight.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    windows = np.ndarray((len(data) + 1,), ">u8", padded, strides=(1,))

    def keys(which: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(lengths[which] - depth, 0, 8).astype(np.uint64)
        unused = np.uint64(64) - left * np.uint64(8)
        word = windows[np.minimum(starts[which] + depth, len(data))].astype(np.uint64)
        return np.where(left > 0, word >> np.minimum(unused, np.uint64(63)) << np.minimum(unused, np.uint64(63)), np.uint64(0))

    first = keys(np.arange(len(starts)), 0)
    order = np.argsort(first)
    ordered = first[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(order) else np.zeros(0, bool)
    depth = 8
    while True:
        run = np.cumsum(new) - 1
        goes_on = np.bincount(run, lengths[order] > depth) > 0
        at = np.flatnonzero(goes_on[run] & (np.bincount(run) > 1)[run]) if len(order) else order
        if not len(at):
            return order, run
        which, runs = order[at], run[at]
        key = keys(which, depth)
        inner = np.lexsort((key, runs))
        order[at], key = which[inner], key[inner]
        new[at[1:]] |= key[1:] != key[:-1]
        depth += 8


def _count_words(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.RecordBatch:
    """Uses and documents per word, language and source of a slice."""
    numbers: dict[tuple[str, str], int] = {}
    group = np.array([numbers.setdefault(pair, len(numbers)) for pair in zip(langs.to_pylist(), sources.to_pylist())], np.int64)
    data, starts, lengths, text = word_pointers(texts)
    order, run = sort_pointers(data, starts, lengths)
    # Texts numbered by group, so that a run's uses by one group are neighbours.
    by_group = np.argsort(group, kind="stable")
    place = np.empty(len(group), np.int64)
    place[by_group] = np.arange(len(group))
    held = np.sort(run * len(group) + place[text[order]])
    of_run, of_text = held // max(len(group), 1), held % max(len(group), 1)
    of_group = group[by_group][of_text] if len(held) else of_text
    new_text = np.concatenate(([True], held[1:] != held[:-1])) if len(held) else np.zeros(0, bool)
    new = np.concatenate(([True], (of_run[1:] != of_run[:-1]) | (of_group[1:] != of_group[:-1]))) if len(held) else new_text
    first = np.flatnonzero(new)
    uses = np.diff([*first, len(held)])
    documents = np.add.reduceat(new_text.astype(np.int64), first) if len(first) else uses
    # One pointer of each run gives its word.
    run_starts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1]))) if len(run) else run
    at, size = starts[order[run_starts]], lengths[order[run_starts]]
    ends = np.cumsum(size)
    letters = data[np.repeat(at - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
    words = pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(np.concatenate(([0], ends)).astype(np.int32)), pa.py_buffer(letters)])
    names = [pa.array([pair[k] for pair in numbers], pa.string()).take(pa.array(of_group[first])) for k in (0, 1)]
    columns = [*names, words.take(pa.array(of_run[first])), pa.array(uses, pa.int64()), pa.array(documents, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "word", "uses", "documents"])


def word_uses(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Uses and documents per language, source and word, as slices of texts give them: not yet added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(0), SLICE_BYTES):
                yield _count_words(*(c.slice(low, high - low) for c in batch.columns))

    known = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))]
    return docs.select(*known).mapInArrow(count, USES)


def shares(counts: np.ndarray, total: np.ndarray | int, n_words: int) -> np.ndarray:
    """1 + floor(UNIT * (count + PRIOR) / (total + PRIOR * n_words)), by long division to stay within 64 bits."""
    rest, divisor = counts + PRIOR, total + PRIOR * n_words
    out = np.zeros(np.broadcast_shapes(np.shape(rest), np.shape(divisor)), np.int64)
    for _ in range(3):  # UNIT is 1000 ** 3
        rest = rest * 1000
        out = out * 1000 + rest // divisor
        rest = rest % divisor
    return out + 1


def _distances(share: np.ndarray) -> np.ndarray:
    """Per two columns, the sum of their absolute differences."""
    n = share.shape[1]
    out = np.zeros((n, n), np.int64)
    rows = max(1, AT_ONCE // max(n, 1))
    for low in range(0, len(share), rows):
        part = share[low : low + rows]
        for k in range(n - 1):
            out[k, k + 1 :] += np.abs(part[:, k + 1 :] - part[:, k, None]).sum(0)
    return out + out.T


def _compare_block(words: pa.Table, groups: pa.Table) -> pa.Table:
    """What one block of a language's words adds to the distances, and its most overused words per source."""
    if not groups.num_rows:
        return pa.table([pa.array([], pa.string())] * 4 + [pa.array([], pa.int64())], FOUND_COLUMNS)
    words = words.sort_by("word")
    names, totals = groups.column("source").combine_chunks(), groups.column("total").to_numpy()
    n_words, n, m = groups.column("n_words")[0].as_py(), words.num_rows, len(names)
    counts = np.zeros((n, m), np.int64)
    share = whole = counts
    if n:
        uses = words.column("uses").combine_chunks()
        at = np.repeat(np.arange(n), uses.value_lengths().to_numpy())
        flat = uses.flatten()
        counts[at, pc.index_in(flat.field("source"), names).to_numpy()] = flat.field("uses").to_numpy()
        share, whole = shares(counts, totals, n_words), shares(counts.sum(1), totals.sum(), n_words)
    one, other = np.nonzero(~np.eye(m, dtype=bool))
    found = [(one, "pair", names.take(pa.array(other)), _distances(share)[one, other])]
    for k in range(m if n else 0):
        more = np.where(counts[:, k] > 0, share[:, k] - whole, 0)
        # Words are sorted, so a stable order leaves equal values in theirs.
        most = np.argsort(-more, kind="stable")[:MOST_WORDS]
        most = most[more[most] > 0]
        found.append((np.full(len(most), k), "term", words.column("word").take(pa.array(most)).combine_chunks(), more[most]))
    lang = groups.column("lang")[0].as_py()
    parts = [
        pa.table([pa.array([lang] * len(k), pa.string()), names.take(pa.array(k)), pa.array([part] * len(k), pa.string()), items, pa.array(values)], FOUND_COLUMNS)
        for k, part, items, values in found
    ]
    return pa.concat_tables(parts)


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` from 1 by falling value.

    Part ``pair`` has every other source of the language and the sum of differences
    between both sources' shares of each word. Part ``term`` has the 50 words that a
    source overuses most against its language, and by how much. Shares are billionths
    of all uses of words that 30 documents of the language hold. Null texts, languages
    and sources are empty strings; repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    counted = word_uses(docs, text, lang, source).repartition("lang", "word")
    counted = counted.groupBy("lang", "word", "source").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    words = counted.groupBy("lang", "word").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "uses")).alias("uses"))
    words = stored(words.where(F.col("documents") >= LEAST_DOCUMENTS).select("lang", "word", "uses"), "common-words")

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))]
    used = words.select("lang", F.explode("uses").alias("u")).groupBy("lang", "u.source").agg(F.sum("u.uses").alias("total"))
    groups = docs.select(*named).distinct().join(used, ["lang", "source"], "left")
    sizes = words.groupBy("lang").agg(F.count(F.lit(1)).alias("n_words"))
    groups = groups.join(sizes, "lang", "left").select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "n_words")))

    groups = stored(groups, "compared-sources")
    most = groups.groupBy("lang").agg((F.count(F.lit(1)) * F.max("n_words")).alias("counts")).agg(F.max("counts")).first()[0]
    blocks = 1 + (most or 0) // BLOCK_COUNTS
    dealt = words.withColumn("block", F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int"))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(_compare_block, FOUND)
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = stored(found, "source-divergence").withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= MOST_WORDS))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source of the documents, how far it is from each other source and which words it overuses."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
