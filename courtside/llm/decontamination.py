"""Finds passages of benchmark items in documents.

Every run of 13 consecutive words of an item is a test string (an item of
fewer words is one test string). Document words inside any occurrence of a
test string are hit; a document is contaminated if at least a twentieth of its
words are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.frames import stored, text_function
from courtside.llm.words import split_words
from courtside.llm.wu_manber import PatternSearch

WINDOW_WORDS = 13
#: Bytes of benchmark text that are searched for in one pass over the documents.
#: The tables that every task gets grow with this figure only.
PASS_BYTES = 4_000_000

HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.LongType())),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    ]
)


def search_strings(items: list[tuple[int | None, str | None]], window: int) -> tuple[list[bytes], list[list[int]]]:
    """Distinct windows of the items, each with the ids of the items that hold it."""
    found: dict[bytes, set[int]] = {}
    words = split_words([text for _, text in items])
    data = words.data.tobytes()
    for k, (item, _) in enumerate(items):
        low, high = int(words.first[k]), int(words.first[k + 1])
        for at in range(low, max(high - window + 1, min(low + 1, high))):
            last = min(at + window, high) - 1
            holders = found.setdefault(data[words.starts[at] - 1 : words.ends[last] + 1], set())
            if item is not None:
                holders.add(item)
    return list(found), [sorted(v) for v in found.values()]


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
    spans: list[list[int]] = []
    for low, high in sorted(zip(starts.tolist(), ends.tolist())):
        if spans and low <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], high)
        else:
            spans.append([low, high])
    return spans


def _search(texts: list[str | None], before: list[dict] | None, search: PatternSearch, holders: list[list[int]]) -> list[dict]:
    words = split_words(texts)
    at, pattern = search.find(words.data)
    first = np.searchsorted(words.starts, at)
    last = np.searchsorted(words.ends, at + search.lengths[pattern] - 1)
    document = np.searchsorted(words.first, first, side="right") - 1
    order = np.argsort(document, kind="stable")
    bounds = np.searchsorted(document[order], np.arange(len(texts) + 1))
    out = []
    for k, n_words in enumerate(words.counts.tolist()):
        own = order[bounds[k] : bounds[k + 1]]
        old = before[k] if before else {"items": [], "spans": []}
        if len(own) or old["spans"]:
            low = words.first[k]
            starts = np.concatenate((first[own] - low, np.array([s[0] for s in old["spans"]], np.int64)))
            ends = np.concatenate((last[own] - low + 1, np.array([s[1] for s in old["spans"]], np.int64)))
            spans = _merged(starts, ends)
            items = sorted(set(old["items"]).union(*(holders[p] for p in set(pattern[own].tolist()))))
        else:
            spans, items = [], []
        out.append({"n_words": n_words, "n_hit": sum(b - a for a, b in spans), "items": items, "spans": spans})
    return out


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    output: str = "benchmark_hits",
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """``docs`` with a struct column that says which words occur in which benchmark items.

    The struct holds ``n_words``, ``n_hit`` (words inside any occurrence),
    ``items`` (ids of the items with occurrences, ascending) and ``spans``
    (disjoint ranges of hit words, end exclusive). Null and empty texts have
    no words and no hits. An item without words is never found; one without an
    id marks words but is not listed; repeated items count once. Rows and
    other columns of ``docs`` stay as they are, repeated rows included.

    A large benchmark is searched for in several passes, each with a part of it.
    """
    spark = docs.sparkSession
    known = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text"))
    size = known.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    passes = int(size // pass_bytes) + 1
    for number in range(passes):
        part = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        docs = _one_pass(spark, docs, part.distinct(), text, output, window, first=number == 0)
        if number < passes - 1:
            docs = stored(docs, "benchmark-pass")
    return docs


def _one_pass(spark: SparkSession, docs: DataFrame, part: DataFrame, text: str, output: str, window: int, first: bool) -> DataFrame:
    patterns, holders = search_strings([(r["item"], r["text"]) for r in part.collect()], window)
    tables = spark.sparkContext.broadcast((PatternSearch(patterns), holders))

    def search(texts: list[str | None], before: list[dict] | None = None) -> list[dict]:
        return _search(texts, before, *tables.value)

    columns = [text] if first else [text, output]
    return docs.withColumn(output, text_function(search, HITS)(*columns))


def is_contaminated(hits: str = "benchmark_hits"):
    """True if a twentieth of the words or more are hit."""
    return (F.col(f"{hits}.n_hit") > 0) & (20 * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words occur in benchmark items, and whether that taints it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.col("benchmark_hits.items")
    listed = F.array_join(F.array_sort(F.transform(items, lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id",
        "benchmark_hits.n_words",
        "benchmark_hits.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(listed.cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
