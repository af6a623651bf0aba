"""Finds credentials in texts: by their form, and by how random their characters look.

Two character-level Markov models, one of random strings and one of ordinary
identifiers and words, are trained from labelled samples. A long run of key
characters is reported if the first model explains it much better.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.frames import text_function

ASSIGNED = re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX, LEAST_RANDOM = 6, 20, 24, 16
#: Samples come from at most so many documents.
TRAINING_DOCUMENTS = 20_000
#: By how much the log-likelihoods must differ, in all and per character.
MARGIN, MARGIN_PER_CHARACTER = 12.0, 0.5

ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.full(256, -1, np.int64)
_CODE[np.frombuffer(ALPHABET, np.uint8)] = np.arange(len(ALPHABET))
_HEX = np.zeros(256, bool)
_HEX[np.frombuffer(b"0123456789abcdef", np.uint8)] = True

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("end", T.LongType())]))
COUNTS = T.StructType([T.StructField("random", T.ArrayType(T.LongType())), T.StructField("ordinary", T.ArrayType(T.LongType()))])


def _runs(inside: np.ndarray, least: int) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return list(zip(starts[long].tolist(), ends[long].tolist()))


@dataclass
class _Batch:
    """Texts as bytes behind one another, with zeros between them."""

    data: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> _Batch:
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
        return cls(np.frombuffer(b"\0".join([*parts, b""]), np.uint8), starts)

    def found(self, inside: np.ndarray, least: int) -> dict[int, list[tuple[int, int]]]:
        """Per text with long runs, their places in bytes."""
        out: dict[int, list[tuple[int, int]]] = {}
        for start, end in _runs(inside, least):
            text = int(np.searchsorted(self.starts, start, side="right")) - 1
            out.setdefault(text, []).append((start, end))
        return out

    def characters(self, text: int, places: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Places in bytes as places in code points of the text."""
        low, high = self.starts[text], self.starts[text + 1]
        before = np.concatenate(([0], np.cumsum((self.data[low:high] & 0xC0) != 0x80)))
        return [(int(before[a - low]), int(before[b - low])) for a, b in places]


def known_forms(text: str, hex_runs: list[tuple[int, int]]) -> list[tuple[int, str, int]]:
    """Assigned values, access keys and long hexadecimal runs, by start and kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    spans += [(a, "hex", b) for a, b in hex_runs]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of each pair of neighbouring characters, random against ordinary."""

    ratio: np.ndarray

    @classmethod
    def fit(cls, random: np.ndarray, ordinary: np.ndarray, smoothing: float = 0.5) -> RandomnessModel:
        """From counts of character pairs in samples of both kinds."""
        logs = []
        for counts in (random, ordinary):
            # Rare pairs lean on how common the second character is, and that on all being equal.
            single = counts.sum(0) + 1.0
            prior = single / single.sum() * len(ALPHABET) * smoothing
            logs.append(np.log((counts + prior) / (counts + prior).sum(1, keepdims=True)))
        return cls(logs[0] - logs[1])

    def is_random(self, run: np.ndarray) -> bool:
        codes = _CODE[run]
        value = float(self.ratio[codes[:-1], codes[1:]].sum())
        return value > MARGIN and value > MARGIN_PER_CHARACTER * (len(run) - 1)


def _pairs(data: np.ndarray) -> np.ndarray:
    codes = _CODE[data]
    both = (codes[:-1] >= 0) & (codes[1:] >= 0)
    return np.bincount(codes[:-1][both] * len(ALPHABET) + codes[1:][both], minlength=len(ALPHABET) ** 2)


def _sample_counts(texts: list[str | None]) -> list[dict]:
    """Character pairs of recognised secrets, and of all other text, for a whole batch in its first row."""
    batch = _Batch.of(texts)
    hexes = batch.found(_HEX[batch.data], LEAST_HEX)
    secrets = []
    for k, text in enumerate(texts):
        for start, kind, end in known_forms(text or "", batch.characters(k, hexes.get(k, []))):
            value = text[start:end]
            secrets.append((ASSIGNED.match(value)[1] if kind == "assign" else value).encode())
    random = _pairs(np.frombuffer(b"\0".join([*secrets, b""]), np.uint8)) if secrets else np.zeros(len(ALPHABET) ** 2, np.int64)
    ordinary = np.maximum(_pairs(batch.data) - random, 0)
    return [{"random": random.tolist(), "ordinary": ordinary.tolist()}] + [None] * (len(texts) - 1)


def train_randomness_model(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", limit: int = TRAINING_DOCUMENTS) -> RandomnessModel:
    """Learns both models from ``limit`` documents, picked by a hash of their id.

    Recognised secrets are the samples of random strings, all else those of
    ordinary text. Only pair counts reach the driver. Without any secret,
    random characters are taken to be equally likely.
    """
    picked = F.broadcast(docs.select(F.col(doc_id).alias("id")).orderBy(F.xxhash64("id"), "id").limit(limit).distinct())
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(picked, "id", "left_semi")
    counts = sample.select(text_function(_sample_counts, COUNTS)("text").alias("c")).where("c is not null")
    sums = counts.select(F.posexplode(F.arrays_zip("c.random", "c.ordinary")).alias("pair", "n")).groupBy("pair").agg(F.sum("n.random").alias("r"), F.sum("n.ordinary").alias("o"))
    tables = np.zeros((2, len(ALPHABET) ** 2))
    for row in sums.collect():  # one row per pair of characters
        tables[:, row["pair"]] = row["r"], row["o"]
    return RandomnessModel.fit(*tables.reshape(2, len(ALPHABET), -1))


def _scan(texts: list[str | None], model: RandomnessModel) -> list[list[dict]]:
    batch = _Batch.of(texts)
    hexes = batch.found(_HEX[batch.data], LEAST_HEX)
    runs = batch.found(_CODE[batch.data] >= 0, LEAST_RANDOM)
    out = []
    for k, text in enumerate(texts):
        spans = known_forms(text or "", batch.characters(k, hexes[k]) if k in hexes else [])
        random = [r for r in runs.get(k, ()) if model.is_random(batch.data[r[0] : r[1]])]
        if random:
            known = list(spans)
            for start, end in batch.characters(k, random):
                if not any(a < end and start < b for a, _, b in known):
                    spans.append((start, "random", end))
            spans.sort(key=lambda s: (s[0], KINDS.index(s[1])))
        out.append([{"start": a, "kind": kind, "end": b} for a, kind, b in spans])
    return out


def find_secrets(docs: DataFrame, model: RandomnessModel, text: str = "text", output: str = "secrets") -> DataFrame:
    """``docs`` with the places of credentials: start and end (exclusive) in characters, and kind.

    Kinds are ``assign``, ``access``, ``hex`` and, for runs that only the models
    find, ``random``. Null and empty texts have none. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(output, text_function(lambda t: _scan(t, shared.value), SPANS)(text))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many credentials of each known form it holds, and where all of them are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, train_randomness_model(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
