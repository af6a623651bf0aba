"""Scores documents for quality from the labels of their lines.

A line field (see ``line_field``) learns from document labels which lines are
good. A document's quality is the length-weighted share of good lines, turned
into a probability by a logistic curve fitted to the same labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.frames import text_function
from courtside.llm.line_features import NAMES, Lines, line_features
from courtside.llm.line_field import LineField, fit_from_texts, quality

#: The model is fitted to at most so many labelled documents. Only figures about
#: their lines reach the driver, never their texts.
TRAINING_DOCUMENTS = 4000
ACCEPT = 0.3

LINE_VALUES = T.StructType(
    [T.StructField("values", T.BinaryType()), T.StructField("lengths", T.BinaryType())]
)


@dataclass
class QualityModel:
    field: LineField
    slope: float
    offset: float
    without_lines: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        share = quality(self.field, line_features(texts))
        value = 1 / (1 + np.exp(-(self.slope * _stretched(share) + self.offset)))
        return np.where(np.isnan(share), self.without_lines, value)


def _stretched(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.log(share / (1 - share))


def _curve(x: np.ndarray, labels: np.ndarray, steps: int = 50, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method."""
    design = np.stack((x, np.ones(len(x))), 1)
    theta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        slope = design.T @ (p - labels) + penalty * theta
        curvature = (design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
        theta = theta - np.linalg.solve(curvature, slope)
    return max(float(theta[0]), 0.0), float(theta[1])


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _line_values(texts: list[str | None]) -> list[dict]:
    lines = line_features(texts)
    values, lengths = lines.values.astype("<f4"), lines.lengths.astype("<f4")
    bounds = zip(lines.first.tolist(), lines.first[1:].tolist())
    return [{"values": values[a:b].tobytes(), "lengths": lengths[a:b].tobytes()} for a, b in bounds]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality", limit: int = TRAINING_DOCUMENTS
) -> QualityModel:
    """Fits the model to ``limit`` labelled documents, picked by a hash of their id.

    Held-out documents and null labels are never used. Without any usable
    label every document gets the score one half.
    """
    known = labels.where(~held_out(doc_id) & F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
    picked = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(limit))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(picked, "id")
    rows = texts.withColumn("lines", text_function(_line_values, LINE_VALUES)("text")).select("id", "label", "lines.*").collect()
    rows = sorted(rows, key=lambda r: (r["id"], r["label"], r["values"]))
    values = [np.frombuffer(r["values"], "<f4").astype(float).reshape(-1, len(NAMES)) for r in rows]
    lengths = [np.frombuffer(r["lengths"], "<f4").astype(float) for r in rows]
    outcome = np.array([int(r["label"] > 0) for r in rows])
    some = [k for k, v in enumerate(values) if len(v)]
    if not some:
        share = (outcome.sum() + 0.5) / (len(outcome) + 1)
        return QualityModel(LineField(np.zeros(3 * len(NAMES) + 3), np.zeros((2, 2))), 0.0, float(np.log(share / (1 - share))), float(share))
    first = np.concatenate(([0], np.cumsum([len(values[k]) for k in some])))
    lines = Lines(np.concatenate([values[k] for k in some]), np.concatenate([lengths[k] for k in some]), first)
    field = fit_from_texts(lines, outcome[some])
    slope, offset = _curve(_stretched(quality(field, lines)), outcome[some])
    blank = np.delete(outcome, some)
    without = (blank.sum() + outcome.mean()) / (len(blank) + 1)
    return QualityModel(field, slope, offset, float(without))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", output: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that each text is good.

    A null, empty or blank text has no lines; it gets the share of good
    documents among the training texts without lines, drawn towards the share
    among all of them. Other columns and repeated rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(output, text_function(lambda texts: shared.value.score(texts).tolist(), T.DoubleType())(text))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its quality score and whether it is accepted."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"),
    )
