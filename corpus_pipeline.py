"""Cleans a table of documents and encodes what is left for training.

Stages, in order: drop documents of low quality, drop lines that recur across
documents, keep one of each class of near-duplicates, drop documents that hold
benchmark passages, and encode the rest as token ids. Each stage is a function
of (spark, docs, data_dir); ``run`` writes its result as Parquet and hands it to
the next one.

Documents need the columns ``doc_id``, ``text`` and ``n_chars``; further ones pass
through, but for ``copy_of``, ``token_ids`` and ``n_tokens``, which the stages write.
A null or empty text has no lines, words or passages: the quality model judges it
like the training texts without lines, and if it stays it is encoded as no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.byte_bpe import encode_texts, load_vocabulary
from courtside.llm.decontamination import find_benchmark_passages, is_contaminated
from courtside.llm.frames import stored, unused_name
from courtside.llm.line_templates import drop_recurring_lines
from courtside.llm.near_duplicates import keep_one_of_each_class
from courtside.llm.quality import ACCEPT, score_quality, train_quality_model


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is accepted; the model learns from the labelled ones."""
    model = train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = unused_name(docs, "score")
    return score_quality(docs, model, output=score).where(F.col(score) >= ACCEPT).drop(score)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that recur in them; ``n_chars`` follows the text.

    ``copy_of`` names the first of a document's near-duplicates, as they were with all lines.
    """
    name = unused_name(docs, "cleaned")
    found, cleaned = drop_recurring_lines(docs, output=name), F.col(name)
    text = F.when(F.col("text").isNotNull(), cleaned["text"])
    size = F.when(cleaned["n_dropped"] > 0, F.char_length(cleaned["text"]).cast("long")).otherwise(F.col("n_chars"))
    return found.withColumns({"text": text, "n_chars": size, "copy_of": cleaned["copy_of"]}).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, that with the smallest id.

    Copies may be alike with all their lines or only without those that recur; the
    former are known where ``docs`` come from ``drop_boilerplate``. Texts without
    words, null ones included, are like no other and stay.
    """
    if "copy_of" in docs.columns:
        docs = docs.where("copy_of IS NULL").drop("copy_of")
    return keep_one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    hits = unused_name(docs, "hits")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), output=hits)
    return found.where(~is_contaminated(hits)).drop(hits)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its token ids, as little-endian 32-bit integers, and their number."""
    encoded = encode_texts(docs, load_vocabulary())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_boilerplate),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
