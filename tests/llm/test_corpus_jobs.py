"""What the corpus jobs return, column by column, against plain Python over small tables.

All texts, keys and passwords here are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from courtside.llm import byte_bpe, near_duplicates, quality, warc

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _id long, _text string, _source string, hits string"
LABELS = "doc_id long, quality int, toxic int"


def sha(value: str | bytes) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def by_id(df) -> list:
    return df.orderBy("doc_id").collect()


def test_archives(spark, tmp_path):
    page = "<p>é" + "x" * 1000
    pages = [(3, "http://a.example/", page), (5, None, page), (4, "http://b.example/", page), (6, "http://c.example/", None), (7, "http://c.example/", "small"), (8, "", "small")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    expected = {}
    for page_id, _, html in pages:
        data = (html or "").encode()
        other = 5 if html == page and page_id != 5 else None
        expected[page_id] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if other else "response", other)
    assert found == expected


def test_jobs_over_empty_tables(spark, tmp_path):
    folder = str(tmp_path)
    for name, schema in {"documents": DOCUMENTS, "benchmark": "item_id long, text string", "labels": LABELS, "pages": "page_id long, url string, html string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    jobs = [byte_bpe.encoded_documents, quality.document_quality, warc.archived_pages, near_duplicates.near_duplicate_documents, corpus_pipeline.run]
    assert [job(spark, folder).count() for job in jobs] == [0] * len(jobs)
