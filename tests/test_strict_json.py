"""Bodies must be one JSON value from end to end, and no record of a page may get lost."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.functions import json_values as jv
from courtside.operators.graph import components

SCHEMA = "fetch_id long, endpoint string, page int, fetched_at timestamp, body string"
TIME = dt.datetime(2025, 1, 1)


def landed(spark, *bodies):
    return spark.createDataFrame([(k, "teams", 1, TIME, body) for k, body in enumerate(bodies)], SCHEMA)


def test_only_whole_objects_are_posts(spark):
    bodies = ['{"a": NaN}', '{"a": 1}', '{"a": 1} junk', '{"a": 1} {"a": 2}', '{"a": 1}}', '{"a": 1, "a": 2}', None]
    rows = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, b string")
    found = rows.select("k", jv.is_object(jv.parse("b")).alias("ok")).orderBy("k").collect()
    assert [r.ok for r in found] == [False, True, False, False, False, True, False]


def test_times_without_seconds_and_in_basic_form(spark):
    texts = ["2025-01-01T10:00Z", "20250101T100000Z", "20250101T1000Z", "2025-01-01T11:00:00+01:00", "2025-01-01T10:00"]
    rows = spark.createDataFrame([(k, f'"{t}"') for k, t in enumerate(texts)], "k int, t string")
    seen = rows.select("k", F.unix_seconds(jv.as_instant(F.parse_json("t"))).alias("s")).orderBy("k").collect()
    assert [r.s for r in seen] == [1735725600] * 4 + [None]


def test_a_long_chain_with_hostile_ids_is_one_component(spark):
    order = [0, *range(230, 0, -1)]
    nodes = spark.createDataFrame([(k,) for k in order], "node long")
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.label for r in components(nodes, edges).collect()} == {0}
