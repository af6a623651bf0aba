"""Team versions, rankings with names, and the running values they build on."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from courtside.operators.feeds import prefix_before
from courtside.operators.history import record_versions
from courtside.plans import feeds, history
from courtside.schemas import TEAM_FEED, TEAMS
from tests.compare import assert_same, duck_over
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_and_names_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck_over(data_dir)
    versions = history.team_history(spark, data_dir).checkpoint()
    assert_same(versions, con, history.TEAM_HISTORY_SQL)
    last = versions.where("valid_to IS NULL").select(*TEAMS.fieldNames())
    assert sorted(map(tuple, last.collect()), key=repr) == sorted(map(tuple, feeds.upsert_teams(spark, data_dir).collect()), key=repr)
    assert_same(history.ranking_with_names(spark, data_dir), con, history.RANKING_WITH_NAMES_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streaks_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(history.team_streaks(spark, data_dir), duck_over(data_dir), history.TEAM_STREAKS_SQL)


def test_equal_records_start_no_version(spark):
    # Made-up feed: one team changes its colour back and forth, with repeats.
    day = lambda n: dt.datetime(2025, 1, n)
    feed = [(k, day(k), None, 1, "Alder", "Rome", colour) for k, colour in enumerate(["red", "red", None, None, "red", "RED"], 1)]
    feed += [feed[2], (7, day(7), None, None, "Nobody", None, None), (8, day(8), None, 2, None, None, None)]
    found = record_versions(spark.createDataFrame([(1, "Alder", "Rome", "red")], TEAMS), spark.createDataFrame(feed, TEAM_FEED))
    found = found.select("id", "version", "primary_color", F.day("valid_from").alias("a"), F.day("valid_to").alias("b"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, "red", None, 3), (1, 2, None, 3, 5), (1, 3, "red", 5, 6), (1, 4, "RED", 6, None), (2, 1, None, 8, None)]


@pytest.mark.parametrize("total", [True, False])
def test_running_values_over_blocks(spark, total):
    draw = random.Random(9)
    rows = [(k % 3 and 1, place, draw.choice([None, 1, 5, 9])) for k, place in enumerate(draw.sample(range(-500, 500), 200))]
    found = prefix_before(spark.createDataFrame(rows, "team int, at long, n int"), "at", "n", "before", by=["team"], total=total, block=7)
    for row in found.collect():
        earlier = [n for team, at, n in rows if team == row.team and at < row.at and n is not None]
        assert row.before == ((sum if total else max)(earlier) if earlier else None)
