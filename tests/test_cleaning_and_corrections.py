"""Restated rankings, changes that a cursor passes over, and teams stored under several ids."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd
import pytest

from courtside.operators.duplicate_teams import same_text
from courtside.operators.feeds import missed_changes
from courtside.plans import history, ingest, quality
from courtside.plans.standings import POWER_RANKING_SQL
from courtside.schemas import GAME_FEED, GAMES, TEAMS
from tests.compare import assert_same, duck_over, duck_rows, spark_rows
from tests.conftest import data_root

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_restated_rankings_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(history.ranking_restatements(spark, data_dir), duck_over(data_dir), history.RANKING_RESTATEMENTS_SQL)


@FOLDERS
def test_missed_changes_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    found = ingest.missed_changes(spark, data_dir)
    assert_same(found, duck_over(data_dir), ingest.MISSED_CHANGES_SQL)
    if folder == "sf0.001":
        assert found.count()


def test_each_kind_of_missed_change(spark):
    # Made-up feed around a cursor at noon of 5 May.
    day, noon = dt.date(2025, 5, 1), dt.datetime(2025, 5, 5, 12)
    early, late = noon - dt.timedelta(days=1), noon + dt.timedelta(days=1)
    games = spark.createDataFrame([(k, day, 1, 2, 80, 70) for k in (1, 2, 3, 4)], GAMES)
    feed = [(1, 1, early, 80), (2, 2, early, 81), (3, 3, early, 81), (4, 3, late, 82), (5, 4, late, 82), (6, 4, early, None),
            (7, 5, early, 80), (8, 6, None, 80)]
    usable = spark.createDataFrame([(seq, noon, time, id, day, 1, 2, score, 70) for seq, id, time, score in feed], GAME_FEED)
    at_noon = int(noon.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    found = {row.id: (row.seq, row.missing, row.fields) for row in missed_changes(games, usable, at_noon).collect()}
    columns = ["away_team_id", "away_team_score", "game_date", "home_team_id", "home_team_score"]
    assert found == {2: (2, False, ["home_team_score"]), 4: (6, False, ["home_team_score"]), 5: (7, True, columns)}
    assert missed_changes(games, usable, None).count() == 0


def test_texts_that_read_the_same():
    assert same_text(" Straße\t Café ") == same_text("STRASSE café")
    assert same_text("Cafe") != same_text("Café")
    assert same_text(None) is None and same_text(" \t") is None


@FOLDERS
def test_merged_ranking_matches_sql_over_renumbered_tables(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duckdb.connect()
    teams, games = (con.execute(f"SELECT * FROM '{data_dir}/{name}.parquet'").df(date_as_object=True) for name in ("teams", "games"))
    members: dict[object, list[int]] = {}
    for team in teams.itertuples():
        name, city = (same_text(None if pd.isna(v) else v) for v in (team.name, team.city))
        members.setdefault((name, city) if name and city else team.id, []).append(team.id)
    survivors = pd.DataFrame([(id, min(ids)) for ids in members.values() for id in ids], columns=["id", "team"])
    con.register("survivors", survivors)
    con.execute(f"CREATE TABLE teams AS SELECT * FROM '{data_dir}/teams.parquet' WHERE id IN (SELECT team FROM survivors)")
    con.execute(f"""CREATE TABLE games AS SELECT g.* REPLACE (coalesce(h.team, home_team_id) AS home_team_id,
        coalesce(a.team, away_team_id) AS away_team_id) FROM '{data_dir}/games.parquet' g
        LEFT JOIN survivors h ON h.id = home_team_id LEFT JOIN survivors a ON a.id = away_team_id""")
    found = quality.merge_duplicate_teams(spark, data_dir)
    assert sorted(spark_rows(found.drop("ids"))) == sorted(duck_rows(con, POWER_RANKING_SQL))
    assert sorted(row.ids for row in found.select("ids").collect()) == sorted(sorted(ids) for ids in members.values())


def test_merging_again_keeps_and_follows_replaced_ids(spark, tmp_path):
    # Made-up league: Alder is stored twice, and later under a smaller id as well.
    day = dt.date(2025, 5, 1)
    data_dir, tables = str(tmp_path / "data"), str(tmp_path / "tables")
    twice = [(2, "Alder", "Rome", None), (3, " ALDER", "rome", "red"), (4, "Birch", None, None), (5, "Birch", None, None)]
    spark.createDataFrame(twice, TEAMS).write.parquet(f"{data_dir}/teams.parquet")
    spark.createDataFrame([(1, day, 3, 4, 9, 8), (2, day, 2, 3, 9, 8), (3, day, 77, None, 9, 8)], GAMES).write.parquet(f"{data_dir}/games.parquet")

    def merge():
        return [tuple(row) for row in quality.merge_duplicate_teams(spark, data_dir, tables).orderBy("rank").collect()]

    first = merge()
    assert first == [(1, 2, [2, 3], "Alder", 2, 1, 5, 2), (2, 4, [4], "Birch", 0, 1, 1, -1), (3, 5, [5], "Birch", 0, 0, 0, None)]
    assert merge() == first
    store = quality.stored_tables(spark, data_dir, "test", tables)
    store.write("teams", store.read("teams").unionByName(spark.createDataFrame([(1, "alder", "Rome", None)], TEAMS)))
    assert merge()[0] == (1, 1, [1, 2, 3], "alder", 2, 1, 5, 2)
    assert {tuple(row) for row in store.read("replaced_ids").collect()} == {(2, 1), (3, 1)}
