from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from courtside.operators.upsert import latest_by_key, upsert
from courtside.plans import feeds, lookups, quality
from courtside.schemas import GAMES
from tests.compare import assert_same, duck_over
from tests.conftest import data_root
from tests.fixtures import league

CASES = [
    ("team_by_id", lookups.team_by_id, lookups.TEAM_BY_ID_SQL),
    ("game_by_date_key", lookups.game_by_date_key, lookups.GAME_BY_DATE_KEY_SQL),
    ("game_date_key", lookups.game_date_key, lookups.GAME_DATE_KEY_SQL),
    ("unreachable_games", lookups.unreachable_games, lookups.UNREACHABLE_GAMES_SQL),
    ("paginate", lookups.paginate, lookups.PAGINATE_SQL),
    ("repeated_deliveries", feeds.repeated_deliveries, feeds.REPEATED_DELIVERIES_SQL),
    ("late_records", feeds.late_records, feeds.LATE_RECORDS_SQL),
    ("rows_since", feeds.rows_since, feeds.ROWS_SINCE_SQL),
    ("upsert_teams", feeds.upsert_teams, feeds.UPSERT_TEAMS_SQL),
    ("upsert_games", feeds.upsert_games, feeds.UPSERT_GAMES_SQL),
    ("ranking_from_feeds", feeds.ranking_from_feeds, feeds.RANKING_FROM_FEEDS_SQL),
    ("check_constraints", quality.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    ("find_orphans", quality.find_orphans, quality.FIND_ORPHANS_SQL),
    ("ensure_table", quality.ensure_table, quality.ENSURE_TABLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck_over(data_dir), sql)


def test_lookup_small_cases(spark):
    from courtside.operators import lookup
    teams, games = league(spark)
    reqs = spark.createDataFrame([(1, 3), (2, 99)], "request_id long, key long")
    got = {r.request_id: (r.found, r.name) for r in lookup.team_by_id(reqs, teams).collect()}
    assert got == {1: (True, "Cedar"), 2: (False, None)}
    keys = spark.createDataFrame([(1, 20241017), (2, 20241016), (3, 2), (4, 20250230), (5, -1)],
                                 "request_id long, key long")
    got = {r.request_id: (r.found, r.id) for r in lookup.game_by_date_key(keys, games).collect()}
    assert got == {1: (True, 2), 2: (False, None), 3: (False, None), 4: (False, None),
                   5: (False, None)}


def test_upsert_last_wins_and_repeatable(spark):
    teams, games = league(spark)
    batch = spark.createDataFrame(
        [(1, 1, None, None, 120, 80), (2, 1, None, None, 90, 100),
         (3, 99, None, None, None, None), (3, 99, None, None, None, None)],
        "seq long, id long, game_date date, home_team_id long, home_team_score int, "
        "away_team_id long").withColumn("away_team_score", F.lit(None).cast("int")) \
        .withColumn("home_team_score", F.col("home_team_score").cast("int"))
    latest = latest_by_key(batch, "id", GAMES.fieldNames(), "seq")
    once = upsert(games, latest, "id")
    twice = upsert(once, latest, "id")
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect())
    by_id = {r[0]: r for r in rows}
    assert len(rows) == 9 and by_id[1][4] == 90 and by_id[99][1] is None


def test_encode_json_round_trip(spark, sf001):
    import json
    rows = lookups.encode_json_records(spark, sf001).collect()
    teams = {r.id: tuple(r) for r in spark.read.parquet(f"{sf001}/teams.parquet").collect()}
    for r in rows:
        obj = json.loads(r.record)
        assert set(obj) == {"id", "name", "city", "primary_color"}
        assert (obj["id"], obj["name"], obj["city"], obj["primary_color"]) == teams[r.id]
