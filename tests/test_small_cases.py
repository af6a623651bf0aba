"""Hand-worked small cases for parsing, paging, posting, cursors and upserts.

All records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from courtside.operators import quality
from courtside.operators.ranking import power_ranking
from courtside.operators.upsert import latest_by_key, upsert
from courtside.schemas import FEED_PAGES, RANKING, TEAMS
from tests.fixtures import EXPECTED_RANKING, league

UTC = dt.timezone.utc


def _posts(spark, endpoint, bodies):
    rows = [(i + 1, dt.datetime(2025, 1, 1, tzinfo=UTC), endpoint, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, endpoint string, "
                                       "body string")


def test_orphans_skip_null_references(spark):
    teams, _ = league(spark)
    games = spark.createDataFrame([(1, None, 2), (2, 99, 2)],
                                  "id long, home_team_id long, away_team_id long")
    got = quality.orphans(quality.team_references(games), teams, "games").collect()
    assert [(r.key_value, r.column_name, r.team_id) for r in got] == [(2, "home_team_id", 99)]


def test_team_upsert_keeps_null_colour_of_latest(spark):
    teams, _ = league(spark)
    feed = spark.createDataFrame(
        [(1, 1, "Alder", "Northby", "navy"), (2, 1, "Alder", "Northby", None),
         (3, 9, "Ivy", "Hill", "gold")], "seq long, id long, name string, city string, "
                                         "primary_color string")
    out = upsert(teams, latest_by_key(feed, "id", TEAMS.fieldNames(), "seq"), "id").collect()
    by_id = {r.id: r for r in out}
    assert len(out) == 9 and by_id[1].primary_color is None and by_id[9].name == "Ivy"


def test_ranking_upsert_by_rank_keeps_higher_ranks(spark):
    teams, games = league(spark)
    stored = spark.createDataFrame(EXPECTED_RANKING, RANKING)
    short = power_ranking(teams.where("id <= 3"), games)
    merged = {r["rank"]: r for r in upsert(stored, short.select(*stored.columns), "rank").collect()}
    assert sorted(merged) == list(range(1, 9))
    assert merged[8].team_id == 8 and merged[1].team_id == 1


def _pages(spark, sizes_by_fetch):
    rows = []
    for fetch_id, bodies in sizes_by_fetch.items():
        for page, body in enumerate(bodies, start=1):
            if isinstance(body, int):
                body = "[" + ", ".join(f'{{"id": {i}}}' for i in range(body)) + "]"
            rows.append((fetch_id, "games", page, dt.datetime(2025, 1, 1, tzinfo=UTC), body))
    return spark.createDataFrame(rows, FEED_PAGES)


def test_empty_and_null_inputs(spark):
    from courtside.operators import lookup
    from courtside.operators.graph import league_components
    from courtside.operators.ratings import elo_ratings, massey_ratings
    from courtside.operators.seasons import team_form
    from courtside.schemas import GAMES
    teams, games = league(spark)
    no_teams = spark.createDataFrame([], TEAMS)
    no_games = spark.createDataFrame([], GAMES)
    null_games = spark.createDataFrame([(1, dt.date(2025, 1, 1), None, None, None, None)], GAMES)
    assert power_ranking(no_teams, games).count() == 0
    ranked = power_ranking(teams, no_games).orderBy("rank").collect()
    assert [r.team_id for r in ranked] == list(range(1, 9))
    assert all(r.score_differential is None for r in ranked)
    assert power_ranking(teams, null_games).count() == 8
    assert lookup.paginate(no_games).count() == 0
    assert team_form(teams, no_games).where("games = 0").count() == 8
    assert {r.size for r in league_components(teams, no_games).collect()} == {1}
    assert {r.rating for r in massey_ratings(teams, null_games).collect()} == {0.0}
    assert {(r.rating, r.games) for r in elo_ratings(teams, no_games).collect()} == {(1500.0, 0)}


def test_prefix_maximum_over_several_levels(spark):
    from courtside.operators.feeds import prefix_before
    values = {k * k: (k * 37) % 101 if k % 7 else None for k in range(60)}
    rows = spark.createDataFrame(list(values.items()), "seq long, v long")
    got = {r.seq: r.before for r in prefix_before(rows, "seq", "v", "before", block=4).collect()}
    want, top = {}, None
    for seq, v in values.items():
        want[seq] = top
        top = v if top is None else max(top, v if v is not None else top)
    assert got == want
