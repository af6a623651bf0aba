from __future__ import annotations

import pytest

from courtside.operators import ranking as rk
from courtside.plans import standings
from tests.compare import assert_same, duck_over
from tests.fixtures import EXPECTED_RANKING, league


def test_hand_worked_ranking(spark):
    teams, games = league(spark)
    got = [tuple(r) for r in rk.power_ranking(teams, games).orderBy("rank").collect()]
    assert got == EXPECTED_RANKING


def test_corrected_game_reorders(spark):
    teams, games = league(spark)
    from pyspark.sql import functions as F
    fixed = games.withColumn("home_team_score", F.when(F.col("id") == 1, 90)
                             .otherwise(F.col("home_team_score"))) \
                 .withColumn("away_team_score", F.when(F.col("id") == 1, 100)
                             .otherwise(F.col("away_team_score")))
    rows = {r.team_id: r for r in rk.power_ranking(teams, fixed).collect()}
    assert (rows[2].rank, rows[2].wins, rows[2].losses, rows[2].points,
            rows[2].score_differential) == (1, 1, 3, 5, -21)
    assert (rows[1].rank, rows[1].points, rows[1].score_differential) == (4, 3, -6)


def test_team_games_self_game_once(spark):
    teams, games = league(spark)
    rows = rk.team_games(teams, games).collect()
    fir = [r for r in rows if r.team_id == 6]
    assert len(fir) == 1 and fir[0].game_id == 5
    elm = [r for r in rows if r.team_id == 5]
    assert len(elm) == 1 and elm[0].game_id is None


def test_top_ten_matches_full_ranking(spark, sf001):
    full = standings.power_ranking(spark, sf001).where("rank <= 10").orderBy("rank").collect()
    top = standings.ranking_top_ten(spark, sf001).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in full]


def test_ranks_are_dense_on_many_partitions(spark, sf01):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        ranks = [r["rank"] for r in standings.power_ranking(spark, sf01).select("rank").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_monthly_history_laws(spark, sf001):
    rows = standings.monthly_ranking_history(spark, sf001).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.month, []).append(r)
    assert len(by_month) == 18
    for month_rows in by_month.values():
        assert sorted(r["rank"] for r in month_rows) == list(range(1, len(month_rows) + 1))
    last = {}
    for month in sorted(by_month):
        for r in by_month[month]:
            if r.team_id in last:
                assert r.wins >= last[r.team_id][0] and r.losses >= last[r.team_id][1]
            last[r.team_id] = (r.wins, r.losses)


CASES = [
    ("team_stats", standings.team_stats, standings.TEAM_STATS_SQL, False),
    ("team_wins", standings.team_wins, standings.TEAM_WINS_SQL, False),
    ("team_losses", standings.team_losses, standings.TEAM_LOSSES_SQL, False),
    ("team_score_differential", standings.team_score_differential,
     standings.TEAM_SCORE_DIFFERENTIAL_SQL, False),
    ("ranking_points", standings.ranking_points, standings.RANKING_POINTS_SQL, False),
    ("power_ranking", standings.power_ranking, standings.POWER_RANKING_SQL, False),
    ("ranking_top_ten", standings.ranking_top_ten, standings.RANKING_TOP_TEN_SQL, True),
    ("ranking_as_of", standings.ranking_as_of, standings.RANKING_AS_OF_SQL, False),
    ("team_games", standings.team_games, standings.TEAM_GAMES_SQL, False),
    ("monthly_ranking_history", standings.monthly_ranking_history,
     standings.MONTHLY_RANKING_HISTORY_SQL, False),
    ("ranking_ordered", standings.ranking_ordered, standings.RANKING_ORDERED_SQL, True),
    ("ranking_report", standings.ranking_report, standings.RANKING_REPORT_SQL, True),
    ("ranking_changes", standings.ranking_changes, standings.RANKING_CHANGES_SQL, False),
    ("head_to_head", standings.head_to_head, standings.HEAD_TO_HEAD_SQL, False),
    ("season_standings", standings.season_standings, standings.SEASON_STANDINGS_SQL, False),
    ("team_form", standings.team_form, standings.TEAM_FORM_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, job, sql, ordered, folder):
    import os
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck_over(data_dir), sql, ordered=ordered)
